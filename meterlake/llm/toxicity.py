"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon holds the words and word stems that labelled documents show to be typical of toxic ones. A trie
of it is intersected with Levenshtein automata, so one walk over a word finds all terms within the allowed
edits. Each match is then read in a window of the words around it: inside quotation marks it is reported
speech and counts little, close to other matches it counts more. A logistic curve over the sum, fitted to
the labels, gives the score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.shingles import shingle_sets, slices
from meterlake.llm.tables import stored, text_table
from meterlake.operators.joins import broadcast_if_small

#: Shortest stem, and the end mark that makes a term match whole words only.
STEM, END = 4, "$"
LONGEST = 12
#: Least share of toxic documents among those that hold a term.
PURE = 0.8
#: Whole words of at least so many letters may be misspelled by one and by two edits; stems may not, unless they
#: are words cut at ``LONGEST``.
ONE_EDIT, TWO_EDITS = 5, 9
WINDOW = 12
QUOTED, MISSPELLED, NEARBY = 0.2, 0.7, 0.25
HELD_WORDS = 400_000
#: Labelled documents that are learned from, about; more are thinned out evenly by their id. What is learned from so
#: many also bounds the lexicon that every task holds.
LABELLED = 200_000
#: Weight of a document without copies.
WHOLE = 1_000_000
_OPEN, _CLOSE, _EITHER = "“«„‘", "”»", '"'
_TRIM = "".join(map(chr, range(33, 48))) + ":;<=>?@[\\]^_`{|}~" + _OPEN + _CLOSE + "’…¿¡"


def _word(token: str) -> str:
    return token.strip(_TRIM).lower()


def _stems(text: str) -> set[str]:
    out = set()
    for word in {_word(t) for t in set(text.split())}:
        word = word[:LONGEST] + END if len(word) <= LONGEST else word[:LONGEST]
        out.update(word[:n] for n in range(STEM, len(word) + 1))
    return out


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weights of the toxic and of the clean documents by term, added up within the task."""
    counts = Counter(), Counter()

    def flushed() -> Iterator[pa.RecordBatch]:
        terms = list(counts[0].keys() | counts[1].keys())
        yield pa.record_batch({"term": pa.array(terms, pa.string()), "clean": pa.array([counts[0][t] for t in terms], pa.int64()),
                               "toxic": pa.array([counts[1][t] for t in terms], pa.int64())})

    for batch in batches:
        for toxic, text, weight in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            counts[toxic].update(dict.fromkeys(_stems(text.as_py()), weight))
            if len(counts[0]) + len(counts[1]) > 2 * HELD_WORDS:
                yield from flushed()
                counts = Counter(), Counter()
    yield from flushed()


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1)
        least = [int(own[0] >> np.uint64(1)) if len(own) else 0 for a, b in slices(texts) for own in shingle_sets(texts[a:b])]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least, pa.int64())], [*batch.schema.names, "least"])


def _weighted(labelled: DataFrame) -> DataFrame:
    """``labelled`` with ``weight``, in parts of ``WHOLE``. Rows of one label that share their smallest shingle hash, as near
    copies mostly do, weigh as much as one: a text that was copied many times must not make its words look typical."""
    told = stored(labelled.mapInArrow(_sketched, "toxic int, text string, least long"), "labelled")
    copies = told.groupBy("toxic", "least").agg(F.expr(f"{WHOLE} div count(*)").alias("weight"))
    return told.join(broadcast_if_small(copies), ["toxic", "least"]).select("toxic", "text", "weight")


def _merged(typical: DataFrame) -> DataFrame:
    """One ``term`` for each family of nested stems in ``typical`` (``term, toxic``), and beside it the family's
    words, as only those may be misspelled."""
    longer = typical.groupBy(F.expr("left(term, length(term) - 1)").alias("term")).agg(F.max("toxic").alias("longer"))
    stems = typical.join(longer, "term", "left").where("longer is null or longer < 0.9 * toxic").select("term")
    size = F.length("term")
    begun = stems.where(size > STEM).select("term", F.explode(F.sequence(F.lit(STEM), size - 1)).alias("n"))
    begun = begun.select(F.col("term").alias("longer"), F.expr("left(term, n)").alias("term"))
    covered = begun.join(stems, "term", "left_semi").select(F.col("longer").alias("term"))
    words = typical.where(F.col("term").endswith(END) | (size >= LONGEST)).select("term")
    return stems.join(covered, "term", "left_anti").union(words).distinct()


def learned_terms(labelled: DataFrame) -> list[str]:
    """Terms typical of the toxic rows of ``labelled`` (``text, toxic``), from all of them.

    A term stays if nearly all documents that hold it are toxic, more surely so than chance allows among all
    terms. Of nested stems the longest that covers the same documents stands for all.
    """
    labelled = _weighted(labelled.select("toxic", "text"))
    total = {r.toxic: r.n for r in labelled.groupBy("toxic").agg(F.sum("weight").alias("n")).collect()}
    toxic, clean = total.get(1, 0), total.get(0, 0)
    if not toxic or not clean:
        return []
    base = toxic / (toxic + clean)
    terms = labelled.mapInArrow(_counted, "term string, clean long, toxic long")
    terms = terms.groupBy("term").agg((F.sum("clean") / WHOLE).alias("clean"), (F.sum("toxic") / WHOLE).alias("toxic"))
    n, share = F.col("toxic") + F.col("clean"), F.col("toxic") / (F.col("toxic") + F.col("clean"))
    # Chernoff's bound on the chance of so many toxic documents among n, against a million terms tried.
    surprise = n * (share * F.log(share / base) + F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - base))).otherwise(0.0))
    typical = terms.where((F.col("toxic") > 1) & (share > max(PURE, base)) & (surprise > math.log(1e6)))
    return sorted(r.term for r in _merged(stored(typical.select("term", "toxic"), "terms")).toLocalIterator())


class Lexicon:
    """A trie of terms that runs as a lazily built automaton over words, with edits allowed.

    A state is the set of trie nodes that a word's letters so far may have led to, each with the fewest
    edits. States and steps are remembered; most words leave the automaton after a few letters. A word's
    first letter must be right.
    """

    def __init__(self, terms: list[str]) -> None:
        self.next: list[dict[str, int]] = [{}]
        #: By node: most edits on the way to any term, and for the stem and the word that end there (-1: none does).
        self.edits, self.stem, self.word = [0], [-1], [-1]
        for term in terms:
            letters = term.removesuffix(END)
            whole = term.endswith(END)
            word = whole or len(letters) >= LONGEST
            allowed = 2 if word and len(letters) >= TWO_EDITS else 1 if word and len(letters) >= ONE_EDIT else 0
            node = 0
            for letter in letters:
                if letter not in self.next[node]:
                    self.next[node][letter] = len(self.next)
                    self.next.append({})
                    self.edits.append(0)
                    self.stem.append(-1)
                    self.word.append(-1)
                node = self.next[node][letter]
                self.edits[node] = max(self.edits[node], allowed)
            (self.word if whole else self.stem)[node] = allowed
        self.steps: dict[tuple, dict[str, tuple]] = {}
        self.start = self._closed({0: 0})

    def _closed(self, state: dict[int, int]) -> tuple:
        """Add the nodes that skipping letters of a term leads to; keep those within their edits."""
        todo = list(state.items())
        while todo:
            node, edits = todo.pop()
            for child in self.next[node].values():
                if node and edits < self.edits[child] and edits + 1 < state.get(child, 9):
                    state[child] = edits + 1
                    todo.append((child, edits + 1))
        return tuple(sorted(state.items()))

    def _step(self, state: tuple, letter: str) -> tuple:
        to: dict[int, int] = {}
        for node, edits in state:
            if edits < self.edits[node]:
                to[node] = min(to.get(node, 9), edits + 1)
            for other, child in self.next[node].items():
                cost = edits + (other != letter)
                if cost <= self.edits[child] and (node or other == letter):
                    to[child] = min(to.get(child, 9), cost)
        return self._closed(to)

    def match(self, word: str) -> float:
        """1 for a term, less for a misspelled one, 0 for other words."""
        state, least = self.start, 9
        for letter in word:
            steps = self.steps.setdefault(state, {})
            if letter not in steps:
                steps[letter] = self._step(state, letter)
            state = steps[letter]
            if not state:
                break
            for node, edits in state:
                if edits <= self.stem[node]:
                    least = min(least, edits)
        else:
            least = min([least, *(edits for node, edits in state if edits <= self.word[node])])
        return 0.0 if least == 9 else MISSPELLED**least


class _Weights(dict):
    def __init__(self, lexicon: Lexicon) -> None:
        self.lexicon = lexicon

    def __missing__(self, token: str) -> float:
        self[token] = weight = self.lexicon.match(_word(token))
        return weight


def _quoted(before: str, after: str) -> bool:
    """Whether a quotation is open at the end of ``before`` and closed in ``after``."""
    opened = max(map(before.rfind, _OPEN)) > max(map(before.rfind, _CLOSE)) and any(c in after for c in _CLOSE + "’")
    return opened or (before.count(_EITHER) % 2 == 1 and _EITHER in after)


def abuse(tokens: list[str], weights: list[float]) -> float:
    """Sum of the matches' weights, each read in its window of neighbouring words."""
    places = [i for i, w in enumerate(weights) if w]
    total = 0.0
    for k, i in enumerate(places):
        lead = len(tokens[i]) - len(tokens[i].lstrip(_TRIM))
        before = " ".join([*tokens[max(0, i - WINDOW) : i], tokens[i][:lead]])
        after = " ".join([tokens[i][lead:], *tokens[i + 1 : i + 1 + WINDOW]])
        near = (k > 0 and i - places[k - 1] <= WINDOW) + (k + 1 < len(places) and places[k + 1] - i <= WINDOW)
        total += weights[i] * (QUOTED if _quoted(before, after) else 1 + NEARBY * near)
    return total


def _scored(lexicon, place: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Weights(lexicon.value)
        for batch in batches:
            found = []
            for text in batch.column(place):
                tokens = (text.as_py() or "").split()
                weights = list(map(known.__getitem__, tokens))
                found.append(abuse(tokens, weights) if any(weights) else 0.0)
                if len(known) > HELD_WORDS:
                    known.clear()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], [*batch.schema.names, "abuse"])

    return run


def with_abuse(docs: DataFrame, terms: list[str], text_col: str = "text") -> DataFrame:
    """``docs`` with ``abuse``, the weighted matches of ``terms``; 0 for null and empty texts."""
    docs = docs.drop("abuse")
    held = docs.sparkSession.sparkContext.broadcast(Lexicon(terms))
    schema = type(docs.schema)(list(docs.schema.fields)).add("abuse", "double")
    return docs.mapInArrow(_scored(held, docs.columns.index(text_col)), schema)


def fitted_curve(abuse_: np.ndarray, toxic: np.ndarray, rows: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic curve over log(1 + abuse), by damped and lightly regularised Newton
    steps; ``rows`` counts the documents behind each pair."""
    x = np.stack([np.ones(len(abuse_)), np.log1p(abuse_)], axis=1)
    prior = w = np.array([-2.0, 5.0])
    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (rows * (p - toxic)) + w - prior
        step = np.linalg.solve((x * (rows * p * (1 - p))[:, None]).T @ x + np.eye(2), slope)
        w = w - step / max(1.0, float(np.abs(step).max()))
    return float(w[0]), float(max(0.0, w[1]))


def toxicity_scores(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``abuse``, learned from ``labelled`` (``text, toxic``); null labels and
    texts teach nothing. Without toxic or clean examples every score is 0."""
    labelled = labelled.where("toxic in (0, 1) and text is not null").select(F.col("toxic").cast("int"), "text")
    terms = learned_terms(labelled)
    if not terms:
        return docs.withColumns({"abuse": F.lit(0.0), "score": F.lit(0.0)})
    # All labelled documents, in at most a few hundred bins.
    bins = with_abuse(labelled, terms).groupBy(F.round(F.log1p(F.least("abuse", F.lit(1e3))), 1).alias("x"), "toxic").count().toPandas()
    a, b = fitted_curve(np.expm1(bins["x"].to_numpy()), bins["toxic"].to_numpy(), bins["count"].to_numpy())
    return with_abuse(docs, terms).withColumn("score", 1 / (1 + F.exp(-(a + b * F.log1p("abuse")))))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of two thirds of them.

    ``held_out`` marks the rest; ``predicted`` is 1 for scores of 0.7 and more.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = text_table(spark, tables_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    labels = text_table(spark, tables_dir, "labels").where(~held_out).where("toxic is not null").select("doc_id", "toxic")
    labels = labels.where(F.expr(f"pmod(xxhash64(doc_id), {max(1, labels.count())}) < {LABELLED}"))
    # So few ids go to every task, and the texts stay where they are.
    scored = toxicity_scores(docs, docs.where("not held_out").join(F.broadcast(labels), "doc_id"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "abuse")
