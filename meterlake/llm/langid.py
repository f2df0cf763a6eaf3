"""Language identification with bit-sliced Bloom filters over character n-grams.

Every language has a Bloom filter of the n-grams that are typical of it. The filters are stored sliced by
bit: one table whose slot k holds bit k of all languages as a mask, so that a lookup costs the same for any
number of languages and returns the mask of all that contain the n-gram. Per-language popcounts over a
text's n-grams, corrected for the filter's false positives, decide.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_intdigest

from meterlake.llm.tables import text_table

SIZES = (3,)
#: Least share of a language's n-grams (of one size) that a typical one has; bounds a filter's entries.
MIN_SHARE = 2e-5
#: Least share of an n-gram in a language, relative to the language where it is most common.
TYPICAL = 0.2
SLOTS = 1 << 19
HASHES = 3
#: Words whose popcounts (or counts, when learning) a task holds at once.
HELD_WORDS = 200_000
#: Share of n-grams that the best language must contain for a document to count as written in it.
MIN_SCORE = 0.35
_LETTERS = re.compile(r"[^\W\d_]+")
_FIELD = 32


def ngrams(word: str) -> list[str]:
    """Character n-grams of a word's letter runs, lower-cased and with marked ends."""
    out = []
    runs = _LETTERS.findall(word.lower())
    if not all(map(str.isalpha, runs)):  # numerals such as ½ are no letters
        runs = "".join(c if c.isalpha() else " " for run in runs for c in f"{run} ").split()
    for run in runs:
        run = f"<{run}>"
        for n in SIZES:
            out += [run[i : i + n] for i in range(max(1, len(run) - n + 1))]
    return out


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, Counter] = {}

    def flushed() -> Iterator[pa.RecordBatch]:
        for lang, words in held.items():
            grams: Counter = Counter()
            for word, n in words.items():
                for gram in ngrams(word):
                    grams[gram] += n
            yield pa.record_batch({"lang": pa.array([lang] * len(grams), pa.string()), "gram": pa.array(list(grams), pa.string()),
                                   "n": pa.array(list(grams.values()), pa.int64())})

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            held.setdefault(lang, Counter()).update(text.as_py().split())
            if sum(map(len, held.values())) > HELD_WORDS:
                yield from flushed()
                held = {}
    yield from flushed()


class LanguageFilter:
    """Bloom filters of all languages, sliced by bit."""

    def __init__(self, grams: dict[str, list[str]]) -> None:
        self.languages = sorted(grams)
        self.slots = [0] * SLOTS
        for k, lang in enumerate(self.languages):
            for gram in grams[lang]:
                for slot in self._places(gram):
                    self.slots[slot] |= 1 << k
        filled = [sum(s >> k & 1 for s in self.slots) / SLOTS for k in range(len(self.languages))]
        self.false = [x**HASHES for x in filled]

    @staticmethod
    def _places(gram: str) -> list[int]:
        x = xxh3_128_intdigest(gram)
        return [(x >> 32 * i) % SLOTS for i in range(HASHES)]

    def containing(self, gram: str) -> int:
        """The mask of the languages that contain ``gram``."""
        a, b, c = self._places(gram)
        return self.slots[a] & self.slots[b] & self.slots[c]

    def decide(self, total: int, hits: list[int]) -> tuple[str, float]:
        """The language that contains most n-grams, and their share. ``und`` without n-grams."""
        if not total or not self.languages:
            return "und", 0.0
        fits = [max(0.0, (h / total - f) / (1 - f)) if f < 1 else 0.0 for h, f in zip(hits, self.false)]
        best = max(range(len(fits)), key=lambda k: (fits[k], -k))
        return self.languages[best], min(1.0, fits[best])


class _Masks(dict):
    """Per n-gram: 1 in the lowest field and in the field of each language that contains it."""

    def __init__(self, languages: LanguageFilter) -> None:
        self.languages = languages

    def __missing__(self, gram: str) -> int:
        mask = self.languages.containing(gram)
        fields = 1 + sum(1 << _FIELD * (k + 1) for k in range(len(self.languages.languages)) if mask >> k & 1)
        if len(self) < HELD_WORDS:
            self[gram] = fields
        return fields


class _Popcounts(dict):
    """Per word: its n-grams in the lowest field, then per language those that it contains."""

    def __init__(self, languages: LanguageFilter) -> None:
        self.masks = _Masks(languages)

    def __missing__(self, word: str) -> int:
        self[word] = total = sum(map(self.masks.__getitem__, ngrams(word)))
        return total


def learned_filter(docs: DataFrame) -> LanguageFilter:
    """Learn the filters from all rows of ``docs`` (``text, lang``) that have both.

    Only typical n-grams reach the driver: at most 1 / MIN_SHARE per language and n-gram size.
    """
    counts = docs.where("lang is not null and text is not null").select("lang", "text").mapInArrow(
        _counted, "lang string, gram string, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    size = F.length("gram")
    counts = counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("lang", size)))
    most = F.max("share").over(Window.partitionBy("gram"))
    typical = counts.where(F.col("share") >= MIN_SHARE).withColumn("most", most).where(F.col("share") >= TYPICAL * F.col("most"))
    grams: dict[str, list[str]] = {}
    for row in typical.select("lang", "gram").toLocalIterator():
        grams.setdefault(row.lang, []).append(row.gram)
    return LanguageFilter(grams)


def _predicted(languages, place: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Popcounts(languages.value)
        low, n = (1 << _FIELD) - 1, len(languages.value.languages)
        for batch in batches:
            found = []
            for text in batch.column(place):
                total = sum(map(known.__getitem__, (text.as_py() or "").split()))
                found.append(languages.value.decide(total & low, [total >> _FIELD * (k + 1) & low for k in range(n)]))
                if len(known) > HELD_WORDS:
                    known.clear()
            lang, score = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(lang, pa.string()), pa.array(score, pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])

    return run


def with_language(docs: DataFrame, languages: LanguageFilter, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of the text's n-grams that the language contains.

    Null texts and texts without a letter are ``und`` with score 0. Columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    held = docs.sparkSession.sparkContext.broadcast(languages)
    schema = type(docs.schema)(list(docs.schema.fields)).add("lang_pred", "string").add("score", "double")
    return docs.mapInArrow(_predicted(held, docs.columns.index(text_col)), schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them.

    ``held_out`` marks the rest, on which the prediction can be judged.
    """
    docs = text_table(spark, tables_dir, "documents").select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out"), "text", "lang")
    languages = learned_filter(docs.where("not held_out"))
    return with_language(docs.drop("lang"), languages).drop("text")
