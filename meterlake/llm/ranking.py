"""Ranked lexical search: the best documents for each query text, with bounds on pairs of terms.

All documents are indexed once, each with the query terms that it holds. A query's terms are joined in pairs, rare
ones with rare ones, and the intersection of two terms' postings stores the most that both add to any score. Rare
terms seldom meet, so a pair's bound is mostly far below the sum of its terms' bounds.

A search adds up the scores of a query pair by pair, largest bound first. As soon as the bounds of the pairs
left cannot lift a new document to the worst of the best found, only documents already begun go on, and those drop
out in turn that what is left cannot lift enough. No document that belongs to the best is passed over.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.llm.tables import stored, text_table
from meterlake.llm.terms import LETTERS_AND_DIGITS, terms

BEST = 50
#: Characters of query texts that are searched together; their terms and bounds are held by every task.
QUERY_CHARS = 4_000_000
#: Saturation of repeated terms and weight of a document's length, in parts of 1,000 and 100.
SATURATION, LENGTH = 20, 50
_INDEX = "doc_id long, n long, terms array<int>, times array<int>"


def _indexed(places):
    """Per document its number of terms, and the query terms in it with their occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = places.value
        for batch in batches:
            sizes, ends, own, times = [], [0], [], []
            for text in batch.column(1):
                found = terms(text.as_py(), LETTERS_AND_DIGITS)
                sizes.append(len(found))
                held = Counter(map(known.get, found))
                held.pop(None, None)
                own += held.keys()
                times += held.values()
                ends.append(len(own))
            ends = pa.array(ends, pa.int32())
            yield pa.record_batch({"doc_id": batch.column(0), "n": pa.array(sizes, pa.int64()),
                                   "terms": pa.ListArray.from_arrays(ends, pa.array(own, pa.int32())),
                                   "times": pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))})

    return run


class Queries:
    """Terms of the queries searched together, and what each adds to a document's score."""

    def __init__(self, items: dict[int, list[int]], weights: np.ndarray, docs: int, words: int) -> None:
        self.weights, self.docs, self.words = weights, docs, words
        #: By item, its terms in pairs from the rarest on; the last may be alone.
        self.pairs = {}
        for item, own in items.items():
            own = sorted((t for t in own if weights[t] > 0), key=lambda t: (-weights[t], t))
            self.pairs[item] = [tuple(own[k : k + 2]) for k in range(0, len(own), 2)]
        #: By pair or single term, the most that it adds to any score.
        self.bounds: dict[tuple[int, ...], int] = {}

    def postings(self, batch: pa.RecordBatch) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """By term, the rows of ``batch`` that hold it and what it adds to their scores."""
        sizes = pc.list_value_length(batch.column(2)).to_numpy()
        row = np.repeat(np.arange(batch.num_rows), sizes)
        own, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3))
        length = 100 - LENGTH + LENGTH * batch.column(1).to_numpy() * self.docs // max(1, self.words)
        adds = self.weights[own] * (1_000_000_000 * times // (1000 * times + SATURATION * length[row]))
        order = np.argsort(own, kind="stable")
        own, row, adds = own[order], row[order], adds[order]
        starts = np.flatnonzero(np.diff(own, prepend=-1))
        return {t: (row[a:b], adds[a:b]) for t, a, b in zip(own[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(own)])}


_NONE = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)


def _bounded(queries):
    """``one, two, most``: the most that a term (``two`` is null), and both terms of a pair together, add to a score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most: dict[tuple[int, ...], int] = defaultdict(int)
        pairs = {p for own in queries.value.pairs.values() for p in own if len(p) == 2}
        for batch in batches:
            postings = queries.value.postings(batch)
            for term, (_, adds) in postings.items():
                most[term,] = max(most[term,], int(adds.max()))
            for one, two in pairs:
                if one in postings and two in postings:
                    (rows, adds), (other_rows, other_adds) = postings[one], postings[two]
                    _, a, b = np.intersect1d(rows, other_rows, assume_unique=True, return_indices=True)
                    if len(a):
                        most[one, two] = max(most[one, two], int((adds[a] + other_adds[b]).max()))
        yield pa.record_batch({"one": pa.array([p[0] for p in most], pa.int32()),
                               "two": pa.array([p[1] if len(p) == 2 else None for p in most], pa.int32()),
                               "most": pa.array(list(most.values()), pa.int64())})

    return run


def scores(pairs: list[tuple[int, ...]], bounds: np.ndarray, postings: dict, rows: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows with a score of ``least`` (1 or more) and up, and their scores. ``pairs`` come by falling bounds."""
    left = np.append(np.cumsum(bounds[::-1])[::-1], 0)
    total = np.zeros(rows, dtype=np.int64)
    live = None
    for k, pair in enumerate(pairs):
        if live is None and left[k] < least:
            live = np.flatnonzero(total + left[k] >= least)
        elif live is not None:
            live = live[total[live] + left[k] >= least]
        if live is not None and not len(live):
            break
        for term in pair:
            at, adds = postings.get(term, _NONE)
            if live is None:
                total[at] += adds
            elif len(at):
                place = np.minimum(np.searchsorted(at, live), len(at) - 1)
                same = at[place] == live
                total[live[same]] += adds[place[same]]
    found = np.flatnonzero(total >= least) if live is None else live[total[live] >= least]
    return found, total[found]


def _searched(queries, best: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, bound = [], queries.value.bounds
        for item, pairs in queries.value.pairs.items():
            # A document that holds one term of a pair only gets no more than that term's bound.
            tops = np.array([max([bound.get(p, 0), *(bound.get((t,), 0) for t in p)]) for p in pairs], dtype=np.int64)
            order = np.argsort(-tops, kind="stable")
            asked.append((item, [pairs[k] for k in order], tops[order]))
        held = {item: _NONE for item, *_ in asked}
        for batch in batches:
            postings, ids = queries.value.postings(batch), batch.column(0).to_numpy()
            for item, pairs, tops in asked:
                names, values = held[item]
                least = int(values[-1]) if len(values) == best else 1
                rows, new = scores(pairs, tops, postings, batch.num_rows, least)
                if len(rows):
                    names, values = np.concatenate([names, ids[rows]]), np.concatenate([values, new])
                    order = np.lexsort((names, -values))[:best]
                    held[item] = names[order], values[order]
        for item, (names, values) in held.items():
            if len(names):
                yield pa.record_batch({"item_id": pa.array([item] * len(names), pa.int64()), "doc_id": pa.array(names, pa.int64()),
                                       "score": pa.array(values, pa.int64())})

    return run


def _block(docs: DataFrame, items: dict[int, set[bytes]], best: int) -> DataFrame:
    spark = docs.sparkSession.sparkContext
    places = {t: k for k, t in enumerate(sorted(set().union(*items.values())))}
    index = stored(docs.mapInArrow(_indexed(spark.broadcast(places)), _INDEX), "term-index")
    total = index.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    weights = np.zeros(len(places), dtype=np.int64)
    for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[row.term] = math.floor(1000 * math.log((2 * total.docs + 2) / (2 * row["count"] + 1)))
    queries = Queries({item: [places[t] for t in own] for item, own in items.items()}, weights, total.docs, total.words)
    tops = index.mapInArrow(_bounded(spark.broadcast(queries)), "one int, two int, most long").groupBy("one", "two").agg(F.max("most").alias("most"))
    queries.bounds = {(r.one,) if r.two is None else (r.one, r.two): r.most for r in tops.toLocalIterator()}
    return index.mapInArrow(_searched(spark.broadcast(queries), best), "item_id long, doc_id long, score long")


def ranked(docs: DataFrame, items: DataFrame, best: int = BEST, query_chars: int = QUERY_CHARS) -> DataFrame:
    """The ``best`` documents of ``docs`` (``doc_id, text``) for each of ``items`` (``item_id, text``).

    Returns ``item_id, rank, doc_id, score``: scores above 0 from the largest on, ties by the smaller id. Rare terms
    weigh more, and a document's length and repeated terms count less than in proportion. Null and empty texts
    have no terms and are not found. Repeated documents are ranked each; repeated items are one. Rows without an id
    take no part. Items are searched in blocks of about ``query_chars`` characters, each against all documents.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // query_chars)
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for k in range(blocks):
        block: dict[int, set[bytes]] = defaultdict(set)
        for row in items.where(F.expr(f"pmod(xxhash64(item_id), {blocks})") == k).toLocalIterator():
            block[row.item_id].update(terms(row.text.encode(), LETTERS_AND_DIGITS))
        if any(block.values()):
            found = found.unionByName(stored(_block(docs, block, best), "found"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def benchmark_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return ranked(text_table(spark, tables_dir, "documents"), text_table(spark, tables_dir, "benchmark"))
