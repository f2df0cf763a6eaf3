"""Benchmark items inside corpus documents, by size-partitioned MinHash containment search.

A test item is short and a document may be long, so their Jaccard similarity says little; what counts is
the share of the item's shingles that the document holds. Items are partitioned by size. Small items are
looked up whole, larger ones by a MinHash sample of their shingles: at a containment of 0.75 a document
misses all ``SAMPLE`` sampled shingles with probability 0.25 ** 16. Documents too small to hold enough of
an item are passed over, and every candidate is verified on its full shingle set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.shingles import _STEP, mix, shingle_sets, slices
from meterlake.llm.tables import text_table

SAMPLE = 16
#: Text of the items that one pass over the documents looks for, and so the size of what is broadcast.
BLOCK_BYTES = 16 << 20
_MASK = np.uint64((1 << 20) - 1)


class ContainmentIndex:
    """Shingle sets of one block of items and the sampled shingles that lead to them."""

    def __init__(self, ids: list[int], sets: list[np.ndarray], percent: int) -> None:
        some = [i for i, s in enumerate(sets) if len(s) and ids[i] is not None]
        some.sort(key=lambda i: len(sets[i]))
        self.ids, self.sets, self.percent = [ids[i] for i in some], [sets[i] for i in some], percent
        #: Shingles that a document needs to hold enough of each item; rises with the item's place.
        self.needs = np.array([-(-percent * len(s) // 100) for s in self.sets], dtype=np.int64)
        keys = [self._sample(s) for s in self.sets]
        owners = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
        keys = np.concatenate(keys) if keys else np.zeros(0, dtype=np.uint64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.owners = keys[order], owners[order]
        self.seen = np.zeros(int(_MASK) + 1, dtype=bool)
        self.seen[(self.keys & _MASK).astype(np.int64)] = True

    @staticmethod
    def _sample(items: np.ndarray) -> np.ndarray:
        if len(items) <= SAMPLE:
            return items
        return np.unique([items[mix(items + k).argmin()] for k in np.arange(1, SAMPLE + 1, dtype=np.uint64) * _STEP])

    def search(self, document: np.ndarray) -> list[tuple[int, int, int]]:
        """``(item id, shared shingles, item shingles)`` of the items that the document contains."""
        hits = document[self.seen[(document & _MASK).astype(np.int64)]]
        if not len(hits):
            return []
        lo, hi = np.searchsorted(self.keys, hits, "left"), np.searchsorted(self.keys, hits, "right")
        large_enough = np.searchsorted(self.needs, len(document), "right")
        found = []
        for i in sorted({int(o) for a, b in zip(lo, hi) for o in self.owners[a:b] if o < large_enough}):
            own = self.sets[i]
            at = np.minimum(np.searchsorted(document, own), len(document) - 1)
            shared = int((document[at] == own).sum())
            if shared >= self.needs[i]:
                found.append((self.ids[i], shared, len(own)))
        return found


def _indexes(benchmark: DataFrame, id_col: str, text_col: str, percent: int) -> Iterator[ContainmentIndex]:
    """Indexes over blocks of items; a benchmark of any size takes as many blocks as it needs."""
    items = benchmark.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for k in range(blocks):
        block = items.where(F.expr(f"pmod(xxhash64(id, text), {blocks}) = {k}")).toArrow()
        yield ContainmentIndex(block["id"].to_pylist(), shingle_sets(block["text"].combine_chunks()), percent)


def _pairs(index) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column(0).to_pylist(), []
            for a, b in slices(batch.column(1)):
                for i, own in enumerate(shingle_sets(batch.column(1)[a:b]), a):
                    rows += [(ids[i], *x) for x in index.value.search(own)]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "shared", "item_shingles"])

    return run


def _clean(index, place: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place)
            kept = [not index.value.search(own) for a, b in slices(texts) for own in shingle_sets(texts[a:b])]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return run


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, percent: int = 75) -> DataFrame:
    """One row per document and benchmark item of which it holds ``percent`` or more of the shingles.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``; further columns are not read.
    Items and documents without words match nothing. An item of fewer than five words is one shingle and
    matches documents that consist of just these words. Repeated rows give repeated matches.
    """
    schema = "doc_id long, item_id long, shared long, item_shingles long"
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    out = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(benchmark, "item_id", "text", percent):
        out = out.unionByName(texts.mapInArrow(_pairs(docs.sparkSession.sparkContext.broadcast(index)), schema))
    return out.withColumn("containment", F.col("shared") / F.col("item_shingles"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, percent: int = 75) -> DataFrame:
    """``docs``, all columns, without the documents that contain a benchmark item; no shuffle."""
    for index in _indexes(benchmark, "item_id", "text", percent):
        held = docs.sparkSession.sparkContext.broadcast(index)
        docs = docs.mapInArrow(_clean(held, docs.columns.index("text")), docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the items."""
    return benchmark_hits(text_table(spark, tables_dir, "documents"), text_table(spark, tables_dir, "benchmark"))
