"""Near-duplicate documents by SuperMinHash signatures, banding, exact verification and union-find.

1. Each text becomes its set of word shingles and a SuperMinHash signature. Texts with equal sets are
   one class from here on, so thousands of exact copies cost one representative.
2. Signatures are cut into bands; representatives that share a band are candidates. First each of them
   is checked against the partner it shares most bands with. That joins large groups of copies by one
   link per member instead of all pairs.
3. Candidates that are still in different components form families. A family's texts meet in blocks, and
   there every pair that may still add a link is decided, without a row for each pair.
4. Every link is confirmed on the full shingle sets. Components of the links are the groups.

Bands have 4 of 128 values: a pair at similarity 0.75 shares none of the 32 with probability 5e-6.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.components import components
from meterlake.llm.links import Room, similarity_links
from meterlake.llm.shingles import _PLACE, _STEP, WORDS, mix, shingle_sets, slices
from meterlake.llm.tables import stored, text_table
from meterlake.session import cut_lineage

VALUES, ROWS = 128, 4
BANDS = VALUES // ROWS
#: How far a signature's estimate may fall short of the threshold. A pair at similarity 0.75 falls short of 0.58 with
#: probability 1e-5.
MARGIN = 0.17
_SHIFT = np.uint64(48)
_STEPS = np.arange(1, VALUES + 1, dtype=np.uint64) * _STEP


def super_minhash(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signatures, one row per non-empty set.

    In round j every element draws a value in [j, j + 1) for the j-th place of its own random
    permutation. A set stops as soon as all its places lie below the next round's values: large sets
    after one or two rounds, tiny ones after at most ``VALUES``.
    """
    values = VALUES
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = np.concatenate(sets) if sets else np.zeros(0, dtype=np.uint64)
    out = np.full(len(sets) * values, np.iinfo(np.uint64).max, dtype=np.uint64)
    order = rows = None
    for j in range(values):
        x = mix(items + _STEPS[j])
        pick = j + ((x & np.uint64(0xFFFF)) % np.uint64(values - j)).astype(np.int64)
        if order is None:
            place = pick
        else:
            place = order[rows, pick]
            order[rows, pick] = order[:, j]
            order[:, j] = place
        np.minimum.at(out, owner * values + place, (np.uint64(j) << _SHIFT) | (x >> np.uint64(16)))
        going = out.reshape(-1, values).max(axis=1) >= (np.uint64(j + 1) << _SHIFT)
        keep = going[owner]
        if not keep.any():
            break
        if order is None:
            items, owner, pick = items[keep], owner[keep], pick[keep]
            rows = np.arange(len(items))
            order = np.tile(np.arange(values, dtype=np.uint8), (len(items), 1))
            order[rows, pick] = 0
            order[:, 0] = pick
        elif keep.mean() < 0.7:
            items, owner, order = items[keep], owner[keep], order[keep]
            rows = np.arange(len(items))
    return out.reshape(-1, values)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in slices(batch.column(1)):
            sets = shingle_sets(batch.column(1)[a:b])
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            some = np.flatnonzero(sizes)
            signature = super_minhash([sets[i] for i in some])
            keys = (signature.reshape(-1, BANDS, ROWS) * _PLACE[:ROWS]).sum(axis=2)
            keys = mix(keys + np.arange(1, BANDS + 1, dtype=np.uint64) * _STEP).view(np.int64)
            one = np.array([mix(s).sum() if len(s) else 0 for s in sets], dtype=np.uint64)
            two = np.array([np.bitwise_xor.reduce(mix(s + _STEP)) if len(s) else 0 for s in sets], dtype=np.uint64)
            marks = np.zeros((len(sets), VALUES), dtype=np.uint8)
            marks[some] = (signature & np.uint64(0xFF)).astype(np.uint8)
            ends = np.cumsum(np.concatenate([[0], (sizes > 0) * BANDS])).astype(np.int32)
            yield pa.record_batch({
                "id": batch.column(0)[a:b], "n_shingles": pa.array(sizes),
                "set_sum": pa.array(one.view(np.int64)), "set_xor": pa.array(two.view(np.int64)),
                "bands": pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel())),
                "marks": pa.array([m.tobytes() for m in marks], pa.binary())})


def _room(percent: int) -> Room:
    least = int((percent / 100 - MARGIN) * VALUES)
    return lambda own, others: (others == own).sum(axis=1) - least


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """Group texts whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    that links lead to) and ``kept`` (whether that is the document itself). Null and empty texts have no
    shingles and no links. Rows without an id have no links and are kept, with a null component. Rows
    that share an id are one document. Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(texts.mapInArrow(
        _signed, "id long, n_shingles long, set_sum long, set_xor long, bands array<bigint>, marks binary"), "signatures")
    one_set = ["set_sum", "set_xor", "n_shingles"]
    full = signed.where("n_shingles > 0 and id is not null")
    classes = cut_lineage(full.groupBy(*one_set).agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    first = full.join(classes.select(F.col("first").alias("id")), "id", "left_semi")
    keys = first.select("id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("least")).where("n > 1")
    members = stored(keys.join(shared.select("key", "least"), "key").select("key", "id", "least"), "bands")

    links = similarity_links(members, first, texts, percent, WORDS, _room(percent))
    copies = full.join(classes.where("copies > 1"), one_set).where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b"))
    roots = components(links.unionByName(copies))
    out = signed.select("id", "n_shingles").join(roots.withColumnRenamed("node", "id"), "id", "left")
    component = F.coalesce("root", "id")
    return out.select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"),
                      F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one that a clean corpus keeps."""
    return near_duplicates(text_table(spark, tables_dir, "documents"))
