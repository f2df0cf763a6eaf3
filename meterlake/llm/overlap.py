"""Join of documents by the Jaccard similarity of their word shingles, with parity sketches.

1. Every shingle of a document is XOR-hashed into its sketches, so a shingle that two documents share leaves no
   difference. The number of places where two sketches differ is then at most the number of shingles that
   only one of them has, and linked documents may only have so many.
2. Documents of like sizes meet in size bands. A band's sketch has more pieces than linked documents can
   differ in, so at least one piece is equal: documents that share a piece are candidates, and none is missed.
3. A second sketch with one bit per shingle sorts out candidates by its Hamming distance; the others are verified on
   their full sets. Components of the links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.llm.components import components
from meterlake.llm.links import Room, similarity_links
from meterlake.llm.shingles import _STEP, mix, shingle_sets, slices
from meterlake.llm.tables import stored, text_table
from meterlake.session import cut_lineage

WORDS, PERCENT = 4, 85
#: Bits of the sketch that candidates are compared by.
BITS = 2048


def differing(one: int, two: int, percent: int) -> int:
    """Shingles that only one of two linked sets of these sizes can have, at most."""
    return (100 - percent) * (one + two) // (100 + percent)


def size_bands(largest: int, percent: int) -> list[int]:
    """First sizes of the bands up to ``largest``: a set's partners are in its own band and the ones beside it."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(max(edges[-1] + 1, 100 * (edges[-1] - 1) // percent + 1))
    return edges


@cache
def pieces(first: int, percent: int) -> tuple[int, int]:
    """Pieces of the sketch by which a band that starts at ``first`` meets itself and the next band, and how many
    of them may hold no shingle. Linked sets have more equal pieces than that, so an equal one with shingles."""
    top = size_bands(first, percent)[-1] - 1
    most = differing(top, 100 * top // percent, percent)
    spare = 2 + most // 32
    return most + 1 + spare, spare


def piece_keys(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """For each sorted shingle set, the keys of its sketch pieces in the band pairs that its size belongs to.

    A piece is the XOR of its shingles' hashes. Pieces without a shingle are equal in many documents; they count
    only for sets that have more of them than a band pair can spare.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    edges = np.array(size_bands(int(sizes.max(initial=1)), percent))
    bands = np.searchsorted(edges, sizes, side="right") - 1
    out: list[list[np.ndarray]] = [[] for _ in sets]
    for items, band, own in zip(sets, bands.tolist(), out):
        for first in {int(edges[max(0, band - 1)]), int(edges[band])} if len(items) else ():
            n, spare = pieces(first, percent)
            place = ((items >> np.uint64(32)) % np.uint64(n)).astype(np.int64)
            held = np.zeros(n, dtype=np.uint64)
            np.bitwise_xor.at(held, place, items)
            keys = mix(held + (np.arange(n, dtype=np.uint64) + np.uint64(first << 32)) * _STEP)
            some = held != 0
            own.append(keys if n - some.sum() > spare else keys[some])
    return [np.concatenate(x) if x else np.zeros(0, dtype=np.uint64) for x in out]


def bit_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Per set its size and a parity sketch with one bit per shingle, as bytes."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = np.concatenate(sets) if sets else np.zeros(0, dtype=np.uint64)
    odd = np.bincount(owner * BITS + (items % np.uint64(BITS)).astype(np.int64), minlength=len(sets) * BITS) & 1
    bits = np.packbits(odd.astype(np.uint8).reshape(-1, BITS), axis=1)
    sizes = np.array([len(s) for s in sets], dtype=np.uint64).reshape(-1, 1)
    return np.concatenate([sizes.view(np.uint8).reshape(len(sets), 8), bits], axis=1)


def _room(percent: int) -> Room:
    def room(own: np.ndarray, others: np.ndarray) -> np.ndarray:
        own, others = own.view(np.uint64), np.ascontiguousarray(others).view(np.uint64)
        apart = np.bitwise_count(own[1:] ^ others[:, 1:]).sum(axis=1, dtype=np.int64)
        return (100 - percent) * (own[0] + others[:, 0]).astype(np.int64) // (100 + percent) - apart

    return room


def _sketched(percent: int, words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                sets = shingle_sets(batch.column(1)[a:b], words)
                keys = piece_keys(sets, percent)
                ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
                yield pa.record_batch({
                    "id": batch.column(0)[a:b], "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_sum": pa.array(np.array([mix(s).sum() for s in sets], dtype=np.uint64).view(np.int64)),
                    "set_xor": pa.array(np.array([np.bitwise_xor.reduce(s) for s in sets], dtype=np.uint64).view(np.int64)),
                    "keys": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys).view(np.int64))),
                    "marks": pa.array([m.tobytes() for m in bit_sketches(sets)], pa.binary())})

    return run


def overlapping(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT,
                words: int = WORDS) -> DataFrame:
    """Group texts that are joined by links of a Jaccard similarity of ``percent`` or more.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links
    lead to. Texts of fewer than ``words`` words have their whole word sequence as one shingle. Null and empty
    texts have none and link with nothing. Rows without an id have no links and a null component. Rows that share
    an id are one document. Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketched = stored(texts.mapInArrow(
        _sketched(percent, words), "id long, n_shingles long, set_sum long, set_xor long, keys array<bigint>, marks binary"), "sketches")
    full = sketched.where("n_shingles > 0 and id is not null")
    # Equal sets are one class from here on, so exact copies cost one representative.
    one_set = ["set_sum", "set_xor", "n_shingles"]
    classes = cut_lineage(full.groupBy(*one_set).agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    first = full.join(classes.select(F.col("first").alias("id")), "id", "left_semi")
    together = Window.partitionBy("key")
    shared = first.select("id", F.explode("keys").alias("key")).withColumns(
        {"least": F.min("id").over(together), "most": F.max("id").over(together)}).where("least < most")
    members = stored(shared.select("key", "id", "least"), "pieces")

    links = similarity_links(members, first, texts, percent, words, _room(percent))
    copies = full.join(classes.where("copies > 1"), one_set).where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b"))
    roots = components(links.unionByName(copies))
    return sketched.select("id", "n_shingles").join(roots.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.coalesce("root", "id").alias("component_id"))


def overlapping_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return overlapping(text_table(spark, tables_dir, "documents"))
