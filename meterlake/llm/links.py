"""Exact similarity links between candidate texts, without a row for every pair.

Candidates are texts that share a key. First each text is compared with the partner it shares most keys with,
which joins large groups of copies by one link per member. Candidates that are still in different components
form families; their members meet in blocks, where every pair that may still add a link is decided on the full
shingle sets. A family's largest component is spread over blocks of its own, which meet the other members
but not each other, so a large group of copies with a few strangers costs one row per copy and block of strangers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.components import components
from meterlake.llm.shingles import shingle_sets, slices
from meterlake.llm.tables import stored
from meterlake.operators.joins import broadcast_if_small
from meterlake.session import cut_lineage

#: Members, and characters of their texts, that one block holds.
BLOCK, BLOCK_CHARS = 512, 16_000_000
#: From one text's marks and a matrix of others': how much room each pair has below the most that linked texts
#: may differ; pairs below 0 are not compared.
Room = Callable[[np.ndarray, np.ndarray], np.ndarray]


def similar(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    """Whether two sorted shingle sets have a Jaccard similarity of ``percent`` or more."""
    if not len(one) or not len(two) or 100 * min(len(one), len(two)) < percent * max(len(one), len(two)):
        return False
    both = int((one[np.minimum(np.searchsorted(one, two), len(one) - 1)] == two).sum())
    return 100 * both >= percent * (len(one) + len(two) - both)


def _confirm(percent: int, words: int):
    """Compare each centre's set with the sets of the members that follow it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre = None
        for batch in batches:
            a, b = (batch.column(i).to_pylist() for i in (0, 1))
            links = []
            for start, end in slices(batch.column(2)):
                for i, own in enumerate(shingle_sets(batch.column(2)[start:end], words), start):
                    if b[i] is None:
                        centre = own
                    elif similar(centre, own, percent):
                        links.append((a[i], b[i]))
            yield pa.record_batch({"a": pa.array([x for x, _ in links], pa.int64()),
                                   "b": pa.array([x for _, x in links], pa.int64())})

    return run


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int, words: int) -> DataFrame:
    """The pairs ``a, b`` whose texts (``id, text``) have similar enough full shingle sets.

    A centre ``a`` with many partners is dealt out with blocks of them.
    """
    blocks = pairs.groupBy("a").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = cut_lineage(pairs.join(blocks, "a").select("a", "b", F.expr("pmod(xxhash64(b), blocks)").alias("block")))
    texts = texts.select("id", "text")
    members = dealt.join(texts.withColumnRenamed("id", "b"), "b").select("a", "b", "text", "block")
    centres = dealt.select("a", "block").distinct().join(texts.withColumnRenamed("id", "a"), "a")
    rows = centres.select("a", F.lit(None).cast("long").alias("b"), "text", "block").unionByName(members)
    rows = rows.repartition("a", "block").sortWithinPartitions("a", "block", F.col("b").asc_nulls_first())
    return rows.mapInArrow(_confirm(percent, words), "a long, b long")


def _met(rows: DataFrame, load: DataFrame) -> DataFrame:
    """``rows`` (``key, id, root, weight``; a block holds a weight of 1) of keys with several roots, dealt out so that
    members of different roots meet in some block ``key, x, y``. ``load`` has the columns that they bring by ``id``.

    Blocks with a negative ``y`` hold members of the key's largest root (``large``) and others.
    """
    groups = rows.groupBy("key", "root").agg(
        F.sum("weight").alias("w"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("own")).groupBy("key").agg(
        F.count("*").alias("roots"), F.sum("n").alias("n"), F.bit_xor("own").alias("same"), F.max_by("root", F.struct("w", "root")).alias("top"),
        F.ceil(F.max("w")).alias("larges"), F.greatest(F.ceil(F.sum("w") - F.max("w")), F.lit(1)).alias("others"))
    # Keys often have the same members; those meet once.
    groups = groups.where("roots > 1").dropDuplicates(["n", "same"]).drop("roots", "n", "same")
    met = rows.drop("weight").join(groups, "key").withColumn("large", F.col("root") == F.col("top"))
    met = met.withColumn("own", F.expr("pmod(xxhash64(id), if(large, larges, others))"))
    met = met.withColumn("at", F.explode(F.expr(
        """if(large, transform(sequence(0L, others - 1), o -> struct(o as x, -1 - own as y)),
              concat(transform(sequence(0L, others - 1), o -> struct(least(own, o) as x, greatest(own, o) as y)),
                     transform(sequence(0L, larges - 1), p -> struct(own as x, -1 - p as y))))""")))
    met = met.select("key", "at.x", "at.y", "id", "root", "large").join(load, "id")
    met = met.select("key", "x", "y", "id", "root", "large", *[c for c in load.columns if c != "id"])
    return met.repartition("key", "x", "y").sortWithinPartitions("key", "x", "y")


def _joined(room: Room, percent: int | None, words: int):
    """Within each block, links that join members of different roots: pairs that have ``room``, or with ``percent``
    those of them whose texts are as similar as that.

    A pair that earlier links have already joined is not looked at, so a block gives fewer links than members.
    """

    def links(table: pa.Table) -> Iterator[tuple[int, int]]:
        ids, roots, large = (table[c].to_numpy() for c in ("id", "root", "large"))
        apart = table["y"][0].as_py() < 0
        roots = roots.copy()
        marks = np.frombuffer(b"".join(table["marks"].to_pylist()), dtype=np.uint8).reshape(len(ids), -1)
        sets = None
        if percent is not None:
            texts = table["text"].combine_chunks()
            sets = [own for a, b in slices(texts) for own in shingle_sets(texts[a:b], words)]
        for i in range(len(ids) - 1):
            open_ = roots[i + 1 :] != roots[i]
            if apart:
                open_ &= large[i + 1 :] != large[i]
            near = np.flatnonzero(open_) + i + 1
            if not len(near):
                continue
            left = room(marks[i], marks[near])
            for j in near[left >= 0][np.argsort(-left[left >= 0], kind="stable")].tolist():
                if roots[j] != roots[i] and (sets is None or similar(sets[i], sets[j], percent)):
                    roots[roots == roots[j]] = roots[i]
                    yield ids[i], ids[j]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None

        def closed() -> Iterator[pa.RecordBatch]:
            found = list(links(pa.Table.from_batches(held).combine_chunks())) if held else []
            if found:
                yield pa.record_batch({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64())})

        for batch in batches:
            if not batch.num_rows:
                continue
            groups = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)], axis=1)
            cuts = [0, *(np.flatnonzero((groups[1:] != groups[:-1]).any(axis=1)) + 1).tolist(), len(groups)]
            for a, b in zip(cuts, cuts[1:]):
                if last is not None and (groups[a] != last).any():
                    yield from closed()
                    held = []
                last = groups[a]
                held.append(batch.slice(a, b - a))
        yield from closed()

    return run


def similarity_links(members: DataFrame, marks: DataFrame, docs: DataFrame, percent: int, words: int, room: Room) -> DataFrame:
    """Links ``a, b`` whose components are those of all candidate pairs with a similarity of ``percent`` or more.

    ``members`` are the candidates' keys: ``key, id`` and ``least``, the smallest id of the key. ``marks`` has
    each id's ``marks`` for ``room``, and ``docs`` its ``text``; similarity is that of sets of ``words``-word shingles.
    """
    # Ids alone; while they are few, the texts of all documents need not be shuffled to find those of candidates.
    involved = broadcast_if_small(stored(members.select("id").distinct(), "candidate-ids"))
    texts = stored(docs.select("id", "text").join(involved, "id", "left_semi").withColumn("chars", F.length("text")), "candidates")
    marks = stored(marks.select("id", "marks").join(involved, "id", "left_semi"), "marks")
    partners = members.where("id <> least").groupBy("id", "least").agg(F.count("*").alias("n"))
    closest = partners.groupBy(F.col("id").alias("b")).agg(F.max_by("least", F.struct("n", -F.col("least"))).alias("a"))
    links = cut_lineage(confirmed(closest, texts, percent, words))

    roots = components(links)
    root = F.coalesce("root", "id").alias("root")
    rows = members.select("key", "id").join(roots.withColumnRenamed("node", "id"), "id", "left").select(
        "key", "id", root, F.lit(1 / BLOCK).alias("weight"))
    near = _met(rows, marks).mapInArrow(_joined(room, None, words), "a long, b long")
    # The members of one component belong together in a family, as their candidates were left out above.
    family = components(near.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))
    rows = family.select(F.col("root").alias("key"), F.col("node").alias("id")).join(
        roots.withColumnRenamed("node", "id"), "id", "left").join(texts.select("id", "chars"), "id").select(
        "key", "id", root, F.greatest(F.lit(1 / BLOCK), F.col("chars") / BLOCK_CHARS).alias("weight"))
    rest = _met(rows, marks.join(texts.select("id", "text"), "id")).mapInArrow(_joined(room, percent, words), "a long, b long")
    return links.unionByName(rest)
