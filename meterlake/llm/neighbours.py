"""Approximate nearest neighbours by cosine with a hierarchical k-means tree.

The tree is fitted to a bounded sample of the vectors; then every vector is sent to a leaf. Leaves that hold many
vectors are split further, each by a tree of its own that a task fits to a sample of them, so that a query
reads a smaller share of a larger table. A query walks the tree best bin first: a priority queue always opens the
most similar node that is left. How many leaves it visits is calibrated on the true neighbours of some vectors,
widening until the wanted recall is reached. Leaves are dealt out in chunks, so a leaf full of copies is
searched by many tasks, and every score is computed exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.llm.tables import stored, text_table

#: Vectors to which the tree is fitted, and of them those that calibrate the search.
SAMPLE, PROBES = 20_000, 300
BRANCHES, LEAF = 8, 100
RECALL = 0.97
CHUNK = 4096
#: Vectors from which on a leaf is split further, and how many of them its own tree is fitted to, about.
LARGE, PART = 50_000, 5_000


class KMeansTree:
    """Centroids of nested clusters of unit vectors; node 0 is the root."""

    def __init__(self, vectors: np.ndarray, branches: int = BRANCHES, leaf: int = LEAF) -> None:
        self.centres, self.children, self.sizes = [np.zeros(vectors.shape[1])], [[]], [len(vectors)]
        self.random = np.random.default_rng(7)
        todo = [(0, vectors)]
        while todo:
            node, own = todo.pop()
            if len(own) <= leaf:
                continue
            groups = self._clusters(own, branches)
            if len(groups) < 2:
                continue
            for centre, part in groups:
                self.children[node].append(len(self.centres))
                todo.append((len(self.centres), part))
                self.centres.append(centre)
                self.children.append([])
                self.sizes.append(len(part))
        self.centres = np.array(self.centres)

    def _clusters(self, own: np.ndarray, branches: int) -> list[tuple[np.ndarray, np.ndarray]]:
        fresh = np.unique(own[self.random.permutation(len(own))[: 40 * branches]], axis=0)
        centres = self.random.permutation(fresh)[:branches]
        for _ in range(12):
            near = (own @ centres.T).argmax(axis=1)
            sums = np.array([own[near == k].sum(axis=0) for k in np.unique(near)])
            centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
        near = (own @ centres.T).argmax(axis=1)
        return [(centres[k], own[near == k]) for k in np.unique(near)]

    def graft(self, leaf: int, centres: np.ndarray, parents: np.ndarray, sizes: np.ndarray) -> None:
        """Put another tree, given by its nodes below the root, in the place of ``leaf``. Its root is node 0."""
        start = len(self.children) - 1
        self.children += [[] for _ in parents]
        for node, parent in enumerate(parents.tolist(), start + 1):
            self.children[start + parent if parent else leaf].append(node)
        self.sizes += sizes.tolist()
        self.centres = np.concatenate([self.centres, centres])

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        out = np.zeros(len(vectors), dtype=np.int64)
        todo = [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if not self.children[node]:
                out[rows] = node
            elif len(rows):
                near = (vectors[rows] @ self.centres[self.children[node]].T).argmax(axis=1)
                todo += [(child, rows[near == k]) for k, child in enumerate(self.children[node])]
        return out

    def visited(self, query: np.ndarray, leaves: int, least: int) -> list[int]:
        """The first ``leaves`` leaves in best-bin-first order, or more until the sample has ``least`` vectors there."""
        queue, found, seen = [(0.0, 0)], [], 0
        while queue and (len(found) < leaves or seen < least):
            node = heapq.heappop(queue)[1]
            if self.children[node]:
                for child, near in zip(self.children[node], self.centres[self.children[node]] @ query):
                    heapq.heappush(queue, (-near, child))
            else:
                found.append(node)
                seen += self.sizes[node]
        return found


def calibrated(tree: KMeansTree, probes: np.ndarray, near: list[list[int]], recall: float = RECALL) -> int:
    """Leaves that ``probes`` must visit to find ``recall`` of their nearest vectors, which are in the leaves ``near``."""
    total = sum(not c for c in tree.children)
    needed = []
    for probe, leaves in zip(probes, near):
        rank = {node: i for i, node in enumerate(tree.visited(probe, total, 0))}
        needed += [rank[leaf] for leaf in leaves]
    visits = 1
    while needed and visits < total and (np.array(needed) < visits).mean() < recall:
        visits += max(1, visits // 4)
    return visits


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _assigned(tree):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = tree.value.leaves_of(_unit(_matrix(batch.column(1))))
                yield pa.record_batch({"leaf": pa.array(leaf), "id": batch.column(0), "vector": batch.column(1)})

    return run


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes below the root of a tree for the vectors of one leaf."""
    rows = pa.Table.from_batches(batches)
    tree = KMeansTree(_unit(_matrix(rows["vector"].combine_chunks())))
    parents = {child: node for node, children in enumerate(tree.children) for child in children}
    nodes = range(1, len(tree.children))
    yield pa.record_batch({
        "leaf": pa.array([rows["leaf"][0].as_py()] * len(nodes), pa.int64()), "node": pa.array(nodes, pa.int64()),
        "parent": pa.array([parents[n] for n in nodes], pa.int64()), "size": pa.array(tree.sizes[1:], pa.int64()),
        "centre": pa.array(tree.centres[1:].tolist(), pa.list_(pa.float64()))})


def _deepened(tree: KMeansTree, placed: DataFrame, large: int) -> bool:
    """Split the leaves of ``tree`` that have ``large`` or more vectors; whether there were any.

    Each new tree has a bounded size, and so has the whole."""
    full = placed.groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") >= large)
    part = placed.join(F.broadcast(full), "leaf").where(F.rand(7) < PART / F.col("n")).select("leaf", "vector")
    nodes = part.groupBy("leaf").applyInArrow(lambda t: pa.Table.from_batches(_split(t.to_batches())),
                                              "leaf long, node long, parent long, size long, centre array<double>").orderBy("leaf", "node").toArrow()
    leaves = nodes["leaf"].to_numpy()
    for leaf in np.unique(leaves).tolist():
        own = nodes.slice(int(np.searchsorted(leaves, leaf)), int((leaves == leaf).sum()))
        tree.graft(leaf, _matrix(own["centre"].combine_chunks()), own["parent"].to_numpy(), own["size"].to_numpy())
    return len(leaves) > 0


def _nearest_leaves(ids: np.ndarray, probes: np.ndarray, k: int):
    """For each probe the ``k`` nearest vectors of a task and their leaves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, leaves = np.empty((len(ids), 0)), np.empty((len(ids), 0), dtype=np.int64)
        for batch in batches:
            for a in range(0, batch.num_rows, CHUNK):
                part = batch.slice(a, CHUNK)
                new = probes @ _unit(_matrix(part.column(2))).T
                new[ids[:, None] == part.column(1).to_numpy()] = -np.inf
                scores = np.concatenate([scores, new], axis=1)
                leaves = np.concatenate([leaves, np.broadcast_to(part.column(0).to_numpy(), new.shape)], axis=1)
                best = np.argpartition(-scores, min(k, scores.shape[1]) - 1, axis=1)[:, :k]
                scores, leaves = np.take_along_axis(scores, best, 1), np.take_along_axis(leaves, best, 1)
        kept = scores > -np.inf
        yield pa.record_batch({"probe": pa.array(np.nonzero(kept)[0], pa.int64()), "score": pa.array(scores[kept]), "leaf": pa.array(leaves[kept])})

    return run


def _routed(tree, leaves: int, least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                ways = [tree.value.visited(q, leaves, least) for q in _unit(_matrix(part.column(1)))]
                rows = pa.array(np.repeat(np.arange(len(ways)), [len(w) for w in ways]))
                yield pa.record_batch({"leaf": pa.array(np.concatenate(ways).astype(np.int64)),
                                       "id": part.column(0).take(rows), "vector": part.column(1).take(rows)})

    return run


def _searched(k: int):
    """Rows come by chunk, its vectors first and then the queries that visit it."""

    def best(ids: np.ndarray, held: np.ndarray, norms: np.ndarray, query_ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple]:
        rough = (queries @ held.T) / (np.linalg.norm(queries, axis=1)[:, None] * norms)
        rough[query_ids[:, None] == ids] = -np.inf
        kth = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -2.0)
        for q, row, least in zip(range(len(queries)), rough, np.maximum(kth, -2.0)):
            near = np.flatnonzero(row >= least - 1e-12)
            # Summed row by row, so that equal vectors have equal scores.
            score = (held[near] * queries[q]).sum(axis=1) / (norms[near] * np.sqrt((queries[q] ** 2).sum()))
            for i in np.lexsort((ids[near], -score))[:k]:
                yield query_ids[q], ids[near[i]], score[i]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, ids, held, norms = None, None, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[:3]], axis=1)
            names, vectors = batch.column(3).to_numpy(zero_copy_only=False), _matrix(batch.column(4))
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            found = []
            for a, b in zip(cuts, cuts[1:]):
                chunk, is_query = tuple(keys[a, :2]), keys[a, 2]
                if chunk != last:
                    last, ids, held = chunk, names[:0], vectors[:0]
                if not is_query:
                    ids, held = np.concatenate([ids, names[a:b]]), np.concatenate([held, vectors[a:b]])
                    norms = np.sqrt((held**2).sum(axis=1))
                elif len(ids):
                    for s in range(a, b, 512):
                        found += best(ids, held, norms, names[s : min(b, s + 512)], vectors[s : min(b, s + 512)])
            if found:
                q, v, s = zip(*found)
                yield pa.record_batch({"query_id": pa.array(q, pa.int64()), "vec_id": pa.array(v, pa.int64()), "score": pa.array(s, pa.float64())})

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = RECALL, large: int = LARGE) -> DataFrame:
    """The ``k`` nearest of ``vectors`` (``id, vector``) to each of ``queries``: ``query_id, rank, vec_id, score``.

    A query is not its own neighbour. Ties go to the smaller id. Vectors that are null, zero, hold null or
    non-finite components, or differ from the others in length take no part. Few candidates give few rows.
    """

    def usable(df: DataFrame) -> DataFrame:
        bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
        fine = F.col("id").isNotNull() & ~F.exists("vector", bad) & F.exists("vector", lambda x: x != 0)
        return df.select(F.col("id").cast("long"), F.col("vector").cast("array<double>")).where(fine)

    spark, vectors, queries = vectors.sparkSession, usable(vectors), usable(queries)
    empty = "query_id long, rank int, vec_id long, score double"
    common = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return spark.createDataFrame([], empty)
    vectors, queries = vectors.where(F.size("vector") == common.n), queries.where(F.size("vector") == common.n)
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("id", "vector").toArrow()
    ids, sample = sample["id"].to_numpy(), _unit(_matrix(sample["vector"].combine_chunks()))
    fitted = KMeansTree(sample)

    schema = "leaf long, id long, vector array<double>"
    place = lambda: stored(vectors.mapInArrow(_assigned(spark.sparkContext.broadcast(fitted)), schema), "leaves")
    placed = place()
    if _deepened(fitted, placed, large):
        placed = place()
    every = max(1, len(sample) // PROBES)
    ids, probes = ids[::every], sample[::every]
    best = Window.partitionBy("probe").orderBy(F.desc("score"), "leaf")
    found = placed.mapInArrow(_nearest_leaves(ids, probes, k), "probe long, score double, leaf long").withColumn("rank", F.row_number().over(best))
    near = [[] for _ in ids]
    # A few rows for each of the probes.
    for row in found.where(F.col("rank") <= k).select("probe", "leaf").collect():
        near[row.probe].append(row.leaf)
    leaves = calibrated(fitted, probes, near, recall)
    tree = spark.sparkContext.broadcast(fitted)

    # One row per leaf of a tree of bounded size.
    chunks = F.broadcast(placed.groupBy("leaf").agg(F.ceil(F.count("*") / CHUNK).alias("chunks")))
    held = placed.join(chunks, "leaf").select("leaf", F.expr("pmod(xxhash64(id), chunks)").alias("chunk"), F.lit(0).alias("side"), "id", "vector")
    asked = queries.mapInArrow(_routed(tree, leaves, 2 * k + 2), schema).join(chunks, "leaf").select(
        "leaf", F.explode(F.expr("sequence(0L, chunks - 1)")).alias("chunk"), F.lit(1).alias("side"), "id", "vector")
    rows = held.unionByName(asked).repartition("leaf", "chunk").sortWithinPartitions("leaf", "chunk", "side")
    found = rows.mapInArrow(_searched(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, searched among all."""
    vectors = text_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where("id % 50 = 0"))
