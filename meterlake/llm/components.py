"""Connected components of a link table, by union-find inside tasks and link contraction between them.

There are as many tasks as the links fill; when all fit in one, it finishes the work. Otherwise
every task joins its own links by union-find and gives each of its nodes the smallest node it is joined
with. A node may get several such roots, and a root may be a node elsewhere. So each round links the
roots of a node with the smallest of them, and moves every node up to the root of its root. Links never
become more, and each round lowers their ends, until every component is a star around its smallest node.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.session import cut_lineage

#: Nodes that a task's union-find holds at once; later rounds join what falls into different blocks.
BLOCK_NODES = 500_000


def _joined(block_nodes: int):
    """``node, root`` for the nodes of one task's links, block by block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict[int, int] = {}

        def top(node: int) -> int:
            while (up := above.setdefault(node, node)) != node:
                above[node] = node = above[up]
            return node

        def block() -> pa.RecordBatch:
            nodes = list(above)
            return pa.record_batch({"node": pa.array(nodes, pa.int64()), "root": pa.array(map(top, nodes), pa.int64())})

        for batch in batches:
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                a, b = top(a), top(b)
                above[max(a, b)] = min(a, b)
                if len(above) > block_nodes:
                    yield block()
                    above.clear()
        yield block()

    return run


def components(links: DataFrame, a: str = "a", b: str = "b", block_nodes: int = BLOCK_NODES) -> DataFrame:
    """One row ``node, root`` per node of ``links``; ``root`` is the smallest node of its component.

    Links may repeat, run either way or join a node with itself. Rows with a null end are passed over;
    an empty table gives an empty result.
    """
    pairs = links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b")).dropna()
    pairs = pairs.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    while True:
        pairs = cut_lineage(pairs.distinct())
        tasks = max(1, -(-2 * pairs.count() // block_nodes))
        near = cut_lineage(pairs.coalesce(tasks).mapInArrow(_joined(block_nodes), "node long, root long"))
        if tasks == 1:
            return near
        ups = cut_lineage(near.groupBy("node").agg(F.min("root").alias("up")))
        above = ups.select(F.col("node").alias("root"), F.col("up").alias("top"))
        least = F.col("root") == F.col("up")
        level = near.join(ups, "node").join(above, "root").select(
            F.when(least, F.col("node")).otherwise(F.col("root")).alias("node"),
            F.when(least, F.col("top")).otherwise(F.col("up")).alias("root"),
            (~least | (F.col("top") != F.col("root"))).alias("moved"))
        level = cut_lineage(level.distinct())
        pairs = level.select("node", "root")
        if level.where("moved").isEmpty():
            return pairs
