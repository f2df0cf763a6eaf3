"""How far the sources of a language differ in their use of words.

Every source has a smoothed share of each term that its language knows, in parts per billion. Two sources diverge by
the sum of (p - q)^2 / q over all terms, and a source's telling terms are those with the largest part in its
divergence from the whole language.

Most terms are missing in most sources. So a pair of sources starts from the value that it had if no source used
any term, and only terms with a count correct it. For terms that both use, the rows of nonzero shares go into a
frequent-pattern tree, ordered by source, with the number of terms that have the same row. Terms whose rows begin
alike share a path, and each node corrects a pair once for all of them: its own source with that of every ancestor.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.llm.tables import stored, text_table
from meterlake.llm.terms import LETTERS, terms

#: Documents of a language that a term needs to be kept, parts that shares are counted in, and telling terms per source.
MIN_DOCS, PARTS, TELLING = 3, 1_000_000_000, 200
HELD_TERMS = 400_000
#: Cells of the table that holds a part of the tree.
CELLS = 4_000_000


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term by language and source, added up within the task."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def flushed() -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, docs) in held.items():
            yield pa.record_batch({
                "lang": pa.array([lang] * len(times), pa.string()), "source": pa.array([source] * len(times), pa.string()),
                "term": pa.array(list(times), pa.binary()).cast(pa.string()), "n": pa.array(list(times.values()), pa.int64()),
                "docs": pa.array([docs[t] for t in times], pa.int64())})

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            found = terms(text, LETTERS)
            times, docs = held.setdefault((lang, source), (Counter(), Counter()))
            times.update(found)
            docs.update(set(found))
            if sum(len(x) for x, _ in held.values()) > HELD_TERMS:
                yield from flushed()
                held = {}
    yield from flushed()


def _share(n: Column, total: Column, kept: Column) -> Column:
    """Smoothed share of a term with ``n`` of ``total`` occurrences, one of ``kept`` terms."""
    return 1 + F.call_function("div", (n + 1).cast("decimal(20,0)") * F.lit(PARTS).cast("decimal(10,0)"), (total + kept).cast("decimal(20,0)"))


def _apart(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _tree_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, one, two, value``: what terms that both sources use add to their divergence, beyond what each of
    the two adds alone. Rows come sorted by language and shares, so that equal beginnings are neighbours."""

    def apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    def corrected(rows: pa.ListArray, times: np.ndarray) -> dict[tuple[int, int], int]:
        sizes = pc.list_value_length(rows).to_numpy()
        flat, width = rows.flatten(), int(sizes.max())
        inside = np.arange(width) < sizes[:, None]
        place, p, zero = (np.full(inside.shape, -1, dtype=np.int64) for _ in range(3))
        for cells, name in ((place, "place"), (p, "p"), (zero, "zero")):
            cells[inside] = flat.field(name).to_numpy()
        fresh = np.ones(inside.shape, dtype=bool)  # cells where a node begins; the rows below continue it
        fresh[1:] = np.logical_or.accumulate((place[1:] != place[:-1]) | (p[1:] != p[:-1]), axis=1)
        sums: dict[tuple[int, int], int] = Counter()
        for depth in range(1, width):
            at = np.flatnonzero(fresh[:, depth])
            through = np.add.reduceat(times, at)
            at, through = at[inside[at, depth]], through[inside[at, depth]]
            own, own_zero = p[at, depth], zero[at, depth]
            for up in range(depth):
                other, other_zero = p[at, up], zero[at, up]
                pair, which = np.unique(np.stack([place[at, up], place[at, depth]], axis=1), axis=0, return_inverse=True)
                for flip, (a, a0, b, b0) in enumerate(((other, other_zero, own, own_zero), (own, own_zero, other, other_zero))):
                    total = np.zeros(len(pair), dtype=np.int64)
                    np.add.at(total, which, through * (apart(a, b) - apart(a, b0) - apart(a0, b) + apart(a0, b0)))
                    for (one, two), value in zip(pair.tolist(), total.tolist()):
                        sums[(two, one) if flip else (one, two)] += value
        return sums

    for batch in batches:
        langs = batch.column(0).to_pylist()
        cuts = [0, *(i for i in range(1, len(langs)) if langs[i] != langs[i - 1]), len(langs)]
        for a, b in zip(cuts, cuts[1:]):
            widest = pc.max(pc.list_value_length(batch.column(1)[a:b])).as_py() if b > a else 0
            step = max(1, CELLS // max(1, widest or 0))
            for k in range(a, b, step):
                part = batch.slice(k, min(b - k, step))
                sums = corrected(part.column(1), part.column(2).to_numpy())
                if sums:
                    one, two = zip(*sums)
                    yield pa.record_batch({"lang": pa.array([langs[a]] * len(sums), pa.string()), "one": pa.array(one, pa.int32()),
                                           "two": pa.array(two, pa.int32()), "value": pa.array(list(sums.values()), pa.int64())})


def _term_counts(docs: DataFrame) -> DataFrame:
    """``lang, term, n, counts`` of the terms in enough documents of their language; ``counts`` lists ``source, n``."""
    counted = docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        _counted, "lang string, source string, term string, n long, docs long")
    # One exchange serves both sums: a term's rows, one per task and source at most, stay together.
    counts = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return counts.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"),
        F.array_sort(F.collect_list(F.struct("source", "n"))).alias("counts")).where(F.col("docs") >= MIN_DOCS).drop("docs")


def _sources(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per language: its kept terms, their occurrences, and by source its place and occurrences."""
    used = counts.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    placed = F.transform(F.array_sort(F.collect_list(F.struct("source", "n"))), lambda x, i: F.struct(
        x["source"].alias("source"), F.struct(i.alias("place"), x["n"].alias("n"))))
    totals = counts.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("n").alias("total"))
    return groups.groupBy("lang").agg(F.map_from_entries(placed).alias("sources")).join(totals, "lang", "left").fillna(0)


def source_divergence(docs: DataFrame, telling: int = TELLING) -> DataFrame:
    """Divergence of the sources of ``docs`` (``lang, source, text``) from each other and from their language.

    Returns ``lang, source, part, item, value, rank``. Part ``pair`` has every other source of the language as
    ``item``, and part ``term`` the ``telling`` terms that set the source apart most. Ranks begin with the largest
    value, ties with the smaller item. Null languages, sources and texts are read as empty; a group without
    terms is compared too. Repeated rows count each. An empty table gives an empty result.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = stored(_term_counts(docs), "term-counts")
    langs = stored(_sources(docs, counts), "term-sources")
    rows = counts.join(langs, "lang")

    def node(x: Column) -> Column:
        own = F.col("sources")[x["source"]]
        return F.struct(own["place"].alias("place"), _share(x["n"], own["n"], F.col("kept")).alias("p"),
                        _share(F.lit(0), own["n"], F.col("kept")).alias("zero"), x["source"].alias("source"))

    rows = stored(rows.select("lang", "term", _share(F.col("n"), F.col("total"), F.col("kept")).alias("q"),
                              F.transform("counts", node).alias("shares")), "term-shares")

    used = rows.select("lang", "term", "q", F.inline("shares"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    words = used.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                       _apart(F.col("p"), F.col("q")).alias("value"))
    words = words.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= telling)

    # Places of all sources, with the share of a term that the source doesn't use.
    places = langs.select("lang", "kept", F.explode("sources").alias("source", "own")).select(
        "lang", "kept", "source", F.col("own.place").alias("place"),
        F.when(F.col("kept") > 0, _share(F.lit(0), F.col("own.n"), F.col("kept"))).otherwise(1).alias("zero"))
    others = places.select("lang", F.col("place").alias("other"), F.col("zero").alias("other_zero"), F.col("source").alias("item"))
    unused = places.join(others, "lang").where("place <> other").select(
        "lang", F.col("place").alias("one"), F.col("other").alias("two"),
        (F.col("kept") * _apart(F.col("zero"), F.col("other_zero"))).alias("value"))
    single = used.groupBy("lang", "place", "p", "zero").agg(F.count("*").alias("n")).join(others, "lang").where("place <> other")
    p, zero, other = F.col("p"), F.col("zero"), F.col("other_zero")
    single = single.select("lang", F.inline(F.array(
        F.struct(F.col("place").alias("one"), F.col("other").alias("two"), (F.col("n") * (_apart(p, other) - _apart(zero, other))).alias("value")),
        F.struct(F.col("other").alias("one"), F.col("place").alias("two"), (F.col("n") * (_apart(other, p) - _apart(other, zero))).alias("value")))))
    paths = stored(rows.select("lang", F.transform("shares", lambda x: x.dropFields("source")).alias("path")).where(
        F.size("path") > 1).groupBy("lang", "path").agg(F.count("*").alias("n")), "term-paths")
    both = paths.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path").mapInArrow(
        _tree_corrections, "lang string, one int, two int, value long")
    pairs = unused.unionByName(single).unionByName(both).groupBy("lang", "one", "two").agg(F.sum("value").alias("value"))
    pairs = pairs.join(places.select("lang", F.col("place").alias("one"), "source"), ["lang", "one"]).join(
        others.select("lang", F.col("other").alias("two"), "item"), ["lang", "two"])
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(by_value))
    return pairs.unionByName(words)


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of the documents table differ, by language."""
    return source_divergence(text_table(spark, tables_dir, "documents"))
