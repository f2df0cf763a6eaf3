"""Removal of runs of lines that already occurred earlier in the corpus, with DataFrame functions only.

The corpus is a sequence of line ids per document. Prefix doubling names, for every position (suffix),
its first 1, 2, 4, ... lines: the name of a double length is made of the names of its two halves, so
equal names mean equal runs. Suffixes that carry the same name over at least ``min_words`` words form an
interval of the suffix array whose common prefix is that long. The first member of an interval stays;
the others are later copies, and copies that overlap or touch add up to the maximal repeated runs.

A line that occurs once in the corpus cannot lie in a repeated run, so only repeated lines are named.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.llm.tables import stored, text_table

MIN_WORDS = 50
#: Lines that make up more than one in so many are looked up without a shuffle.
COMMON = 1000


def _repeated_lines(docs: DataFrame) -> DataFrame:
    """``id, copy, at, pos, line, words`` of the lines that occur more than once; ``at`` counts lines with words."""
    split = F.split("text", "\n")
    told = F.transform(split, lambda line, i: F.struct(i.alias("pos"), line.alias("line")))
    told = F.filter(told, lambda x: F.length(F.trim(F.translate(x["line"], "\t\r\f\u000b", "    "))) > 0)
    lines = docs.select("id", "copy", F.posexplode(told).alias("at", "x")).select(
        "id", "copy", "at", "x.pos", F.xxhash64("x.line").alias("line"), F.regexp_count("x.line", F.lit(r"\S+")).alias("words"))
    lines = stored(lines, "lines")
    again = stored(lines.groupBy("line").agg(F.count("*").alias("n")).where("n > 1"), "repeated-lines")
    # At most COMMON lines can each make up so large a part, so they go to every task and need not meet in one.
    most = lines.count() // COMMON
    common, others = F.broadcast(again.where(F.col("n") > most)), again.where(F.col("n") <= most)
    return lines.join(common, "line", "left_semi").unionByName(
        lines.join(common, "line", "left_anti").join(others, "line", "left_semi"))


def _named(lines: DataFrame, min_words: int) -> DataFrame:
    """Per stretch of neighbouring repeated lines, an array with each line's names and window sizes.

    ``ahead`` is the number of lines that reach ``min_words`` words from this line on, ``back`` the
    number that reach it ending here; both are null where the stretch is too short.
    """
    order = Window.partitionBy("id", "copy").orderBy("at")
    # Rows that were delivered again count once.
    rows = lines.repartition("id", "copy").dropDuplicates(["id", "copy", "at"])
    rows = rows.withColumn("stretch", F.col("at") - F.row_number().over(order))
    inside = Window.partitionBy("id", "copy", "stretch").orderBy("at")
    rows = rows.withColumn("upto", F.sum("words").over(inside)).withColumn("before", F.col("upto") - F.col("words"))
    ahead = Window.partitionBy("id", "copy", "stretch").orderBy("before").rangeBetween(0, min_words - 1)
    back = Window.partitionBy("id", "copy", "stretch").orderBy("upto").rangeBetween(1 - min_words, 0)
    rows = rows.withColumn("ahead", F.when(F.max("upto").over(ahead) >= F.col("before") + min_words, F.count("*").over(ahead)))
    rows = rows.withColumn("back", F.when(F.min("before").over(back) <= F.col("upto") - min_words, F.count("*").over(back)))
    rows = rows.withColumn("name0", F.col("line"))
    levels = (min_words - 1).bit_length()
    for k in range(levels):
        rows = rows.withColumn(f"name{k + 1}", F.xxhash64(f"name{k}", F.lead(f"name{k}", 1 << k).over(inside)))
    line = F.struct("at", "pos", "ahead", "back", F.array(*[f"name{k}" for k in range(levels + 1)]).alias("names"))
    return rows.groupBy("id", "copy", "stretch").agg(F.array_sort(F.collect_list(line)).alias("lines"))


def _windows(named: DataFrame) -> DataFrame:
    """``id, copy, at, start, end, name`` of the shortest runs that reach the word limit."""

    def window(start: Column, size: Column) -> Column:
        half = F.floor(F.log2(size.cast("double"))).cast("int")
        left = F.get(F.get("lines", start)["names"], half)
        right = F.get(F.get("lines", start + size - F.pow(F.lit(2), half).cast("int"))["names"], half)
        return F.when(size.isNotNull(), F.struct(
            F.get("lines", start)["at"].alias("at"), F.get("lines", start)["pos"].alias("start"),
            F.get("lines", start + size - 1)["pos"].alias("end"), F.xxhash64(size, left, right).alias("name")))

    found = F.array_distinct(F.concat(
        F.transform("lines", lambda x, i: window(i, x["ahead"].cast("int"))),
        F.transform("lines", lambda x, i: window(i - x["back"].cast("int") + 1, x["back"].cast("int")))))
    return named.select("id", "copy", F.explode(F.filter(found, lambda x: x.isNotNull())).alias("x")).select("id", "copy", "x.*")


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Maximal runs of lines (``doc_id, copy, start, end``: line numbers from 0) that repeat an earlier run.

    A line belongs to one exactly if it lies in a run of ``min_words`` words or more that also begins at
    an earlier line of the same document or in a document with a smaller id. Blank lines do not count. ``copy`` is a
    hash of the text: rows with equal ids and texts are one document, and different texts of one id are several.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("copy"), F.col(text_col).alias("text"))
    texts = texts.where("id is not null and text is not null")
    windows = stored(_windows(_named(_repeated_lines(texts), min_words)), "runs")
    first = windows.groupBy("name").agg(F.min(F.struct("id", "copy", "at")).alias("first"))
    later = windows.join(first, "name").where(F.struct("id", "copy", "at") > F.col("first")).select("id", "copy", "start", "end")
    before = Window.partitionBy("id", "copy").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    opens = F.coalesce(F.col("start") > F.max("end").over(before) + 1, F.lit(True)).cast("int")
    later = later.withColumn("opens", opens)
    later = later.withColumn("run", F.sum("opens").over(Window.partitionBy("id", "copy").orderBy("start", "end")))
    return later.groupBy("id", "copy", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")).select(
        F.col("id").alias("doc_id"), "copy", "start", "end")


def without_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with the later copies of repeated line runs cut from the text, and ``removed_lines``.

    All rows stay, also those whose text becomes empty. Null texts, texts without a repeated run and rows
    without an id come back unchanged. Rows with equal ids and texts are read as one document and cut alike.
    """
    runs = repeated_runs(docs, id_col, text_col, min_words)
    cuts = runs.groupBy(F.col("doc_id").alias("_cut_id"), F.col("copy").alias("_copy")).agg(F.collect_list(F.struct("start", "end")).alias("_cuts"))
    joined = docs.join(cuts, (docs[id_col] == cuts["_cut_id"]) & (F.xxhash64(docs[text_col]) == cuts["_copy"]), "left")
    lines = F.split(text_col, "\n")
    left = F.filter(lines, lambda line, i: ~F.exists("_cuts", lambda x: i.between(x["start"], x["end"])))
    removed = F.aggregate("_cuts", F.lit(0), lambda n, x: n + x["end"] - x["start"] + 1)
    return joined.withColumns({
        text_col: F.when(F.col("_cuts").isNull(), F.col(text_col)).otherwise(F.array_join(left, "\n")),
        "removed_lines": F.coalesce(removed, F.lit(0))}).drop("_cut_id", "_copy", "_cuts")


def line_deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the line runs that an earlier document, or its own earlier part, already has."""
    docs = text_table(spark, tables_dir, "documents").select("doc_id", "text")
    return without_repeated_runs(docs)
