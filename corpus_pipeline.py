"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes ``(spark, docs, tables_dir)`` and returns what the next one
reads: the documents it keeps, with the columns of ``docs``; the last returns packed token pieces.

All stages take null and empty texts, rows without an id, repeated rows and empty tables. Documents without text are in
no language and go in the first stage; later ones keep them, as nothing in them repeats. Rows without an id are
documents of their own, and rows that share id and text are treated alike.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.decontamination import without_benchmark
from meterlake.llm.langid import MIN_SCORE, learned_filter, with_language
from meterlake.llm.linededup import without_repeated_runs
from meterlake.llm.neardup import near_duplicates
from meterlake.llm.packing import packed
from meterlake.llm.tables import stored, text_table


def _aside(docs: DataFrame, *names: str) -> DataFrame:
    """``docs`` with its columns ``names`` out of the way of those that a stage adds; :func:`_back` restores them."""
    return docs.withColumnsRenamed({c: f"own {c}" for c in names})


def _back(kept: DataFrame, docs: DataFrame) -> DataFrame:
    return kept.select([F.col(f"`own {c}`" if f"own {c}" in kept.columns else f"`{c}`").alias(c) for c in docs.columns])


def language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that are written in one of the languages of the corpus."""
    languages = learned_filter(docs)
    told = with_language(_aside(docs, "lang_pred", "score"), languages)
    return _back(told.where(f"lang_pred <> 'und' and score >= {MIN_SCORE}"), docs)


def repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut line runs that the corpus already has; documents that consist of nothing else go."""
    cut = without_repeated_runs(_aside(docs, "removed_lines"))
    return _back(cut.where("removed_lines = 0 or trim(translate(text, '\\n\\t\\r', '   ')) <> ''"), docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    gone = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without_benchmark(docs, text_table(spark, tables_dir, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise and pack the documents."""
    return packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", language),
    ("repeated lines", repeated_lines),
    ("near copies", near_copies),
    ("benchmark items", benchmark_items),
    ("sequences", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored before the next reads it."""
    docs = text_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
