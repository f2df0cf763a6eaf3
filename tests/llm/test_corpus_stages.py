"""The stages of the corpus pipeline and the text jobs over whole folders of tables. All texts here are made up."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from meterlake.llm import chat, extraction, langid, linededup, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, removed_lines int"


def sentence(rng: random.Random, lang: str, n: int) -> str:
    parts = {"aa": ["ka", "la", "ma", "to", "si", "lu"], "bb": ["gry", "vre", "zdo", "brun", "xik"]}[lang]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(31)
    shared = "\n".join(sentence(rng, "aa", 20) for _ in range(4))
    texts = [(lang, sentence(rng, lang, 80)) for lang in ("aa", "bb") for _ in range(30)]
    texts += [("aa", f"{sentence(rng, 'aa', 30)}\n{shared}\n{sentence(rng, 'aa', 30)}") for _ in range(3)]
    item = sentence(rng, "bb", 30)
    texts += [("bb", texts[40][1] + " vre"), ("bb", f"{sentence(rng, 'bb', 40)} {item} {sentence(rng, 'bb', 40)}"),
              ("aa", None), ("aa", ""), ("bb", "12 34 ½"), (None, "qqq wwww jjjj qwqw jqjq wjwj")]
    rows = [(i, text, lang, "s", 0, 0.5, 7) for i, (lang, text) in enumerate(texts)]
    rows += [rows[0], (None, sentence(rng, "aa", 50), "aa", None, None, None, None)]
    folder = tmp_path_factory.mktemp("tables")
    for name, df in {
            "documents": spark.createDataFrame(rows, SCHEMA), "empty": spark.createDataFrame([], SCHEMA),
            "benchmark": spark.createDataFrame([(1, item), (2, None)], "item_id long, text string")}.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder), shared, item


def test_every_stage_takes_effect_and_keeps_the_other_columns(spark, corpus):
    folder, shared, item = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        rows = out.collect()
        assert all(r.score in (0.5, None) and r.removed_lines in (7, None) for r in rows), name
        kept[name] = {r.doc_id for r in rows}
        docs = spark.createDataFrame(rows, SCHEMA)
        if name == "repeated lines":
            assert sum(shared in (r.text or "") for r in rows) == 1
    assert kept["language"] == {*range(65), None}
    assert kept["repeated lines"] == kept["language"]
    assert kept["near copies"] == kept["language"] - {63}
    assert kept["benchmark items"] == kept["near copies"] - {64}


def test_stages_of_no_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/empty.parquet")
    for name, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs, corpus[0]).count() == 0, name


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_pipeline_packs_what_is_left(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus[0])
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {*range(65), None} - {63, 64}


@pytest.mark.parametrize("toxic", [[], [0], [1], [None]])
def test_toxicity_without_examples_of_both_kinds(spark, tmp_path, toxic):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(5)], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, t) for i in range(5) for t in toxic], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    got = toxicity.document_toxicity(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.score, r.predicted) for r in got) == [(i, 0.0, 0) for i in range(5)]


def test_numerals_are_no_letters(spark):
    known = langid.learned_filter(spark.createDataFrame([("aa", "kala mato")], "lang string, text string"))
    got = langid.with_language(spark.createDataFrame([(1, "½ ² ①"), (2, "½kala")], "doc_id long, text string"), known).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {1: "und", 2: "aa"}


def test_rows_delivered_again_are_one_document(spark):
    passage = "\n".join(" ".join(f"w{i}{j}" for j in range(12)) for i in range(6))
    rows = [(1, passage), (1, passage), (2, passage), (3, "own line\n" + passage), (3, "another text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.text) for r in linededup.without_repeated_runs(docs).collect())
    assert got == [(1, passage), (1, passage), (2, ""), (3, "another text"), (3, "own line")]


@pytest.mark.parametrize("name", ["layout no-sidebar", "post has-comments", "with-sidebar", "widget"])
def test_wrappers_of_the_article_stay(name):
    page = f"<div class='{name}'><article><p>Story</p><div class=comments><article>Nice!</article></div></article><div class=sidebar>Ads</div></div>"
    assert extraction.main_text(page) == "Story"


def test_comments_are_no_article():
    assert extraction.main_text("<div><p>Story</p></div><div class='comments'><article>Nice!</article></div>") == "Story"


def test_roles_read_back_as_they_were(spark):
    rows = [(1, 0, " a\tb\n\\n ", "q"), (1, 1, "assistant", "\\n")]
    segments = chat.formatted(chat.canonical_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    read = [tuple(map(chat.unescaped, chat._SEGMENT.fullmatch(r.segment).groups())) for r in segments.orderBy("turn").collect()]
    assert read == [(role, text) for _, _, role, text in rows]
