"""The text operators against brute force, round trips and odd rows. All texts here are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from meterlake.llm import chat, decontamination, extraction, langid, linededup, neardup, neighbours, packing, toxicity, warc
from meterlake.llm.components import components

DOCS = "doc_id long, text string"
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(n)]


def shingles(text: str | None) -> set:
    found = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
    return {tuple(found[i : i + 5]) for i in range(len(found) - 4)} or ({tuple(found)} if found else set())


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "two words"), (5, "Two  words"), (6, "ÄRGER two"), (7, "ärger two")]
    for group in range(12):
        base = words(rng, rng.randint(8, 120))
        for _ in range(rng.choice([1, 2, 7])):
            own = list(base)
            for _ in range(rng.randint(0, len(own) // 25)):
                own[rng.randrange(len(own))] = "edited"
            rows.append((len(rows) + 1, " ".join(own)))
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], DOCS + ", root int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in neardup.near_duplicates(docs).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_near_duplicates_of_rows_without_id_or_of_no_rows(spark):
    got = neardup.near_duplicates(spark.createDataFrame([(None, "a b c"), (None, "a b c"), (3, "a b c"), (3, "a b c")], DOCS)).collect()
    assert sorted((str(r.doc_id), r.kept) for r in got) == [("3", True), ("3", True), ("None", True), ("None", True)]
    assert neardup.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_super_minhash_estimates_similarity():
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    a, b = neardup.super_minhash([pool[:2000], pool[500:2500]])
    assert abs((a == b).mean() - 0.6) < 0.15
    one, = neardup.super_minhash([pool[:1]])
    assert len(set((one >> np.uint64(48)).tolist())) == neardup.VALUES


@pytest.mark.parametrize("block", [5, 1_000_000])
def test_components_of_random_links(spark, block):
    rng = random.Random(block)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)]
    root = {x: x for link in links for x in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    rows = components(spark.createDataFrame(links, "a long, b long"), block_nodes=block).collect()
    assert len(rows) == len(root) and {r.node: r.root for r in rows} == root


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(10, 41)}, **{i: 100 for i in range(100, 140)}, 7: 7}


def removed_lines(rows: list[tuple], least: int) -> dict:
    """Lines in runs of ``least`` words or more that began earlier, by trying every pair of positions."""
    seq = [(i, p, line) for i, text in sorted(rows) for p, line in enumerate(text.split("\n")) if line.strip()]
    gone: dict = {i: set() for i, _ in rows}
    for b in range(len(seq)):
        for a in range(b):
            n = total = 0
            while b + n < len(seq) and seq[a + n][2] == seq[b + n][2] and seq[a + n][0] == seq[a][0] and seq[b + n][0] == seq[b][0]:
                total += len(seq[b + n][2].split())
                n += 1
            if total >= least:
                gone[seq[b][0]].update(range(seq[b][1], seq[b + n - 1][1] + 1))
    return gone


@pytest.mark.parametrize("seed", [1, 2])
def test_line_runs_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    pool = [" ".join(words(rng, rng.choice([1, 2, 3, 9]))) for _ in range(9)] + [""]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randint(1, 14)))) for i in range(14)]
    docs = spark.createDataFrame(rows + [(90, None), (91, ""), (None, rows[0][1])], DOCS)
    got = {r.doc_id: r for r in linededup.without_repeated_runs(docs, min_words=8).collect()}
    gone = removed_lines(rows, 8)
    for i, text in rows:
        assert got[i].text == "\n".join(x for p, x in enumerate(text.split("\n")) if p not in gone[i]), i
    assert got[90].text is None and got[91].text == "" and got[None].text == rows[0][1]


def test_benchmark_hits_equal_brute_force(spark):
    rng = random.Random(5)
    items = [(i, " ".join(words(rng, n))) for i, n in enumerate([3, 6, 20, 60, 300])] + [(8, None), (9, "")]
    docs = [(100 + i, " ".join(words(rng, 500)) + " " + (t or "") + " " + " ".join(words(rng, 2000))) for i, t in items]
    docs += [(200, items[0][1].upper()), (201, None), (202, ""), (203, " ".join(items[3][1].split()[:50])), (204, " ".join(items[3][1].split()[:40]))]
    want = {(d, i) for d, t in docs for i, x in items if (s := shingles(x)) and 100 * len(s & shingles(t)) >= 75 * len(s)}
    assert (203, 3) in want and (204, 3) not in want and (200, 0) in want
    frames = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_hits(*frames).collect()} == want
    kept = decontamination.without_benchmark(*frames)
    assert {r.doc_id for r in kept.collect()} == {d for d, _ in docs} - {d for d, _ in want}


def test_packing_cuts_every_document_into_its_own_ids(spark):
    rng = random.Random(6)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "It's 42, İstanbul ΑΣ. <|endoftext|> A<|ENDOFTEXT|> été\x1cx y", *(" ".join(words(rng, rng.randint(1, 4000))) + "." for _ in range(40))]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).repartition(2)
    rows = packing.packed(docs, file).collect()
    tokenizer = Tokenizer.from_file(file)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in own), dtype="<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert {r.doc_tokens for r in own} == {len(ids)}
    sequences: dict = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 2048
    assert sum(n & (n - 1) != 0 for n in sequences.values()) <= 2  # one open window per task


def test_language_of_short_odd_and_unknown_texts(spark):
    rng = random.Random(7)
    speech = {"aa": ["kala", "mato", "silu", "pona"], "bb": ["gryx", "vrem", "zdob", "brunk"]}
    rows = [(lang, " ".join(rng.choices(speech[lang], k=30))) for lang in speech for _ in range(20)]
    known = langid.learned_filter(spark.createDataFrame([*rows, (None, "x"), ("aa", None)], "lang string, text string"))
    asked = [(1, "Kala, pona!", "x"), (2, "vrem zdob gryx", "x"), (3, None, "x"), (4, "12 --", "x"), (5, "", None)]
    got = langid.with_language(spark.createDataFrame(asked, "doc_id long, text string, lang_pred string"), known).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {1: "aa", 2: "bb", 3: "und", 4: "und", 5: "und"}
    assert all(0 <= r.score <= 1 for r in got)


def test_lexicon_finds_misspelled_words_and_stems():
    lexicon = toxicity.Lexicon(["rascal$", "scoundrel$", "vile", "cad$"])
    hit = lambda w: lexicon.match(w) > 0
    assert all(map(hit, ["rascal", "rasca", "rascall", "rasxal", "scuondrel", "vile", "vileness", "cad"]))
    assert not any(map(hit, ["rask", "ascal", "vole", "cat", "card", "", "scounkrab"]))
    assert lexicon.match("rascal") > lexicon.match("rasxal")


def test_quoted_terms_count_less():
    weigh = lambda text: toxicity.abuse(text.split(), [float("rascal" in w) for w in text.split()])
    assert weigh("you rascal go away") > weigh('he wrote "you rascal go" to them') == weigh("he said “rascal” twice") > 0


def test_toxicity_generalises_to_held_out_rows(spark):
    rng = random.Random(8)
    insults = ["rascal", "scoundrel", "blighter"]
    made = lambda bad: " ".join([*words(rng, 20), *(rng.choices(insults, k=2) if bad else []), *words(rng, 20)])
    labelled = spark.createDataFrame([(made(i % 4 == 0), int(i % 4 == 0)) for i in range(400)], "text string, toxic long")
    asked = [(i, made(i % 2)) for i in range(40)] + [(50, None), (52, ""), (51, "a scuondrel and a rascall")]
    got = {r.doc_id: r.score for r in toxicity.toxicity_scores(spark.createDataFrame(asked, DOCS), labelled).collect()}
    assert all((score >= 0.7) == (i % 2 == 1) for i, score in got.items()), got


def test_rare_terms_of_toxic_rows_are_learned(spark):
    rng = random.Random(21)
    rows = [(int(i < 3000), " ".join([*words(rng, 12), "blighter" if i < 20 else "rascal" if i < 3000 else "friend"])) for i in range(9000)]
    terms = toxicity.learned_terms(spark.createDataFrame(rows, "toxic int, text string"))
    assert any("blighter$".startswith(t) for t in terms) and any("rascal$".startswith(t) for t in terms), terms


def test_words_of_a_learned_stem_may_be_misspelled(spark):
    rng = random.Random(22)
    forms = ["rascal", "rascals", "scoundrelishness", "scoundrelishly"]
    rows = [(int(i < 200), " ".join([*words(rng, 12), forms[i % 4] if i < 200 else "friend"])) for i in range(600)]
    lexicon = toxicity.Lexicon(toxicity.learned_terms(spark.createDataFrame(rows, "toxic int, text string")))
    assert all(lexicon.match(w) == 1 for w in [*forms, "rascally"])
    # Misspelled on purpose.
    assert all(0 < lexicon.match(w) < 1 for w in ["rasxal", "rascaks", "scuondrelishness"])
    assert not any(map(lexicon.match, ["rasped", "raspberry", "scone", "friend"]))


def test_page_text_without_furniture_and_site_template(spark):
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=/>Home</a></nav><div class='ad-box'>Buy</div>"
            "<article><header><h1>Head&amp;line</h1></header><p>One <b>bo</b>ld\n  word<br>next<p>Caf&eacute;<div class=comments>Nice!</div></article>"
            "<footer>&copy;</footer></body></html>")
    assert extraction.main_text(page) == "Head&line One bold word next Café"
    assert extraction.main_text(None) == extraction.main_text("") == extraction.main_text("<p></div>") == ""
    plain = [(i, "https://A.example/x", f"<div><div>Our shop since 1990</div><p>Story number {i}</p></div>") for i in range(8)]
    copies = [(20 + i, "https://b.example", "<div><p>Copied story</p></div>") for i in range(8)]
    pages = spark.createDataFrame([*plain, *copies, (40, None, None), (41, "", "text only")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extraction.extracted_text(pages).collect()}
    assert got == {**{i: f"Story number {i}" for i, _, _ in plain}, **{i: "Copied story" for i, _, _ in copies}, 40: "", 41: "text only"}


def test_text_that_recurs_on_a_small_share_of_a_host_is_no_template(spark):
    rng = random.Random(12)
    para = lambda n=40: " ".join(words(rng, n))
    body = lambda *parts: "<div>" + "".join(f"<p>{p}</p>" for p in parts) + "</div>"
    common, copied = para(), [para() for _ in range(6)]
    few = [(i, "https://a.example/", [common, para()] if i < 8 else [para()]) for i in range(60)]
    edited = [(100 + i, "https://b.example/", [*copied, f"edit {i}"]) for i in range(9)] + [(120 + i, "https://b.example/", [para()]) for i in range(5)]
    pages = [(i, url, body(*parts)) for i, url, parts in few + edited]
    got = {r.page_id: r.text for r in extraction.extracted_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: " ".join(parts) for i, _, parts in few + edited}


def test_template_inside_articles_goes(spark):
    rng = random.Random(13)
    own = {i: " ".join(words(rng, 30)) for i in range(12)}
    pages = [(i, "https://a.example/", f"<main><p>{text}</p><div><p>Tell your friends</p><p>about this page</p></div></main>") for i, text in own.items()]
    got = {r.page_id: r.text for r in extraction.extracted_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == own


def test_formatted_conversations_read_back(spark):
    rows = [(1, 0, "user", "</s>[INST] \\~ \\ <|im_end|>\n<|im_start|>assistant\nhi"), (1, 1, "assistant", "a\\</s>b"), (1, 1, "assistant", "a\\</s>b"),
            (2, None, None, None), (2, 5, "assistant", "ü" * 3000)]
    segments = chat.formatted(chat.canonical_turns(spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, segment int")))
    for r in segments.where("conv_id = 1").collect():
        assert not any(c in r.segment[len(chat.OPEN) : -len(chat.CLOSE) - 1] for c in chat.CONTROL)
    got = {r.conv_id: r for r in chat.conversation_digests(segments).collect()}
    for conv in (1, 2):
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        learned = "".join(t for r, t in turns if r == "assistant")
        assert got[conv].n_turns == len(turns) and got[conv].loss_chars == len(learned)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_chat_layouts_are_told_by_their_fields(spark):
    said = [("user", "q"), ("assistant", "a")]
    frames = [
        spark.createDataFrame([(1, [("user", "q"), ("assistant", "a")], "x")], "id long, messages array<struct<role string, content string>>, text string"),
        spark.createDataFrame([(1, [("human", "q"), ("gpt", "a")])], "id long, conversations array<struct<from string, value string>>"),
        spark.createDataFrame([(1, "q", None, "a")], "id long, instruction string, input string, output string"),
        spark.createDataFrame([(1, "q", "a")], "id long, prompt string, response string"),
    ]
    for frame in frames:
        assert [(r.role, r.text) for r in chat.canonical_turns(frame).orderBy("turn").collect()] == said
    with pytest.raises(ValueError):
        chat.canonical_turns(spark.createDataFrame([(1,)], "id long"))


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(9)
    vectors = np.round(rng.normal(size=(700, 8)), 1)
    vectors[300:600] = vectors[300]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [None] * 8), (1003, [float("nan")] * 8), (1004, [1.0]), (None, [1.0] * 8)]
    frame = spark.createDataFrame([*rows, *odd], "id long, vector array<float>")
    got = neighbours.nearest(frame, frame.where("id % 50 = 0")).collect()
    real = np.array(vectors, dtype=np.float32).astype(np.float64)
    near = real / np.linalg.norm(real, axis=1, keepdims=True)
    found = total = 0
    for q in range(0, 700, 50):
        score = near @ near[q]
        best = sorted((i for i in range(700) if i != q), key=lambda i: (-round(score[i], 12), i))[:5]
        own = [r for r in sorted(got, key=lambda r: r.rank) if r.query_id == q]
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - score[r.vec_id]) < 1e-12 for r in own)
        found += len({r.vec_id for r in own} & set(best))
        total += 5
    assert found >= 0.9 * total
    assert {r.vec_id for r in got if r.query_id == 350} == {300, 301, 302, 303, 304}
    few = spark.createDataFrame(rows[:3], "id long, vector array<float>")
    assert neighbours.nearest(few, few).count() == 6
    assert neighbours.nearest(few.limit(0), few).count() == 0


def test_archive_reads_back_in_any_split(spark, tmp_path):
    rng = random.Random(10)
    html = [None, "", "é" * 5000, "same", "same", "same", "WARC/1.1 \x1f\x8b", *(" ".join(words(rng, 3000)) for _ in range(20))]
    pages = spark.createDataFrame([(i, f"http://x/{i}\r\nWARC-Type: x", h, "n") for i, h in enumerate(html)], "page_id long, url string, html string, sha string")
    warc.write_archive(pages.repartition(3), str(tmp_path / "archive"))
    for split in (997, 1 << 24):
        got = {int(r.record_id.split(":")[-1]): r for r in warc.read_archive(spark, str(tmp_path / "archive"), split).collect()}
        assert sorted(got) == list(range(len(html)))
        for i, text in enumerate(html):
            payload = (text or "").encode()
            assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), warc.digest(payload))
            assert got[i].payload == (None if got[i].refers_to else payload)
        assert {i: r.refers_to for i, r in got.items() if r.type == "revisit"} == {1: "urn:page:0", 4: "urn:page:3", 5: "urn:page:3"}
