"""Similarity join, ranked search and source divergence against brute force. All texts here are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from meterlake.llm import divergence, overlap, ranking

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
DOCS = "doc_id long, text string"


def shingles(text: str | None, size: int) -> set:
    found = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
    return {tuple(found[i : i + size]) for i in range(len(found) - size + 1)} or ({tuple(found)} if found else set())


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(1, 4))) for _ in range(n)]


def groups(sets: dict[int, set], percent: int) -> dict[int, int]:
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_overlapping_documents_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "one", "One ", "two words", "ÄRGER one", "ärger one", "x" * 100_000]
    for _ in range(14):
        base = prose(rng, rng.randint(4, 300))
        for _ in range(rng.choice([1, 2, 6])):
            own = list(base)
            for _ in range(rng.randint(0, len(own) // 20)):
                own[rng.randrange(len(own))] = rng.choice(["edited", "changed"])
            texts.append(" ".join(own[: len(own) - rng.randint(0, len(own) // 12)]))
    rows = list(enumerate(texts))
    sets = {i: shingles(t, 4) for i, t in rows}
    root = groups(sets, 85)
    docs = spark.createDataFrame([(i, t, "-") for i, t in rows + rows[-3:]], DOCS + ", keys string")
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in overlap.overlapping(docs).collect()]
    assert sorted(got) == sorted((i, len(sets[i]), root[i]) for i, _ in rows + rows[-3:])


def test_overlapping_rows_without_id_and_empty_tables(spark):
    got = overlap.overlapping(spark.createDataFrame([(None, "a b c d e"), (4, "a b c d e"), (2, "a b c d e")], DOCS)).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == [("2", "2"), ("4", "2"), ("None", "None")]
    assert overlap.overlapping(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("percent", [60, 85, 95])
def test_linked_sets_always_share_a_piece_and_keep_room(percent):
    rng = np.random.default_rng(percent)
    room = overlap._room(percent)
    for size in [1, 2, 5, 6, 7, 12, 40, 41, 200, 999, 3000]:
        one = np.unique(rng.integers(1, 1 << 63, size, dtype=np.uint64))
        gone = int(rng.integers(0, overlap.differing(len(one), len(one), percent) + 1))
        fresh = int(rng.integers(0, gone + 1))
        two = np.unique(np.concatenate([one[gone:], rng.integers(1, 1 << 63, fresh, dtype=np.uint64)]))
        both = len(np.intersect1d(one, two))
        if 100 * both < percent * (len(one) + len(two) - both):
            continue
        a, b = overlap.piece_keys([one, two], percent)
        assert len(np.intersect1d(a, b))
        marks = overlap.bit_sketches([one, two])
        assert room(marks[0], marks[1:])[0] >= 0


def searched(text: str | None) -> list[str]:
    return [w.translate(LOWER) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def best_documents(docs: list[tuple], items: list[tuple], best: int) -> set:
    bags = [(i, Counter(searched(t))) for i, t in docs if i is not None]
    full, words = sum(1 for _, b in bags if b), sum(b.total() for _, b in bags)
    held = Counter(t for _, b in bags for t in b)
    asked, out = defaultdict(set), set()
    for item, text in items:
        asked[item] |= set(searched(text))
    for item, own in asked.items():
        weight = {t: math.floor(1000 * math.log((2 * full + 2) / (2 * held[t] + 1))) for t in own}
        found = []
        for doc, bag in bags:
            m = 50 + 50 * bag.total() * full // words
            score = sum(weight[t] * (10**9 * bag[t] // (1000 * bag[t] + 20 * m)) for t in own if bag[t])
            if score > 0:
                found.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:best], 1)}
    return out


@pytest.mark.parametrize("query_chars", [40, 1_000_000])
def test_ranked_documents_equal_brute_force(spark, query_chars):
    rng = random.Random(9)
    docs = [(i, " ".join(prose(rng, rng.randint(1, 60)))) for i in range(400)]
    docs += [(900, None), (901, ""), (902, "... !"), (None, "abc"), (903, "É7 É7 é7"), (904, docs[0][1]), (905, "ab " * 5000)]
    items = [(i, " ".join(prose(rng, rng.randint(1, 25)))) for i in range(12)]
    items += [(20, None), (21, "?"), (22, "É7 absent"), (23, docs[0][1]), items[0]]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], DOCS + ", n int").repartition(5)
    got = ranking.ranked(table, spark.createDataFrame(items, "item_id long, text string"), 7, query_chars).collect()
    assert {tuple(r) for r in got} == best_documents(docs, items, 7) and len({(r.item_id, r["rank"]) for r in got}) == len(got)


def test_ranking_without_documents_or_items(spark):
    docs, items = spark.createDataFrame([(1, "a b")], DOCS), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranking.ranked(docs.limit(0), items).count() == 0
    assert ranking.ranked(docs, items.limit(0)).count() == 0


def test_bounds_of_pairs_skip_documents_but_none_of_the_best():
    rng = np.random.default_rng(4)
    for _ in range(50):
        postings = {}
        for term in range(6):
            rows = np.flatnonzero(rng.random(200) < rng.choice([0.02, 0.5]))
            if len(rows):
                postings[term] = rows, rng.integers(1, 50 * (term + 1), len(rows))
        whole = np.zeros(200, dtype=np.int64)
        for rows, adds in postings.values():
            whole[rows] += adds
        pairs = [(4, 5), (2, 3), (0, 1)]
        tops = []
        for pair in pairs:
            both = np.zeros(200, dtype=np.int64)
            for term in pair:
                rows, adds = postings.get(term, ranking._NONE)
                both[rows] += adds
            tops.append(int(both.max()))
        order = np.argsort(-np.array(tops), kind="stable")
        least = max(1, int(np.sort(whole)[-5]))
        rows, found = ranking.scores([pairs[k] for k in order], np.array(tops)[order], postings, 200, least)
        assert sorted(zip(rows.tolist(), found.tolist())) == [(i, int(v)) for i, v in enumerate(whole) if v >= least]


def divergences(rows: list[tuple], telling: int) -> set:
    times, docs, out = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        found = [w.translate(LOWER) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        times[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    for lang in {lang for lang, _ in times}:
        kept = [t for t, n in docs[lang].items() if n >= 3]

        def shares(own: Counter) -> dict:
            return {t: 1 + 10**9 * (own[t] + 1) // (sum(own[x] for x in kept) + len(kept)) for t in kept}

        by_source = {s: shares(own) for (at, s), own in times.items() if at == lang}
        whole = shares(sum((own for (at, _), own in times.items() if at == lang), Counter()))
        for source, p in by_source.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o.encode()) for o, q in by_source.items() if o != source]
            words = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if times[lang, source][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(words)[:telling])):
                out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


def test_source_divergence_equals_brute_force(spark):
    rng = random.Random(2)
    vocabulary = prose(rng, 60) + ["Été", "été", "don't", "a1b"]
    rows = [(rng.choice(["en", "fr", None]), rng.choice(["a", "b", "é", "Z", None]), " ".join(rng.choices(vocabulary, k=rng.randint(0, 30))))
            for _ in range(250)]
    rows += [("en", "silent", None), ("de", "x", "once"), ("de", "y", "1 2 3"), ("en", "a", "word " * 20_000), ("it", "alone", "uno")] + rows[:4]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "lang string, source string, text string, n int").repartition(4)
    got = divergence.source_divergence(docs, 20).collect()
    assert {tuple(r) for r in got} == divergences(rows, 20)
    assert len(got) == len({(r.lang, r.source, r.part, r["rank"]) for r in got})


def test_source_divergence_of_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
