"""Site template found by counting subtrees, against counts over plain Python trees."""

from __future__ import annotations

import random
from collections import defaultdict

from meterlake.llm import extraction

PAGES = "page_id long, url string, html string"


def sentence(rng: random.Random, n: int = 12) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))


def rendered(tree) -> str:
    return tree if isinstance(tree, str) else f"<{tree[0]}>" + "".join(map(rendered, tree[1:])) + f"</{tree[0]}>"


def subtrees(tree, around=()):
    """Every element with the tags around it."""
    if not isinstance(tree, str):
        yield (*around, tree[0]), tree
        for part in tree[1:]:
            yield from subtrees(part, (*around, tree[0]))


def left(tree, template, around=()) -> list[str]:
    if isinstance(tree, str):
        return [tree]
    place = (*around, tree[0])
    return [] if (place, tree) in template else [t for part in tree[1:] for t in left(part, template, place)]


def test_template_equals_brute_force_count(spark):
    rng = random.Random(21)
    shared = [("div", ("p", sentence(rng, 3)), ("ul", ("li", sentence(rng, 2)), ("li", sentence(rng, 1)))) for _ in range(6)]
    trees = {}
    for i in range(60):
        # The first shared subtrees stand on most pages, the last on few.
        parts = [s for k, s in enumerate(shared) if rng.random() < 0.9 - 0.17 * k]
        parts += [("p", sentence(rng)), ("section", ("p", sentence(rng)), rng.choice(shared)[1])]
        rng.shuffle(parts)
        trees[i] = ("div", *parts)
    pages = defaultdict(set)
    for i, tree in trees.items():
        for found in subtrees(tree):
            pages[found].add(i)
    template = {found for found, on in pages.items() if len(on) >= 15}
    assert template and any(5 <= len(on) < 15 for on in pages.values())
    rows = [(i, "https://a.example/", rendered(tree)) for i, tree in trees.items()]
    got = {r.page_id: r.text for r in extraction.extracted_text(spark.createDataFrame(rows, PAGES), 5, 0.25).collect()}
    assert got == {i: " ".join(left(tree, template)) for i, tree in trees.items()}


def test_menus_of_marked_pages_tell_those_of_unmarked_pages(spark):
    """Two of thirty pages mark no article; their menu is known from the others. A list item of the same words stays."""
    rng = random.Random(22)
    menu = "<div><ul><li>Start</li><li>Prices</li></ul></div>"
    own = {i: sentence(rng, 30) for i in range(30)}
    pages = [(i, "https://a.example/", menu + (f"<section><p>{t}</p><ol><li>Prices</li></ol></section>" if i < 2 else f"<article>{t}</article>"))
             for i, t in own.items()]
    got = {r.page_id: r.text for r in extraction.extracted_text(spark.createDataFrame(pages, PAGES)).collect()}
    assert got == {i: f"{t} Prices" if i < 2 else t for i, t in own.items()}


def test_footer_beside_a_wrapped_article_does_not_take_it_along(spark):
    rng = random.Random(23)
    own = {i: sentence(rng, 30) for i in range(12)}
    pages = [(i, "https://a.example/", f"<div><div class='sidebar-layout'><article>{t}</article></div>Imprint</div>") for i, t in own.items()]
    assert {r.page_id: r.text for r in extraction.extracted_text(spark.createDataFrame(pages, PAGES)).collect()} == own


def test_deeply_nested_pages_are_read_in_full():
    assert extraction.main_text("<div>a " * 5000 + "b") == "a " * 5000 + "b"
