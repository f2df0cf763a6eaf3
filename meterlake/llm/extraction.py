"""Main text of web pages, without the template of their site.

Every page is parsed into an element tree and each subtree of it is hashed. Spark counts on how many different
pages of a host a subtree recurs; those on a large share of the pages are site template and are deleted.
What markup marks on the page itself helps where nothing recurs: elements named as furniture (menus, footers,
adverts, forms, comments) go, and where an article is marked, only the article counts. What is left is the text.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.shingles import _PLACE, WORDS, mix, word_hashes
from meterlake.llm.tables import stored, text_table

#: Different pages of a host, and share of them, on which a subtree is template.
MIN_PAGES, MIN_SHARE = 5, 0.3
_BLOCKS = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32()), ("subtree", pa.int64()), ("rest", pa.int64())]))
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup "
                    "time tt u var wbr".split())
_FURNITURE = frozenset("script style template noscript head title nav footer aside form button select textarea input iframe object "
                       "svg canvas menu dialog".split())
#: Furniture whose content is no text, and elements that hold the whole page.
_SILENT = frozenset("script style template noscript head title".split())
_PAGE = frozenset(["", "html", "body"])
_MAIN = frozenset(["article", "main"])
_NAMED = re.compile(
    r"(?<!\bhas)(?<!\bhave)(?<!\bwith)(?<!\bno)(?<!\bwithout)(?<!_has)(?<!_with)(?<!_no)(?:^|[\s_-])(?:ads?|advert(?:s|isement|ising)?|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|masthead|menu|nav(?:bar|igation)?|"
    r"newsletter|notices?|popup|promo|related|respond|share|sidebar|social|sponsor(?:ed)?|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
_REPLIES = re.compile(r"comment|disqus|respond", re.I)
_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
#: Elements that an opening tag closes where their end tag is left out.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
           "option": {"option"}, "body": {"head"}}


class _Element:
    __slots__ = ("tag", "drop", "named", "main", "parts")

    def __init__(self, tag: str, drop: bool, main: bool, named: bool = False) -> None:
        self.tag, self.drop, self.named, self.main, self.parts = tag, drop, named, main, []


class _Page(HTMLParser):
    """A forgiving tree builder: unknown end tags are passed over, open elements end with their parent."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.root = _Element("", False, False)
        self.open = [self.root]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in _INLINE and self.open[-1].tag == "p":
            self.open.pop()
        while self.open[-1].tag in _CLOSES.get(tag, ()):
            self.open.pop()
        told = dict(attrs)
        inside = any(e.main for e in self.open)
        drop = tag in _FURNITURE or (tag == "header" and not inside) or "hidden" in told or told.get("role") in _ROLES
        names = [told.get(k) or "" for k in ("class", "id")]
        named = not drop and tag not in _MAIN and tag not in ("html", "body") and any(map(_NAMED.search, names))
        # Readers' comments are often articles too, so an article inside them tells nothing.
        element = _Element(tag, drop or named, tag in _MAIN or told.get("role") == "main", named and not any(map(_REPLIES.search, names)))
        self.open[-1].parts.append(element)
        if tag not in _VOID:
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)


def _mains(element: _Element) -> list[_Element]:
    """The outermost article or main elements. If all of them lie inside elements that only their name marks as
    furniture, those are wrappers of the page, and the articles in them count."""
    for inside in (False, True):
        out, todo = [], [element]
        while todo:
            at = todo.pop()
            if at.main and not at.drop:
                out.append(at)
            elif not at.drop or (inside and at.named):
                todo += [x for x in reversed(at.parts) if isinstance(x, _Element)]
        if out:
            return out
    return []


class _Subtree:
    """An open element: the hash of its tag and content so far, and that of the tags around it."""

    __slots__ = ("tag", "place", "drop", "hidden", "kept", "first", "content", "filled")

    def __init__(self, at: _Element, outer: _Subtree | None, chosen: bool, first: int) -> None:
        self.tag, self.drop, self.first, self.filled = at.tag, at.drop and not chosen, first, False
        self.hidden = not chosen and outer is not None and (self.drop or outer.hidden)
        self.kept = chosen or (outer is not None and outer.kept and not self.drop)
        place = outer.place if outer else 0
        self.place = place if at.tag in _PAGE else zlib.crc32(at.tag.encode(errors="replace"), place)
        self.content = hashlib.blake2b(at.tag.encode(errors="replace"), digest_size=8)

    def add(self, part: bytes) -> None:
        self.content.update(b"\0" + part)
        self.filled = True

    def key(self) -> int:
        own = hashlib.blake2b(self.place.to_bytes(4, "big") + self.content.digest(), digest_size=8)
        return int.from_bytes(own.digest(), "big", signed=True)


def _read(html: str | None) -> tuple[list[str], list[tuple[int, int, int]]]:
    """The words of the page's articles, or of the whole page if none is marked, and every subtree of the page:
    its first of these words, the one after its last, and the hash of its place and content. Menus and other
    subtrees without such words are listed too, as they may be unmarked on other pages of the site.

    Subtrees are hashed from the hashes of those inside them. Furniture inside a subtree does not count for it.
    """
    root = _Page(html or "").root
    chosen = {id(x) for x in _mains(root) or [root]}
    words: list[str] = []
    line: list[str] = []
    subtrees: list[tuple[int, int, int]] = []
    around: list[_Subtree] = []
    todo: list = [root]
    while todo:
        at = todo.pop()
        if isinstance(at, str):
            line.append(at)
            continue
        if at is not None and at.tag in _INLINE and not (at.drop or at.main):
            todo += reversed(at.parts)
            continue
        found = "".join(line).split()
        line.clear()
        if found:
            around[-1].add(" ".join(found).encode(errors="replace"))
            if around[-1].kept:
                words += found
        if at is None:
            done = around.pop()
            if done.filled and done.tag not in _PAGE:
                subtrees.append((done.first, len(words), done.key()))
            if done.filled and around and (around[-1].hidden or not done.drop or len(words) > done.first):
                around[-1].add(done.content.digest())
        elif at.tag not in _SILENT:
            around.append(_Subtree(at, around[-1] if around else None, id(at) in chosen, len(words)))
            todo.append(None)
            todo += reversed(at.parts)
    return words, subtrees


def main_text(html: str | None) -> str:
    """The text of the page's article, or of the whole page if no article is marked."""
    return " ".join(_read(html)[0])


def _rests(words: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each block the smallest shingle of the page around it, which near copies of the page mostly share.
    Where no shingle is left around it, the words there count."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words, dtype=np.uint64)])
    rest = sums[first] + sums[-1] - sums[end]
    n = len(words) - WORDS + 1
    if n > 0:
        runs = words[:n] * _PLACE[0]
        for k in range(1, WORDS):
            runs += words[k : k + n] * _PLACE[k]
        runs, none = mix(runs), np.iinfo(np.uint64).max
        before = np.where(first >= WORDS, np.minimum.accumulate(runs)[np.maximum(first - WORDS, 0)], none)
        behind = np.where(end < n, np.minimum.accumulate(runs[::-1])[::-1][np.minimum(end, n - 1)], none)
        least = np.minimum(before, behind)
        rest = np.where(least < none, least, rest)
    return rest.view(np.int64)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, 512):
            part = batch.slice(k, 512)
            read = [_read(h.as_py()) for h in part.column(3)]
            texts = pa.array([" ".join(words) for words, _ in read], pa.string())
            hashes, at = word_hashes(texts)
            blocks, wholes = [], []
            for i, (words, found) in enumerate(read):
                spans = np.array([(0, 0, 0), *found], dtype=np.int64)
                rests = _rests(hashes[at[i] : at[i + 1]], spans[:, 0], spans[:, 1]).tolist()
                wholes.append(rests[0] if words else None)
                blocks.append([{"first": a, "end": b, "subtree": x, "rest": r} for (a, b, x), r in zip(found, rests[1:])])
            yield pa.RecordBatch.from_arrays([*part.columns[:3], texts, pa.array(wholes, pa.int64()), pa.array(blocks, _BLOCKS)],
                                             ["page_id", "url", "host", "text", "whole", "blocks"])


def _without_template(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, blocks, template in zip(*(batch.column(i) for i in (2, 3, 4))):
            text, known = text.as_py(), set(template.as_py() or ())
            cut = [(x["first"], x["end"]) for x in blocks.as_py() if x["subtree"] in known] if known else []
            if cut:
                words, left, done = text.split(" "), [], 0
                for first, end in sorted(cut):
                    left += words[done:first]
                    done = max(done, end)
                text = " ".join(left + words[done:])
            texts.append(text)
        yield pa.record_batch({"page_id": batch.column(0), "url": batch.column(1), "text": pa.array(texts, pa.string())})


def extracted_text(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """``page_id, url, text`` of every row of ``pages`` (``page_id, url, html``).

    White space is one space and blocks are joined by one; character references are decoded. Null and empty
    pages, and pages with nothing but furniture, have an empty text. A block is template if it stands on
    ``min_pages`` different pages of its host and on ``min_share`` of them. Copies and near copies of a page
    count as about one, so what they share is not taken for template. Pages without a host share one.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", host.alias("host"), "html")
    parsed = stored(pages.mapInArrow(_parsed, "page_id long, url string, host string, text string, whole long, "
                                     "blocks array<struct<first: int, end: int, subtree: long, rest: long>>"), "pages")
    different = parsed.select("host", "whole").groupBy("host").agg(F.count_distinct("whole").alias("all"))
    seen = parsed.select("host", F.explode("blocks").alias("x")).select("host", "x.subtree", "x.rest").distinct()
    often = seen.groupBy("host", "subtree").agg(F.count("*").alias("pages")).where(F.col("pages") >= min_pages)
    template = often.join(different, "host").where(F.col("pages") >= min_share * F.col("all"))
    # A host has at most 1 / min_share times the blocks of a page. Stored, so that Spark knows whether to broadcast them.
    template = stored(template.groupBy("host").agg(F.collect_list("subtree").alias("template")), "template")
    return parsed.join(template, "host", "left").select("page_id", "url", "text", "blocks", "template").mapInArrow(
        _without_template, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    return extracted_text(text_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
