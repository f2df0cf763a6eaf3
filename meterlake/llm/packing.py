"""Packing tokenised documents into training sequences of several context sizes.

Every document is cut into whole windows of the longest context; its rest is routed to the smallest
context that holds it. Rests of a context open windows of that size, longest context first, and the gap
behind each is filled with pieces of the shorter ones, cut where it ends. So all windows are full, and
only the last one of a block of documents needs padding. Sequences of one context are dealt to step groups with equal
numbers of tokens.

A task packs its documents in blocks and holds no more than one of them, so nothing is shuffled.
"""

from __future__ import annotations

import os
import struct
from collections import defaultdict, deque
from collections.abc import Callable, Iterator
from string import punctuation

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from meterlake.llm.tables import text_table

CONTEXTS = (2048, 1024, 512, 256)
STEP_TOKENS = 16 * CONTEXTS[0]
END_ID = 1
#: Tokens that a task packs at once, words whose ids it remembers, and the longest of them.
BLOCK_TOKENS = 2_000_000
CACHED_WORDS, CACHED_LETTERS = 250_000, 64
SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "context int, step_id long, ids binary")


def _packed_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _WordIds(dict):
    """Little-endian 32-bit token ids by word, filled when a word is first met.

    When it is full, its words make way but are still found until the next time, so frequent ones stay.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer, self.model, self.older = tokenizer, tokenizer.model, {}
        self.model._resize_cache(0)  # this dictionary takes its place; keeping both costs more than it saves
        units = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {k: units.pre_tokenize_str(chr(k))[0][0] for k in range(128, ord("ɐ")) if chr(k).isalpha()}

    def make_room(self) -> None:
        if len(self) > CACHED_WORDS:
            self.older = dict(self)
            self.clear()

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            core = word.rstrip(punctuation)
            # Case and closing punctuation do not change how letters are split, so the forms of a word share the
            # work; and Latin letters alone are one unit of the model, which it can take without the steps before.
            low = core.lower()
            latin = core.isalpha() and max(core) < "ɐ" and len(low) == len(core)
            low = low if latin else word
            if low != word:
                ids = self[low] + (self[word[len(core) :]] if len(core) < len(word) else b"")
            elif latin:
                ids = _packed_ids([t.id for t in self.model.tokenize(word.translate(self.letters))])
            else:
                ids = _packed_ids(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(word) <= CACHED_LETTERS:
            self[word] = ids
        return ids


def encoder(tokenizer_json: str, by_word: bool) -> Callable[[str], bytes]:
    """A function from a text to its ids. ``by_word`` is for byte-level BPE that lower-cases, drops white space
    and splits letters from other characters: the ids of a text are then those of its words."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    words = _WordIds(tokenizer)

    def whole(text: str) -> bytes:
        return _packed_ids(tokenizer.encode(text, add_special_tokens=False).ids)

    def known(text: str) -> bytes:
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # str.split() parts words at these, tokenizers do not
            return whole(text)
        words.make_room()
        return b"".join(map(words.__getitem__, text.split()))

    return known if by_word else whole


class _Packer:
    """Packs ``(document, start, length)`` pieces of one task into windows."""

    def __init__(self, task: int, contexts: tuple[int, ...]) -> None:
        self.base, self.contexts = task << 33, contexts
        self.rests: dict[int, deque] = {c: deque() for c in contexts}
        self.sequences, self.dealt = 0, defaultdict(int)

    def _route(self, doc: int, start: int, length: int) -> None:
        self.rests[min(c for c in self.contexts if c >= length)].append((doc, start, length))

    def _close(self, context: int, pieces: list[tuple[int, int, int]]) -> Iterator[tuple]:
        place = self.contexts.index(context)
        step = self.base + (place << 28) + self.dealt[context] // max(1, STEP_TOKENS // context)
        self.dealt[context] += 1
        at = 0
        for doc, start, length in pieces:
            yield doc, start, length, self.base + self.sequences, at, context, step
            at += length
        self.sequences += 1

    def pack(self, docs: list[int]) -> Iterator[tuple]:
        """Pieces with their sequence, offset, context and step. ``docs``: token counts by document. What is
        left when no piece can fill a window any more makes one that is padded to the longest context."""
        longest = self.contexts[0]
        for doc, n in enumerate(docs):
            for start in range(0, n - longest + 1, longest):
                yield from self._close(longest, [(doc, start, longest)])
            if n % longest:
                self._route(doc, n - n % longest, n % longest)
        for context in self.contexts:
            own = self.rests[context]
            while own:
                pieces, gap = [own.popleft()], context
                gap -= pieces[0][2]
                while gap:
                    fitting = [c for c in self.contexts if c <= gap and self.rests[c]]
                    filled = [c for c in reversed(self.contexts) if self.rests[c]]
                    if not filled:
                        break
                    doc, start, length = self.rests[(fitting or filled)[0]].popleft()
                    if length > gap:
                        self._route(doc, start + gap, length - gap)
                        length = gap
                    pieces.append((doc, start, length))
                    gap -= length
                yield from self._close(context if not gap else longest, pieces)


def _packed(tokenizer, by_word: bool, contexts: tuple[int, ...], end_id: int):
    end = _packed_ids([end_id])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer.value, by_word)
        packer = _Packer(TaskContext.get().partitionId(), contexts)
        names, ids, held = [], [], 0

        def block() -> Iterator[pa.RecordBatch]:
            rows = list(packer.pack([len(x) // 4 for x in ids]))
            for k in range(0, len(rows), 20_000):
                part = rows[k : k + 20_000]
                doc, start, length, sequence, at, context, step = zip(*part)
                yield pa.record_batch([
                    pa.array([names[d] for d in doc], pa.int64()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                    pa.array([len(ids[d]) // 4 for d in doc], pa.int64()), pa.array(sequence, pa.int64()), pa.array(at, pa.int64()),
                    pa.array(context, pa.int32()), pa.array(step, pa.int64()),
                    pa.array([ids[d][4 * s : 4 * (s + n)] for d, s, n in zip(doc, start, length)], pa.binary()),
                ], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "context", "step_id", "ids"])

        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                names.append(name)
                ids.append(encode(text.as_py() or "") + end)
                held += len(ids[-1]) // 4
                if held >= BLOCK_TOKENS:
                    yield from block()
                    names, ids, held = [], [], 0
        yield from block()

    return run


def packed(docs: DataFrame, tokenizer_file: str, by_word: bool = True, contexts: tuple[int, ...] = CONTEXTS,
           end_id: int = END_ID) -> DataFrame:
    """Token pieces of all ``docs`` (``doc_id, text``) with their place in training sequences.

    One row per piece: ``doc_id``, ``start`` (tokens of the document before it), ``length``,
    ``doc_tokens`` (with the closing ``end_id``), ``sequence_id``, ``offset`` in the sequence,
    ``context`` (the size of its window), ``step_id`` and ``ids`` (little-endian unsigned 32-bit).
    Null and empty texts are one piece with the closing id. Repeated rows are packed each on their own.
    ``contexts`` are powers of two, longest first. An empty table gives an empty result.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(_packed(tokenizer, by_word, contexts, end_id), SCHEMA)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of up to 2,048 tokens, with a checksum of each piece's ids."""
    rows = packed(text_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return rows.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
