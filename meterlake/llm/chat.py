"""Chat training text from records of different layouts.

A layout is recognised by its schema fingerprint: the hashes of its nested field paths. It selects a
declarative mapping to canonical turns, whatever other columns there are. A template then marks every turn,
escapes control strings inside texts so that they can be read back exactly, and records which characters the
loss covers: the assistant's words.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: Strings that tokenizers of chat models treat as control tokens.
CONTROL = (OPEN, CLOSE, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns: in rows, in a list of messages, or in one field per turn."""

    id: str
    role: str | None = None
    text: str | None = None
    order: str | None = None
    messages: str | None = None
    fields: tuple[tuple[str, str], ...] = ()
    roles: dict[str, str] = field(default_factory=dict)

    def paths(self) -> set[str]:
        if self.messages:
            return {self.id, f"{self.messages}[].{self.role}", f"{self.messages}[].{self.text}"}
        return {self.id, *(name for _, name in self.fields), *filter(None, (self.role, self.text, self.order))}


LAYOUTS = (
    Layout("conv_id", role="role", text="text", order="turn"),
    Layout("id", messages="messages", role="role", text="content"),
    Layout("id", messages="conversations", role="from", text="value", roles={"human": "user", "gpt": "assistant"}),
    Layout("id", fields=(("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout("id", fields=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Layout("id", fields=(("user", "prompt"), ("assistant", "response"))),
    Layout("id", fields=(("user", "prompt"), ("assistant", "completion"))),
)


def field_paths(kind: DataType, at: str = "") -> set[str]:
    """Paths of all leaf fields, with ``[]`` for list elements."""
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, at + "[]")
    if isinstance(kind, StructType):
        return {p for f in kind.fields for p in field_paths(f.dataType, f"{at}.{f.name}".lstrip("."))}
    return {at}


def fingerprint(paths: set[str]) -> frozenset[int]:
    return frozenset(zlib.crc32(p.encode()) for p in paths)


_MAPPINGS = {fingerprint(x.paths()): x for x in LAYOUTS}


def layout_of(schema: StructType) -> Layout:
    """The layout with most fields whose fingerprint is part of the schema's."""
    own = fingerprint(field_paths(schema))
    fits = [x for x in _MAPPINGS if x <= own]
    if not fits:
        raise ValueError(f"no chat layout has these fields: {sorted(field_paths(schema))}")
    return _MAPPINGS[max(fits, key=len)]


def canonical_turns(records: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` from records of any known layout; null roles and texts become empty.

    Turns of row layouts keep their number. Field layouts leave out turns whose field is null.
    """
    layout = layout_of(records.schema)
    if layout.order:
        turns = records.select(F.col(layout.id).alias("conv_id"), F.col(layout.order).cast("long").alias("turn"),
                               F.col(layout.role).alias("role"), F.col(layout.text).alias("text"))
    else:
        if layout.messages:
            said = F.transform(layout.messages, lambda m: F.struct(m[layout.role].alias("role"), m[layout.text].alias("text")))
        else:
            said = F.filter(F.array(*[F.struct(F.lit(r).alias("role"), F.col(c).alias("text")) for r, c in layout.fields]),
                            lambda t: t["text"].isNotNull())
        turns = records.select(F.col(layout.id).alias("conv_id"), F.posexplode(said).alias("turn", "said")).select(
            "conv_id", F.col("turn").cast("long"), "said.role", "said.text")
    if layout.roles:
        renamed = F.create_map(*[F.lit(x) for pair in layout.roles.items() for x in pair])
        turns = turns.withColumn("role", F.coalesce(renamed[F.col("role")], "role"))
    return turns.withColumns({"role": F.coalesce("role", F.lit("")), "text": F.coalesce("text", F.lit(""))})


def escaped(text):
    """Break up control strings after their first character with ``\\~``; a backslash becomes two. A line end in a
    role becomes ``\\n``."""
    tails = "|".join(f"(?<={re.escape(c[0])})(?={re.escape(c[1:])})" for c in CONTROL)
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), tails, r"\\~")


def unescaped(text: str) -> str:
    return re.sub(r"\\([\\~n])", lambda m: {"\\": "\\", "n": "\n", "~": ""}[m[1]], text)


def formatted(turns: DataFrame) -> DataFrame:
    """One segment per turn: ``conv_id, turn, segment, loss_start, loss_length``.

    A conversation's training text is its segments in order of ``turn`` (nulls first, ties by segment). The
    loss covers ``loss_length`` characters from ``loss_start`` (from 0) on, none for other roles than the
    assistant's. Segments keep long conversations splittable.
    """
    head = F.concat(F.lit(OPEN), F.replace(escaped(F.col("role")), F.lit("\n"), F.lit("\\n")), F.lit("\n"))
    said = escaped(F.col("text"))
    loss = F.col("role") == "assistant"
    return turns.select("conv_id", "turn", F.concat(head, said, F.lit(CLOSE + "\n")).alias("segment"),
                        F.length(head).alias("loss_start"), F.when(loss, F.length(said)).otherwise(0).alias("loss_length"))


_SEGMENT = re.compile(re.escape(OPEN) + "([^\n]*)\n(.*)" + re.escape(CLOSE) + "\n", re.S)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current: list = []

    def closed() -> pa.RecordBatch:
        conv, turns, whole, loss, covered, chars = current
        return pa.record_batch({"conv_id": pa.array([conv], pa.int64()), "n_turns": [turns], "turns_sha256": [whole.hexdigest()],
                                "loss_chars": [covered], "loss_sha256": [loss.hexdigest()], "formatted_chars": [chars]})

    for batch in batches:
        for conv, segment, start, length in zip(*(c.to_pylist() for c in batch.columns)):
            if not current or current[0] != conv:
                if current:
                    yield closed()
                current = [conv, 0, hashlib.sha256(), hashlib.sha256(), 0, 0]
            role, text = map(unescaped, _SEGMENT.fullmatch(segment).groups())
            learned = unescaped(segment[start : start + length])
            current[2].update(f"{role}\n{text}\n".encode())
            current[3].update(learned.encode())
            current[1] += 1
            current[4] += len(learned)
            current[5] += len(segment)
    if current:
        yield closed()


def conversation_digests(segments: DataFrame) -> DataFrame:
    """Read formatted conversations back: turns, characters and checksums of their texts and of the loss.

    A conversation streams through one task in order, turn by turn, so its length does not matter.
    """
    rows = segments.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "segment")
    return rows.select(F.col("conv_id").cast("long"), "segment", "loss_start", "loss_length").mapInArrow(
        _digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
