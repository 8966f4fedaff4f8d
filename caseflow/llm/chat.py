"""Conversations as training text with loss flags.

A declarative template names the marks around turns, the roles whose text is
learned, and which role may follow which. A finite-state machine over the roles
finds the first turn out of order. Control strings inside texts are escaped, so
the output can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Template(NamedTuple):
    """A turn is ``open``, role, ``middle``, text, ``close``.

    ``follows`` lists the allowed pairs of a role and the next one; the empty
    role is the start of a conversation.
    """

    open: str = "### "
    middle: str = ": "
    close: str = "</turn>\n"
    learned: tuple[str, ...] = ("assistant",)
    follows: tuple[tuple[str, str], ...] = (
        ("", "system"),
        ("", "user"),
        ("system", "user"),
        ("user", "assistant"),
        ("assistant", "user"),
    )

    def escape(self, text: Column, *more: str) -> Column:
        """``text`` with a backslash before each backslash, control string and string of ``more``."""
        marks = [mark.strip() for mark in (self.open, self.close, *more)]
        return F.regexp_replace(text, "|".join([r"(\\", *(re.escape(mark) for mark in marks if mark)]) + ")", r"\\$1")


TEMPLATE = Template()


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_conversations(turns: DataFrame, template: Template = TEMPLATE) -> DataFrame:
    """Text segments of conversations (conv_id, turn, role, text).

    Returns conv_id, segment (from 0), text, loss (whether the segment is
    learned) and in_order (false from the first turn on whose role may not
    follow). The segments of a conversation in a row are its training text.
    Turns are taken by number; equal numbers, and null ones at the start, by
    role and text. Repeated rows are turns of their own. Null roles and texts
    are empty. Other columns are ignored.
    """
    own = turns.select(
        "conv_id",
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    step = F.concat_ws("\n", F.lag("role", 1, "").over(by_turn), "role")
    allowed = step.isin([f"{a}\n{b}" for a, b in template.follows])
    numbered = own.withColumns({"number": F.row_number().over(by_turn), "allowed": allowed})
    in_order = F.min("allowed").over(by_turn.rowsBetween(Window.unboundedPreceding, 0))
    before = F.concat(F.lit(template.open), template.escape(F.col("role"), template.middle), F.lit(template.middle))
    learned = F.col("role").isin(*template.learned)
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    parts = F.array(
        part(before, F.lit(False)),
        part(template.escape(F.col("text")), learned),
        part(F.lit(template.close), F.lit(False)),
    )
    listed = numbered.withColumn("in_order", in_order).select(
        "conv_id", "number", "in_order", F.posexplode(parts).alias("place", "part")
    )
    segment = ((F.col("number") - 1) * 3 + F.col("place")).cast("long")
    return listed.select("conv_id", segment.alias("segment"), "part.text", "part.loss", "in_order")


class _Digest:
    """What one conversation's training text says, read from its segments in order."""

    def __init__(self, template: Template):
        body = r"((?:[^\\]|\\.)*?)"
        marks = [re.escape(mark) for mark in (template.open, template.middle, template.close)]
        self.turn = re.compile(marks[0] + body + marks[1] + body + marks[2], re.DOTALL)
        self.close = template.close
        self.turns = self.loss_chars = self.formatted_chars = 0
        self.turns_hash, self.loss_hash = hashlib.sha256(), hashlib.sha256()
        self.pending: list[str] = []

    def add(self, text: str, loss: bool) -> None:
        self.formatted_chars += len(text)
        self.pending.append(text)
        if loss:
            plain = unescape(text)
            self.loss_chars += len(plain)
            self.loss_hash.update(plain.encode("utf-8"))
        if text.endswith(self.close) and (found := self.turn.fullmatch("".join(self.pending))):
            self.pending.clear()
            self.turns += 1
            for part in found.groups():
                self.turns_hash.update(unescape(part).encode("utf-8") + b"\n")


def read_back(segments: DataFrame, template: Template = TEMPLATE) -> DataFrame:
    """Turns and learned text of formatted conversations, parsed from their segments.

    Segments are read in order one by one, so a conversation of any length takes
    the memory of its longest turn. Turns without a conv_id are one conversation.
    """
    unread = "no conversation yet"
    schema = (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = unread, _Digest(template)

        def row() -> list:
            values = [current, digest.turns, digest.turns_hash.hexdigest(), digest.loss_chars]
            values += [digest.loss_hash.hexdigest(), digest.formatted_chars]
            return values

        for batch in batches:
            done = []
            for conv_id, text, loss in zip(*(batch.column(k).to_pylist() for k in (0, 2, 3))):
                if conv_id != current:
                    if current is not unread:
                        done.append(row())
                    current, digest = conv_id, _Digest(template)
                digest.add(text, loss)
            if done:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*done), types)], names=names)
        if current is not unread:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(row()), types)], names=names)

    names = [field.split()[0] for field in schema.split(", ")]
    types = [pa.int64() if field.endswith("long") else pa.string() for field in schema.split(", ")]
    ordered = segments.select("conv_id", "segment", "text", "loss").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "segment").mapInArrow(run, schema)
