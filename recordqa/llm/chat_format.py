"""Chat conversations as training text, with a loss flag for every segment.

A template says, for each role, which segments a turn consists of and which of
them count towards the loss.  A finite-state machine says which roles may follow
each other.  A turn leads to a state that its role alone decides, so a turn is
checked against the one before it, and long conversations can be cut into spans
of turns that are checked apart.

Control strings inside a text are escaped: ``<|`` becomes ``<\\|``, and each
further backslash between the two signs gets one more, so every text comes back
exactly.  Roles are written URL-encoded.

Turns go by ``turn``, those without one first, then by role and text; repeated
rows are turns of their own.  Null roles and texts count as empty.  Turns that
the machine refuses are written all the same and marked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

OPEN, END = "<|im_start|>", "<|im_end|>"
SPAN_TURNS = 1000


class Segment(NamedTuple):
    """A piece of a turn: plain text with ``{role}`` or ``{text}`` in it."""

    pattern: str
    loss: bool = False


HEADER, CLOSING = Segment(OPEN + "{role}\n"), Segment(END + "\n")
TEMPLATE = {
    "assistant": [HEADER, Segment("{text}", loss=True), CLOSING],
    None: [HEADER, Segment("{text}"), CLOSING],
}
"""Segments by role; those of None are for all other roles."""

TRANSITIONS = {
    None: ["system", "user"],
    "system": ["user"],
    "user": ["assistant"],
    "assistant": ["user"],
}
"""Roles that may follow each role; None stands for the start."""


def escaped(text: Column) -> Column:
    """The text without control strings."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def segments(role: Column, text: Column, template: dict = TEMPLATE) -> Column:
    """array<struct<text, loss>> of one turn."""
    def written(segment: Segment) -> Column:
        out = F.lit(segment.pattern)
        for name, value in (("{role}", F.url_encode(role)), ("{text}", escaped(text))):
            if name in segment.pattern:
                before, after = segment.pattern.split(name)
                out = F.concat(F.lit(before), value, F.lit(after))
        return F.struct(out.alias("text"), F.lit(segment.loss).alias("loss"))

    made = {r: F.array(*map(written, parts)) for r, parts in template.items()}
    out = made.pop(None)
    for name, parts in made.items():
        out = F.when(role == name, parts).otherwise(out)
    return out


def allowed(before: Column, role: Column, transitions: dict = TRANSITIONS) -> Column:
    """Whether the machine takes ``role`` in the state that ``before`` led to."""
    after = {r: role.isin(names) for r, names in transitions.items()}
    out = F.when(before.isNull(), after.pop(None))
    for name, ok in after.items():
        out = out.when(before == name, ok)
    return out.otherwise(False)


def format_conversations(turns: DataFrame, template: dict = TEMPLATE, transitions: dict = TRANSITIONS) -> DataFrame:
    """conv_id, position (from 0), in_order and segments of every turn.

    ``turns`` have conv_id, turn, role and text.  A conversation is numbered in
    spans of ``SPAN_TURNS`` turn values; only the length and last role of a span
    go on to the next, so no task needs to hold a whole conversation.
    """
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "role"))
    spans = turns.select("conv_id", "turn", role, text, F.floor(F.col("turn") / SPAN_TURNS).alias("span"))
    inside = W.partitionBy("conv_id", "span").orderBy("turn", "role", "text")
    numbered = spans.select("*", (F.row_number().over(inside) - 1).cast("long").alias("at"), F.lag("role").over(inside).alias("before"))

    ends = spans.groupBy("conv_id", "span").agg(
        F.count("*").alias("n"), F.max(F.struct("turn", "role")).getField("role").alias("last"))
    earlier = W.partitionBy("conv_id").orderBy("span")
    starts = ends.select(F.col("conv_id").alias("c"), F.col("span").alias("s"), F.lag("last").over(earlier).alias("entry"),
                         F.coalesce(F.sum("n").over(earlier.rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("start"))
    same = F.col("conv_id").eqNullSafe(F.col("c")) & F.col("span").eqNullSafe(F.col("s"))
    return numbered.join(starts, same).select(
        "conv_id", (F.col("start") + F.col("at")).alias("position"),
        allowed(F.coalesce("before", "entry"), F.col("role"), transitions).alias("in_order"),
        segments(F.col("role"), F.col("text"), template).alias("segments"))


def read_turns(formatted: DataFrame) -> DataFrame:
    """role, text and loss text of every turn, from the segments alone, and their length."""
    joined = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"]), "")
    split = F.instr("formatted", "\n")
    found = formatted.select("conv_id", "position", "in_order", joined.alias("formatted"), loss.alias("loss"))
    return found.select(
        "conv_id", "position", "in_order",
        F.url_decode(F.substring("formatted", F.lit(len(OPEN) + 1), split - len(OPEN) - 1)).alias("role"),
        unescaped(F.substring("formatted", split + 1, F.char_length("formatted") - split - len(END) - 1)).alias("text"),
        unescaped(F.col("loss")).alias("loss"), F.char_length("formatted").cast("long").alias("chars"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read back from its segments.

    A digest needs its turns in order.  They are sorted by Spark and pass through
    the task one after the other, so it holds one turn, however many there are.
    """
    schema = ("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
              "in_order boolean")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: dict = {}

        def finished() -> dict:
            return {**current, "turns_sha256": current["turns_sha256"].hexdigest(),
                    "loss_sha256": current["loss_sha256"].hexdigest()}

        for batch in batches:
            done = []
            for conv_id, position, in_order, role, text, loss, chars in zip(*(c.to_pylist() for c in batch.columns)):
                if position == 0:
                    if current:
                        done.append(finished())
                    current = {"conv_id": conv_id, "n_turns": 0, "turns_sha256": hashlib.sha256(), "loss_chars": 0,
                               "loss_sha256": hashlib.sha256(), "formatted_chars": 0, "in_order": True}
                current["turns_sha256"].update(f"{role}\n{text}\n".encode())
                current["loss_sha256"].update(loss.encode())
                current["n_turns"] += 1
                current["loss_chars"] += len(loss)
                current["formatted_chars"] += chars
                current["in_order"] &= in_order
            yield pa.RecordBatch.from_pylist(done, types)
        if current:
            yield pa.RecordBatch.from_pylist([finished()], types)

    turns = read_turns(formatted)
    out = StructType([turns.schema["conv_id"], *StructType.fromDDL(schema)])
    types = to_arrow_schema(out)
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(run, out)
