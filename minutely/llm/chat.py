"""Chat formatting: turns become text segments with loss flags, by a declarative template.

A finite-state machine whose state is the last role decides which role may
follow.  Control strings inside texts are escaped, so a message that quotes the
template's own marks can neither end its turn nor fake another, and the
original comes back on reading.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutely.llm.text import fresh_name

START = ""


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as `before`, role, `between`, text, `after`.  Loss falls on texts of `trained` roles only."""

    before: str = "<|im_start|>"
    between: str = "\n"
    after: str = "<|im_end|>\n"
    trained: tuple[str, ...] = ("assistant",)
    # Which roles may follow each state; the state before the first turn is START.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    # Strings that models read as control tokens, this template's and other common ones.
    control: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    escape: str = "␛"

    def codes(self) -> list[tuple[str, str]]:
        """(original, escaped) pairs in the order of escaping; the escape character itself comes first."""
        return [(self.escape, f"{self.escape}e"),
                *((c, f"{self.escape}{k}") for k, c in enumerate(self.control))]

    def escaped(self, text: Column) -> Column:
        for original, code in self.codes():
            text = F.replace(text, F.lit(original), F.lit(code))
        return text

    def unescaped(self, text: str) -> str:
        for original, code in reversed(self.codes()):
            text = text.replace(code, original)
        return text

    def escaped_role(self, role: Column) -> Column:
        return F.replace(self.escaped(role), F.lit(self.between), F.lit(f"{self.escape}n"))

    def unescaped_role(self, role: str) -> str:
        return self.unescaped(role.replace(f"{self.escape}n", self.between))


def format_turns(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Every row of `turns` (conv_id, turn, role, text) with `segments` and `in_order`.

    `segments` is an array of (text, loss); joined over a conversation by turn
    they are its training text.  `in_order` is false where the role may not
    follow the one before, so that callers can drop or mend the conversation.
    Null roles and texts count as empty; rows that share a turn number go by role
    and text, null turns first; repeated rows are turns of their own.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    segments = F.array(
        F.struct(F.concat(F.lit(template.before), template.escaped_role(role), F.lit(template.between)).alias("text"),
                 F.lit(False).alias("loss")),
        F.struct(template.escaped(text).alias("text"), role.isin(*template.trained).alias("loss")),
        F.struct(F.lit(template.after).alias("text"), F.lit(False).alias("loss")))
    last = F.lag(role, 1, START).over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    moves = F.create_map(*[F.lit(x) for state, roles in template.follows.items() for x in (state, list(roles))])
    allowed = F.coalesce(F.array_contains(F.try_element_at(moves, last), role), F.lit(False))
    own = [F.col(f"`{c}`") for c in turns.columns if c.lower() not in ("segments", "in_order")]
    return turns.select(*own, segments.alias("segments"), allowed.alias("in_order"))


def read_conversations(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation, read back from its segments: turn count, text and loss lengths and digests.

    `n_out_of_order` is the number of turns whose role may not follow the one before.

    Conversations are read turn by turn in order; only running digests are kept,
    however long one is.
    """
    columns = [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
               ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
               ("n_out_of_order", pa.int64())]
    schema = pa.schema(columns)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation: _Reading | None = None
        for batch in batches:
            done = []
            for conv_id, segments, in_order in zip(*(batch[c].to_pylist() for c in ("conv_id", "segments", "in_order"))):
                if conversation is None or conversation.conv_id != conv_id:
                    if conversation is not None:
                        done.append(conversation.row())
                    conversation = _Reading(conv_id, template)
                conversation.add(segments, in_order)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
        if conversation is not None:
            yield pa.RecordBatch.from_pylist([conversation.row()], schema)

    place = fresh_name(formatted.columns, "place")
    ordered = (formatted.select(F.col("conv_id").cast("long"), F.struct("turn", "role", "text").alias(place), "segments", "in_order")
               .repartition("conv_id").sortWithinPartitions("conv_id", place).select("conv_id", "segments", "in_order"))
    return ordered.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                    "loss_sha256 string, formatted_chars long, n_out_of_order long")


class _Reading:
    """What has been read of one conversation."""

    def __init__(self, conv_id: int | None, template: ChatTemplate):
        self.conv_id, self.template = conv_id, template
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = self.n_out_of_order = 0

    def add(self, segments: list[dict], in_order: bool) -> None:
        t, written = self.template, "".join(s["text"] for s in segments)
        role, _, text = written.removeprefix(t.before).partition(t.between)
        text = t.unescaped(text[:text.index(t.after)])
        self.turns.update(f"{t.unescaped_role(role)}\n{text}\n".encode())
        for segment in segments:
            if segment["loss"]:
                trained = t.unescaped(segment["text"])
                self.loss.update(trained.encode())
                self.loss_chars += len(trained)
        self.n_turns += 1
        self.n_out_of_order += not in_order
        self.chars += len(written)

    def row(self) -> dict:
        return {"conv_id": self.conv_id, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(),
                "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.chars,
                "n_out_of_order": self.n_out_of_order}
