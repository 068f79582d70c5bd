"""Conversations as training text, with the parts to learn marked.

A template names the strings that mark turns, the roles that may follow each
other and the roles to learn from. Turn order is checked by the template's state
machine, and the text comes out in segments, each with its loss flag. Marking
strings inside a message are escaped, so a message can neither end its own turn
nor open another, and the original reads back exactly.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ESCAPE = "\\"
START, BROKEN = "start", "broken"
"""States before the first turn, and after a turn that may not stand where it does."""


@dataclass(frozen=True)
class Template:
    """Marks ``open`` role ``text`` message ``close`` for every turn.

    ``reserved`` are further strings that a tokenizer gives a meaning and that
    no message may bring in. ``follows`` has, for each state, the roles that may
    come next; a role is also the state after its turn. ``last`` are the states
    in which a conversation may end. Marks start with distinct strings of at
    least two characters and hold no backslash.
    """

    open: str = "<|im_start|>"
    text: str = "<|im_sep|>"
    close: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
    learned: tuple[str, ...] = ("assistant",)
    last: tuple[str, ...] = ("assistant",)
    follows: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: MappingProxyType({
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",),
    }))

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.open, self.text, self.close, *self.reserved)


def escaped(text: Column, template: Template) -> Column:
    """``text`` with backslashes doubled and one put into every control string."""
    text = F.replace(text, F.lit(ESCAPE), F.lit(ESCAPE * 2))
    for mark in template.controls:
        text = F.replace(text, F.lit(mark), F.lit(mark[0] + ESCAPE + mark[1:]))
    return text


def unescaped(text: Column) -> Column:
    """What :func:`escaped` was given."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def in_order(turns: Column, template: Template) -> Column:
    """Whether the turns take the template's state machine from its start to an end."""
    steps = [F.lit(x) for state, roles in template.follows.items() for role in roles for x in (f"{state}\n{role}", role)]
    move = lambda state, turn: F.coalesce(F.element_at(F.create_map(*steps), F.concat_ws("\n", state, turn["role"])), F.lit(BROKEN))
    return F.aggregate(turns, F.lit(START), move).isin(*template.last)


def format_conversations(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """``conv_id``, ``segments`` (``text``, ``loss``), ``formatted`` and ``in_order``.

    ``conversations`` has a row per turn: ``conv_id``, ``turn``, ``role``,
    ``text``. Turns go by ``turn``, those with the same number by role and text;
    repeated rows are repeated turns. Null roles and texts count as empty. A
    conversation that breaks the turn order is formatted all the same and
    flagged. Only the message itself of a learned role has its loss flag set. One
    row holds a whole conversation, as that is one training text.
    """
    whole = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    turns = conversations.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", whole("role"), whole("text")))).alias("turns")
    )
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        piece(F.concat(F.lit(template.open), escaped(t["role"], template), F.lit(template.text)), F.lit(False)),
        piece(escaped(t["text"], template), t["role"].isin(*template.learned)),
        piece(F.lit(template.close), F.lit(False)),
    )))
    formatted = turns.select("conv_id", segments.alias("segments"), in_order(F.col("turns"), template).alias("in_order"))
    return formatted.select("conv_id", "segments", F.array_join("segments.text", "").alias("formatted"), "in_order")


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns (``role``, ``text``) that a formatted conversation was made of."""
    quoted = lambda mark: rf"\Q{mark}\E"
    closed = F.split(formatted, quoted(template.close), -1)

    def turn(marked: Column) -> Column:
        parts = F.split(F.substr(marked, F.lit(len(template.open) + 1)), quoted(template.text), 2)
        return F.struct(unescaped(parts[0]).alias("role"), unescaped(parts[1]).alias("text"))

    return F.transform(F.slice(closed, 1, F.size(closed) - 1), turn)


def conversation_digests(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """Per conversation, digests of its turns and of its learned text, read back from what was formatted."""
    read = format_conversations(conversations, template).select(
        "conv_id", "formatted", "in_order", read_turns(F.col("formatted"), template).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "").alias("learned"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "in_order",
    )
