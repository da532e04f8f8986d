"""Format conversations as training text with a loss mask.

A declarative template names the control strings, the turn order and the roles
to learn from. A finite-state machine, whose state is the role that spoke last,
marks turns out of order; every turn is formatted, also those. Each turn gives
three segments, its opening, its text and its closing, with a flag that says
whether the loss counts there.

Control strings inside a text are escaped: `<|` becomes `<\\|`, and a `<`
followed by backslashes and `|` gets one backslash more, so taking one away
restores the text. Null texts and roles are empty. Turns are ordered by number,
those without one last, equal ones by role and text; repeated rows stay. All of
this is DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are written, which role may follow which (`start` is before the first), and who is learned from."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    order: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def segments(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """Rows of conv_id, position (of the turn, from 1), in_order, segment (0 to 2), text and loss."""
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    spoken = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    follows = F.create_map(*[x for state, roles in template.order.items() for x in (F.lit(state), F.array(*map(F.lit, roles)))])
    state = F.lag("role", 1, "start").over(spoken)
    placed = turns.select(
        "conv_id",
        F.row_number().over(spoken).alias("position"),
        F.coalesce(F.array_contains(F.try_element_at(follows, state), F.col("role")), F.lit(False)).alias("in_order"),
        "role",
        "text",
    )
    named = F.replace(escape(F.col("role")), F.lit("\n"), F.lit("<|newline|>"))
    learned = F.col("role").isin(*template.learned)
    parts = F.array(
        F.struct(F.concat(F.lit(template.opening), named, F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(F.col("text")).alias("text"), learned.alias("loss")),
        F.struct(F.lit(template.closing).alias("text"), F.lit(False).alias("loss")),
    )
    return placed.select("conv_id", "position", "in_order", F.posexplode(parts).alias("segment", "part")).select(
        "conv_id", "position", "in_order", "segment", "part.text", "part.loss"
    )


def formatted(parts: DataFrame) -> DataFrame:
    """One row per conversation: its segments in order (text, loss), the whole text and whether all turns were in order."""
    part = F.struct("position", "segment", "text", "loss")
    whole = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(part)).alias("segments"), F.min("in_order").alias("in_order"))
    return whole.withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(text: Column, template: Template = Template()) -> Column:
    """The turns (role, text) written in a formatted text."""
    closed = F.split(text, "\\Q" + template.closing + "\\E", -1)
    turns = F.slice(closed, 1, F.size(closed) - 1)

    def read(turn: Column) -> Column:
        named = F.substring_index(turn, "\n", 1)
        role = F.replace(F.substring(named, F.lit(len(template.opening) + 1), F.length(named)), F.lit("<|newline|>"), F.lit("\n"))
        return F.struct(
            unescape(role).alias("role"),
            unescape(F.substring(turn, F.length(named) + 2, F.length(turn))).alias("text"),
        )

    return F.transform(turns, read)


def conversation_digests(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """What a reader of the formatted conversations finds: turns, text under the loss mask, and their digests."""
    learned = F.filter("segments", lambda part: part["loss"])
    read = formatted(segments(conversations, template)).select(
        "conv_id",
        "in_order",
        F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted"), template).alias("turns"),
        F.array_join(F.transform(learned, lambda part: unescape(part["text"])), "").alias("learned"),
    )
    spoken = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(spoken, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
        "in_order",
    )
