"""Convert multi-party dialogues into training examples, one from each participant's perspective."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.numbers import trunc_div
from tableferry.llm.words import WHITESPACE_PATTERN
from tableferry.operators.ordering import (
    NearestNonNull,
    RunningSum,
    with_running_aggregates,
)
from tableferry.operators.skew import HotKeys


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as ``start``, its role, a newline, its text, ``end`` and a newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    system_role: str = "system"

    def header(self, role: Column, speaker: Column) -> Column:
        """Build the header that precedes a turn's text, from the perspective of ``speaker``."""
        name = F.concat(
            F.lit("name="),
            self.defused(F.regexp_replace(role, WHITESPACE_PATTERN, "_")),
        )
        chat_role = F.when(role == speaker, "assistant").when(
            role == self.system_role, "system"
        )
        return F.concat(
            F.lit(self.start),
            chat_role.otherwise(F.concat_ws(" ", F.lit("user"), name)),
            F.lit("\n"),
        )

    def defused(self, text: Column) -> Column:
        """Insert a space into each start or end marker in ``text`` to prevent injection of fake turns."""
        for marker in (self.start, self.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text


def render_perspectives(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_chars: int = 1 << 17
) -> DataFrame:
    """Render each dialogue (``conv_id``, ``turn``, ``role``, ``text``) once per participant.

    Every non-system role is a participant. In its own rendering it is the assistant, and the others are users
    named after their roles. Returns ``conv_id``, ``part``, ``speaker``, ``n_turns``, ``text``, ``mask`` and
    ``n_masked_chars``. The loss mask lists the spans to train on (the speaker's texts and their end markers) as code
    point offsets, end exclusive.

    Dialogues are split at turn boundaries into a new ``part`` about every ``part_chars`` characters, so no task holds
    an unbounded dialogue. Every part is rendered for all participants, with an empty mask for those who have no
    turns in it, so each participant's parts cover the full dialogue.

    Turns are ordered by ``turn`` (nulls last), then by role and text, and duplicate rows are dropped. Null text is
    treated as empty, a null role is an unnamed user with no rendering of its own, and null is a valid ``conv_id``.
    Other columns are ignored.
    """
    # Wrap the join key in a struct to make the join null-safe.
    turns = turns.select(F.struct("conv_id").alias("dialogue"), "turn", "role", "text")
    speaker = F.col("speaker")
    speakers = turns.select("dialogue", F.col("role").alias("speaker")).filter(
        speaker != template.system_role
    )
    parts = _chunk_dialogues(turns, template, part_chars)
    perspectives = HotKeys.of(turns, ["dialogue"]).join(
        parts, speakers.distinct(), spread_by=["part"]
    )

    def render_turn(turn: Column) -> Column:
        return F.concat(
            template.header(turn["role"], speaker),
            turn["text"],
            F.lit(f"{template.end}\n"),
        )

    def accumulate_mask(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(template.header(turn["role"], speaker))
        end = start + F.length(turn["text"]) + len(template.end)
        extended_mask = F.array_append(
            acc["mask"], F.struct(start.alias("start"), end.alias("end"))
        )
        mask = F.when(turn["role"] == speaker, extended_mask).otherwise(acc["mask"])
        return F.struct((end + 1).alias("length"), mask.alias("mask"))

    initial_acc = F.struct(F.lit(0), F.array()).cast(
        "struct<length: long, mask: array<struct<start: long, end: long>>>"
    )
    rendered = perspectives.select(
        "dialogue.conv_id",
        "part",
        "speaker",
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("turns", render_turn), "").alias("text"),
        F.aggregate("turns", initial_acc, accumulate_mask)["mask"].alias("mask"),
    )
    n_masked_chars = F.aggregate(
        "mask",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return rendered.withColumn("n_masked_chars", n_masked_chars)


def _chunk_dialogues(
    turns: DataFrame, template: ChatTemplate, part_chars: int
) -> DataFrame:
    sort_columns = ["unnumbered", "turn", "role", "text"]
    escaped_text = template.defused(F.coalesce("text", F.lit("")))
    escaped_turns = turns.select(
        "dialogue",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        "role",
        escaped_text.alias("text"),
    )
    turn_length = (
        F.length(F.concat_ws("", "role", "text"))
        + len(template.start)
        + len(template.end)
    )
    turn = F.struct(*sort_columns)
    turns_with_offsets = with_running_aggregates(
        escaped_turns,
        ["dialogue"],
        sort_columns,
        before={"offset": RunningSum(turn_length), "previous": NearestNonNull(turn)},
    )
    return (
        turns_with_offsets.filter(~turn.eqNullSafe(F.col("previous")))
        .groupBy("dialogue", trunc_div("offset", part_chars).alias("part"))
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    )
