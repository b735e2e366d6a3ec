"""Render dialogues as training examples, once from each participant's perspective."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    isnull,
    lead,
    length,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from reelmatch.functions.lists import bind
from reelmatch.llm.tables import materialize_step, text_or_empty
from reelmatch.operators.ranking import with_row_number
from reelmatch.operators.skew import balanced_join, anti_join, semi_join

TURNS_PER_PART = 128
UNKNOWN_SPEAKER = "unknown"

_ORDER = ("is_late", "turn", "speaker", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: `start`, role and name, a newline, the text, `end` and another newline.

    Special tokens inside a text or name are replaced with `placeholder` to prevent turn injection.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    placeholder: str = "\ufffd"

    def escaped(self, text: Column) -> Column:
        token_pattern = f"{re.escape(self.start)}|{re.escape(self.end)}"
        return regexp_replace(text, token_pattern, re.escape(self.placeholder))

    def header(self, message: Column) -> Column:
        name = concat(
            lit("name="), regexp_replace(self.escaped(message["name"]), r"\s", "_")
        )
        return concat(lit(self.start), concat_ws(" ", message["role"], name), lit("\n"))

    def body(self, message: Column) -> Column:
        return concat(message["content"], lit(self.end))


def render_perspectives(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    system_roles: Sequence[str] = ("system",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each dialogue once per participant, from rows of `conv_id, turn, role, text`.

    `role` identifies the speaker. The `perspective` participant becomes the assistant, the others
    become named users, and messages from `system_roles` remain system messages. `loss_spans` holds
    the code point ranges of `text` to train on: the assistant's content, including its end tokens.
    `loss_mask` flags which of the `n_messages` messages are training targets.

    A dialogue with up to `turns_per_part` messages yields one row per participant, regardless of
    its turn numbers. Longer dialogues are split into chunks of that many messages, indexed by a
    zero-based `part`. Each later part starts with `n_context` context messages that are excluded
    from the loss: all earlier system messages and the most recent participant message. Excluding
    that context, each part starts at its `first_turn` and the parts concatenate to the full
    dialogue. Individual messages are never split or truncated.

    Rows are deduplicated on all four columns. Ties on `turn` are broken by speaker and text, and
    null turns sort last. A null role maps to the speaker `unknown`, null text is treated as empty,
    and rows with a null id form one dialogue. Empty input and dialogues with only system messages
    have no participants and produce no rows.
    """
    messages = turns.select(
        # Wrap the id in a struct to make the join key null-safe.
        struct("conv_id").alias("dialogue"),
        isnull("turn").alias("is_late"),
        col("turn").cast("long"),
        coalesce("role", lit(UNKNOWN_SPEAKER)).alias("speaker"),
        text_or_empty().alias("text"),
    )
    long_dialogues = _find_long_dialogues(messages, turns_per_part)
    full_views = _build_full_views(
        anti_join(messages, long_dialogues, ["dialogue"]), system_roles
    )
    chunked_views = _build_chunked_views(
        semi_join(messages, long_dialogues, ["dialogue"]), system_roles, turns_per_part
    )
    views = full_views.unionByName(chunked_views)

    def to_chat_message(message: Column) -> Column:
        role = (
            when(message["speaker"].isin(*system_roles), "system")
            .when(message["speaker"] == col("perspective"), "assistant")
            .otherwise("user")
        )
        return struct(
            role.alias("role"),
            when(role == "user", message["speaker"]).alias("name"),
            template.escaped(message["text"]).alias("content"),
            message["is_context"].alias("is_context"),
        )

    rendered = bind(
        transform("said", to_chat_message), lambda view: _render(view, template)
    )
    return views.withColumn("rendered", rendered).select(
        "dialogue.conv_id", "perspective", "first_turn", "part", "rendered.*"
    )


def _find_long_dialogues(messages: DataFrame, limit: int) -> DataFrame:
    """Find dialogues with more than `limit` distinct messages, without shuffling the text."""
    digests = messages.select("dialogue", "turn", "speaker", unhex(sha2("text", 256)))
    counts = digests.distinct().groupBy("dialogue").count()
    # Materialize so the planner knows the size and can broadcast a small result to avoid
    # shuffling the text.
    return materialize_step(
        counts.filter(col("count") > limit).select("dialogue"), "long-dialogues"
    )


def _build_full_views(messages: DataFrame, system_roles: Sequence[str]) -> DataFrame:
    """Return each dialogue as a single part, with one row per `perspective`."""
    parts = _collect_messages(
        messages.withColumns({"part": lit(0), "is_context": lit(False)})
    )
    speakers = array_distinct("said.speaker")
    participants = F.filter(speakers, lambda speaker: ~speaker.isin(*system_roles))
    return parts.withColumn("perspective", explode(participants))


def _build_chunked_views(
    messages: DataFrame, system_roles: Sequence[str], size: int
) -> DataFrame:
    """Split dialogues into parts of `size` messages plus context, once per `perspective`."""
    is_system = col("speaker").isin(*system_roles)
    numbered = with_row_number(messages.distinct(), ["dialogue", *_ORDER])
    bounds = numbered.groupBy("dialogue").agg(
        F.min("row_no").alias("start"),
        expr(f"(count(*) - 1) DIV {size}").alias("last_part"),
    )
    chunked = balanced_join(
        numbered, materialize_step(bounds, "dialogue-bounds"), ["dialogue"]
    )
    chunked = chunked.withColumn("part", expr(f"(row_no - start) DIV {size}"))

    # Carry each part's last participant message forward as context, up to and including the next
    # part that has a participant message.
    next_reply_part = lead("part").over(Window.partitionBy("dialogue").orderBy("part"))
    prompts = (
        chunked.filter(~is_system)
        .groupBy("dialogue", "part", "last_part")
        .agg(F.max("row_no").alias("row_no"))
        .select("row_no", coalesce(next_reply_part, "last_part").alias("until"))
    )
    end_part = when(is_system, col("last_part")).otherwise(coalesce("until", "part"))
    with_context = (
        chunked.join(prompts, "row_no", "left")
        .select(
            "dialogue",
            *_ORDER,
            posexplode(sequence("part", end_part)).alias("at", "part"),
        )
        .withColumn("is_context", col("at") > 0)
    )
    speakers = numbered.filter(~is_system).select(
        "dialogue", col("speaker").alias("perspective")
    )
    return balanced_join(
        _collect_messages(with_context),
        speakers.distinct(),
        ["dialogue"],
        like=numbered,
    )


def _collect_messages(messages: DataFrame) -> DataFrame:
    """Return `first_turn` and the sorted, distinct messages (`said`) for each `dialogue, part`."""
    return messages.groupBy("dialogue", "part").agg(
        F.min(when(~col("is_context"), col("turn"))).alias("first_turn"),
        sort_array(collect_set(struct(*_ORDER, "is_context"))).alias("said"),
    )


def _render(messages: Column, template: ChatTemplate) -> Column:
    def render_message(message: Column) -> Column:
        return concat(template.header(message), template.body(message), lit("\n"))

    def is_training_target(message: Column) -> Column:
        return (message["role"] == "assistant") & ~message["is_context"]

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + length(template.header(message))
        end = start + length(template.body(message))
        spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(is_training_target(message), spans).otherwise(acc["spans"])
        return struct((end + 1).alias("length"), spans.alias("spans"))

    initial_state = struct(lit(0), array()).cast(
        "struct<length: long, spans: array<struct<start: long, end: long>>>"
    )
    return struct(
        F.size(messages).cast("long").alias("n_messages"),
        array_join(transform(messages, render_message), "").alias("text"),
        aggregate(messages, initial_state, accumulate_spans)["spans"].alias(
            "loss_spans"
        ),
        transform(messages, is_training_target).alias("loss_mask"),
        F.size(array_remove(messages["is_context"], False))
        .cast("long")
        .alias("n_context"),
    )
