"""Format pairs of conversations for preference training.

A chosen and a rejected conversation share a common prefix of turns, which is rendered once as the prompt. The
remaining turns of each side are rendered as its completion, with a character-level loss mask.

Only built-in Spark expressions are used. The divergence point is found by comparing digests. The texts are shuffled
once, by conversation and part, so no task ever holds more than one part of a conversation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from tillroll.operators.frames import union_by_name
from tillroll.operators.skew import Salting, skew_join
from tillroll.storage.scratch import materialize

_SIDES = ("chosen", "rejected")
_PARTITION_KEYS = ["conv_id", "part"]
_MAX_TURN_SENTINEL = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``opening``, role, ``separator``, text and ``closing``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    unknown_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        return array_join(
            transform(turns, lambda turn: concat(self._head(turn), self._body(turn))),
            "",
        )

    def mask(self, turns: Column) -> Column:
        """Return each trained turn's text and closing as a span. Offsets use lengths, so text can't spoof a turn."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc.end + length(self._head(turn))
            end = start + length(self._body(turn))
            extended_spans = array_append(
                acc.spans, struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn.role.isin(*self.trained_roles), extended_spans).otherwise(
                acc.spans
            )
            return struct(end.alias("end"), spans.alias("spans"))

        initial_state = struct(lit(0), array()).cast(
            "struct<end: long, spans: array<struct<start: long, end: long>>>"
        )
        return aggregate(turns, initial_state, accumulate_spans).spans

    def _head(self, turn: Column) -> Column:
        return concat(lit(self.opening), turn.role, lit(self.separator))

    def _body(self, turn: Column) -> Column:
        return concat(turn.text, lit(self.closing))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Pair two tables of ``conv_id``, ``turn``, ``role`` and ``text`` by conversation and turn number.

    Returns ``conv_id``, ``part``, ``shared_turns``, ``prompt``, the completions ``chosen`` and ``rejected``, a
    ``chosen_mask`` and a ``rejected_mask`` of end-exclusive code point spans, and a ``status``. Prompt and
    completion together form the whole conversation. Turns numbered ``turns_per_part`` or higher go into additional
    parts, which should be concatenated in order. The status is the first that applies:

    * ``unpaired``: the conversation appears in only one table.
    * ``ambiguous``: a table has conflicting rows for one turn number. The minimum by role and SHA-256 is used.
    * ``identical``: the two sides never diverge, so the whole conversation is the prompt.
    * ``untrainable``: a completion has no turn with a trained role.
    * ``ok``.

    Rows are deduplicated. Null text is treated as empty, a null role becomes the template's unknown role, and a
    null turn sorts last in the first part. Rows with a null ``conv_id`` are dropped, and empty input gives empty
    output. Texts are compared and rendered without truncation. Other columns are ignored.
    """
    all_turns = _union_sides(chosen, rejected, template, turns_per_part)
    digests = all_turns.withColumns(
        {side: col(side).dropFields("text") for side in _SIDES}
    )
    parts = (
        _align_turns(all_turns)
        .groupBy(*_PARTITION_KEYS)
        .agg(sort_array(collect_list(struct("place", *_SIDES))).alias("turns"))
    )
    parts = parts.join(
        _find_divergence(_align_turns(digests), template), _PARTITION_KEYS
    )
    divergence = col("fork")
    prompt_turns = F.filter(
        "turns", lambda turn: divergence.isNull() | (turn.place < divergence)
    )
    completion_turns = F.filter("turns", lambda turn: turn.place >= divergence)
    parts = parts.withColumns(
        {
            "shared": prompt_turns.chosen,
            **{side: array_compact(completion_turns[side]) for side in _SIDES},
        }
    )
    return parts.select(
        *_PARTITION_KEYS,
        size("shared").cast("long").alias("shared_turns"),
        template.render(col("shared")).alias("prompt"),
        *(template.render(col(side)).alias(side) for side in _SIDES),
        *(template.mask(col(side)).alias(f"{side}_mask") for side in _SIDES),
        "status",
    )


def _union_sides(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    """Union both tables, adding ``part`` and storing each message in the column named after its side."""
    role = coalesce(col("role").cast("string"), lit(template.unknown_role))
    text = coalesce(col("text").cast("string"), lit(""))
    message = struct(
        role.alias("role"), unhex(sha2(text, 256)).alias("digest"), text.alias("text")
    )
    part = expr(f"greatest(bigint(turn), 0) div {int(turns_per_part)}").alias("part")
    turn = coalesce(col("turn").cast("long"), lit(_MAX_TURN_SENTINEL)).alias("turn")
    side_dfs = [
        _prune_duplicate_turns(
            df.where(col("conv_id").isNotNull()).select(
                "conv_id", part, turn, message.alias(side)
            ),
            side,
        )
        for side, df in zip(_SIDES, (chosen, rejected), strict=True)
    ]
    return union_by_name(*side_dfs)


def _prune_duplicate_turns(turns: DataFrame, side: str) -> DataFrame:
    """For hot ``conv_id`` keys, keep only the min and max message per turn number. No others affect the result."""
    salting = Salting.measure(turns, "conv_id")
    if not salting.hot_keys:
        return turns
    min_max_turns = (
        turns.where(salting.is_hot())
        .groupBy(*_PARTITION_KEYS, "turn")
        .agg(array(F.min(side), F.max(side)).alias(side))
    )
    return union_by_name(
        turns.where(~salting.is_hot()),
        min_max_turns.withColumn(side, explode(array_distinct(side))),
    )


def _align_turns(turns: DataFrame) -> DataFrame:
    """Return one row per turn position (``place``) with both sides' messages, partitioned by conversation and part."""
    is_ambiguous = greatest(*(F.min(side) != F.max(side) for side in _SIDES)).alias(
        "ambiguous"
    )
    grouped_turns = turns.repartition(*_PARTITION_KEYS).groupBy(
        *_PARTITION_KEYS, "turn"
    )
    aligned = grouped_turns.agg(
        *(F.min(side).alias(side) for side in _SIDES), is_ambiguous
    )
    return aligned.withColumn("place", struct("part", "turn"))


def _find_divergence(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return each part with its conversation's ``status`` and ``fork``, the first position where the sides differ."""
    trained_positions = {
        side: when(col(side).role.isin(*template.trained_roles), col("place"))
        for side in _SIDES
    }
    part_stats = turns.groupBy(*_PARTITION_KEYS).agg(
        F.min(when(~col("chosen").eqNullSafe(col("rejected")), col("place"))).alias(
            "first_difference"
        ),
        bool_or("ambiguous").alias("ambiguous"),
        *(count(side).alias(f"{side}_turns") for side in _SIDES),
        *(
            F.max(trained_positions[side]).alias(f"{side}_last_trained")
            for side in _SIDES
        ),
    )
    part_stats = materialize(part_stats, "parts")
    divergence = F.min("first_difference")
    status = (
        when(least(*(F.sum(f"{side}_turns") for side in _SIDES)) == 0, "unpaired")
        .when(bool_or("ambiguous"), "ambiguous")
        .when(divergence.isNull(), "identical")
        .when(
            (F.max("chosen_last_trained") >= divergence)
            & (F.max("rejected_last_trained") >= divergence),
            "ok",
        )
        .otherwise("untrainable")
    )
    conversations = part_stats.groupBy("conv_id").agg(
        divergence.alias("fork"), status.alias("status")
    )
    return skew_join(part_stats.select(*_PARTITION_KEYS), conversations, "conv_id")
