"""Serialize conversations as canonical JSON records of bounded length."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmfold.joins.skew import join_lookup
from firmfold.llm.chat.linking import POSITION_COLUMNS, link_tool_calls
from firmfold.llm.chat.schemas import Schema
from firmfold.storage.scratch import materialize

_SEGMENT = ["conv_id", "segment"]


def format_conversations(
    turns: DataFrame,
    tools: Mapping[str, Schema],
    *,
    segment_turns: int = 1_024,
    piece_messages: int = 4_096,
) -> DataFrame:
    """Aggregate conversation turns into canonical JSON training records.

    A record is ``{"messages":[...]}`` with the messages from ``link_tool_calls`` sorted by position
    and then by text. Duplicate rows are removed. ``problems`` lists the distinct problems across
    the messages, so a record with none is valid for training.

    A typical conversation produces one record, with segment and piece 0. To avoid having to fit a
    whole conversation in one task, a new segment starts every ``segment_turns`` turn numbers, and
    each segment is split into pieces of about ``piece_messages`` messages. Null turns sort first in
    segment 0. Empty input produces no rows. Message text is shuffled once.

    Returns:
        Rows of ``conv_id``, ``segment``, ``piece``, ``record``, ``messages`` (the message count)
        and ``problems``.
    """
    segment = F.coalesce(F.floor(F.col("turn") / segment_turns), F.lit(0))
    messages = link_tool_calls(turns, tools).withColumn("segment", segment)
    overflow = materialize(_find_overflow_positions(messages, piece_messages))
    message_index = F.col("before") + F.pmod(F.xxhash64("message"), F.col("count"))
    piece = F.coalesce(F.floor(message_index / piece_messages), F.lit(0)).alias("piece")
    grouped = (
        join_lookup(
            messages, overflow, [*_SEGMENT, *POSITION_COLUMNS], "left", nulls_match=True
        )
        .groupBy(*_SEGMENT, piece)
        .agg(
            F.sort_array(
                F.collect_set(F.struct(*POSITION_COLUMNS, "message", "problems"))
            ).alias("all")
        )
    )
    record = F.concat(
        F.lit('{"messages":['), F.array_join("all.message", ","), F.lit("]}")
    )
    return grouped.select(
        *_SEGMENT,
        "piece",
        record.alias("record"),
        F.size("all").alias("messages"),
        F.sort_array(F.array_distinct(F.flatten("all.problems"))).alias("problems"),
    )


def _find_overflow_positions(messages: DataFrame, piece_messages: int) -> DataFrame:
    """Return the positions that extend beyond a segment's first piece.

    ``count`` is the number of messages at a position, and ``before`` is the number preceding it.
    """
    running_total = F.sum("count").over(
        Window.partitionBy(*_SEGMENT).orderBy(*POSITION_COLUMNS)
    )
    position_counts = messages.groupBy(*_SEGMENT, *POSITION_COLUMNS).count()
    offsets = position_counts.withColumn("before", running_total - F.col("count"))
    return offsets.filter(F.col("before") + F.col("count") > piece_messages)
