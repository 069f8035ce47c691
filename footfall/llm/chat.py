"""Convert multi-party conversations to training examples using only built-in Spark functions.

Each conversation is rendered in ChatML once per participant, with that participant as the assistant
and all others as named users. The loss mask covers the assistant's message text and the end marker
that follows it.

    <|im_start|>user name=ann
    Lunch?<|im_end|>
    <|im_start|>assistant
    Yes.<|im_end|>
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import datasets
from footfall.llm.arrays import cumulative_sum
from footfall.llm.batches import sanitize_text
from footfall.operators.grouping import summarize
from footfall.operators.lookup import lookup_join
from footfall.operators.ordering import running_totals
from footfall.scratch import Snapshot, materialize

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"

# Added to each message's text length when computing part sizes.
MESSAGE_OVERHEAD = 64


def rotate_perspectives(messages: DataFrame, part_size: int = 1 << 20) -> DataFrame:
    """Render ``messages`` (``conv_id``, ``turn``, ``role``, ``text``) for each participant.

    ``role`` identifies the speaker. Every role except 'system' is a participant; system messages
    keep their role in every view. Returns ``conv_id``, ``participant``, ``part``, ``n_messages``,
    ``text`` and ``mask``, the half-open code point spans (``start``, ``end``) of ``text`` to train on.

    Conversations are split at message boundaries into parts of about ``part_size`` characters to
    bound task memory. ``part`` increases from 0, and concatenating the parts gives the full view.

    Messages are ordered by ``turn`` (nulls last), then role and text hash. Duplicate rows are kept.
    Null text is treated as empty, a null role is rendered as user 'unknown' but is not a
    participant, and rows with a null ``conv_id`` form one conversation. Special tokens in a message
    are escaped with a space to prevent turn injection. Empty input and conversations without
    participants produce no rows. Other columns are ignored.
    """
    text = _escape_special_tokens(sanitize_text("text"))
    sort_key = F.struct(F.isnull("turn"), "turn", "role", F.unhex(F.md5(text)))
    message = F.struct(sort_key.alias("place"), "role", text.alias("text"))
    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = messages.select(
        F.struct("conv_id").alias("conversation"), message.alias("message")
    )
    sized_df = keyed_df.withColumn(
        "size", F.length("message.text").cast("long") + MESSAGE_OVERHEAD
    )
    totals_df = summarize(sized_df, ["conversation"], total="sum(size)")
    oversized = Snapshot(
        totals_df.filter(F.col("total") > part_size).select("conversation")
    )

    views_df = _build_single_part_views(
        lookup_join(sized_df, oversized, ["conversation"], "anti")
    )
    if not oversized.rows.isEmpty():
        multipart_df = _build_multipart_views(
            lookup_join(sized_df, oversized, ["conversation"], "semi"), part_size
        )
        views_df = views_df.unionByName(multipart_df)
    return _render_views(views_df.filter(F.col("participant") != SYSTEM))


def _build_single_part_views(df: DataFrame) -> DataFrame:
    """Build single-part views in one shuffle, deriving participants from the collected messages."""
    participant = F.explode(F.array_distinct("messages.role"))
    return _collect_messages(df.withColumn("part", F.lit(0))).withColumn(
        "participant", participant
    )


def _build_multipart_views(df: DataFrame, part_size: int) -> DataFrame:
    # Materialize so the tie-breaker id for duplicate rows is stable across task retries.
    sort_columns = {
        "place": F.col("message.place"),
        "copy": F.monotonically_increasing_id(),
    }
    numbered_df = materialize(df.withColumns(sort_columns))
    cumulative_df = running_totals(
        numbered_df, ["size"], ["conversation"], list(sort_columns)
    )
    part = F.expr(f"int((size_so_far - size) div {part_size:d})")
    participants_df = numbered_df.selectExpr(
        "conversation", "message.role AS participant"
    ).distinct()
    return lookup_join(
        _collect_messages(cumulative_df.withColumn("part", part)),
        participants_df,
        ["conversation"],
    )


def _collect_messages(df: DataFrame) -> DataFrame:
    return summarize(
        df, ["conversation", "part"], messages="sort_array(collect_list(message))"
    )


def _render_views(views_df: DataFrame) -> DataFrame:
    def is_assistant(message: Column) -> Column:
        return message.role == F.col("participant")

    def render_message(message: Column) -> Column:
        name = F.regexp_replace(
            F.coalesce(message.role, F.lit(UNKNOWN_SPEAKER)), r"[\s<|>]", "_"
        )
        header = F.when(message.role == SYSTEM, SYSTEM).when(
            is_assistant(message), "assistant"
        )
        header = header.otherwise(F.concat(F.lit("user name="), name))
        return F.concat(
            F.lit(START), header, F.lit("\n"), message.text, F.lit(f"{END}\n")
        )

    def get_mask_span(message: Column, end_offset: Column) -> Column:
        end = end_offset - 1
        start = end - len(END) - F.length(message.text)
        return F.when(
            is_assistant(message), F.struct(start.alias("start"), end.alias("end"))
        )

    end_offsets = cumulative_sum(
        F.transform("written", lambda rendered: F.length(rendered))
    )
    return views_df.withColumn(
        "written", F.transform("messages", render_message)
    ).select(
        "conversation.conv_id",
        "participant",
        "part",
        F.size("messages").alias("n_messages"),
        F.array_join("written", "").alias("text"),
        F.array_compact(F.zip_with("messages", end_offsets, get_mask_span)).alias(
            "mask"
        ),
    )


def _escape_special_tokens(text: Column) -> Column:
    return F.replace(text, F.lit("<|im_"), F.lit("< |im_"))


ROTATED_CONVERSATIONS_SQL = r"""
WITH said AS (
    SELECT conv_id, turn, role, replace(coalesce(text, ''), '<|im_', '< |im_') AS text
    FROM conversations
), messages AS (
    SELECT *, row_number() OVER in_order AS place,
           ((sum(length(text) + 64) OVER in_order - length(text) - 64) // 1048576)::INT AS part
    FROM said
    WINDOW in_order AS (
        PARTITION BY conv_id ORDER BY turn NULLS LAST, role NULLS FIRST, md5(text)
        ROWS UNBOUNDED PRECEDING
    )
), views AS (
    SELECT m.*, participant,
           '<|im_start|>' || CASE role WHEN 'system' THEN 'system' WHEN participant THEN 'assistant'
               ELSE 'user name=' || regexp_replace(coalesce(role, 'unknown'), '[\s\v<|>]', '_', 'g')
           END || chr(10) || text || '<|im_end|>' || chr(10) AS written
    FROM messages m
    JOIN (SELECT DISTINCT conv_id, role AS participant FROM said WHERE role != 'system') p
      ON m.conv_id IS NOT DISTINCT FROM p.conv_id
), placed AS (
    SELECT *, sum(length(written))
                  OVER (PARTITION BY conv_id, participant, part ORDER BY place) - 1 AS until
    FROM views
)
SELECT conv_id, participant, part, count(*)::INT AS n_messages,
       string_agg(written, '' ORDER BY place) AS text,
       coalesce(
           string_agg((until - length(text || '<|im_end|>')) || ':' || until, ',' ORDER BY place)
           FILTER (role = participant), '') AS mask
FROM placed
GROUP BY conv_id, participant, part
"""


def rotated_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with the mask formatted as ``start:end,...``."""
    views_df = rotate_perspectives(datasets.conversations(spark, data_dir))
    spans = F.transform("mask", lambda span: F.concat_ws(":", span.start, span.end))
    return views_df.withColumn("mask", F.array_join(spans, ","))
