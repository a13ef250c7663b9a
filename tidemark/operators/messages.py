"""Operators over raw broker messages: decoding, parsing, stamping, quality
counts, redelivery and retry detection, and offset bookkeeping.

A broker position is (topic, partition, offset).  The export may deliver one
position several times as identical rows; a producer retry is the same key and
value at a new offset and is a separate record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import DAY_FORMAT, MONTH_FORMAT, SECOND_FORMAT, audit_columns, shifted_second, strict_date
from tidemark.functions.text import client_key, service_key
from tidemark.functions.payload import (PARSED, bad_value_reason, decode_text, is_json_object,
                                        payload_columns, with_parsed)

POSITION = ("topic", "partition", "offset")

# Offsets are cut into blocks of this many for gap search, bounding each window partition.
GAP_BLOCK = 1 << 16


def decode(messages: DataFrame) -> DataFrame:
    """Key and value as text, with the broker position."""
    return messages.select("topic", "partition", "offset",
                           decode_text("key").alias("key_text"), decode_text("value").alias("value_text"))


def parsed_payload(messages: DataFrame, keep: tuple[str, ...] = POSITION) -> DataFrame:
    """Broker columns `keep` plus the five payload fields, one row per message."""
    return with_parsed(messages, *keep).select(*keep, *payload_columns(F.col(PARSED)))


def stamp(messages: DataFrame, clock: str = "timestamp", offset_hours: int = 3) -> DataFrame:
    """Load-time columns of each message, with its broker position."""
    cols = audit_columns(clock, offset_hours)
    return messages.select("topic", "partition", "offset", cols["update_ts"].alias("update_ts"),
                           cols["update_date"].alias("update_date"), cols["update_month"].alias("update_month"))


def datetime_fields(messages: DataFrame, offset_hours: int = 3) -> DataFrame:
    """Message time rendered as second, day and month texts, shifted, and payload dates read strictly."""
    p = F.col(PARSED)
    ok = is_json_object(p)
    ts = F.col("timestamp")
    return with_parsed(messages, "topic", "partition", "offset", "timestamp").select(
        "topic", "partition", "offset",
        F.date_format(ts, SECOND_FORMAT).alias("ts_second"),
        F.date_format(ts, DAY_FORMAT).alias("ts_day"),
        F.date_format(ts, MONTH_FORMAT).alias("ts_month"),
        shifted_second(ts, offset_hours).alias("shifted_ts"),
        strict_date(F.when(ok, p["start_date"])).alias("start_day"),
        strict_date(F.when(ok, p["expiration_date"])).alias("expiration_day"),
    )


def quality_by_topic_day(messages: DataFrame) -> DataFrame:
    """Per topic and UTC day: null, empty, unreadable and soc-less messages and repeated deliveries."""
    p = F.col(PARSED)
    parsed = with_parsed(messages, "topic", "timestamp", "partition", "offset", "value")
    df = parsed.select("topic", F.to_date("timestamp").alias("day"), "partition", "offset",
                       bad_value_reason("value", p).alias("reason"), p["soc"].alias("soc"))
    return df.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("reason") == "null").alias("null_values"),
        F.count_if(F.col("reason") == "empty").alias("empty_values"),
        F.count_if(F.col("reason").isin("not_utf8", "not_json_object")).alias("unreadable"),
        F.count_if(F.col("reason").isNull() & F.col("soc").isNull()).alias("missing_soc"),
        (F.count(F.lit(1)) - F.count_distinct("partition", "offset")).alias("repeated_rows"),
    )


def dedupe_positions(messages: DataFrame) -> DataFrame:
    """One row per broker position; repeated deliveries of a position are identical."""
    return messages.dropDuplicates(list(POSITION))


def producer_retries(messages: DataFrame) -> DataFrame:
    """Groups of byte-identical key and value at two or more offsets of one topic partition.

    Only values the payload parser reads as one JSON object count; repeated
    deliveries of one offset count once.  Values are grouped by their
    SHA-256 digest, so the shuffle carries 32 bytes per message instead of
    the payload (which can hold kilobytes of free text).
    """
    parsed = with_parsed(messages, "topic", "partition", "key", "offset", "value")
    flagged = parsed.select("topic", "partition", "key", "offset", "value",
                            is_json_object(F.col(PARSED)).alias("_readable"))
    readable = flagged.where("_readable").select(
        "topic", "partition", "key", "offset", F.sha2(F.col("value"), 256).alias("_digest"))
    g = readable.groupBy("topic", "partition", "key", "_digest").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count_distinct("offset").alias("offsets"))
    return g.where(F.col("offsets") >= 2).select("topic", "partition", "key", "first_offset", "last_offset",
                                                  "offsets")


def offset_gaps(messages: DataFrame, block: int = GAP_BLOCK) -> DataFrame:
    """Ranges of offsets missing between the first and last offset of each topic partition.

    Offsets are split into fixed blocks so no window partition exceeds `block`
    rows even when one topic partition holds most messages: gaps inside a
    block come from a window over the block, gaps between blocks from a
    window over the per-block minima and maxima, which is `block` times
    smaller.
    """
    pos = messages.select("topic", "partition", "offset").where(F.col("offset").isNotNull()).distinct()
    pos = pos.withColumn("blk", F.floor(F.col("offset") / F.lit(block)))
    w_in = Window.partitionBy("topic", "partition", "blk").orderBy("offset")
    inner = (pos.withColumn("next", F.lead("offset").over(w_in))
             .where(F.col("next") > F.col("offset") + 1)
             .select("topic", "partition", "offset", "next"))
    bounds = pos.groupBy("topic", "partition", "blk").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    w_blk = Window.partitionBy("topic", "partition").orderBy("blk")
    across = (bounds.withColumn("next", F.lead("lo").over(w_blk))
              .where(F.col("next") > F.col("hi") + 1)
              .select("topic", "partition", F.col("hi").alias("offset"), "next"))
    gaps = inner.unionByName(across)
    return gaps.select("topic", "partition", (F.col("offset") + 1).alias("gap_start"),
                       (F.col("next") - 1).alias("gap_end"), (F.col("next") - F.col("offset") - 1).alias("missing"))


def latest_commits(commits: DataFrame) -> DataFrame:
    """Per topic partition, the position of its latest commit.

    Commits with a `sequence` number go by it and come after all without one; those go by
    `committed_at` (ties: the larger position), which clocks that differ can put in a wrong order.
    """
    order = [c for c in ("sequence", "committed_at", "next_offset") if c in commits.columns]
    return commits.groupBy("topic", "partition").agg(F.max(F.struct(*order))["next_offset"].alias("committed_offset"))


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Per topic partition of the messages: committed position, end offset and records pending.

    The latest commit per partition (one row per broker partition) is
    broadcast after a row count, so the messages are not shuffled to meet it.
    """
    pos = messages.select("topic", "partition", "offset")
    j = pos.join(latest_commits(commits), on=["topic", "partition"], how="left")
    pending = F.when(F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset")),
                     F.col("offset"))
    return j.groupBy("topic", "partition").agg(
        F.first("committed_offset", ignorenulls=True).alias("committed_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.count_distinct(pending).alias("pending"),
    )


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct records, rows and message time range."""
    return messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count_distinct("offset").alias("records"), F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"),
    )


def approx_clients_per_day(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-null keys per UTC day of message time (HyperLogLog++)."""
    return messages.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.approx_count_distinct("key", rsd).cast("double").alias("approx_clients"))


def messages_from_position(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Messages at or after their partition's latest committed position (all, without a commit)."""
    j = messages.join(latest_commits(commits), on=["topic", "partition"], how="left")
    keep = F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset"))
    return j.where(keep).drop("committed_offset")


def next_positions(selected: DataFrame, committed_at: Column, sequence: int) -> DataFrame:
    """New commit rows: per consumed topic partition, its largest selected offset plus one."""
    return selected.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset")).select(
        "topic", "partition", "next_offset", committed_at.alias("committed_at"), F.lit(sequence).cast("bigint").alias("sequence"))


def events_by_topic_day(messages: DataFrame) -> DataFrame:
    """Per UTC day of message time, topic and normalised service: messages, records and clients.

    messages counts rows (repeated deliveries included), records distinct
    broker positions, clients distinct trimmed payload client ids.  A null
    service key (unreadable or missing service) is its own group.
    """
    parsed = with_parsed(messages, "topic", "partition", "offset", F.to_date("timestamp").alias("day"))
    parsed = parsed.select("topic", "partition", "offset", "day", *payload_columns(F.col(PARSED)))
    df = parsed.select("day", "topic", "partition", "offset", service_key("service").alias("service_key"),
                       client_key("client_id").alias("client"))
    return df.groupBy("day", "topic", "service_key").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("partition", "offset").alias("records"),
        F.count_distinct("client").alias("clients"))
