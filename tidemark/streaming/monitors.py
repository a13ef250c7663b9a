"""Live monitors of the message stream, kept as small result tables.

Counts per hour of message time are stateful aggregations without a
watermark, so late messages still count in their own hour; the state holds
one row per hour (and service), which stays small.  Each micro-batch emits
the groups it changed (update mode) and merges them into a result table by
key.  Counts only grow, so a greater count replaces the stored one, also when
a new checkpoint reads the feed again from its start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tidemark.functions.payload import PARSED, bad_value_reason, payload_columns, with_parsed
from tidemark.functions.text import client_key, service_key
from tidemark.streaming.ingest import dedupe_positions_stream, disk_state
from tidemark.operators.upsert import merge_greatest, register_state_table
from tidemark.sources.catalog import session_conf

HOUR = "1 hour"

# State partitions of the hourly monitors: their state is one row per hour (and service), small at any
# data volume, and map-side partial counts keep the shuffle into it small too.
HOURLY_STATE_PARTITIONS = 8


def _start(df: DataFrame, checkpoint: str, writer, trigger: str, interval: str, mode: str = "update",
           state_partitions: int | None = None) -> StreamingQuery:
    ws = df.writeStream.outputMode(mode).foreachBatch(writer).option("checkpointLocation", checkpoint)
    ws = ws.trigger(availableNow=True) if trigger == "available_now" else ws.trigger(processingTime=interval)
    if state_partitions is None:
        return ws.start()
    # the count is fixed in the checkpoint when the query first starts
    with session_conf(df.sparkSession, spark__sql__shuffle__partitions=str(state_partitions)):
        return ws.start()


class _MergeCounts:
    def __init__(self, table: str, keys: list[str], counts: list[str]):
        self.table, self.keys, self.counts = table, keys, counts

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        merge_greatest(batch.sparkSession, self.table, batch, keys=self.keys, order=self.counts, buckets=8)


def hourly_counts(messages: DataFrame) -> DataFrame:
    """Messages per hour of message time and normalised service (null services not counted)."""
    parsed = with_parsed(messages, "timestamp").select("timestamp", payload_columns(F.col(PARSED))[0])
    df = parsed.select("timestamp", service_key("service").alias("service_key"))
    df = df.where(F.col("service_key").isNotNull())
    return df.groupBy(F.window("timestamp", HOUR).start.alias("window_start"), "service_key").agg(
        F.count(F.lit(1)).alias("messages"))


def hourly_quality(messages: DataFrame) -> DataFrame:
    """All and unreadable messages per hour of message time."""
    parsed = with_parsed(messages, "timestamp", "value")
    df = parsed.select("timestamp", bad_value_reason("value", F.col(PARSED)).isNotNull().alias("bad"))
    return df.groupBy(F.window("timestamp", HOUR).start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("bad").alias("unreadable"))


def start_hourly_service_counts(spark: SparkSession, messages: DataFrame, table: str, path: str, checkpoint: str,
                                trigger: str = "available_now", interval: str = "1 minute") -> StreamingQuery:
    """Keep `table` = messages per (hour, service key), updated as the stream advances."""
    schema = StructType([StructField("window_start", TimestampType()), StructField("service_key", StringType()),
                         StructField("messages", LongType())])
    register_state_table(spark, table, path, schema)
    writer = _MergeCounts(table, ["window_start", "service_key"], ["messages"])
    return _start(hourly_counts(messages), checkpoint, writer, trigger, interval,
                  state_partitions=HOURLY_STATE_PARTITIONS)


def start_hourly_quality(spark: SparkSession, messages: DataFrame, table: str, path: str, checkpoint: str,
                         trigger: str = "available_now", interval: str = "1 minute") -> StreamingQuery:
    """Keep `table` = all and unreadable messages per hour, updated as the stream advances."""
    schema = StructType([StructField("window_start", TimestampType()), StructField("messages", LongType()),
                         StructField("unreadable", LongType())])
    register_state_table(spark, table, path, schema)
    writer = _MergeCounts(table, ["window_start"], ["messages", "unreadable"])
    return _start(hourly_quality(messages), checkpoint, writer, trigger, interval,
                  state_partitions=HOURLY_STATE_PARTITIONS)


def start_dedupe(messages: DataFrame, path: str, checkpoint: str, trigger: str = "available_now",
                 interval: str = "1 minute", horizon: str | None = None) -> StreamingQuery:
    """Emit each broker position the first time it is seen, to a Parquet sink at `path`.

    Seen positions live in the checkpointed state, so a repeat is dropped
    however late it arrives, also after a restart (or within `horizon` of
    message time, when given, to bound the state).
    """
    deduped = dedupe_positions_stream(messages, horizon)
    ws = deduped.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    ws = ws.trigger(availableNow=True) if trigger == "available_now" else ws.trigger(processingTime=interval)
    with disk_state(messages.sparkSession):
        return ws.start()


STATE_SCHEMA = StructType([
    StructField("client_id", StringType()), StructField("service_key", StringType()),
    StructField("event_ts", TimestampType()), StructField("topic", StringType()),
    StructField("partition", LongType()), StructField("offset", LongType()),
    StructField("soc", StringType()), StructField("start_date", StringType()),
    StructField("expiration_date", StringType()),
])


class _UpsertState:
    def __init__(self, table: str):
        self.table = table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        merge_greatest(batch.sparkSession, self.table, batch, keys=["client_id", "service_key"],
                       order=["event_ts", "topic", "partition", "offset"],
                       values=["soc", "start_date", "expiration_date"])


def service_events(messages: DataFrame) -> DataFrame:
    """Messages with a usable client and service key, as state candidates."""
    parsed = with_parsed(messages, "timestamp", "topic", "partition", "offset")
    parsed = parsed.select("timestamp", "topic", "partition", "offset", *payload_columns(F.col(PARSED)))
    df = parsed.select(
        client_key("client_id").alias("client_id"), service_key("service").alias("service_key"),
        F.col("timestamp").alias("event_ts"), "topic", F.col("partition").cast("bigint").alias("partition"),
        "offset", "soc", "start_date", "expiration_date")
    return df.where(F.col("client_id").isNotNull() & F.col("service_key").isNotNull())


def start_latest_service_state(spark: SparkSession, messages: DataFrame, table: str, path: str, checkpoint: str,
                               trigger: str = "available_now", interval: str = "1 minute") -> StreamingQuery:
    """Upsert each client's latest message per service key into `table` as batches arrive.

    The greatest message time wins, ties going to the greatest topic,
    partition and offset, so arrival order does not matter and an older
    message never replaces a newer one.
    """
    register_state_table(spark, table, path, STATE_SCHEMA)
    return _start(service_events(messages), checkpoint, _UpsertState(table), trigger, interval, mode="append")


def state_rows(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select("client_id", "service_key", "soc", "start_date", "expiration_date", "event_ts")


def count_rows(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    return spark.table(table).select(*columns)
