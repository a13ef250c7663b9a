"""Ingestion of broker messages into the service log.

Each message becomes one log row: the five payload fields (null when the
value is not one JSON object), then `update_ts` (the clock cut to the second
and shifted by `offset_hours`), `update_month` and `update_date`.  The log is
partitioned by month, then day.

The stream is stamped before `foreachBatch`, so a retried batch keeps its
load time.  By default every batch is appended (at least once, like a plain
file sink).  With `idempotent=True` each batch lands in its own third-level
partition `load_batch` (stream id plus batch id) written by a dynamic
partition overwrite: a batch replayed after a crash replaces its own output
instead of adding to it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (BinaryType, BooleanType, DateType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from tidemark.functions.dates import partition_values, shifted_second
from tidemark.functions.payload import PARSED, bad_value_reason, payload_columns, with_parsed
from tidemark.functions.text import client_key
from tidemark.operators.messages import POSITION, latest_commits, next_positions
from tidemark.plans.log_maintenance import LOG_PARTITIONS, LOG_SCHEMA
from tidemark.sources.broker import starting_offsets_json
from tidemark.sources.catalog import (add_columns, append, file_names, finish_replacement, overwrite_partitions, register_table,
                                      replace_partitions, session_conf, staged)
from tidemark.streaming.progress import LoadedPositions

LOG_COLUMNS = tuple(f.name for f in LOG_SCHEMA.fields)
BATCH_COLUMN = "load_batch"
#: Stands in BATCH_COLUMN for all batches that were folded into one.
FOLDED = "folded"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: What the log carries of each message's client, if asked to.
CLIENT_FIELDS = [StructField("client_known", BooleanType()), StructField("bon", DoubleType()), StructField("create_date", DateType())]

QUARANTINE_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("value", BinaryType()),
    StructField("reason", StringType()),
])


def dedupe_positions_stream(messages: DataFrame, horizon: str | None = None) -> DataFrame:
    """Drop repeated deliveries of a broker position from a stream.

    Without a horizon every position seen stays in the checkpointed state
    (exact however late a repeat comes; `disk_state` keeps it out of executor
    memory).  With a horizon the state expires behind a watermark on message
    time.
    """
    if horizon is None:
        return messages.dropDuplicates(list(POSITION))
    return messages.withWatermark("timestamp", horizon).dropDuplicatesWithinWatermark(list(POSITION))


def log_rows(messages: DataFrame, clock: Column | str | None = None, offset_hours: int = 3,
             keep: Sequence[str] = (), with_reason: bool = False, more_fields: Sequence[str] = ()) -> DataFrame:
    """Messages (batch or stream) as log rows; `clock` defaults to processing time.

    `keep` broker columns are carried along; `with_reason` adds `_reason`,
    why the value cannot be ingested (null when it can).  `more_fields` of the
    payload follow the five that every log has.
    """
    c = F.current_timestamp() if clock is None else (F.col(clock) if isinstance(clock, str) else clock)
    stamped = messages.select(*messages.columns, shifted_second(c, offset_hours).alias("update_ts"))
    parsed = with_parsed(stamped, *keep, *(["value"] if with_reason and "value" not in keep else []), "update_ts",
                         more_fields=more_fields)
    p = F.col(PARSED)
    extra = [bad_value_reason("value", p).alias("_reason")] if with_reason else []
    return parsed.select(*keep, *extra, *payload_columns(p, more_fields), "update_ts",
                         *[c.alias(name) for name, c in partition_values("update_ts").items()])


def register_log(spark: SparkSession, table: str, path: str, idempotent: bool = False,
                 more: Sequence[StructField] = ()) -> None:
    """Register the log table over `path` (existing files stay) before the first append.

    `more` columns come before the partition columns.  A table that lacks them gets them, with
    nulls in the rows it already has.
    """
    data, parts = LOG_SCHEMA.fields[:-len(LOG_PARTITIONS)], LOG_SCHEMA.fields[-len(LOG_PARTITIONS):]
    if idempotent:
        parts = [*parts, StructField(BATCH_COLUMN, StringType())]
    register_table(spark, table, path, StructType([*data, *more, *parts]), [f.name for f in parts])
    add_columns(spark, table, more)


def read_log(spark: SparkSession, table: str) -> DataFrame:
    """The log's eight columns, whichever layout the table was written with."""
    return spark.table(table).select(*LOG_COLUMNS)


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark keeps in a stream's checkpoint.

    It stays the same across restarts, while a new checkpoint, whose batches are numbered from 0
    again, gets another one even at the same path.
    """
    return spark.read.json(f"{checkpoint.rstrip('/')}/metadata").first()["id"]


def with_client_attributes(rows: DataFrame, clients: DataFrame) -> DataFrame:
    """Log rows with client_known, bon and create_date of the client that their payload names.

    `clients` has one row per client_id, as `plans.backfill.upsert_current` keeps them.  A row names a
    client by its id in plain digits, white space around them aside; no row is added or dropped.
    """
    known = clients.where("client_id IS NOT NULL").select(
        F.col("client_id").cast("string").alias("_client"), F.lit(True).alias("_known"), "bon", "create_date")
    joined = rows.withColumn("_client", client_key("client_id")).join(known, "_client", "left")
    return joined.withColumn("client_known", F.coalesce("_known", F.lit(False))).drop("_client", "_known")


def batch_name(stream: str, batch_id: int) -> str:
    """What exactly-once ingestion calls a batch in BATCH_COLUMN."""
    return f"{stream}-{batch_id:012d}"


class LogBatchWriter:
    """`foreachBatch` callback appending each micro-batch to the log (and quarantine)."""

    def __init__(self, table: str, idempotent: bool, checkpoint: str, quarantine: str | None = None,
                 after_write: Callable[[int], None] | None = None, more: Sequence[str] = (), clients: str | None = None,
                 progress: LoadedPositions | None = None):
        self.table = table
        self.progress = progress
        self.columns = [*LOG_COLUMNS, *more]
        self.clients = clients
        self.idempotent = idempotent
        self.checkpoint = checkpoint
        self.quarantine = quarantine
        self.after_write = after_write

    def _write(self, rows: DataFrame, table: str, batch_id: int) -> None:
        if self.idempotent:
            stream = stream_id(rows.sparkSession, self.checkpoint)
            overwrite_partitions(rows.withColumn(BATCH_COLUMN, F.lit(batch_name(stream, batch_id))), table)
        else:
            append(rows, table)

    def _log(self, rows: DataFrame, batch_id: int) -> None:
        if self.clients is None:
            self._write(rows.select(*self.columns), self.table, batch_id)
            return
        spark = rows.sparkSession
        # The join sends all rows of a client to one task, which sorts them; whatever is larger than a usual task is dealt to several.
        usual = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        with session_conf(spark, spark__sql__adaptive__skewJoin__skewedPartitionFactor="0",
                          spark__sql__adaptive__skewJoin__skewedPartitionThresholdInBytes=usual):
            rows = with_client_attributes(rows, spark.table(self.clients))
            self._write(rows.select(*self.columns), self.table, batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.progress is None:
            self._load(batch, batch_id)
        else:
            stream = stream_id(batch.sparkSession, self.checkpoint)
            name = batch_name(stream, batch_id)
            batch = self.progress.begin(batch, stream, name).persist()
            try:
                self._load(batch, batch_id)
                self.progress.finish(batch, name)
            finally:
                batch.unpersist()
        if self.after_write is not None:
            self.after_write(batch_id)

    def _load(self, batch: DataFrame, batch_id: int) -> None:
        if self.quarantine is None:
            self._log(batch, batch_id)
        else:
            batch = batch.persist()
            try:
                bad = batch.where(F.col("_reason").isNotNull()).select(
                    "topic", "partition", "offset", "value", F.col("_reason").alias("reason"))
                self._write(bad, self.quarantine, batch_id)
                self._log(batch.where(F.col("_reason").isNull()), batch_id)
            finally:
                batch.unpersist()


def ingest(spark: SparkSession, messages: DataFrame, table: str, path: str, checkpoint: str, *,
           clock: str | None = None, offset_hours: int = 3, topics: Sequence[str] | None = None,
           idempotent: bool = False, dedupe: bool = False, dedupe_horizon: str | None = None,
           quarantine_table: str | None = None,
           quarantine_path: str | None = None, trigger: str = "available_now",
           interval: str = "10 seconds", after_write: Callable[[int], None] | None = None,
           more_fields: Sequence[str] = (), clients: str | None = None,
           progress_table: str | None = None, progress_path: str | None = None) -> StreamingQuery:
    """Start the ingestion of a message stream into the log table.

    `messages` is a streaming DataFrame in the broker layout (Kafka or file
    stream).  `topics` keeps only those topics; `dedupe` drops repeated
    deliveries of a broker position, also across restarts (positions live
    in the checkpointed state; with `dedupe_horizon`, e.g. '7 days', state is
    bounded by a watermark on message time and only repeats within that
    horizon are dropped); a quarantine table receives values that are
    null, empty, not UTF-8 or not one JSON object, with the reason, instead
    of the log (written the same way as the log, so also exactly once with
    `idempotent`).  `trigger` is 'available_now' (drain and stop) or
    'processing_time' (always on, every `interval`).  `after_write` is called
    after a batch is written and before it is committed.  `more_fields` of the
    payload become columns, also of a log that began without them.  `clients`
    names a table with one row per client, read anew for every batch, whose
    attributes the log rows then carry (see `with_client_attributes`).  With
    `idempotent`, a progress table keeps what is loaded, so that a stream whose
    checkpoint was lost can begin anew without loading a message twice (see
    `streaming.progress`).
    """
    if progress_table is not None and not (idempotent and progress_path):
        raise ValueError("a progress table needs a path and idempotent batches")
    more = [StructField(name, StringType()) for name in more_fields] + (CLIENT_FIELDS if clients else [])
    register_log(spark, table, path, idempotent, more)
    src = messages
    if topics:
        src = src.where(F.col("topic").isin(list(topics)))
    if dedupe:
        src = dedupe_positions_stream(src, dedupe_horizon)
    keep: list[str] = []
    if quarantine_table is not None:
        if quarantine_path is None:
            raise ValueError("a quarantine table needs a path")
        q_schema, q_parts = QUARANTINE_SCHEMA, []
        if idempotent:
            q_schema = StructType(list(q_schema.fields) + [StructField(BATCH_COLUMN, StringType())])
            q_parts = [BATCH_COLUMN]
        register_table(spark, quarantine_table, quarantine_path, q_schema, q_parts)
        keep = ["topic", "partition", "offset", "value"]
    progress = None
    if progress_table is not None:
        progress, keep = LoadedPositions(spark, progress_table, progress_path, table), keep or list(POSITION)
    stamped = log_rows(src, clock, offset_hours, keep=keep, with_reason=quarantine_table is not None, more_fields=more_fields)
    writer = LogBatchWriter(table, idempotent, checkpoint, quarantine_table, after_write, [f.name for f in more], clients, progress)
    ws = stamped.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    if trigger == "available_now":
        ws = ws.trigger(availableNow=True)
    elif trigger == "processing_time":
        ws = ws.trigger(processingTime=interval)
    else:
        raise ValueError(f"unknown trigger {trigger!r}")
    with disk_state(spark):
        return ws.start()


def last_committed_batch(spark: SparkSession, checkpoint: str) -> int:
    """The number of the last batch whose positions the stream has committed; -1 before the first."""
    return max((int(name) for name in file_names(spark, f"{checkpoint.rstrip('/')}/commits") if name.isdigit()), default=-1)


def fold_batches(spark: SparkSession, table: str, checkpoint: str) -> list[str]:
    """Fold the batch partitions that exactly-once ingestion left under each day into one; return the days.

    Only batches whose positions are committed are folded.  One that a crash left uncommitted stays
    under its own name, so its replay still replaces it.  A fold that is cut short is finished at the next start of
    the ingestion or of a fold.  Don't run it while the stream is writing.
    """
    finish_replacement(spark, table)
    last = f"{stream_id(spark, checkpoint)}-{last_committed_batch(spark, checkpoint):012d}"

    def committed(batch: str) -> bool:
        return batch == FOLDED or last[:-12] <= batch <= last

    batches = [dict(part.split("=", 1) for part in row[0].split("/")) for row in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    found = Counter(batch["update_date"] for batch in batches if committed(batch[BATCH_COLUMN]))
    days = sorted(day for day, n in found.items() if n > 1)
    if days:
        name = F.col(BATCH_COLUMN)
        folded = F.when(name.between(last[:-12], last), FOLDED).otherwise(name)
        rows = spark.table(table).where(F.col("update_date").isin(days)).withColumn(BATCH_COLUMN, folded)
        replace_partitions(rows, table, whole=LOG_PARTITIONS)
    return days


def disk_state(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries started in this block keep their state in RocksDB, on disk: positions seen outgrow memory."""
    return session_conf(spark, spark__sql__streaming__stateStore__providerClass=ROCKSDB)


def drain(query: StreamingQuery) -> None:
    """Wait for a drain-and-stop query, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Schema of the consumer position table.
POSITIONS_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("next_offset", LongType()),
    StructField("committed_at", TimestampType()),
])


def ingest_from_positions(spark: SparkSession, messages: DataFrame, positions_table: str, table: str, path: str,
                          *, clock: str | None = None, offset_hours: int = 3) -> list[tuple[str, int, int]]:
    """Batch ingestion from saved consumer positions, then save the new positions.

    Per topic partition the run reads offsets from its latest commit (all
    offsets without one) up to the largest offset present when the run
    starts; the upper bounds are fixed first, so the rows logged and the
    positions saved agree even if new messages arrive meanwhile.  With
    Kafka, pass a `kafka_batch` started at `saved_start_offsets` so only new
    records are read; the position filter then changes nothing.  New
    positions carry a `sequence` number above all before them, so they count
    however the clocks of earlier runs stood.  Returns them (one per consumed
    topic partition).
    """
    register_log(spark, table, path)
    add_columns(spark, positions_table, [StructField("sequence", LongType())])
    commits = spark.table(positions_table)
    sequence = (commits.agg(F.max("sequence")).first()[0] or 0) + 1
    start = latest_commits(commits)
    bounded = messages.join(start, on=["topic", "partition"], how="left")
    bounded = bounded.where(F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset")))
    with staged(next_positions(bounded, F.current_timestamp(), sequence)) as ends:
        ends_small = ends.select("topic", "partition", "next_offset")
        selected = bounded.join(ends_small, on=["topic", "partition"])
        selected = selected.where(F.col("offset") < F.col("next_offset"))
        append(log_rows(selected, clock, offset_hours), table)
        append(ends, positions_table)
        return [(r.topic, r.partition, r.next_offset) for r in ends.select("topic", "partition", "next_offset").collect()]


def saved_start_offsets(spark: SparkSession, positions_table: str) -> str:
    """startingOffsets JSON for a Kafka batch read resuming at the latest saved positions.

    One entry per topic partition with a commit (a short list, bounded by
    the number of broker partitions).
    """
    rows = latest_commits(spark.table(positions_table)).collect()
    return starting_offsets_json((r.topic, r.partition, r.committed_offset) for r in rows)
