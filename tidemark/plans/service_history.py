"""Histories of the services that clients hold, from the message feed.

Both follow the records of a client and service through time.  One client can account for a large
share of the feed, so records are dealt out by time as well (see `operators.ordered`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType, TimestampType

from tidemark.functions.dates import MONTH_FORMAT, strict_date
from tidemark.operators.messages import POSITION
from tidemark.operators.ordered import CHUNK, GROUP, nearest_value, range_chunks, spread_rows, top_per_group
from tidemark.operators.upsert import BUCKET, BUCKETS, bucket_of, register_state_table
from tidemark.sources.catalog import replace_partitions, staged, written
from tidemark.sources.files import read_table, use_utc
from tidemark.streaming.monitors import STATE_SCHEMA, service_events

KEYS = ["client_id", "service_key"]
ORDER = ["event_ts", *POSITION]
#: A record that changes one of these begins a new version.
STATE = ["topic", "soc", "start_date", "expiration_date"]
OPEN_END = "2099-01-01 00:00:00"
HISTORY_SCHEMA = StructType([*STATE_SCHEMA.fields, StructField("opens", BooleanType()), StructField("valid_to", TimestampType())])

ACTIVATED, CANCELLED, RENEWED = (f"subscriber.service.{what}" for what in ("activate", "cancel", "renew"))


def with_versions(records: DataFrame) -> DataFrame:
    """Service records with `opens`, whether a version begins there, and `valid_to`, when the next one does.

    The last version is open-ended.  `records` have one row per broker position.
    """
    # The keys are in GROUP as well, and needn't be shuffled twice.
    chunked = range_chunks(records, KEYS, [F.col(c).asc_nulls_first() for c in ORDER]).drop(*KEYS)
    state, spread = F.struct(*STATE), spread_rows(chunked)

    def opened(rows: DataFrame) -> DataFrame:
        known = nearest_value(rows, spread, ORDER, state, "_before")
        return known.withColumn("opens", ~F.col("_before").eqNullSafe(state)).drop("_before")

    ended = nearest_value(opened(chunked), opened(spread), ORDER, F.when(F.col("opens"), F.col("event_ts")), "_next", after=True)
    return ended.withColumn("valid_to", F.coalesce("_next", F.lit(OPEN_END).cast("timestamp"))).select(
        f"{GROUP}.*", "*").drop("_next", CHUNK, GROUP)


def merge_history(spark: SparkSession, messages: DataFrame, table: str, path: str, buckets: int = 64) -> None:
    """Merge `messages` into the service history in `table`.

    The table keeps every record, not only those that begin a version: one that repeats the state
    before it begins a version of its own once a late record comes between them.  Only buckets of
    clients and services with new records are rewritten, and messages merged before change nothing.
    """
    use_utc(spark)
    register_state_table(spark, table, path, HISTORY_SCHEMA)
    begun = spark.table(table).select(BUCKETS).first()
    buckets = begun[0] if begun else buckets
    columns = [f.name for f in STATE_SCHEMA.fields]
    stored = spark.table(table)
    new = service_events(messages).dropDuplicates(list(POSITION)).join(stored.select(*POSITION), list(POSITION), "left_anti")
    with staged(new.withColumn(BUCKET, bucket_of(KEYS, buckets))) as incoming:
        touched = [row[0] for row in incoming.select(BUCKET).distinct().collect()]
        records = stored.where(F.col(BUCKET).isin(touched)).select(*columns, BUCKET).unionByName(incoming.select(*columns, BUCKET))
        if touched:
            replace_partitions(with_versions(records).withColumn(BUCKETS, F.lit(buckets)), table, rebalance=True)


def history_rows(spark: SparkSession, table: str) -> DataFrame:
    """One row per version of a client's service: the record that began it, and from when to when it held."""
    return spark.table(table).where("opens").select(
        *KEYS, "topic", F.col("partition").cast("int").alias("partition"), "offset", "soc", "start_date", "expiration_date",
        F.col("event_ts").alias("valid_from"), "valid_to")


def outcomes_by_month(messages: DataFrame) -> DataFrame:
    """Per service and month of activation: activations, and whether a cancellation or a renewal came next.

    The next outcome is the earliest cancellation or renewal of the same client and service after the
    activation; a cancellation wins a tie.  Each broker position counts once, producer retries count.
    """
    events = service_events(messages.where(F.col("topic").isin(ACTIVATED, CANCELLED, RENEWED))).dropDuplicates(list(POSITION))
    # What happens at the same time as an activation isn't after it, so it stands before it here.
    rank = F.when(F.col("topic") == CANCELLED, 0).when(F.col("topic") == RENEWED, 1).otherwise(2)
    counted = events.groupBy(*KEYS, "event_ts", rank.alias("kind")).count()
    # Only the first following outcome counts, and cancellations stand before renewals.
    chunked = range_chunks(counted, KEYS, [F.col("event_ts").asc_nulls_first(), F.col("kind").asc_nulls_first()])
    outcome = F.when(F.col("kind") < 2, F.struct("event_ts", "kind"))
    found = nearest_value(chunked, spread_rows(chunked), ["event_ts", "kind"], outcome, "next", after=True).where("kind = 2")
    days = (F.unix_micros("next.event_ts") - F.unix_micros("event_ts")) / F.lit(86_400_000_000)

    def counts(kind: int):
        return F.coalesce(F.sum(F.when(F.col("next.kind") == kind, F.col("count"))), F.lit(0))

    return found.groupBy(F.date_format("event_ts", MONTH_FORMAT).alias("activation_month"), "service_key").agg(
        F.sum("count").alias("activations"), counts(0).alias("cancelled"), counts(1).alias("renewed"),
        F.coalesce(F.sum(F.when(F.col("next").isNull(), F.col("count"))), F.lit(0)).alias("open"),
        (F.sum(F.when(F.col("next.kind") == 0, days * F.col("count"))) / F.sum(F.when(F.col("next.kind") == 0, F.col("count"))))
        .alias("avg_days_to_cancel"))


def activation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How activations of each service and month went on, from the raw messages."""
    use_utc(spark)
    return outcomes_by_month(read_table(spark, data_dir, "broker_messages"))


def held_periods(records: DataFrame) -> DataFrame:
    """client_id, service_key, first_day and last_day of each unbroken time in which a client held a service.

    On a day, the latest record up to its end decides: the client holds the service unless that is a
    cancellation, from its start date to its expiration date.  An invalid date counts as not held, a
    missing expiration as open.  last_day is null while nothing has ended the holding.
    `records` hold the last record of each client, service and `day`, so a client's window has one row a day.
    """
    in_time = Window.partitionBy(*KEYS).orderBy("day")
    start, end = strict_date("start_date"), strict_date("expiration_date")
    usable = (F.col("topic") != CANCELLED) & start.isNotNull() & (F.col("expiration_date").isNull() | end.isNotNull())
    decided = records.withColumn("until", F.date_sub(F.lead("day").over(in_time), 1)).where(usable)
    # `least` and `greatest` pass over nulls, so an open end stays open only if neither limit is known.
    spans = decided.select(*KEYS, F.greatest("day", start).alias("day"), F.least("until", end).alias("last_day"))
    spans = spans.where(F.col("last_day").isNull() | (F.col("day") <= F.col("last_day")))
    before = F.lag("last_day").over(in_time)
    begins = F.coalesce(F.date_add(before, 1) != F.col("day"), F.lit(True))
    numbered = spans.withColumn("begins", begins).withColumn("period", F.count_if("begins").over(in_time))
    return numbered.groupBy(*KEYS, "period").agg(F.min("day").alias("first_day"), F.max_by("last_day", "day").alias("last_day")).drop("period")


def movement_by_day(messages: DataFrame) -> DataFrame:
    """day, service_key, holders, gained, lost: clients holding each service, and those who began or ceased to.

    Days run from the first to the last UTC day with a usable message; a day and service without
    holders and losses has no row.  Repeated messages and the order of arrival change nothing.
    """
    events = service_events(messages).where("event_ts IS NOT NULL").withColumn("day", F.to_date("event_ts"))
    records = written(top_per_group(events, [*KEYS, "day"], ORDER))
    end = F.lit(records.agg(F.max("day")).first()[0]).cast("date")
    steps = F.array(F.struct(F.col("first_day").alias("day"), F.lit(1).alias("gained"), F.lit(0).alias("lost")),
                    F.struct(F.date_add("last_day", 1).alias("day"), F.lit(0).alias("gained"), F.lit(1).alias("lost")))
    moved = held_periods(records).select("service_key", F.inline(steps)).where(F.col("day") <= end).groupBy("service_key", "day").agg(
        F.sum("gained").alias("gained"), F.sum("lost").alias("lost"))
    # One row a day and service from here on; days without movement repeat the holders of the last one with any.
    in_time = Window.partitionBy("service_key").orderBy("day")
    held = moved.withColumn("holders", F.sum(F.col("gained") - F.col("lost")).over(in_time))
    until = F.when(F.col("holders") > 0, F.coalesce(F.date_sub(F.lead("day").over(in_time), 1), end)).otherwise(F.col("day"))
    days = held.withColumn("until", until).select("*", F.explode(F.sequence("day", "until")).alias("on"))

    def on_first(count: str):
        return F.when(F.col("on") == F.col("day"), F.col(count)).otherwise(F.lit(0)).alias(count)

    return days.select(F.col("on").alias("day"), "service_key", "holders", on_first("gained"), on_first("lost"))


def daily_subscriber_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many clients held, gained and lost each service on each day, from the raw messages."""
    use_utc(spark)
    return movement_by_day(read_table(spark, data_dir, "broker_messages"))
