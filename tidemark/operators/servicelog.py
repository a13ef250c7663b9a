"""Operators over the ingested service log (one row per ingested message,
partitioned by update_month and update_date).

Service names are compared by their normalised key and clients by their
trimmed id (see `tidemark.functions.text`).  Dates inside the payload are
texts and only count when they parse strictly as 'yyyy-MM-dd'.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import strict_date
from tidemark.functions.text import client_key, service_key
from tidemark.operators.ordered import neighbour_changes, top_per_group

PAYLOAD_DATES = ("start_date", "expiration_date")


def with_keys(log: DataFrame) -> DataFrame:
    """Add `service_key` and `client` (trimmed client id) to log rows."""
    return log.withColumn("service_key", service_key("service")).withColumn("client", client_key("client_id"))


def spelling_variants(log: DataFrame) -> DataFrame:
    """Every raw service spelling under its normalised key, with its row count."""
    return (log.where(F.col("service").isNotNull())
            .groupBy(service_key("service").alias("service_key"), F.col("service"))
            .agg(F.count(F.lit(1)).alias("rows")))


def daily_volume_by_service(log: DataFrame) -> DataFrame:
    """Rows and distinct clients per load day and service key (null key is a group)."""
    df = with_keys(log)
    return df.groupBy("update_date", "service_key").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("client").alias("clients"))


def latest_state(log: DataFrame) -> DataFrame:
    """The most recent record per (client, service key).

    Newest update_ts wins, then the greatest start_date, expiration_date and
    soc (code point order, nulls last).  A top-1 per group, pre-reduced in
    each map task, so a hot client does not overload one reducer.
    """
    df = with_keys(log).where(F.col("client").isNotNull() & F.col("service_key").isNotNull())
    top = top_per_group(df.select(F.col("client").alias("client_id"), "service_key", "update_ts", "start_date",
                                  "expiration_date", "soc"),
                        ["client_id", "service_key"], ["update_ts", "start_date", "expiration_date", "soc"])
    return top.select("client_id", "service_key", "soc", "start_date", "expiration_date", "update_ts")


def active_on(log: DataFrame, day: str | dt.date) -> DataFrame:
    """Services each client held on `day`, judged from the latest record logged up to that day."""
    d = F.lit(str(day)).cast("date")
    state = latest_state(log.where(F.col("update_date") <= F.lit(str(day))))
    s = state.select("client_id", "service_key", strict_date("start_date").alias("start_day"),
                     strict_date("expiration_date").alias("expiration_day"), "expiration_date")
    active = (F.col("start_day").isNotNull() & (F.col("start_day") <= d)
              & (F.col("expiration_date").isNull()
                 | (F.col("expiration_day").isNotNull() & (F.col("expiration_day") >= d))))
    return s.where(active).select("client_id", "service_key", "start_day", "expiration_day")


def expiring_soon(log: DataFrame, day: str | dt.date, window_days: int = 30) -> DataFrame:
    """Clients per service whose current subscription expires within `window_days` after `day`."""
    d = F.lit(str(day)).cast("date")
    s = latest_state(log).select("service_key", strict_date("expiration_date").alias("expiration_day"))
    return (s.where((F.col("expiration_day") >= d) & (F.col("expiration_day") <= F.date_add(d, window_days)))
            .groupBy("service_key", "expiration_day").agg(F.count(F.lit(1)).alias("clients")))


def duration_stats(log: DataFrame) -> DataFrame:
    """Subscription length in days (expiration minus start) per service key."""
    df = with_keys(log).select("service_key", strict_date("start_date").alias("s"),
                               strict_date("expiration_date").alias("e"))
    df = df.where(F.col("service_key").isNotNull() & F.col("s").isNotNull() & F.col("e").isNotNull())
    days = F.datediff("e", "s")
    return df.groupBy("service_key").agg(
        F.count(F.lit(1)).alias("dated_rows"), F.min(days).alias("min_days"), F.max(days).alias("max_days"),
        F.avg(days).alias("avg_days"))


def top_clients(log: DataFrame, n: int = 10) -> DataFrame:
    """The `n` clients with the most records per load day (ties by client text)."""
    counts = with_keys(log).where(F.col("client").isNotNull()).groupBy("update_date", "client").agg(
        F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("update_date").orderBy(F.col("rows").desc(), F.col("client").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select("update_date", "rank", F.col("client").alias("client_id"),
                                                   "rows")


def soc_changes(log: DataFrame) -> DataFrame:
    """How often each client's service code changed per service, in load order.

    Order: update_ts, start_date, expiration_date, soc (ascending, nulls
    first).  Counts and distinct codes are plain aggregations; the neighbour
    comparison runs on range chunks so a very active client is split.
    """
    df = with_keys(log).where(F.col("client").isNotNull() & F.col("service_key").isNotNull()
                              & F.col("soc").isNotNull())
    group = ["client", "service_key"]
    order = [F.col(c).asc_nulls_first() for c in ("update_ts", "start_date", "expiration_date", "soc")]
    totals = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("soc").alias("distinct_socs"),
        F.min("update_ts").alias("first_ts"), F.max("update_ts").alias("last_ts"))
    changes = neighbour_changes(df.select(*group, "update_ts", "start_date", "expiration_date", "soc"),
                                group, order, "soc")
    out = totals.join(changes, on=group, how="inner")
    return out.select(F.col("client").alias("client_id"), "service_key", "records", "distinct_socs",
                      "changes", "first_ts", "last_ts")


def batches_per_day(log: DataFrame) -> DataFrame:
    """Rows per (load month, day, load time): the loads that wrote each partition."""
    return log.groupBy("update_month", "update_date", "update_ts").agg(F.count(F.lit(1)).alias("n"))


def partition_row_counts(log: DataFrame) -> DataFrame:
    """Rows and distinct load times per (update_month, update_date) partition."""
    return batches_per_day(log).groupBy("update_month", "update_date").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("batches"))


def replayed_batches(log: DataFrame) -> DataFrame:
    """Per load day: loads, rows, and rows written after the day's first load."""
    per = batches_per_day(log).groupBy("update_date").agg(
        F.count(F.lit(1)).alias("batches"), F.sum("n").cast("bigint").alias("rows"),
        F.min_by("n", "update_ts").alias("first_rows"))
    return per.select("update_date", "batches", "rows",
                      (F.col("rows") - F.col("first_rows")).cast("bigint").alias("rows_after_first_batch"))


def invalid_dates(log: DataFrame) -> DataFrame:
    """One row per log row and payload date field that is present but not a valid date."""
    fields = F.array(*[F.struct(F.lit(name).alias("field"), F.col(name).alias("bad_value"))
                       for name in PAYLOAD_DATES])
    df = log.select("update_date", "client_id", F.inline(fields))
    return df.where(F.col("bad_value").isNotNull() & strict_date("bad_value").isNull())


def late_arrivals(log: DataFrame, limit_days: int = 7) -> DataFrame:
    """Per load day: dated rows, rows arriving more than `limit_days` after start, and the largest delay."""
    df = log.select("update_date", strict_date("start_date").alias("s")).where(F.col("s").isNotNull())
    delay = F.datediff(F.to_date("update_date"), F.col("s"))
    return df.groupBy("update_date").agg(
        F.count(F.lit(1)).alias("dated_rows"), F.count_if(delay > limit_days).alias("late_rows"),
        F.max(delay).alias("max_delay_days"))


def distinct_clients_per_day(log: DataFrame) -> DataFrame:
    """Rows and distinct trimmed clients per load day."""
    return with_keys(log).groupBy("update_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("client").alias("clients"))


def approx_socs(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct service codes per load month and service key (HyperLogLog++)."""
    df = with_keys(log).where(F.col("service_key").isNotNull())
    return df.groupBy("update_month", "service_key").agg(
        F.approx_count_distinct("soc", rsd).cast("double").alias("approx_socs"))


def dedupe_days(log: DataFrame) -> DataFrame:
    """Each distinct payload of a load day once, with its earliest load time."""
    keys = ["update_month", "update_date", "service", "soc", "expiration_date", "client_id", "start_date"]
    g = log.groupBy(*keys).agg(F.min("update_ts").alias("update_ts"))
    return g.select("service", "soc", "expiration_date", "client_id", "start_date", "update_ts",
                    "update_month", "update_date")
