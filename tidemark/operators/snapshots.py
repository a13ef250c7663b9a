"""Client snapshot operators: active versions, the latest version per client
and period, version ranking and the checks built on them.

A snapshot row is one version of a client record filed under a period
(`snapshot_month`).  The monthly target keeps, per period and client, the
newest active version: filter first, then rank, so a newer cancelled version
hides nothing.  Versions are ordered by snapshot_timestamp, then bon, then the
month-start create_date, each descending with nulls last (NaN ranks above
every number); null client ids form one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import OPEN_END_DATE, month_start
from tidemark.operators.ordered import ordered_row_number, top_per_group
from tidemark.operators.partitions import restrict_to_periods

# Columns of the monthly target, partition column last.
TARGET_COLUMNS = ("client_id", "bon", "snapshot_timestamp", "create_date", "delete_date", "mondate")

# Version order, most significant first; each is compared descending, nulls last.
VERSION_ORDER = ("snapshot_timestamp", "bon", "create_date")

ACTIVE_FLAG = "0"
CANCELLED_FLAG = "1"


def active_versions(snapshots: DataFrame, periods: Sequence[str] | DataFrame | None = None,
                    period_col: str = "snapshot_month") -> DataFrame:
    """Rows whose cancel flag is exactly '0' (untrimmed; null fails), optionally of some periods.

    `periods` may be a list of values or a calendar DataFrame with one column
    of periods (repeats count once).  Either way the scan gets literals, the
    values or their range, so a source partitioned by period is pruned.
    """
    df = snapshots.where(F.col("is_cancel") == F.lit(ACTIVE_FLAG))
    if periods is None:
        return df
    if isinstance(periods, DataFrame):
        return restrict_to_periods(df, periods, period_col)
    return df.where(F.col(period_col).isin(list(periods)))


def to_target_shape(active: DataFrame, period: Column | str = "snapshot_month",
                    period_name: str = "mondate") -> DataFrame:
    """Map snapshot rows to the target's columns (without delete_date)."""
    p = F.col(period) if isinstance(period, str) else period
    return active.select(
        F.col("record_id").alias("client_id"),
        F.col("bon"),
        F.col("snapshot_timestamp"),
        month_start("create_date").alias("create_date"),
        p.alias(period_name),
    )


def latest_per_client(mapped: DataFrame, period_name: str = "mondate") -> DataFrame:
    """Keep the newest version per (period, client_id) and add the open-ended delete_date.

    A top-1 per group: each map task keeps its best row per group before the
    shuffle, so a hot client cannot overload one reducer.  Exact repeats need
    no separate de-duplication: they tie on every column.
    """
    top = top_per_group(mapped, [period_name, "client_id"], VERSION_ORDER)
    return top.select("client_id", "bon", "snapshot_timestamp", "create_date",
                      F.lit(OPEN_END_DATE).alias("delete_date"), period_name)


def latest_active(snapshots: DataFrame, periods: Sequence[str] | DataFrame | None = None) -> DataFrame:
    """Each client's latest active snapshot per month, shaped like the monthly target."""
    return latest_per_client(to_target_shape(active_versions(snapshots, periods)))


def version_order(cols: Sequence[str] = VERSION_ORDER) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in cols]


def rank_versions(snapshots: DataFrame, periods: Sequence[str] | DataFrame | None = None) -> DataFrame:
    """Number each client's distinct active versions within each period, newest first.

    Repeated mapped rows count once; the full tie-break makes the numbering
    deterministic.  Rows are range-partitioned by (month, client, version
    order), so a client with very many versions is numbered by several tasks.
    """
    mapped = to_target_shape(active_versions(snapshots, periods)).distinct()
    ranked = ordered_row_number(mapped, ["mondate", "client_id"], version_order())
    return ranked.select("mondate", "client_id", "bon", "snapshot_timestamp", "create_date", "rank")


def timestamp_ties(snapshots: DataFrame) -> DataFrame:
    """Client months whose newest active versions share the newest timestamp.

    Counts distinct mapped versions per (month, client, timestamp), then keeps
    the count at the greatest non-null timestamp.  Both steps are aggregations
    with map-side combine.
    """
    mapped = to_target_shape(active_versions(snapshots), period_name="snapshot_month")
    per_ts = (mapped.where(F.col("snapshot_timestamp").isNotNull())
              .groupBy("snapshot_month", "client_id", "snapshot_timestamp")
              .agg(F.count_distinct(F.struct("bon", "create_date")).alias("versions")))
    newest = per_ts.groupBy("snapshot_month", "client_id").agg(
        F.max("snapshot_timestamp").alias("newest_timestamp"),
        F.max_by("versions", "snapshot_timestamp").alias("tied_rows"))
    return newest.where(F.col("tied_rows") >= 2).select(
        "snapshot_month", "client_id", "newest_timestamp", F.col("tied_rows").cast("bigint"))


def cancellation_counts(snapshots: DataFrame) -> DataFrame:
    """Per snapshot month: cancelled versions and clients, and versions with an odd flag."""
    flag = F.col("is_cancel")
    cancelled = flag == F.lit(CANCELLED_FLAG)
    odd = flag.isNull() | ~flag.isin(ACTIVE_FLAG, CANCELLED_FLAG)
    return snapshots.groupBy("snapshot_month").agg(
        F.count_if(cancelled).alias("cancelled_rows"),
        F.count_distinct(F.when(cancelled, F.col("record_id"))).alias("cancelled_clients"),
        F.count_if(odd).alias("odd_flag_rows"),
    )


def late_versions(snapshots: DataFrame) -> DataFrame:
    """Per snapshot month, versions whose timestamp lies outside the month they are filed under."""
    start = F.try_to_date(F.col("snapshot_month"), "yyyy-MM-dd")
    begin = F.to_timestamp_ntz(start)
    end = F.to_timestamp_ntz(F.add_months(start, 1))
    ts = F.col("snapshot_timestamp")
    return snapshots.groupBy("snapshot_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ts >= end).alias("after_month"),
        F.count_if(ts < begin).alias("before_month"),
        F.count_if(ts.isNull()).alias("no_timestamp"),
    )


def came_late() -> Column:
    """Whether a version's timestamp lies after the month it is filed under; false without a timestamp or a valid month."""
    end = F.to_timestamp_ntz(F.add_months(F.trunc(F.try_to_date("snapshot_month", "yyyy-MM-dd"), "month"), 1))
    return F.coalesce(F.col("snapshot_timestamp") >= end, F.lit(False))


def latest_cancelled(snapshots: DataFrame) -> DataFrame:
    """Client months whose newest version is cancelled while an active version exists.

    Among rows flagged exactly '0' or '1', the newest is chosen by timestamp,
    bon and raw create_date (descending, nulls last), a cancelled row winning a
    full tie.  One grouped max over that ordered tuple finds it.
    """
    rows = snapshots.where(F.col("record_id").isNotNull() & F.col("is_cancel").isin(ACTIVE_FLAG, CANCELLED_FLAG))
    is_cancelled = F.col("is_cancel") == F.lit(CANCELLED_FLAG)
    is_active = F.col("is_cancel") == F.lit(ACTIVE_FLAG)
    g = rows.groupBy("snapshot_month", "record_id").agg(
        F.max(F.struct("snapshot_timestamp", "bon", "create_date", is_cancelled.alias("cancelled"))).alias("_top"),
        F.max(F.when(is_active, F.col("snapshot_timestamp"))).alias("active_ts"),
        F.max(is_active).alias("has_active"),
    )
    return g.where(F.col("_top.cancelled") & F.col("has_active")).select(
        "snapshot_month",
        F.col("record_id").alias("client_id"),
        F.col("_top.snapshot_timestamp").alias("cancelled_ts"),
        F.col("active_ts"),
    )


def balance_quantiles(snapshots: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of active balances per snapshot month.

    Repeated rows count; null and NaN balances do not.  The rank error is at
    most 1/`accuracy` and every answer is a balance of the month.
    """
    bon = F.col("bon")
    df = snapshots.where((F.col("is_cancel") == F.lit(ACTIVE_FLAG)) & bon.isNotNull() & ~F.isnan(bon))
    q = F.percentile_approx("bon", [0.5, 0.9, 0.99], accuracy)
    return df.groupBy("snapshot_month").agg(q.alias("_q")).select(
        "snapshot_month", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
