"""Incremental backfill of a period-partitioned client table from snapshots.

For every requested period (month or day) that the target does not hold yet,
the job appends each client's latest active snapshot of that period as a new
partition.  Periods already holding at least one row are skipped and never
rewritten, so the job is safe to re-run; a period without active snapshots
writes nothing and is tried again next time.

Only short lists reach the driver: the requested periods and those missing.
Their range prunes the source scan, and one job computes all periods of a
chunk (the window is keyed by period and client).  Long period lists run in
chunks, each committed before the next, so a restart resumes with the
unfinished chunks.  A commit that is cut short is finished at the next start,
so no period stays half loaded.

One writer per target at a time: the check for missing periods and the
append are not atomic together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, LongType, StringType, StructField, StructType,
                               TimestampNTZType, TimestampType)

from tidemark.functions.dates import DAY_FORMAT, previous_month_start
from tidemark.operators import partitions, snapshots
from tidemark.operators.upsert import merge_greatest, register_state_table
from tidemark.sources.catalog import append, clear_partition, register_table, replace_partitions, written

#: Session options under which Hive before 4.0 can read what is written.
LEGACY_PARQUET = {"spark__sql__parquet__writeLegacyFormat": "true", "spark__sql__parquet__outputTimestampType": "INT96"}


def target_schema(period_col: str = "mondate", legacy_parquet: bool = False) -> StructType:
    """Schema of the backfilled client table, partition column last.

    INT96, the only timestamp that older Hive reads, exists for instants alone, so a legacy table holds those.
    """
    return StructType([
        StructField("client_id", LongType()),
        StructField("bon", DoubleType()),
        StructField("snapshot_timestamp", TimestampType() if legacy_parquet else TimestampNTZType()),
        StructField("create_date", DateType()),
        StructField("delete_date", StringType()),
        StructField(period_col, StringType()),
    ])


STATUS_SCHEMA = "mondate string, status string, rows_written bigint"


@dataclass
class BackfillResult:
    """What a backfill run did: status per requested period and the rows it appended."""
    status: DataFrame
    appended: DataFrame
    loaded: list[str] = field(default_factory=list)
    skipped: list[str] = field(default_factory=list)
    empty: list[str] = field(default_factory=list)
    pending: list[str] = field(default_factory=list)


def _period_of(grain: str) -> Column:
    if grain == "month":
        return F.col("snapshot_month")
    if grain == "day":
        return F.date_format("snapshot_timestamp", DAY_FORMAT)
    raise ValueError(f"unknown grain {grain!r}")


def _calendar(spark: SparkSession, periods: list[str]) -> DataFrame:
    """`periods` as a table whose size Spark knows (it comes from Arrow), so joins can broadcast it."""
    return spark.createDataFrame(pa.table({"period": pa.array(periods, pa.string())}))


def _source_slice(source: DataFrame, grain: str, periods: list[str] | DataFrame) -> DataFrame:
    """Active snapshots of `periods` (a list or a calendar), with filters the scan can use."""
    if grain == "month":
        return snapshots.active_versions(source, periods)
    if not isinstance(periods, DataFrame):
        periods = _calendar(source.sparkSession, periods)
    first, last = partitions.requested(periods, "period").agg(F.min("period"), F.max("period")).first()
    ts, end = F.col("snapshot_timestamp"), F.lit(last).cast("date") + F.expr("INTERVAL 1 DAY")
    active = snapshots.active_versions(source).where((ts >= F.lit(first).cast("timestamp_ntz")) & (ts < end.cast("timestamp_ntz")))
    return partitions.restrict_to_periods(active.withColumn("_period", _period_of(grain)), periods, "_period").drop("_period")


def latest_rows(source: DataFrame, periods: list[str] | DataFrame, grain: str = "month",
                period_col: str = "mondate") -> DataFrame:
    """Target rows for `periods`: latest active snapshot per period and client."""
    mapped = snapshots.to_target_shape(_source_slice(source, grain, periods), _period_of(grain), period_col)
    return snapshots.latest_per_client(mapped, period_col)


def _present(periods: DataFrame, calendar: DataFrame, name: str) -> set[str]:
    """The requested periods among the values of column `name`."""
    return {r[0] for r in partitions.restrict_to_periods(periods.select(name), calendar, name).distinct().collect()}


def _row_counts(spark: SparkSession, table: str, period_col: str, periods: DataFrame) -> dict[str, int]:
    rows = partitions.restrict_to_periods(spark.table(table), periods, period_col).groupBy(period_col).count().collect()
    return {r[0]: r[1] for r in rows}


def backfill(spark: SparkSession, source: DataFrame, calendar: DataFrame, table: str, path: str, *,
             grain: str = "month", period_col: str = "mondate", chunk_size: int | None = None,
             max_chunks: int | None = None, legacy_parquet: bool = False,
             status_table: str | None = None, status_path: str | None = None) -> BackfillResult:
    """Append the latest active snapshot per client for every requested period the target lacks.

    `source` has the client snapshot columns; `calendar` one column of
    requested periods ('yyyy-MM-dd').  The target `table` is registered over
    `path` first (a missing target is created empty; files already at `path`
    count as rows).  Missing periods are taken in ascending order,
    `chunk_size` at a time, and each chunk is written and committed before
    the next; `max_chunks` stops a run after that many chunks (the rest stay
    'pending' for the next run).  A chunk whose periods have no active rows
    writes nothing.  `legacy_parquet` writes what Hive before 4.0 can read, into
    a table begun that way; its INT96 timestamps are those of the session's time
    zone, and `appended` has them back without one.  `status_table` (at `status_path`) receives each run's status
    rows with the run time, as an audit trail of what every run did: those of a
    chunk as soon as it is committed, so `last_status` can tell what a run that
    failed left undone.
    """
    schema = target_schema(period_col, legacy_parquet)
    log = _status_log(spark, status_table, status_path)
    register_table(spark, table, path, schema, [period_col])
    if spark.table(table).schema["snapshot_timestamp"].dataType != schema["snapshot_timestamp"].dataType:
        raise ValueError(f"table {table} was begun with legacy_parquet={not legacy_parquet}")
    requested = sorted(r[0] for r in partitions.requested(calendar).collect())
    present = _present(spark.table(table), calendar, period_col)
    missing = [p for p in requested if p not in present]
    size = chunk_size or max(len(missing), 1)
    processed = missing if max_chunks is None else missing[:size * max_chunks]
    written: dict[str, int] = {}
    log([(p, "skipped", 0) for p in requested if p in present])
    for i in range(0, len(processed), size):
        chunk = _calendar(spark, processed[i:i + size])
        rows = latest_rows(source, chunk, grain, period_col)
        rows = rows.withColumn("snapshot_timestamp", F.col("snapshot_timestamp").cast(schema["snapshot_timestamp"].dataType))
        # adaptive rebalance: few files per period, and a very large period still split across tasks
        if replace_partitions(rows, table, rebalance=True, **(LEGACY_PARQUET if legacy_parquet else {})):
            written |= _row_counts(spark, table, period_col, chunk)
        log([(p, "loaded" if p in written else "empty", written.get(p, 0)) for p in processed[i:i + size]])
    done, pending = [p for p in processed if p in written], missing[len(processed):]
    status = []
    for p in requested:
        if p in present:
            status.append((p, "skipped", 0))
        elif p in written:
            status.append((p, "loaded", int(written[p])))
        elif pending and p >= pending[0]:
            status.append((p, "pending", 0))
        else:
            status.append((p, "empty", 0))
    status_df = spark.createDataFrame(status, STATUS_SCHEMA)
    log([(p, "pending", 0) for p in pending])
    if period_col != "mondate":
        status_df = status_df.withColumnRenamed("mondate", period_col)
    appended = spark.table(table).where(F.col(period_col).isin(done) if done else F.lit(False)).withColumn(
        "snapshot_timestamp", F.col("snapshot_timestamp").cast("timestamp_ntz"))
    return BackfillResult(status=status_df, appended=appended, loaded=done,
                          skipped=sorted(present),
                          empty=[p for p in processed if p not in written],
                          pending=pending)


# Run log of backfills: one row per requested period and run.
RUN_LOG_SCHEMA = StructType([
    StructField("period", StringType()),
    StructField("status", StringType()),
    StructField("rows_written", LongType()),
    StructField("run_at", TimestampType()),
])


def _status_log(spark: SparkSession, table: str | None, path: str | None) -> Callable[[list[tuple[str, str, int]]], None]:
    """Appends status rows of one run, all with its start time, to the run log; without a log, does nothing."""
    if table is None:
        return lambda rows: None
    if path is None:
        raise ValueError("a status table needs a path")
    register_table(spark, table, path, RUN_LOG_SCHEMA, [])
    started = spark.range(1).select(F.current_timestamp()).first()[0]

    def log(rows: list[tuple[str, str, int]]) -> None:
        if rows:
            append(spark.createDataFrame([(*row, started) for row in rows], RUN_LOG_SCHEMA).coalesce(1), table)

    return log


def last_status(spark: SparkSession, calendar: DataFrame, table: str, path: str, status_table: str, status_path: str, *,
                period_col: str = "mondate") -> DataFrame:
    """Status of every period in `calendar` after the last backfill, also if it failed: period, status, rows_written.

    Both tables are found by their paths, whatever the session knows of them.  Periods that the run
    did not come to are 'pending'.  If it stopped between committing a chunk and noting that, the
    target itself shows what was loaded.
    """
    register_table(spark, table, path, target_schema(period_col), [period_col])
    register_table(spark, status_table, status_path, RUN_LOG_SCHEMA, [])
    log = spark.table(status_table)
    last = log.join(log.agg(F.max("run_at").alias("run_at")), "run_at")
    noted = last.groupBy("period").agg(F.max(F.struct("status", "rows_written")).alias("noted"))
    stored = partitions.restrict_to_periods(spark.table(table), calendar, period_col).groupBy(F.col(period_col).alias("period")).count()
    periods = partitions.requested(calendar).toDF("period").join(noted, "period", "left").join(stored, "period", "left")
    unnoted = F.when(F.col("count") > 0, "loaded").otherwise("pending")
    return periods.select(F.col("period").alias(period_col), F.coalesce("noted.status", unnoted).alias("status"),
                          F.coalesce("noted.rows_written", "count", F.lit(0)).cast("bigint").alias("rows_written"))


def previous_month_calendar(spark: SparkSession, clock: dt.datetime | str) -> DataFrame:
    """One-row calendar: the first day of the month before the clock's month."""
    return spark.range(1).select(previous_month_start(F.lit(str(clock)).cast("timestamp")).alias("mondate"))


def backfill_previous_month(spark: SparkSession, source: DataFrame, table: str, path: str,
                            clock: dt.datetime | str | None = None) -> BackfillResult:
    """Scheduled monthly run: load the month before the run clock if the target still lacks it."""
    if clock is None:
        clock = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return backfill(spark, source, previous_month_calendar(spark, clock), table, path)


def catch_up(spark: SparkSession, source: DataFrame, table: str, path: str, start: str, *,
             grain: str = "day", clock: dt.datetime | str | None = None,
             period_col: str | None = None) -> BackfillResult:
    """Append every complete period from `start` up to the clock that the target still lacks.

    Daily grain loads each day before the clock's day, monthly grain each
    month before the clock's month; periods already holding rows are skipped,
    so repeated runs only add what became complete since the last one.
    """
    if clock is None:
        clock = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    today = dt.datetime.fromisoformat(str(clock)).date()
    if grain == "day":
        last = (today - dt.timedelta(days=1)).isoformat()
        name = period_col or "snap_date"
    elif grain == "month":
        last = (today.replace(day=1) - dt.timedelta(days=1)).replace(day=1).isoformat()
        name = period_col or "mondate"
    else:
        raise ValueError(f"unknown grain {grain!r}")
    calendar = partitions.partition_calendar(spark, start, last, grain=grain, name=name)
    return backfill(spark, source, calendar, table, path, grain=grain, period_col=name)


def refresh_periods(spark: SparkSession, source: DataFrame, table: str, path: str, periods: list[str],
                    period_col: str = "mondate") -> list[str]:
    """Recompute chosen months from the snapshots and replace exactly those partitions.

    Months with no active rows end up empty; every other month keeps its
    files.  Returns the months that now hold rows.
    """
    register_table(spark, table, path, target_schema(period_col), [period_col])
    wanted = sorted(set(periods))
    filled = sorted(r[0] for r in replace_partitions(latest_rows(source, wanted, "month", period_col), table, rebalance=True))
    emptied = spark.table(table).where(F.col(period_col).isin([p for p in wanted if p not in filled]))
    stale = {r[0] for r in emptied.select(period_col).distinct().collect()}
    for p in sorted(stale):
        clear_partition(spark, table, {period_col: p})
    return filled


def correct_periods(spark: SparkSession, versions: DataFrame, table: str, path: str) -> DataFrame:
    """Correct loaded months with snapshot `versions` that came after their backfill; return what that changed.

    A stored row holds all that versions are ranked by, so it is enough to compare it with the best
    new version: the snapshots of the first load are not read again.  Only months with a change are
    rewritten, and the same versions a second time change nothing.  Returned: mondate, client_id, change
    ('added' or 'changed'), bon_before, and bon and snapshot_timestamp as they are now.
    """
    register_table(spark, table, path, target_schema(), ["mondate"])
    new = written(snapshots.latest_active(versions))
    months = [r[0] for r in new.select("mondate").distinct().collect()]
    # A null month is a partition too, which isin would miss.
    stored = spark.table(table).where(F.col("mondate").isin(months) | (F.col("mondate").isNull() if None in months else F.lit(False)))
    rank = F.struct(*snapshots.VERSION_ORDER)
    same = F.col("mondate").eqNullSafe(F.col("_month")) & F.col("client_id").eqNullSafe(F.col("_client"))
    before = stored.select(F.col("mondate").alias("_month"), F.col("client_id").alias("_client"), rank.alias("_before"))
    better = F.col("_before").isNull() | (rank > F.col("_before"))
    changes = written(new.join(before, same, "left").where(better))
    changed = [r[0] for r in changes.select("mondate").distinct().collect()]
    if changed:
        keys = changes.select(F.col("mondate").alias("_month"), F.col("client_id").alias("_client"))
        kept = stored.where(F.coalesce(F.col("mondate").isin(changed), F.lit(None in changed))).join(keys, same, "left_anti")
        replace_partitions(kept.unionByName(changes.select(*kept.columns)), table, rebalance=True)
    return changes.select("mondate", "client_id", F.when(F.col("_before").isNull(), "added").otherwise("changed").alias("change"),
                          F.col("_before.bon").alias("bon_before"), "bon", "snapshot_timestamp")


# Columns of the current-state client table.
CURRENT_SCHEMA = StructType([
    StructField("client_id", LongType()),
    StructField("snapshot_timestamp", TimestampNTZType()),
    StructField("bon", DoubleType()),
    StructField("create_date", DateType()),
    StructField("mondate", StringType()),
])


def upsert_current(spark: SparkSession, source: DataFrame, months: list[str], table: str, path: str,
                   buckets: int = 64) -> None:
    """Merge the latest active rows of `months` into the one-row-per-client current table.

    A client's row is replaced only by a greater one (timestamp, then bon,
    then create_date, nulls lowest; a full tie goes to the later month).
    """
    register_state_table(spark, table, path, CURRENT_SCHEMA)
    incoming = latest_rows(source, sorted(set(months)))
    merge_greatest(spark, table, incoming, keys=["client_id"],
                   order=["snapshot_timestamp", "bon", "create_date", "mondate"], buckets=buckets)


def current_rows(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select("client_id", "bon", "snapshot_timestamp", "create_date", "mondate")
