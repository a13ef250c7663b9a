"""Partition calendars and partition bookkeeping of a target table.

A period (month or day) counts as present in the target when it holds at
least one row; a listed but empty partition is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import DAY_FORMAT


def partition_calendar(spark: SparkSession, start: str, end: str, grain: str = "month",
                       name: str = "mondate", fmt: str = DAY_FORMAT) -> DataFrame:
    """Every month start (or day) from `start` to `end` inclusive, as formatted text; none if `end` is earlier."""
    step = {"month": "INTERVAL 1 MONTH", "day": "INTERVAL 1 DAY"}[grain]
    first = F.to_date(F.lit(start))
    if grain == "month":
        first = F.trunc(first, "month")
    last = F.to_date(F.lit(end))
    seq = F.when(first <= last, F.sequence(first, last, F.expr(step)))
    return spark.range(1).select(F.explode(seq).alias("d")).select(F.date_format("d", fmt).alias(name))


def requested(calendar: DataFrame, name: str = "mondate") -> DataFrame:
    """Distinct requested periods (a period listed twice counts once)."""
    return calendar.select(F.col(calendar.columns[0]).alias(name)).where(F.col(name).isNotNull()).distinct()


def restrict_to_periods(df: DataFrame, calendar: DataFrame, period_col: str) -> DataFrame:
    """Rows of `df` whose `period_col` is a requested period.

    The first and last period bound the scan; a semi join picks the periods between them.
    """
    periods = requested(calendar, period_col)
    first, last = periods.agg(F.min(period_col), F.max(period_col)).first()
    return (df.where(F.col(period_col).between(F.lit(first), F.lit(last)))
            .join(periods, on=period_col, how="left_semi").select(*df.columns))


def present_periods(target: DataFrame, period_col: str = "mondate") -> DataFrame:
    """Periods holding at least one row of the target."""
    return target.select(period_col).distinct()


def missing_periods(calendar: DataFrame, target: DataFrame, period_col: str = "mondate") -> DataFrame:
    """Requested periods with no row in the target (an anti join)."""
    return requested(calendar, period_col).join(present_periods(target, period_col), on=period_col,
                                                how="left_anti")


def partition_counts(target: DataFrame, period_col: str = "mondate", key: str = "client_id") -> DataFrame:
    """Rows and distinct non-null keys per period of the target."""
    return target.groupBy(period_col).agg(F.count(F.lit(1)).alias("rows"),
                                          F.count_distinct(F.col(key)).alias("clients"))


def multiset_reconcile(calendar: DataFrame, target: DataFrame, expected: DataFrame,
                       columns: list[str], period_col: str = "mondate") -> DataFrame:
    """Per requested period: target and expected row counts and whether they agree.

    Rows are compared as multisets over `columns` with nulls equal: both sides
    are counted per distinct row, full-joined null-safely, and a period
    differs if any row's counts differ.  status is 'empty', 'missing',
    'match' or 'differs'.
    """
    months = requested(calendar, period_col)
    t = restrict_to_periods(target, calendar, period_col).groupBy(*columns).agg(F.count(F.lit(1)).alias("tn"))
    e = restrict_to_periods(expected, calendar, period_col).groupBy(*columns).agg(F.count(F.lit(1)).alias("en"))
    cond = [t[c].eqNullSafe(e[c]) for c in columns]
    j = t.join(e, on=cond, how="full_outer").select(
        F.coalesce(t[period_col], e[period_col]).alias(period_col),
        F.coalesce("tn", F.lit(0)).alias("tn"), F.coalesce("en", F.lit(0)).alias("en"))
    per = j.groupBy(period_col).agg(
        F.sum("tn").alias("target_rows"), F.sum("en").alias("expected_rows"),
        F.max(F.col("tn") != F.col("en")).alias("differs"))
    out = months.join(per, on=period_col, how="left")
    tr = F.coalesce("target_rows", F.lit(0)).cast("bigint")
    er = F.coalesce("expected_rows", F.lit(0)).cast("bigint")
    status = (F.when((tr == 0) & (er == 0), F.lit("empty"))
              .when(tr == 0, F.lit("missing"))
              .when(~F.col("differs"), F.lit("match"))
              .otherwise(F.lit("differs")))
    return out.select(period_col, tr.alias("target_rows"), er.alias("expected_rows"), status.alias("status"))


def backfill_plan(calendar: DataFrame, target: DataFrame, latest: DataFrame,
                  period_col: str = "mondate") -> DataFrame:
    """What a backfill would do per requested period, without writing.

    status: 'skip' (the target holds a row for the period), 'load' (rows
    would be appended) or 'empty' (no active snapshot); rows_to_write is the
    number of rows a load would append.
    """
    months = requested(calendar, period_col)
    present = present_periods(target, period_col).withColumn("_present", F.lit(True))
    counts = (restrict_to_periods(latest, calendar, period_col)
              .groupBy(period_col).agg(F.count(F.lit(1)).alias("_rows")))
    j = months.join(present, on=period_col, how="left").join(counts, on=period_col, how="left")
    status = (F.when(F.col("_present"), F.lit("skip"))
              .when(F.col("_rows") > 0, F.lit("load"))
              .otherwise(F.lit("empty")))
    rows = F.when(F.col("_present"), F.lit(0)).otherwise(F.coalesce("_rows", F.lit(0))).cast("bigint")
    return j.select(period_col, status.alias("status"), rows.alias("rows_to_write"))
