"""Reports over the monthly client table: activity counts, month-over-month
changes, balance deltas, validity intervals and cohorts.

Reports on balances start from the latest active row per (month, client) with a
non-null client id, as the backfill would load it.  Those on presence only need
to know who has an active row in a month, so they rank nothing.  Months are 'yyyy-MM-dd'
texts of a month start; "the previous month" is the calendar month before,
whether or not it has rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import OPEN_END_DATE, month_index, shift_month_text


def known_clients(latest: DataFrame) -> DataFrame:
    return latest.where(F.col("client_id").isNotNull())


def active_client_counts(latest: DataFrame) -> DataFrame:
    """Per month: clients, total and mean balance of their latest versions."""
    return known_clients(latest).groupBy("mondate").agg(
        F.count(F.lit(1)).alias("clients"),
        F.sum("bon").alias("total_bon"),
        F.avg("bon").alias("avg_bon"),
    )


def presence(active: DataFrame) -> DataFrame:
    """The (mondate, client_id) pairs with an `active` snapshot row, each once."""
    return known_clients(active.select(F.col("snapshot_month").alias("mondate"), F.col("record_id").alias("client_id"))).distinct()


def month_changes(present: DataFrame) -> DataFrame:
    """Per month (except the first with clients): new, retained and lost clients.

    Each (month, client) pair of `present` counts for its own month and, as
    the past, for the following one.  A month without any client has no row.
    """
    now_and_next = F.inline(F.array(
        F.struct(F.col("mondate"), F.lit(True).alias("now")),
        F.struct(shift_month_text("mondate", 1).alias("mondate"), F.lit(False).alias("now"))))
    seen = present.select("client_id", now_and_next).groupBy("mondate", "client_id").agg(
        F.bool_or("now").alias("in_now"), F.bool_or(~F.col("now")).alias("in_prev"))
    counts = seen.groupBy("mondate").agg(
        F.count_if(F.col("in_now") & ~F.col("in_prev")).alias("new_clients"),
        F.count_if(F.col("in_now") & F.col("in_prev")).alias("retained"),
        F.count_if(~F.col("in_now")).alias("lost"),
    )
    first_month = present.select(F.min("mondate")).scalar()
    return counts.where((F.col("new_clients") + F.col("retained") > 0) & (F.col("mondate") > first_month))


def balance_deltas(latest: DataFrame) -> DataFrame:
    """Change of each client's latest balance from one calendar month to the next."""
    base = known_clients(latest).select("client_id", "mondate", "bon")
    prev = base.select("client_id", shift_month_text("mondate", 1).alias("mondate"),
                       F.col("bon").alias("bon_prev"))
    return base.join(prev, on=["client_id", "mondate"], how="inner").select(
        "client_id", "mondate", "bon_prev", "bon", (F.col("bon") - F.col("bon_prev")).alias("delta"))


def validity_intervals(present: DataFrame) -> DataFrame:
    """One row per unbroken run of active months of a client.

    A run that reaches the latest month present among all clients stays open
    ('2099-01-01').  Runs are found by the gaps-and-islands rule: month index
    minus the client's running month count is constant within a run.  The
    window holds at most one row per client and month.
    """
    base = present.select("client_id", "mondate").withColumn("k", month_index("mondate"))
    w = Window.partitionBy("client_id").orderBy("k")
    islands = base.withColumn("island", F.col("k") - F.row_number().over(w))
    runs = islands.groupBy("client_id", "island").agg(
        F.min("mondate").alias("valid_from"),
        F.max("mondate").alias("last_month"),
        F.count(F.lit(1)).cast("int").alias("months"),
    )
    latest_month = base.select(F.max("mondate")).scalar()
    return runs.select(
        "client_id", "valid_from",
        F.when(F.col("last_month") == latest_month, F.lit(OPEN_END_DATE))
         .otherwise(shift_month_text("last_month", 1)).alias("valid_to"),
        "months",
    )


def clients_by_create_month(latest: DataFrame) -> DataFrame:
    """Per month and creation month (a cohort), the number of active clients."""
    return known_clients(latest).groupBy(
        "mondate", F.date_format("create_date", "yyyy-MM-dd").alias("create_month")
    ).agg(F.count(F.lit(1)).alias("clients"))
