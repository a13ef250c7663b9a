"""Rewrites of the service log's day partitions: de-duplication and compaction; and erasure of rows from any table.

The new rows of the chosen days replace their partitions and leave every other
partition's files alone.  They are written in full before an old file goes, so
a rewrite that is cut short loses nothing: the next one finishes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tidemark.functions.payload import PAYLOAD_SCHEMA
from tidemark.functions.text import strip_space
from tidemark.operators.servicelog import dedupe_days
from tidemark.sources.catalog import finish_replacement, partition_columns, replace_partitions

LOG_SCHEMA = StructType(list(PAYLOAD_SCHEMA.fields) + [
    StructField("update_ts", TimestampType()),
    StructField("update_month", StringType()),
    StructField("update_date", StringType()),
])
LOG_PARTITIONS = ("update_month", "update_date")


def _days(spark: SparkSession, table: str, days: list[str] | None) -> DataFrame:
    finish_replacement(spark, table)
    df = spark.table(table)
    return df if days is None else df.where(F.col("update_date").isin(days))


def dedupe_log_days(spark: SparkSession, table: str, days: list[str] | None = None) -> None:
    """Keep each distinct payload of a day once, with its earliest load time."""
    replace_partitions(dedupe_days(_days(spark, table, days)), table, rebalance=True)


def compact_log_days(spark: SparkSession, table: str, days: list[str] | None = None) -> None:
    """Rewrite day partitions into fewer, larger files without changing their rows.

    A rebalance by the partition columns lets adaptive execution split very
    large days and merge small ones into files near the advisory size.
    """
    replace_partitions(_days(spark, table, days), table, rebalance=True)


def erase_rows(spark: SparkSession, table: str, doomed: Column) -> DataFrame:
    """Erase the rows of a partitioned table for which `doomed` is true; return what that did to each partition.

    Only partitions that hold such rows are rewritten, the others keep their files, and a null
    `doomed` spares a row.  Returned: the partition columns, rows_removed, and rows_left as the table
    has them now.  Rows are never copied anywhere on the way out, only those that stay are staged.
    """
    finish_replacement(spark, table)
    parts, doomed = partition_columns(spark, table), F.coalesce(doomed, F.lit(False))
    rows = spark.table(table)
    before = rows.groupBy(*parts).agg(F.count_if(doomed).alias("rows_removed"), F.count("*").alias("_rows")).collect()
    touched = [row for row in before if row["rows_removed"]]
    counts = spark.createDataFrame(before, ", ".join([*(f"`{p}` {rows.schema[p].dataType.simpleString()}" for p in parts),
                                                      "rows_removed bigint", "_rows bigint"]))
    if touched:
        # The lists let the scan skip other partitions; together they may name a few that the join then drops.
        for part in parts:
            rows = rows.where(F.col(part).isin(sorted({row[part] for row in touched})))
        rest = rows.join(counts.where("rows_removed > 0").select(*parts), parts, "left_semi").where(~doomed)
        emptied = [{p: str(row[p]) for p in parts} for row in touched if row["rows_removed"] == row["_rows"]]
        replace_partitions(rest, table, rebalance=True, emptied=emptied)
    left = spark.table(table).groupBy(*parts).agg(F.count("*").alias("rows_left"))
    return counts.join(left, parts, "left").select(*parts, "rows_removed", F.coalesce("rows_left", F.lit(0)).alias("rows_left"))


def erase_clients(spark: SparkSession, clients: list[int], log: str, monthly: str) -> DataFrame:
    """Erase clients from the service log and the monthly table: table_name, partition_value, rows_removed, rows_left.

    The log names a client by its id in digits, white space around them aside.
    """
    from_log = erase_rows(spark, log, strip_space("client_id").isin([str(c) for c in clients]))
    by_day = from_log.groupBy(F.col("update_date").alias("partition_value")).agg(
        F.sum("rows_removed").alias("rows_removed"), F.sum("rows_left").alias("rows_left"))
    by_month = erase_rows(spark, monthly, F.col("client_id").isin(clients)).withColumnRenamed("mondate", "partition_value")
    return by_day.select(F.lit("service_log").alias("table_name"), "*").unionByName(
        by_month.select(F.lit("client_monthly").alias("table_name"), "*"))
