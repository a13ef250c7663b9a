"""The service log as a typed table for analysts, published a few load days at a time.

The clean table has each distinct record once, with real ids and dates and uniform service names.
Rows that cannot be read so go to a reject table, unchanged, with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from tidemark.functions.dates import MONTH_FORMAT, strict_date
from tidemark.functions.text import service_key, strip_space
from tidemark.plans.log_maintenance import LOG_PARTITIONS, LOG_SCHEMA
from tidemark.sources.catalog import register_table, replace_partitions, staged
from tidemark.sources.files import use_utc

#: Months in which services start part the clean table: new rows fall into few of them.
MONTH = "start_month"
CLEAN_SCHEMA = StructType([
    StructField("client_id", LongType()),
    StructField("service_key", StringType()),
    StructField("soc", StringType()),
    StructField("start_date", DateType()),
    StructField("expiration_date", DateType()),
    StructField("first_loaded", TimestampType()),
    StructField(MONTH, StringType()),
])
RECORD = [f.name for f in CLEAN_SCHEMA.fields if f.name != "first_loaded"]
REASON = "reason"
_DATA = LOG_SCHEMA.fields[:-len(LOG_PARTITIONS)]
REJECT_SCHEMA = StructType([*_DATA, StructField(REASON, StringType()), *LOG_SCHEMA.fields[-len(LOG_PARTITIONS):]])


def whole_number(text: Column | str) -> Column:
    """The 64-bit integer that `text` writes in plain decimal digits, white space around them aside; else null."""
    digits = strip_space(text)
    number = digits.try_cast("bigint")
    return F.when(number.cast("string") == digits, number)


def typed_rows(log: DataFrame) -> DataFrame:
    """Log rows with `typed`, a struct of the clean columns, and `reason`: the first field that makes a row bad, or null."""
    typed = F.struct(whole_number("client_id").alias("client_id"), service_key("service").alias("service_key"), "soc",
                     strict_date("start_date").alias("start_date"), strict_date("expiration_date").alias("expiration_date"))
    t = F.col("typed")
    reason = (F.when(t["client_id"].isNull(), "client_id").when(t["service_key"].isNull(), "service")
              .when(t["start_date"].isNull(), "start_date")
              .when(F.col("expiration_date").isNotNull() & t["expiration_date"].isNull(), "expiration_date"))
    return log.withColumn("typed", typed).withColumn(REASON, reason)


def publish_clean_log(spark: SparkSession, log: DataFrame, table: str, path: str, rejects: str, rejects_path: str) -> None:
    """Add the rows of `log`, whole load days of it, to the clean table and replace the rejects of those days.

    Days may come in any order and again: a record keeps its earliest load time, and only months in
    which something is new are rewritten.
    """
    use_utc(spark)
    register_table(spark, table, path, CLEAN_SCHEMA, [MONTH])
    register_table(spark, rejects, rejects_path, REJECT_SCHEMA, list(LOG_PARTITIONS))
    rows = typed_rows(log)
    _merge(spark, rows.where(F.col(REASON).isNull()), table)

    bad = rows.where(F.col(REASON).isNotNull())
    days = log.select(*LOG_PARTITIONS).distinct()
    held = spark.table(rejects).select(*LOG_PARTITIONS).distinct().join(days, list(LOG_PARTITIONS), "left_semi")
    cleared = held.join(bad.select(*LOG_PARTITIONS).distinct(), list(LOG_PARTITIONS), "left_anti").collect()
    replace_partitions(bad, rejects, rebalance=True, emptied=[row.asDict() for row in cleared])


def _merge(spark: SparkSession, good: DataFrame, table: str) -> None:
    new = good.select("typed.*", F.date_format("typed.start_date", MONTH_FORMAT).alias(MONTH), F.col("update_ts").alias("first_loaded"))
    with staged(new.groupBy(*RECORD).agg(F.min("first_loaded").alias("first_loaded"))) as records:
        months = [row[0] for row in records.select(MONTH).distinct().collect()]
        stored = spark.table(table).where(F.col(MONTH).isin(months))
        # Grouping takes nulls as equal, which a join would not.
        both = stored.withColumn("was", F.struct("first_loaded")).unionByName(records, allowMissingColumns=True)
        with staged(both.groupBy(*RECORD).agg(F.min("first_loaded").alias("first_loaded"), F.max("was").alias("was"))) as merged:
            news = merged.where(~F.col("was").eqNullSafe(F.struct("first_loaded")))
            changed = [row[0] for row in news.select(MONTH).distinct().collect()]
            if changed:
                replace_partitions(merged.where(F.col(MONTH).isin(changed)), table, rebalance=True)


def clean_rows(spark: SparkSession, table: str) -> DataFrame:
    """The clean table without its partition column."""
    return spark.table(table).drop(MONTH)
