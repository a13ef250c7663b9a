"""Reading the feed's tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` stored as `<data_dir>/<name>.parquet` (a file or a folder)."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def use_utc(spark: SparkSession) -> None:
    """The feed's days and months are UTC; make the session agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
