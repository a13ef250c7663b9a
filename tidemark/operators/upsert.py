"""Keep-the-greatest merges into a Parquet table without a table format that
supports MERGE.

The table is partitioned by a hash bucket of its key, and by the number of
buckets, which its first merge fixes.  A merge reduces the
incoming rows per key, reads only the buckets they touch, keeps per key the
greatest row by an ordering tuple (stored or incoming), stages the result in
the checkpoint folder and overwrites just those buckets.  Rows never get
deleted, and an older row never replaces a newer one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tidemark.operators.ordered import top_per_group
from tidemark.sources.catalog import register_table, replace_partitions, staged

BUCKET, BUCKETS = "bucket", "buckets"


def bucket_of(keys: Sequence[str], buckets: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def register_state_table(spark: SparkSession, table: str, path: str, schema: StructType) -> None:
    """Register a keyed state table over `path`, partitioned by hash bucket."""
    full = StructType(list(schema.fields) + [StructField(BUCKETS, IntegerType()), StructField(BUCKET, IntegerType())])
    register_table(spark, table, path, full, [BUCKETS, BUCKET])


def reduce_greatest(rows: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, the row greatest by `order` (nulls lowest; later `values` break remaining ties)."""
    top = top_per_group(rows.select(*keys, *order, *values), keys, [*order, *values])
    return top.select(*keys, *order, *values)


def merge_greatest(spark: SparkSession, table: str, incoming: DataFrame, keys: Sequence[str],
                   order: Sequence[str], values: Sequence[str] = (), buckets: int = 64) -> None:
    """Upsert `incoming` into `table`: insert new keys, replace a stored row only by a greater one.

    Rows with a null key part are ignored.  The touched buckets are the only
    partitions rewritten.  `buckets` counts for a table without rows; later
    merges keep the number the table was begun with.
    """
    begun = spark.table(table).select(BUCKETS).first()
    buckets = begun[0] if begun else buckets
    cols = [*keys, *order, *values]
    valid = incoming.select(*cols)
    for k in keys:
        valid = valid.where(F.col(k).isNotNull())
    reduced = reduce_greatest(valid, keys, order, values).withColumn(BUCKET, bucket_of(keys, buckets))
    with staged(reduced) as batch:
        touched = [r[0] for r in batch.select(BUCKET).distinct().collect()]
        if not touched:
            return
        stored = spark.table(table).where(F.col(BUCKET).isin(touched)).select(*cols, BUCKET)
        # clustering by bucket serves the grouping and leaves whole buckets per task for the write
        both = stored.unionByName(batch).repartition(BUCKET)
        merged = reduce_greatest(both, [*keys, BUCKET], order, values).withColumn(BUCKETS, F.lit(buckets))
        replace_partitions(merged, table)
