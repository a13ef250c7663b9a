"""Deal documents into shards of nearly equal size by ranges of their key.

Keys drawn in proportion to record size give splitters for many small ranges; exact sizes per range
then place each range, and a range that would overfill a shard is divided where the shard is full.
Everything runs as DataFrame operations on ids, sizes and hashes; texts are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tidemark.llm.rows import stage
from tidemark.sources.files import read_table

#: Sampled keys per range: enough for ranges within about a quarter of their mean size.
SAMPLES_PER_RANGE = 16


def splitters(records: DataFrame, key: str, size: str, ranges: int) -> list:
    """At most `ranges` - 1 keys at size-weighted quantiles.

    A record is drawn with a chance in proportion to its size, decided by a hash of its key, so a
    recomputed task draws the same ones.  About SAMPLES_PER_RANGE * `ranges` keys reach the driver.
    """
    total = records.agg(F.sum(size)).first()[0] or 1
    chance = F.col(size) * (SAMPLES_PER_RANGE * ranges / total)
    draw = F.pmod(F.xxhash64(key, F.lit("draw")), F.lit(1 << 30)) / (1 << 30)
    drawn = sorted(r[0] for r in records.where(draw < chance).select(key).collect())
    return sorted({drawn[len(drawn) * i // ranges] for i in range(1, ranges)} if drawn else set())


def shard(records: DataFrame, key: str, size: str, shards: int, ranges: int = 256) -> DataFrame:
    """Add `shard` (0 to `shards` - 1) and `slot` (gapless from 0 within the shard).

    `key` is a struct that orders the records and `size` a positive long.  Shard sizes differ by at
    most about one record.  Records with equal keys are interchangeable; an empty table stays empty.
    """
    columns = records.columns
    borders = [F.struct(*map(F.lit, s)) for s in splitters(records, key, size, ranges)]
    kind = ArrayType(records.schema[key].dataType)
    passed = F.size(F.filter(F.array(*borders).cast(kind), lambda b: b <= F.col(key))) if borders else F.lit(0)
    ranged = records.withColumn("_range", passed)
    order = Window.partitionBy("_range").orderBy(key, *[c for c in columns if c != key])
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = stage(ranged.withColumn("_bytes", F.sum(size).over(upto) - F.col(size))
                   .withColumn("_row", F.row_number().over(order) - 1))
    # One row per range, at most `ranges`.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("_range").agg(F.sum(size).alias("_size"), F.count("*").alias("_rows"))
    starts = totals.select("_range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before")
                                       for c in ("_size", "_rows")], F.sum("_size").over(Window.partitionBy()).alias("_all"))
    dealt = placed.join(F.broadcast(starts), "_range").select(
        *columns, F.expr(f"cast((_bytes + _size_before) * {shards} div _all as int)").alias("shard"),
        (F.col("_row") + F.col("_rows_before")).alias("_place"))
    first = dealt.groupBy("shard").agg(F.min("_place").alias("_first"))
    return dealt.join(F.broadcast(first), "shard").select(
        *columns, "shard", (F.col("_place") - F.col("_first")).alias("slot"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes; a null text counts as empty.

    Equal texts are neighbours in key order, so a border parts at most one group of copies.
    """
    text = F.coalesce("text", F.lit(""))
    records = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.struct(F.xxhash64(text).alias("text"), F.coalesce("doc_id", F.lit(-1)).alias("id")).alias("_key"))
    return shard(records, "_key", "size", 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
