"""Order-dependent computations over groups of any size.

A window partitioned by a group key sends the whole group to one task.  When
one key can hold a large share of all rows, these helpers instead
range-partition the rows by (group, order): a hot group spreads over several
consecutive chunks, each chunk is processed in parallel, and small per-chunk
summaries (row counts, first and last values) stitch the chunks back
together exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.catalog import written

CHUNK = "_chunk"
GROUP = "_group"


def _with_group_key(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """One struct column for the group: never null, and struct equality treats null fields as equal."""
    return df.withColumn(GROUP, F.struct(*[F.col(g) for g in group]))


def top_per_group(df: DataFrame, group: Sequence[str], greatest: Sequence[str]) -> DataFrame:
    """The greatest row per group by the `greatest` columns (compared in turn, nulls lowest, NaN highest).

    Planned as a window group limit: each map task keeps only its best row
    per group before the shuffle, so a hot group costs one row per task.
    Fully tied rows are interchangeable for callers that rank whole rows.
    """
    w = Window.partitionBy(*group).orderBy(*[F.col(c).desc_nulls_last() for c in greatest])
    return df.withColumn("_top_rn", F.row_number().over(w)).where(F.col("_top_rn") == 1).drop("_top_rn")


def range_chunks(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                 chunks: int | None = None) -> DataFrame:
    """Add `_chunk`: the range partition of each row by (group, order), and `_group`.

    Chunks of one group hold consecutive runs of its order, so chunk number
    order is row order.  Chunk boundaries come from a sample, so the rows are
    written with their chunk once: every later use sees the same boundaries.
    """
    spark = df.sparkSession
    n = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    return _with_group_key(written(df.repartitionByRange(n, *keys).withColumn(CHUNK, F.spark_partition_id()), "zstd"), group)


def chunk_offsets(chunked: DataFrame) -> DataFrame:
    """Per (group, chunk): rows of the group in earlier chunks."""
    sizes = chunked.groupBy(GROUP, CHUNK).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(GROUP).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(GROUP, CHUNK, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))


def ordered_row_number(df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "rank",
                       chunks: int | None = None) -> DataFrame:
    """`row_number() over (partition by group order by order)`, without one task per group.

    The order must be total within a group for the numbering to be
    deterministic (as for any row_number).  The rows stay partitioned by
    (chunk, group) from the window to the join with the small per-chunk
    offsets, so only the offsets move.
    """
    chunked = range_chunks(df, group, order, chunks)
    local = Window.partitionBy(CHUNK, GROUP).orderBy(*order)
    numbered = chunked.withColumn("_local", F.row_number().over(local))
    out = numbered.join(chunk_offsets(chunked), on=[CHUNK, GROUP], how="inner")
    return (out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop(CHUNK, GROUP, "_local", "_offset"))


def neighbour_changes(df: DataFrame, group: Sequence[str], order: Sequence[Column], value: str,
                      chunks: int | None = None) -> DataFrame:
    """Per group, how many neighbouring rows (in `order`) differ in `value` (null-safe).

    Changes inside a chunk come from a window over the chunk; a change across
    a chunk border compares the last value of one chunk with the first value
    of the group's next chunk.
    """
    chunked = range_chunks(df, group, order, chunks)
    local = Window.partitionBy(CHUNK, GROUP).orderBy(*order)
    marked = chunked.select(*group, GROUP, CHUNK, F.col(value).alias("_v"),
                            F.row_number().over(local).alias("_i"),
                            F.lag(value).over(local).alias("_prev"))
    marked = marked.withColumn("_chg", ((F.col("_i") > 1) & ~F.col("_prev").eqNullSafe(F.col("_v"))).cast("int"))
    per_chunk = marked.groupBy(GROUP, CHUNK).agg(
        F.coalesce(F.sum("_chg"), F.lit(0)).alias("_inner"),
        F.min_by("_v", "_i").alias("_first"), F.max_by("_v", "_i").alias("_last"))
    w = Window.partitionBy(GROUP).orderBy(CHUNK)
    border = (~F.lag("_last").over(w).eqNullSafe(F.col("_first"))) & F.lag(CHUNK).over(w).isNotNull()
    stitched = per_chunk.withColumn("_border", border.cast("int"))
    totals = stitched.groupBy(GROUP).agg((F.sum("_inner") + F.sum("_border")).cast("bigint").alias("changes"))
    return totals.select(*[F.col(f"{GROUP}.{g}").alias(g) for g in group], "changes")


def spread_rows(chunked: DataFrame) -> DataFrame:
    """The rows of groups that lie in several chunks: one or two groups for each chunk, however many there are."""
    places = chunked.groupBy(GROUP).agg(F.min(CHUNK).alias("_from"), F.max(CHUNK).alias("_to"))
    return chunked.join(written(places.where("_from < _to").select(GROUP)), GROUP, "left_semi")


def nearest_value(chunked: DataFrame, spread: DataFrame, order: Sequence[str], value: Column, name: str,
                  after: bool = False) -> DataFrame:
    """Add `name`: the nearest non-null `value` in the rows before each row of its group, or after it.

    `chunked` comes from `range_chunks` with the same `order`, columns that go up with nulls first, and
    `spread` has those of its rows that `spread_rows` finds.  What a chunk lacks comes from one row per chunk
    of such a group, so a hot group stays spread and the rows of all others are shuffled once.
    """
    rows = [F.col(c).desc_nulls_last() if after else F.col(c).asc_nulls_first() for c in order]
    earlier = Window.partitionBy(CHUNK, GROUP).orderBy(*rows).rowsBetween(Window.unboundedPreceding, -1)
    edge = (F.min_by if after else F.max_by)(value, F.when(value.isNotNull(), F.struct(*order)))
    edges = spread.groupBy(GROUP, CHUNK).agg(edge.alias("_edge"))
    passed = Window.partitionBy(GROUP).orderBy(F.desc(CHUNK) if after else F.asc(CHUNK)).rowsBetween(Window.unboundedPreceding, -1)
    beyond = edges.select(GROUP, CHUNK, F.last("_edge", ignorenulls=True).over(passed).alias("_beyond"))
    near = chunked.withColumn("_near", F.last(value, ignorenulls=True).over(earlier)).join(beyond, [GROUP, CHUNK], "left")
    return near.withColumn(name, F.coalesce("_near", "_beyond")).drop("_near", "_beyond")
