import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators.ordered import (CHUNK, GROUP, nearest_value, neighbour_changes, ordered_row_number, range_chunks,
                                        spread_rows)
from tidemark.sources.catalog import session_conf


def _rows(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(6000):
        g = 1 if i < 4000 else rnd.choice([2, 3, None])      # group 1 holds two thirds of the rows
        v = rnd.choice(["a", "b", None])
        rows.append((g, i, rnd.randint(0, 50), v))
    return spark.createDataFrame(rows, "g int, id int, t int, v string")


def test_hot_group_spans_chunks(spark):
    df = _rows(spark)
    chunked = range_chunks(df, ["g"], [F.col("t").desc(), F.col("id")], chunks=8)
    spans = {r.g: r.n for r in chunked.groupBy("g").agg(F.count_distinct(CHUNK).alias("n")).collect()}
    assert spans[1] >= 3


def test_row_number_equals_window(spark):
    df = _rows(spark)
    order = [F.col("t").desc_nulls_last(), F.col("id")]
    got = ordered_row_number(df, ["g"], order, chunks=8).select("id", "rank").collect()
    want = df.select("id", F.row_number().over(Window.partitionBy("g").orderBy(*order)).alias("rank")).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_row_number_with_extra_columns_and_no_exchange_reuse(spark):
    df = spark.range(20_000).select("id", (F.col("id") % 3).alias("g"), F.xxhash64("id").alias("t"), F.rand(3).alias("extra"))
    want = df.select("id", F.row_number().over(Window.partitionBy("g").orderBy("t")).alias("rank"))
    with session_conf(spark, spark__sql__exchange__reuse="false"):
        got = ordered_row_number(df, ["g"], [F.col("t")], chunks=8)
        assert got.columns == ["id", "g", "t", "extra", "rank"]
        assert sorted(map(tuple, got.select("id", "rank").collect())) == sorted(map(tuple, want.collect()))


def test_neighbour_changes_equals_brute_force(spark):
    df = _rows(spark)
    got = {r.g: r.changes for r in neighbour_changes(df, ["g"], [F.col("t"), F.col("id")], "v", chunks=8).collect()}
    by_group = {}
    for r in sorted(df.collect(), key=lambda r: (r.t, r.id)):
        by_group.setdefault(r.g, []).append(r.v)
    want = {g: sum(1 for a, b in zip(vs, vs[1:]) if a != b) for g, vs in by_group.items()}
    assert got == want


def test_offset_gaps_across_blocks(spark):
    import datetime as dt

    from tidemark.operators.messages import offset_gaps
    from tidemark.sources.broker import MESSAGE_SCHEMA
    offsets = {("a", 0): [0, 1, 2, 3, 9, 10, 11, 17, 18, 30, 31, 32, 33], ("a", 1): [5, 5, 6, 8], ("b", 0): [7]}
    rows = [(None, None, t, p, o, dt.datetime(2024, 3, 1), 0) for (t, p), offs in offsets.items() for o in offs]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    got = sorted(tuple(r) for r in offset_gaps(df, block=4).collect())
    want = []
    for (t, p), offs in offsets.items():
        u = sorted(set(offs))
        for a, b in zip(u, u[1:]):
            if b > a + 1:
                want.append((t, p, a + 1, b - 1, b - a - 1))
    assert got == sorted(want)


def test_nearest_value_looks_into_other_chunks_for_spread_groups_only(spark):
    chunked = range_chunks(_rows(spark), ["g"], [F.col("t").asc_nulls_first(), F.col("id").asc_nulls_first()], chunks=8)
    spread = spread_rows(chunked)
    places = chunked.groupBy(GROUP).agg(F.count_distinct(CHUNK).alias("n")).where("n > 1").select(GROUP)
    found = spread.select(GROUP).distinct()
    assert 0 < found.count() == places.count() and not found.exceptAll(places).count()
    for after in (False, True):
        order = [F.desc("t"), F.desc("id")] if after else ["t", "id"]
        in_time = Window.partitionBy("g").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        want = chunked.select("id", F.last("v", ignorenulls=True).over(in_time).alias("near"))
        got = nearest_value(chunked, spread, ["t", "id"], F.col("v"), "near", after).select("id", "near")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
