import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidemark.operators.partitions import partition_calendar
from tidemark.operators.snapshots import came_late
from tidemark.plans import backfill as bf
from tidemark.sources import catalog
from tidemark.sources.catalog import register_table

SNAPSHOT_SCHEMA = ("record_id bigint, bon double, snapshot_timestamp timestamp_ntz, create_date date, "
                   "is_cancel string, snapshot_month string")


def d(s):
    return None if s is None else dt.date.fromisoformat(s)


def ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)


# Versions of made-up clients covering each ranking rule:
# (record_id, bon, snapshot_timestamp, create_date, is_cancel, snapshot_month, kept)
EDGE_ROWS = [
    (1, 10.0, "2022-04-05", "2021-03-17", "0", "2022-04-01", False),   # older version
    (1, 20.0, "2022-04-20", "2021-03-17", "0", "2022-04-01", True),    # newest active
    (1, 30.0, "2022-04-25", "2021-03-17", "1", "2022-04-01", False),   # cancelled hides nothing
    (1, 40.0, "2022-05-02", "2021-03-17", "0", "2022-05-01", True),    # months ranked apart
    (2, 5.0, "2022-04-10", "2020-02-29", "0", "2022-04-01", True),     # becomes 2020-02-01
    (2, 5.0, "2022-04-10", "2020-02-03", "0", "2022-04-01", False),    # same once truncated
    (3, 7.0, "2022-04-11", "2022-01-31", "0", "2022-04-01", False),    # loses the tie-break
    (3, 8.0, "2022-04-11", "2022-01-31", "0", "2022-04-01", True),     # wins on bon
    (4, 2.0, None, "2022-01-01", "0", "2022-04-01", False),            # null timestamp last
    (4, 1.0, "2022-04-01", "2022-01-01", "0", "2022-04-01", True),
    (5, 9.0, None, None, "0", "2022-04-01", True),                     # nulls pass through
    (6, 3.0, "2022-04-12", "2022-01-01", None, "2022-04-01", False),   # null flag fails
    (6, 3.0, "2022-04-12", "2022-01-01", "0 ", "2022-04-01", False),   # untrimmed flag fails
    (None, 1.0, "2022-04-02", "2022-01-01", "0", "2022-04-01", False),  # null ids: one group
    (None, 2.0, "2022-04-03", "2022-01-01", "0", "2022-04-01", True),
    (7, 4.0, "2022-06-15", "2022-01-01", "1", "2022-06-01", False),    # June gets no partition
    (8, float("nan"), "2022-07-01", "2022-01-01", "0", "2022-07-01", True),  # NaN above numbers
    (8, 99.0, "2022-07-01", "2022-01-01", "0", "2022-07-01", False),
]
MONTHS = ["2022-04-01", "2022-05-01", "2022-06-01", "2022-07-01", "2022-08-01"]


def edge_snapshots(spark):
    rows = [(r, b, ts(t), d(c), f, m) for r, b, t, c, f, m, _ in EDGE_ROWS]
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def calendar(spark, months):
    return spark.createDataFrame([(m,) for m in months], "mondate string")


def _key(row):
    bon = "NaN" if row[1] is not None and row[1] != row[1] else row[1]
    return (row[0], bon, row[2], row[3], row[4], row[5])


def expected_rows():
    out = []
    for r, b, t, c, f, m, kept in EDGE_ROWS:
        if kept:
            cd = None if c is None else d(c).replace(day=1)
            out.append(_key((r, b, ts(t), cd, "2099-01-01", m)))
    return sorted(out, key=repr)


def test_edge_rows_first_run(spark, scratch):
    res = bf.backfill(spark, edge_snapshots(spark), calendar(spark, MONTHS), "edge_target",
                      os.path.join(scratch, "t"))
    got = sorted((_key(tuple(r)) for r in res.appended.collect()), key=repr)
    assert got == expected_rows()
    status = {r.mondate: (r.status, r.rows_written) for r in res.status.collect()}
    assert status == {"2022-04-01": ("loaded", 6), "2022-05-01": ("loaded", 1), "2022-06-01": ("empty", 0),
                      "2022-07-01": ("loaded", 1), "2022-08-01": ("empty", 0)}


def _files(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            p = os.path.join(root, n)
            out[p] = (os.path.getsize(p), os.path.getmtime(p))
    return out


def test_second_run_writes_nothing(spark, scratch):
    path = os.path.join(scratch, "t")
    snaps, cal = edge_snapshots(spark), calendar(spark, MONTHS + ["2022-05-01"])
    bf.backfill(spark, snaps, cal, "rerun_target", path)
    before = _files(path)
    res = bf.backfill(spark, snaps, cal, "rerun_target", path)
    assert _files(path) == before
    status = {r.mondate: (r.status, r.rows_written) for r in res.status.collect()}
    assert status["2022-04-01"] == ("skipped", 0) and status["2022-06-01"] == ("empty", 0)
    assert len(status) == 5
    assert res.appended.count() == 0


def test_gap_is_filled_and_markers_stay(spark, scratch):
    path = os.path.join(scratch, "t")
    register_table(spark, "gap_target", path, bf.target_schema(), ["mondate"])
    marker = [(999, -1.0, None, None, "2099-01-01", m) for m in ("2022-04-01", "2022-06-01")]
    spark.createDataFrame(marker, bf.target_schema()).write.insertInto("gap_target")
    res = bf.backfill(spark, edge_snapshots(spark), calendar(spark, MONTHS), "gap_target", path)
    assert sorted(res.loaded) == ["2022-05-01", "2022-07-01"]
    april = spark.table("gap_target").where(F.col("mondate") == "2022-04-01").collect()
    assert [r.client_id for r in april] == [999]


def test_new_session_keeps_existing_files(spark, scratch):
    path = os.path.join(scratch, "t")
    bf.backfill(spark, edge_snapshots(spark), calendar(spark, MONTHS[:1]), "first_name", path)
    # a table name the catalog has never seen, over the same files
    res = bf.backfill(spark, edge_snapshots(spark), calendar(spark, MONTHS), "second_name", path)
    assert "2022-04-01" in res.skipped
    assert spark.table("second_name").where(F.col("mondate") == "2022-04-01").count() == 6


def test_chunked_restart_equals_one_pass(spark, scratch):
    snaps = edge_snapshots(spark)
    cal = calendar(spark, MONTHS)
    one = bf.backfill(spark, snaps, cal, "one_pass", os.path.join(scratch, "a"))
    first = bf.backfill(spark, snaps, cal, "chunked", os.path.join(scratch, "b"), chunk_size=2, max_chunks=1)
    assert first.loaded == ["2022-04-01", "2022-05-01"] and first.pending == ["2022-06-01", "2022-07-01",
                                                                                 "2022-08-01"]
    status = {r.mondate: r.status for r in first.status.collect()}
    assert status["2022-07-01"] == "pending" and status["2022-04-01"] == "loaded"
    second = bf.backfill(spark, snaps, cal, "chunked", os.path.join(scratch, "b"), chunk_size=2)
    assert second.loaded == ["2022-07-01"] and second.empty == ["2022-06-01", "2022-08-01"]
    a = sorted((_key(tuple(r)) for r in spark.table("one_pass").collect()), key=repr)
    b = sorted((_key(tuple(r)) for r in spark.table("chunked").collect()), key=repr)
    assert a == b == expected_rows()
    assert one.loaded == ["2022-04-01", "2022-05-01", "2022-07-01"]


def test_refresh_replaces_only_listed_months(spark, scratch):
    path = os.path.join(scratch, "t")
    register_table(spark, "refresh_target", path, bf.target_schema(), ["mondate"])
    stale = [(999, -1.0, None, None, "2099-01-01", m) for m in ("2022-04-01", "2022-04-01", "2022-06-01",
                                                                  "2022-09-01")]
    spark.createDataFrame(stale, bf.target_schema()).write.insertInto("refresh_target")
    sept = os.path.join(path, "mondate=2022-09-01")
    before = _files(sept)
    bf.refresh_periods(spark, edge_snapshots(spark), "refresh_target", path, ["2022-04-01", "2022-06-01", "2022-08-01"])
    rows = spark.table("refresh_target").collect()
    by_month = {}
    for r in rows:
        by_month.setdefault(r.mondate, []).append(r)
    assert len(by_month["2022-04-01"]) == 6
    assert "2022-06-01" not in by_month and "2022-08-01" not in by_month
    assert [r.client_id for r in by_month["2022-09-01"]] == [999]
    assert _files(sept) == before
    listed = [r[0] for r in spark.sql("SHOW PARTITIONS refresh_target").collect()]
    assert "mondate=2022-08-01" not in listed


def test_daily_catch_up_over_two_runs(spark, scratch):
    path = os.path.join(scratch, "t")
    snaps = edge_snapshots(spark)
    bf.catch_up(spark, snaps, "daily", path, "2022-04-01", clock="2022-04-15 00:00:00")
    bf.catch_up(spark, snaps, "daily", path, "2022-04-01", clock="2022-08-01 00:00:00")
    days = {r.snap_date for r in spark.table("daily").collect()}
    assert "2022-04-20" in days and "2022-04-05" in days and "2022-07-01" in days
    assert "2022-04-25" not in days  # only a cancelled version that day
    single = bf.catch_up(spark, snaps, "daily_once", os.path.join(scratch, "u"), "2022-04-01",
                         clock="2022-08-01 00:00:00")
    assert spark.table("daily_once").count() == spark.table("daily").count()
    assert single.skipped == []


def test_previous_month_is_derived_from_clock(spark):
    cal = bf.previous_month_calendar(spark, "2022-10-15 00:00:00").collect()
    assert [r.mondate for r in cal] == ["2022-09-01"]
    cal = bf.previous_month_calendar(spark, "2023-01-01 00:30:00").collect()
    assert [r.mondate for r in cal] == ["2022-12-01"]


def test_partition_calendar(spark):
    months = [r[0] for r in partition_calendar(spark, "1997-04-01", "1997-08-01").collect()]
    assert months == ["1997-04-01", "1997-05-01", "1997-06-01", "1997-07-01", "1997-08-01"]
    days = [r[0] for r in partition_calendar(spark, "2024-02-27", "2024-03-01", grain="day").collect()]
    assert days == ["2024-02-27", "2024-02-28", "2024-02-29", "2024-03-01"]


def test_upsert_keeps_greatest(spark, scratch):
    path = os.path.join(scratch, "t")
    snaps = edge_snapshots(spark)
    bf.upsert_current(spark, snaps, ["2022-04-01"], "current", path, buckets=4)
    bf.upsert_current(spark, snaps, ["2022-05-01", "2022-07-01"], "current", path, buckets=6)
    rows = {r.client_id: r for r in bf.current_rows(spark, "current").collect()}
    assert len(rows) == spark.table("current").count()  # another bucket count repeats no client
    assert None not in rows
    assert rows[1].mondate == "2022-05-01" and rows[1].bon == 40.0
    assert rows[4].bon == 1.0 and rows[8].bon != rows[8].bon


@pytest.mark.parametrize("legacy,physical", [(True, "INT96"), (False, "INT64")])
def test_legacy_parquet_layout(spark, scratch, legacy, physical):
    path = os.path.join(scratch, "t")
    res = bf.backfill(spark, edge_snapshots(spark), calendar(spark, MONTHS), f"layout_{physical}", path, legacy_parquet=legacy)
    for name in glob.glob(os.path.join(path, "*", "*.parquet")):
        columns = pq.ParquetFile(name).schema
        assert columns.column(columns.names.index("snapshot_timestamp")).physical_type == physical
    assert sorted((_key(tuple(r)) for r in res.appended.collect()), key=repr) == expected_rows()
    with pytest.raises(ValueError):
        bf.backfill(spark, edge_snapshots(spark), calendar(spark, MONTHS), f"layout_{physical}", path, legacy_parquet=not legacy)


def test_a_commit_cut_short_leaves_no_half_month(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "t")
    snaps, cal = edge_snapshots(spark), calendar(spark, MONTHS)
    overwrite = catalog.overwrite_partitions

    def half(df, table, rebalance=False):
        overwrite(df.where("client_id = 1"), table, rebalance)
        raise RuntimeError("made-up failure during the commit")

    monkeypatch.setattr(catalog, "overwrite_partitions", half)
    with pytest.raises(RuntimeError):
        bf.backfill(spark, snaps, cal, "half_month", path)
    assert spark.table("half_month").count() == 2
    monkeypatch.undo()
    bf.backfill(spark, snaps, cal, "half_month", path)
    rows = spark.table("half_month").collect()
    assert sorted((_key(tuple(r)) for r in rows), key=repr) == expected_rows()
    assert catalog.REPLACEMENT not in {r["key"] for r in spark.sql("SHOW TBLPROPERTIES half_month").collect()}


def test_listed_but_empty_partition_is_loaded(spark, scratch):
    path = os.path.join(scratch, "t")
    register_table(spark, "empty_part", path, bf.target_schema(), ["mondate"])
    os.makedirs(os.path.join(path, "mondate=2022-05-01"))
    spark.sql(f"ALTER TABLE empty_part ADD PARTITION (mondate = '2022-05-01') "
              f"LOCATION '{os.path.join(path, 'mondate=2022-05-01')}'")
    assert "mondate=2022-05-01" in [r[0] for r in spark.sql("SHOW PARTITIONS empty_part").collect()]
    res = bf.backfill(spark, edge_snapshots(spark), calendar(spark, ["2022-05-01"]), "empty_part", path)
    assert res.loaded == ["2022-05-01"]
    assert spark.table("empty_part").count() == 1


def test_monthly_catch_up_stops_before_clock_month(spark, scratch):
    res = bf.catch_up(spark, edge_snapshots(spark), "monthly_catch_up", os.path.join(scratch, "t"), "2022-04-01",
                      grain="month", clock="2022-07-15 08:00:00")
    status = {r.mondate: r.status for r in res.status.collect()}
    assert status == {"2022-04-01": "loaded", "2022-05-01": "loaded", "2022-06-01": "empty"}


def test_runs_are_logged(spark, scratch):
    snaps, cal = edge_snapshots(spark), calendar(spark, MONTHS)
    for _ in range(2):
        bf.backfill(spark, snaps, cal, "logged_target", os.path.join(scratch, "t"), status_table="backfill_runs",
                    status_path=os.path.join(scratch, "runs"))
    runs = spark.table("backfill_runs").groupBy("run_at").count().collect()
    assert len(runs) == 2 and all(r["count"] == 5 for r in runs)
    statuses = {r.status for r in spark.table("backfill_runs").collect()}
    assert statuses == {"loaded", "empty", "skipped"}


def test_status_survives_a_run_that_failed(spark, scratch):
    months = ["2022-01-01", "2022-02-01", "2022-03-01", "2022-04-01", "2022-05-01"]
    rows = [(i, 1.0, ts("2022-01-05 00:00:00"), None, "0", month) for i, month in enumerate(months) if month != "2022-02-01"]
    snaps, cal = spark.createDataFrame(rows, SNAPSHOT_SCHEMA), calendar(spark, months)
    paths = {name: os.path.join(scratch, name) for name in ("target", "runs")}
    bf.backfill(spark, snaps, calendar(spark, months[:1]), "failed_target", paths["target"])
    broken = snaps.withColumn("bon", F.when(F.col("snapshot_month") == months[3], F.raise_error(F.lit("made-up failure"))).otherwise(F.col("bon")))
    with pytest.raises(Exception, match="made-up failure"):
        bf.backfill(spark, broken, cal, "failed_target", paths["target"], chunk_size=2, status_table="failed_runs", status_path=paths["runs"])

    def status():
        # Other table names stand for a session that knows neither table yet.
        found = bf.last_status(spark, cal, "found_target", paths["target"], "found_runs", paths["runs"]).orderBy("mondate").collect()
        return [(r.status, r.rows_written) for r in found]

    assert status() == [("skipped", 0), ("empty", 0), ("loaded", 1), ("pending", 0), ("pending", 0)]
    bf.backfill(spark, snaps, cal, "failed_target", paths["target"], chunk_size=2)
    spark.catalog.refreshTable("found_target")
    assert status() == [("skipped", 0), ("empty", 0), ("loaded", 1), ("loaded", 1), ("loaded", 1)]


def test_registered_elsewhere_is_refused(spark, scratch):
    register_table(spark, "placed_target", os.path.join(scratch, "a"), bf.target_schema(), ["mondate"])
    register_table(spark, "placed_target", os.path.join(scratch, "a") + "/", bf.target_schema(), ["mondate"])
    with pytest.raises(ValueError):
        register_table(spark, "placed_target", os.path.join(scratch, "b"), bf.target_schema(), ["mondate"])


def test_an_empty_range_gives_an_empty_calendar(spark):
    assert partition_calendar(spark, "2022-04-01", "2022-03-31", "day").count() == 0


def test_a_calendar_of_many_periods_loads(spark, scratch, sf001):
    calendar = partition_calendar(spark, "1800-01-01", "2080-01-01", "day")
    assert calendar.count() > 100_000
    source = spark.read.parquet(f"{sf001}/client_snapshots.parquet")
    result = bf.backfill(spark, source, calendar, "many_periods", f"{scratch}/many")
    assert len(result.loaded) == source.where("is_cancel = '0' AND snapshot_month IS NOT NULL").select("snapshot_month").distinct().count()


def snapshot_rows(spark, rows):
    """Made-up versions (client, balance, timestamp, flag, month), all created in March 2021."""
    return spark.createDataFrame([(c, float(b), ts(t), d("2021-03-17"), flag, month) for c, b, t, flag, month in rows], SNAPSHOT_SCHEMA)


def test_late_versions_correct_loaded_months(spark, scratch):
    april, may = "2022-04-01", "2022-05-01"
    loaded = [(1, 10, "2022-04-05", "0", april), (2, 20, "2022-04-06", "0", april), (None, 5, None, "0", april), (1, 11, "2022-05-05", "0", may)]
    late = [(1, 12, "2022-05-02", "0", april), (1, 13, "2022-05-02", "0", april), (2, 99, "2022-05-03", "1", april),
            (3, 30, "2022-05-01", "0", april), (None, 6, "2022-05-01", "0", april)]
    table, path = "corrected_monthly", f"{scratch}/monthly"
    assert bf.correct_periods(spark, snapshot_rows(spark, loaded), table, path).where("change = 'added'").count() == 4
    files = set(spark.table(table).where(F.col("mondate") == may).inputFiles())

    changes = bf.correct_periods(spark, snapshot_rows(spark, late), table, path).drop("snapshot_timestamp").collect()
    assert sorted(map(tuple, changes), key=str) == sorted(
        [(april, 1, "changed", 10, 13), (april, 3, "added", None, 30), (april, None, "changed", 5, 6)], key=str)
    want = bf.latest_rows(snapshot_rows(spark, loaded + late), [april, may], "month", "mondate").select(*spark.table(table).columns)
    assert sorted(map(tuple, spark.table(table).collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert set(spark.table(table).where(F.col("mondate") == may).inputFiles()) == files

    before = sorted(spark.table(table).inputFiles())
    assert bf.correct_periods(spark, snapshot_rows(spark, late), table, path).count() == 0
    assert sorted(spark.table(table).inputFiles()) == before


def test_only_versions_after_their_month_are_late(spark):
    rows = [(1, 1, "2022-04-30T23:59:59", "0", "2022-04-01"), (2, 1, "2022-05-01", "0", "2022-04-01"), (3, 1, None, "0", "2022-04-01"),
            (4, 1, "2022-05-01", "0", "April"), (5, 1, "2022-03-01", "0", "2022-04-01"), (6, 1, "2022-05-01", "0", None)]
    assert [r.record_id for r in snapshot_rows(spark, rows).where(came_late()).collect()] == [2]
