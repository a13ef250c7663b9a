"""Physical plans: filters reach the scan, hot groups are pre-reduced, no Python in the hot path."""

import contextlib
import io
import os

import pytest

from tidemark.plans import backfill as bf
from tidemark.plans import log_reports, message_reports, snapshot_reports
from tidemark.sources.files import read_table

REPORTS = [getattr(m, n) for m in (snapshot_reports, log_reports, message_reports) for n in dir(m)
           if not n.startswith("_") and callable(getattr(m, n)) and getattr(getattr(m, n), "__module__", "") == m.__name__
           and n not in ("read_table", "use_utc")]


def plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_no_python_evaluation(spark, data_root, report):
    text = plan(report(spark, os.path.join(data_root, "sf0.001")))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_active_filter_reaches_scan(spark, data_root):
    text = plan(snapshot_reports.latest_active_per_client_month(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(is_cancel), EqualTo(is_cancel,0)]" in text
    tree = text.split("\n\n")[0]
    assert "WindowGroupLimit" in tree[tree.index("Exchange"):]  # pre-reduced before the shuffle


def test_backfill_slice_prunes_months(spark, data_root):
    snaps = read_table(spark, os.path.join(data_root, "sf0.001"), "client_snapshots")
    text = plan(bf.latest_rows(snaps, ["2022-05-01", "2022-07-01"]))
    assert "In(snapshot_month, [2022-05-01,2022-07-01])" in text


def test_top_k_limits_before_shuffle(spark, data_root):
    text = plan(log_reports.top_clients_per_day(spark, os.path.join(data_root, "sf0.001")))
    tree = text.split("\n\n")[0]
    below_top_shuffle = tree[tree.index("Exchange"):]
    assert "WindowGroupLimit" in below_top_shuffle


def test_projection_prunes_columns(spark, data_root):
    text = plan(log_reports.log_partition_row_counts(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<update_ts:timestamp,update_month:string,update_date:string>" in text


def test_calendar_months_reach_scan(spark, data_root):
    text = plan(snapshot_reports.filter_active_months(spark, os.path.join(data_root, "sf0.001")))
    assert "GreaterThanOrEqual(snapshot_month,2022-01-01)" in text and "LessThanOrEqual(snapshot_month," in text
    assert "LeftSemi" in text


def test_presence_is_not_ranked(spark, data_root):
    text = plan(snapshot_reports.client_month_changes(spark, os.path.join(data_root, "sf0.001")))
    assert "Window" not in text and "Join" not in text
    text = plan(snapshot_reports.client_validity_intervals(spark, os.path.join(data_root, "sf0.001")))
    assert "WindowGroupLimit" not in text
