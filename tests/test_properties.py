"""Property checks of the snapshot rules against a plain-Python implementation."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators import snapshots

SCHEMA = ("record_id bigint, bon double, snapshot_timestamp timestamp_ntz, create_date date, "
          "is_cancel string, snapshot_month string")

row = st.tuples(
    st.sampled_from([1, 2, 3, None]),
    st.sampled_from([1.0, 2.0, -1.0, float("nan"), None]),
    st.sampled_from([dt.datetime(2022, 4, 1, 10), dt.datetime(2022, 4, 2), None]),
    st.sampled_from([dt.date(2021, 3, 17), dt.date(2021, 3, 2), dt.date(2020, 1, 1), None]),
    st.sampled_from(["0", "1", "0 ", None]),
    st.sampled_from(["2022-04-01", "2022-05-01"]),
)


def _desc_key(v):
    """Sort key for one value, descending with nulls last and NaN above every number."""
    if v is None:
        return (0, 0)
    if isinstance(v, float) and math.isnan(v):
        return (2, 0)
    return (1, v)


def _mapped(rows):
    out = set()
    for rid, bon, ts, cd, flag, month in rows:
        if flag == "0":
            bon_key = "nan" if bon is not None and math.isnan(bon) else bon
            out.add((month, rid, bon_key, ts, None if cd is None else cd.replace(day=1)))
    return [(m, rid, float("nan") if b == "nan" else b, ts, cd) for m, rid, b, ts, cd in out]


def _norm(v):
    return "nan" if isinstance(v, float) and math.isnan(v) else v


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, max_size=30))
def test_latest_and_ranks_match_rules(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    groups = {}
    for m, rid, bon, ts, cd in _mapped(rows):
        groups.setdefault((m, rid), []).append((m, rid, bon, ts, cd))
    want_latest = set()
    want_ranks = set()
    for (m, rid), versions in groups.items():
        ordered = sorted(versions, key=lambda r: tuple(_desc_key(v) for v in (r[3], r[2], r[4])), reverse=True)
        top = ordered[0]
        want_latest.add((rid, _norm(top[2]), top[3], top[4], "2099-01-01", m))
        for i, v in enumerate(ordered, start=1):
            want_ranks.add((m, rid, _norm(v[2]), v[3], v[4], i))
    got_latest = {tuple(_norm(x) for x in r) for r in snapshots.latest_active(df).collect()}
    got_ranks = {tuple(_norm(x) for x in r) for r in snapshots.rank_versions(df).collect()}
    assert got_latest == want_latest
    assert got_ranks == want_ranks
    # one pass over all months equals month by month
    by_month = set()
    for m in ("2022-04-01", "2022-05-01"):
        by_month |= {tuple(_norm(x) for x in r) for r in snapshots.latest_active(df, [m]).collect()}
    assert by_month == got_latest


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from([1, 2, None]), st.integers(0, 5), st.sampled_from(["a", "b", None])),
                max_size=60),
       st.integers(1, 6))
def test_chunked_operators_match_plain_python(spark, rows, chunks):
    from pyspark.sql import functions as F

    from tidemark.operators.ordered import neighbour_changes, ordered_row_number
    data = [(g, t, v, i) for i, (g, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g int, t int, v string, id int")
    order = [F.col("t").desc(), F.col("id")]
    got = {r.id: r.rank for r in ordered_row_number(df, ["g"], order, chunks=chunks).collect()}
    by_group = {}
    for g, t, v, i in sorted(data, key=lambda r: (-r[1], r[3])):
        by_group.setdefault(g, []).append((i, v))
    want = {i: n for members in by_group.values() for n, (i, _) in enumerate(members, start=1)}
    assert got == want
    changes = {r.g: r.changes for r in neighbour_changes(df, ["g"], order, "v", chunks=chunks).collect()}
    want_changes = {g: sum(1 for (_, a), (_, b) in zip(m, m[1:]) if a != b) for g, m in by_group.items()}
    assert changes == want_changes
