import datetime as dt
import json
import random
from collections import defaultdict

import pytest

from tidemark.plans import service_history as sh
from tidemark.sources.broker import MESSAGE_SCHEMA

START = dt.datetime(2024, 3, 1)
OPEN_END = dt.datetime(2099, 1, 1)


def made_up_messages(count, seed=1):
    """Messages of a busy client and a few others; many share a time, some come twice."""
    draw, rows = random.Random(seed), []
    for offset in range(count):
        client = draw.choice(["1"] * 6 + ["2", " 2 ", "3", None, ""])
        payload = {"service": draw.choice(["Roaming", " roaming", "TV"]), "client_id": client, "soc": draw.choice(["A", "A", "B", None]),
                   "start_date": "2024-03-01", "expiration_date": draw.choice([None, "2024-12-31"])}
        topic = f"subscriber.service.{draw.choice(['activate', 'activate', 'change', 'cancel', 'renew'])}"
        when = START + dt.timedelta(hours=draw.randint(0, count // 3) * 7)
        rows.append((None, json.dumps(payload).encode(), topic, draw.randint(0, 1), offset, when, 0))
    return rows + draw.sample(rows, count // 10) + [(None, b"made-up text", "subscriber.service.cancel", 0, count, START, 0)]


def records(rows):
    """Distinct usable records by client and service, in order of time, topic, partition and offset."""
    groups = defaultdict(set)
    for _, value, topic, partition, offset, when, _ in rows:
        fields = json.loads(value) if value.startswith(b"{") else {}
        client = (fields.get("client_id") or "").strip()
        if client:
            groups[client, fields["service"].strip().lower()].add(
                (when, topic, partition, offset, fields["soc"] or "", fields["start_date"], fields["expiration_date"] or ""))
    return {key: sorted(group) for key, group in groups.items()}


def versions(rows):
    out = []
    for key, group in records(rows).items():
        begun = [r for before, r in zip([None, *group], group) if before is None or (before[1], *before[4:]) != (r[1], *r[4:])]
        out += [(*key, *r[1:4], r[4] or None, r[5], r[6] or None, r[0], after[0] if after else OPEN_END)
                for r, after in zip(begun, [*begun[1:], None])]
    return sorted(out, key=str)


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_history_is_the_same_in_whatever_order_it_is_merged(spark, scratch, order):
    rows = made_up_messages(240)
    table, path = f"history_{order[0]}", f"{scratch}/history"
    parts = [rows[::2], rows[1::2]]
    for part in order:
        sh.merge_history(spark, spark.createDataFrame(parts[part], MESSAGE_SCHEMA), table, path, buckets=3)
    assert sorted(map(tuple, sh.history_rows(spark, table).collect()), key=str) == versions(rows)
    files = sorted(spark.table(table).inputFiles())
    sh.merge_history(spark, spark.createDataFrame(rows, MESSAGE_SCHEMA), table, path)
    assert sorted(spark.table(table).inputFiles()) == files


def test_late_record_splits_a_version_even_between_equal_ones(spark, scratch):
    def message(offset, hour, soc):
        value = json.dumps({"service": "TV", "client_id": "7", "soc": soc}).encode()
        return None, value, "subscriber.service.change", 0, offset, START + dt.timedelta(hours=hour), 0

    for rows in ([message(1, 1, "A"), message(2, 5, "A")], [message(3, 3, "B")]):
        sh.merge_history(spark, spark.createDataFrame(rows, MESSAGE_SCHEMA), "split_history", f"{scratch}/split")
    found = sh.history_rows(spark, "split_history").orderBy("valid_from").select("soc", "valid_from", "valid_to").collect()
    times = [START + dt.timedelta(hours=h) for h in (1, 3, 5)] + [OPEN_END]
    assert [tuple(r) for r in found] == list(zip("ABA", times, times[1:]))


def test_outcomes_match_brute_force(spark):
    rows, counts = made_up_messages(400, seed=2), defaultdict(lambda: [0, 0, 0, 0, []])
    for (_, service), group in records(rows).items():
        for when, topic, *_ in group:
            if topic != sh.ACTIVATED:
                continue
            later = [(r[0], r[1] == sh.RENEWED) for r in group if r[0] > when and r[1] in (sh.CANCELLED, sh.RENEWED)]
            row = counts[f"{when:%Y-%m}-01", service]
            row[0] += 1
            row[1 + (min(later)[1] if later else 2)] += 1
            if later and not min(later)[1]:
                row[4].append((min(later)[0] - when).total_seconds() / 86400)
    found = sh.outcomes_by_month(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()
    assert {(r.activation_month, r.service_key): [r.activations, r.cancelled, r.renewed, r.open] for r in found} == {
        key: row[:4] for key, row in counts.items()}
    for r in found:
        days = counts[r.activation_month, r.service_key][4]
        assert r.avg_days_to_cancel == (pytest.approx(sum(days) / len(days)) if days else None)


def on_each_day(rows):
    """(day, service): (holders, gained, lost), found by asking for every client's latest record on every day."""
    groups = records(rows)
    times = [r[0] for group in groups.values() for r in group]
    days = [min(times).date() + dt.timedelta(days=i) for i in range((max(times).date() - min(times).date()).days + 1)]

    def valid(text):
        try:
            return dt.date.fromisoformat(text.strip()) if len(text.strip()) == 10 else None
        except ValueError:
            return None

    def holds(group, day):
        known = [r for r in group if r[0].date() <= day]
        if not known or max(known)[1] == sh.CANCELLED:
            return False
        start, end = valid(max(known)[5]), valid(max(known)[6])
        return start is not None and start <= day and (not max(known)[6] or end is not None and end >= day)

    out, before = {}, defaultdict(set)
    for day in days:
        now = defaultdict(set)
        for (client, service), group in groups.items():
            if holds(group, day):
                now[service].add(client)
        for service in {*now, *before}:
            row = len(now[service]), len(now[service] - before[service]), len(before[service] - now[service])
            if any(row):
                out[day, service] = row
        before = now
    return out


@pytest.mark.parametrize("seed", range(3))
def test_movement_matches_a_look_at_every_day(spark, seed):
    draw, rows = random.Random(seed), []
    dates = ["2024-02-20", "2024-03-04", " 2024-03-09 ", "2024-03-15", "2024-03-30", "2024-02-30", "soon"]  # made up, two invalid
    for offset in range(150):
        payload = {"service": draw.choice(["TV", "tv ", "SMS"]), "client_id": str(draw.randint(1, 12)), "soc": "A",
                   "start_date": draw.choice(dates), "expiration_date": draw.choice([None, None, *dates])}
        topic = f"subscriber.service.{draw.choice(['activate', 'change', 'cancel', 'renew'])}"
        when = START + dt.timedelta(hours=draw.randint(0, 40) * 12)
        rows.append((None, json.dumps(payload).encode(), topic, 0, offset, when, 0))
    found = sh.movement_by_day(spark.createDataFrame(rows + rows[:20], MESSAGE_SCHEMA)).collect()
    assert len(found) == len({(r.day, r.service_key) for r in found})
    assert {(r.day, r.service_key): (r.holders, r.gained, r.lost) for r in found} == on_each_day(rows)


def test_no_messages_no_history(spark, scratch):
    none = spark.createDataFrame([], MESSAGE_SCHEMA)
    sh.merge_history(spark, none, "no_history", f"{scratch}/none")
    assert sh.history_rows(spark, "no_history").count() == 0 and sh.outcomes_by_month(none).count() == 0
    assert sh.movement_by_day(none).count() == 0
