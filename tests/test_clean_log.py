"""Publishing a typed copy of the service log."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidemark.plans import clean_log as cl
from tidemark.plans.log_maintenance import LOG_SCHEMA

NUMBERS = {"7": 7, " 42\n": 42, "-5": -5, "0": 0, "042": None, "42.0": None, "+5": None, "-0": None, "1e3": None, "": None,
           "9223372036854775807": 2**63 - 1, "9223372036854775808": None, "x": None, None: None}


def made_up_log(count, seed=0):
    """Log rows of three days; some repeat, some can't be read."""
    draw, rows = random.Random(seed), []
    for _ in range(count):
        day = draw.randint(1, 3)
        rows.append((draw.choice(["TV", " tv", "SMS", "SMS", " ", None]), draw.choice(["A", "a", None]),
                     draw.choice([None, "2024-12-31", "2024-02-30", ""]), draw.choice(["1", " 1", "2", "01"]),
                     draw.choice(["2024-01-05", "2023-12-01 ", "2024-02-01", "soon"]),
                     dt.datetime(2024, 2, day, draw.randint(0, 23)), "2024-02-01", f"2024-02-{day:02d}"))
    return rows


def expected(rows):
    """Clean rows and rejected rows by a plain look at each."""
    clean, rejected = {}, []
    for row in rows:
        service, soc, end, client, start, loaded = row[:6]
        if client == "01" or not (service or "").strip() or start == "soon" or end in ("", "2024-02-30"):
            rejected.append(row)
            continue
        key = (int(client), service.strip().lower(), soc, dt.date.fromisoformat(start.strip()), end and dt.date.fromisoformat(end))
        clean[key] = min(loaded, clean.get(key, loaded))
    return sorted(((*k, v) for k, v in clean.items()), key=str), sorted(rejected, key=str)


class Published:
    def __init__(self, spark, scratch):
        self.spark, name = spark, scratch.rsplit("-", 1)[1].lower()
        self.tables = f"clean_{name}", f"{scratch}/clean", f"rejects_{name}", f"{scratch}/rejects"

    def publish(self, rows):
        cl.publish_clean_log(self.spark, self.spark.createDataFrame(rows, LOG_SCHEMA), *self.tables)

    def state(self):
        rejected = self.spark.table(self.tables[2]).drop(cl.REASON)
        return tuple(sorted(map(tuple, df.collect()), key=str) for df in (cl.clean_rows(self.spark, self.tables[0]), rejected))

    def files(self):
        return sorted(self.spark.table(self.tables[0]).inputFiles())


def test_only_plain_numbers_are_ids(spark):
    rows = spark.createDataFrame([(text,) for text in NUMBERS], "text string").select("text", cl.whole_number("text")).collect()
    assert dict(map(tuple, rows)) == NUMBERS


@pytest.mark.parametrize("order", [(1, 2, 3), (3, 1, 2)])
def test_days_may_be_published_in_any_order_and_again(spark, scratch, order):
    rows, published = made_up_log(150), Published(spark, scratch)
    for day in order:
        published.publish([r for r in rows if r[5].day == day])
    assert published.state() == expected(rows)
    files = published.files()
    published.publish([r for r in rows if r[5].day == 2])
    assert published.state() == expected(rows) and published.files() == files


def test_months_without_news_keep_their_files(spark, scratch):
    published = Published(spark, scratch)
    first = ("TV", None, None, "1", "2024-01-05", dt.datetime(2024, 2, 1), "2024-02-01", "2024-02-01")
    published.publish([first])
    before = published.files()
    published.publish([(*first[:4], "2024-02-02", *first[5:7], "2024-02-02")])
    assert set(before) < set(published.files())


def test_rejects_of_a_corrected_day_go(spark, scratch):
    published = Published(spark, scratch)
    row = ("TV", "A", None, "one", "2024-01-05", dt.datetime(2024, 2, 1), "2024-02-01", "2024-02-01")
    published.publish([row, row])
    assert spark.table(published.tables[2]).select(F.col(cl.REASON)).collect() == [("client_id",)] * 2
    corrected = (*row[:3], "1", *row[4:])
    published.publish([corrected])
    assert published.state() == expected([corrected])


def test_empty_log(spark, scratch):
    published = Published(spark, scratch)
    published.publish([])
    assert published.state() == ([], [])
