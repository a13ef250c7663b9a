"""What can happen to a log that ingestion keeps writing: folding, new fields, client attributes, positions, erasure."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidemark.plans import log_maintenance as lm
from tidemark.sources import catalog
from tidemark.sources.broker import MESSAGE_SCHEMA, file_stream
from tidemark.streaming import ingest as ing
from tidemark.streaming.progress import LoadedPositions


def messages(spark, offsets, day=1, **fields):
    """Made-up messages, one a second from 20:59:58 on, so that two load days meet."""
    start = dt.datetime(2024, 3, day, 20, 59, 58)
    rows = [(None, json.dumps({"service": "sms", "client_id": str(i % 3), **fields}).encode(), "t", 0, i,
             start + dt.timedelta(seconds=i % 4), 0) for i in offsets]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


class Stopped(Exception):
    pass


def stop(*_):
    raise Stopped("made-up failure")


@pytest.fixture()
def log(spark, scratch):
    """Drains a folder of messages, file by file, into a log of its own."""
    name = scratch.rsplit("-", 1)[1].replace("-", "_").lower()

    class Log:
        table, path, folder, checkpoint = f"log_{name}", f"{scratch}/log", f"{scratch}/in", f"{scratch}/checkpoint"

        def add(self, rows):
            rows.coalesce(1).write.mode("append").parquet(self.folder)

        def drain(self, **options):
            stream = file_stream(spark, self.folder, max_files_per_trigger=1)
            ing.drain(ing.ingest(spark, stream, self.table, self.path, self.checkpoint, clock="timestamp", **options))

        def rows(self):
            return sorted(map(tuple, ing.read_log(spark, self.table).collect()), key=str)

        def batches(self):
            rows = spark.table(self.table).select("update_date", ing.BATCH_COLUMN).distinct().collect()
            return sorted(map(tuple, rows))

    return Log()


def test_only_committed_batches_are_folded(spark, log, monkeypatch):
    for i in range(3):
        log.add(messages(spark, range(8 * i, 8 * i + 8)))
    log.drain(idempotent=True)
    log.add(messages(spark, range(24, 32)))
    with pytest.raises(Exception, match="made-up failure"):
        log.drain(idempotent=True, after_write=stop)
    before, names = log.rows(), {batch for _, batch in log.batches()}
    assert len(names) == 4
    days = ing.fold_batches(spark, log.table, log.checkpoint)
    assert len(days) == 2 and log.rows() == before
    assert log.batches() == sorted((day, name) for day in days for name in (ing.FOLDED, max(names)))
    log.drain(idempotent=True)
    assert log.rows() == before

    real = catalog._overwrite_below

    def half_done(rows, table, whole):
        real(rows.limit(1), table, whole)
        stop()

    monkeypatch.setattr(catalog, "_overwrite_below", half_done)
    with pytest.raises(Stopped):
        ing.fold_batches(spark, log.table, log.checkpoint)
    assert log.rows() != before
    monkeypatch.setattr(catalog, "_overwrite_below", real)
    ing.fold_batches(spark, log.table, log.checkpoint)
    assert log.rows() == before and log.batches() == [(day, ing.FOLDED) for day in days]
    assert ing.fold_batches(spark, log.table, log.checkpoint) == []


def test_payload_gains_a_field(spark, log):
    log.add(messages(spark, range(4), channel="app"))
    log.drain()
    files = spark.table(log.table).inputFiles()
    log.add(messages(spark, range(4, 8), channel="shop"))
    log.add(messages(spark, [8]))
    log.drain(more_fields=["channel"])
    table = spark.table(log.table)
    assert table.columns == [*ing.LOG_COLUMNS[:-2], "channel", *ing.LOG_COLUMNS[-2:]]
    assert {r.channel: r["count"] for r in table.groupBy("channel").count().collect()} == {None: 5, "shop": 4}
    assert set(files) < set(table.inputFiles())


def test_rows_carry_what_is_known_of_their_client(spark, log):
    ids = ["42", " 42\t", "042", "42.0", "7", None, "x"]
    for i, client in enumerate(ids):
        log.add(messages(spark, [i], client_id=client))
    clients = [(42, 1.5, dt.date(2024, 1, 1)), (7, None, None), (None, 9.0, None)]
    spark.createDataFrame(clients, "client_id long, bon double, create_date date").write.saveAsTable(f"clients_of_{log.table}")
    log.drain(clients=f"clients_of_{log.table}")
    found = {r.client_id: (r.client_known, r.bon, r.create_date) for r in spark.table(log.table).collect()}
    known, unknown = (True, 1.5, dt.date(2024, 1, 1)), (False, None, None)
    assert found == {"42": known, " 42\t": known, "042": unknown, "42.0": unknown, "7": (True, None, None), None: unknown, "x": unknown}
    assert spark.table(log.table).count() == len(ids)


def test_rows_of_a_busy_client_are_written_by_several_tasks(spark, log):
    for i in range(4):
        log.add(messages(spark, range(500 * i, 500 * i + 500), client_id="42"))
    spark.sql("SELECT 42L AS client_id, 1.5D AS bon, DATE '2024-01-01' AS create_date").write.saveAsTable(f"clients_of_{log.table}")
    small = {"spark__sql__adaptive__advisoryPartitionSizeInBytes": "1k", "spark__sql__autoBroadcastJoinThreshold": "-1",
             "spark__sql__adaptive__autoBroadcastJoinThreshold": "-1"}
    with catalog.session_conf(spark, **small):
        ing.drain(ing.ingest(spark, file_stream(spark, log.folder), log.table, log.path, log.checkpoint, clock="timestamp",
                             clients=f"clients_of_{log.table}"))
    rows = spark.table(log.table)
    assert rows.where("client_known AND bon = 1.5").count() == 2000
    files = rows.select("update_date", F.input_file_name()).distinct().groupBy("update_date").count().collect()
    assert all(day["count"] > 1 for day in files)


def test_saved_positions_outrank_commits_of_a_fast_clock(spark, scratch):
    commits = [("t", 0, 2, dt.datetime(2024, 1, 1)), ("t", 0, 3, dt.datetime(2199, 1, 1))]
    spark.createDataFrame(commits, ing.POSITIONS_SCHEMA).write.parquet(f"{scratch}/positions")
    catalog.register_table(spark, "fast_clock", f"{scratch}/positions", ing.POSITIONS_SCHEMA, [])
    for added, total in ((9, 6), (9, 6), (12, 9)):
        ing.ingest_from_positions(spark, messages(spark, range(added)), "fast_clock", "fast_log", f"{scratch}/log", clock="timestamp")
        assert spark.table("fast_log").count() == total


def test_erased_clients_leave_no_row_and_other_partitions_stay(spark, scratch):
    day = dt.datetime(2024, 1, 1)
    rows = [("s", None, None, client, None, day, "2024-01-01", date) for client, date in [
        (" 7 ", "2024-01-01"), ("7", "2024-01-01"), ("8", "2024-01-01"), ("8", "2024-01-01"), (None, "2024-01-01"),
        ("70", "2024-01-02"), ("7", "2024-01-03")]]
    spark.createDataFrame(rows, lm.LOG_SCHEMA).write.partitionBy(*lm.LOG_PARTITIONS).parquet(f"{scratch}/log")
    ing.register_log(spark, "erased_log", f"{scratch}/log")
    months = [(7, "2024-01-01"), (None, "2024-01-01"), (9, "2024-02-01")]
    spark.createDataFrame(months, "client_id long, mondate string").write.partitionBy("mondate").parquet(f"{scratch}/monthly")
    catalog.register_table(spark, "erased_monthly", f"{scratch}/monthly", spark.createDataFrame(months, "client_id long, mondate string").schema, ["mondate"])
    kept = [f for t in ("erased_log", "erased_monthly") for f in spark.table(t).inputFiles() if "2024-01-02" in f or "2024-02-01" in f]
    report = lm.erase_clients(spark, [7], "erased_log", "erased_monthly")
    assert sorted(map(tuple, report.collect())) == [
        ("client_monthly", "2024-01-01", 1, 1), ("client_monthly", "2024-02-01", 0, 1),
        ("service_log", "2024-01-01", 2, 3), ("service_log", "2024-01-02", 0, 1), ("service_log", "2024-01-03", 1, 0)]
    files = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/log")
    assert sorted(str(r.client_id) for r in files.collect()) == ["70", "8", "8", "None"]
    assert set(kept) <= {*spark.table("erased_log").inputFiles(), *spark.table("erased_monthly").inputFiles()}
    again = lm.erase_clients(spark, [7], "erased_log", "erased_monthly")
    assert again.agg(F.sum("rows_removed")).first()[0] == 0


def test_lost_checkpoints_neither_double_nor_lose_messages(spark, log, monkeypatch):
    notes = {"idempotent": True, "progress_table": f"{log.table}_progress", "progress_path": f"{log.path}_progress"}
    log.add(messages(spark, range(6)))
    log.add(messages(spark, [6, 7, 7]))  # one message comes twice and stays so
    log.drain(**notes)
    first = log.rows()

    log.add(messages(spark, range(8, 12)))
    with monkeypatch.context() as patch:  # rows are written, but never noted as complete
        patch.setattr(LoadedPositions, "finish", stop)
        with pytest.raises(Exception, match="made-up failure"):
            log.drain(**notes)
    assert len(log.rows()) == 13

    for i in range(2):
        log.checkpoint += f"_lost{i}"
        log.add(messages(spark, [12 + i]))
        log.drain(**notes)
        every = [*range(7), 7, 7, *range(8, 13 + i)]
        assert log.rows() == sorted(map(tuple, ing.log_rows(messages(spark, every), clock="timestamp").collect()), key=str)
    assert not set(first) - set(log.rows())


def test_messages_loaded_before_are_passed_over_without_a_shuffle(spark, scratch):
    progress = LoadedPositions(spark, "unshuffled_progress", f"{scratch}/progress", "no_log")
    progress.loaded = [("t", 0, 4), ("t", 1, 9), ("u", 0, 9)]
    batch = messages(spark, range(6)).unionByName(messages(spark, [0]).withColumn("topic", F.lit(None).cast("string")))
    left = progress.begin(batch, "stream", "stream-0")
    assert sorted(map(tuple, left.select("topic", "offset").collect()), key=str) == [("t", 4), ("t", 5), (None, 0)]
    plan = left._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


def test_progress_needs_batches_that_can_be_told_apart(spark, log):
    log.add(messages(spark, range(2)))
    with pytest.raises(ValueError, match="idempotent"):
        log.drain(progress_table="some_progress", progress_path=f"{log.path}_progress")
