import datetime as dt
import os

from tidemark.sources.broker import MESSAGE_SCHEMA, file_stream
from tidemark.streaming import ingest as ing
from tidemark.streaming import monitors as mon


def _msg(offset, when, service="sms", client="7", soc="S1", partition=0, topic="t"):
    # made-up payload for the test
    value = f'{{"service":"{service}","soc":"{soc}","client_id":"{client}"}}'.encode()
    return (client.encode(), value, topic, partition, offset, when, 0)


def _write(spark, folder, rows):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(folder)


def test_dedupe_survives_restart(spark, scratch):
    folder, out, ck = (os.path.join(scratch, x) for x in ("in", "out", "ck"))
    t0 = dt.datetime(2024, 3, 1, 10)
    _write(spark, folder, [_msg(1, t0), _msg(2, t0), _msg(2, t0)])
    ing.drain(mon.start_dedupe(file_stream(spark, folder), out, ck))
    _write(spark, folder, [_msg(1, t0), _msg(3, t0)])  # position 1 delivered again, much later
    ing.drain(mon.start_dedupe(file_stream(spark, folder), out, ck))
    with open(os.path.join(ck, "offsets", "0")) as first:
        assert "RocksDBStateStoreProvider" in first.read()  # state lies on disk, not in executor memory
    offsets = sorted(r.offset for r in spark.read.schema(MESSAGE_SCHEMA).parquet(out).collect())
    assert offsets == [1, 2, 3]


def test_late_message_updates_its_own_hour(spark, scratch):
    folder, ck = os.path.join(scratch, "in"), os.path.join(scratch, "ck")
    h10, h12 = dt.datetime(2024, 3, 1, 10, 5), dt.datetime(2024, 3, 1, 12, 5)
    _write(spark, folder, [_msg(1, h10), _msg(2, h12, service=" SMS")])
    q = mon.start_hourly_service_counts(spark, file_stream(spark, folder), "hourly", os.path.join(scratch, "t"), ck)
    ing.drain(q)
    _write(spark, folder, [_msg(3, h10.replace(minute=59), service="Sms\\t"), _msg(4, h12, service="")])
    ing.drain(mon.start_hourly_service_counts(spark, file_stream(spark, folder), "hourly",
                                              os.path.join(scratch, "t"), ck))
    got = {(r.window_start, r.service_key): r.messages
           for r in mon.count_rows(spark, "hourly", ["window_start", "service_key", "messages"]).collect()}
    assert got == {(dt.datetime(2024, 3, 1, 10), "sms"): 2, (dt.datetime(2024, 3, 1, 12), "sms"): 1}


def test_new_checkpoint_that_reads_the_feed_again(spark, scratch):
    folder, hour = os.path.join(scratch, "in"), dt.datetime(2024, 3, 1, 10)

    def run(checkpoint):
        ing.drain(mon.start_hourly_quality(spark, file_stream(spark, folder), "quality_again", os.path.join(scratch, "t"),
                                           os.path.join(scratch, checkpoint)))
        return [tuple(r) for r in mon.count_rows(spark, "quality_again", ["window_start", "messages", "unreadable"]).collect()]

    for offset in range(3):
        _write(spark, folder, [_msg(offset, hour)])
        assert run("first") == [(hour, offset + 1, 0)]
    _write(spark, folder, [_msg(3, hour)])
    assert run("second") == [(hour, 4, 0)]


def test_older_message_never_replaces_newer(spark, scratch):
    folder, ck = os.path.join(scratch, "in"), os.path.join(scratch, "ck")
    new, old = dt.datetime(2024, 3, 2), dt.datetime(2024, 3, 1)
    _write(spark, folder, [_msg(5, new, soc="NEW")])
    ing.drain(mon.start_latest_service_state(spark, file_stream(spark, folder), "state",
                                             os.path.join(scratch, "t"), ck))
    _write(spark, folder, [_msg(1, old, soc="OLD"), _msg(6, new, soc="TIE", partition=1),
                           _msg(9, old, client=" 8 ", soc="X")])
    ing.drain(mon.start_latest_service_state(spark, file_stream(spark, folder), "state",
                                             os.path.join(scratch, "t"), ck))
    got = {(r.client_id, r.service_key): r.soc for r in mon.state_rows(spark, "state").collect()}
    assert got == {("7", "sms"): "TIE", ("8", "sms"): "X"}
