import datetime as dt
import os

import pytest

from tidemark.functions.dates import audit_columns
from tidemark.sources.broker import MESSAGE_SCHEMA, file_stream, kafka_options
from tidemark.streaming import ingest as ing

# clock -> (update_ts, update_date, update_month) with the three-hour shift
CLOCK_CASES = [
    ("2024-01-15 20:59:59.999", "2024-01-15 23:59:59", "2024-01-15", "2024-01-01"),
    ("2024-01-15 21:00:00", "2024-01-16 00:00:00", "2024-01-16", "2024-01-01"),
    ("2024-01-31 21:30:00.9", "2024-02-01 00:30:00", "2024-02-01", "2024-02-01"),
    ("2024-02-28 22:00:00", "2024-02-29 01:00:00", "2024-02-29", "2024-02-01"),
    ("2023-12-31 23:59:59", "2024-01-01 02:59:59", "2024-01-01", "2024-01-01"),
]


def test_audit_columns_shift_first(spark):
    df = spark.createDataFrame([(dt.datetime.fromisoformat(c),) for c, *_ in CLOCK_CASES], "clock timestamp")
    got = df.withColumns(audit_columns("clock")).collect()
    for r, (_, ts, day, month) in zip(got, CLOCK_CASES):
        assert r.update_ts == dt.datetime.fromisoformat(ts)
        assert (r.update_date, r.update_month) == (day, month)


# Made-up messages with the log row each must become, but for its load time.
PAYLOADS = [
    (b'{"service":"sms","soc":"S1","expiration_date":"2024-05-01","client_id":"7","start_date":"2024-01-01"}',
     ("sms", "S1", "2024-05-01", "7", "2024-01-01")),
    (b"{'service':'sms','soc':'S2','client_id':' 8 '}", ("sms", "S2", None, " 8 ", None)),
    (b'{"start_date":"","soc":12,"other":[1],"service":null}', (None, "12", None, None, "")),
    (b"no JSON", (None,) * 5),
    (b"", (None,) * 5),
    (None, (None,) * 5),
]


def test_log_rows_hold_the_payload_and_the_load_time(spark):
    messages = [(None, value, "t", 0, i, dt.datetime.fromisoformat(clock), 0)
                for i, (value, _) in enumerate(PAYLOADS) for clock, *_ in CLOCK_CASES]
    want = [(*fields, dt.datetime.fromisoformat(ts), month, day) for _, fields in PAYLOADS for _, ts, day, month in CLOCK_CASES]
    got = ing.log_rows(spark.createDataFrame(messages, MESSAGE_SCHEMA), clock="timestamp")
    assert got.columns == ["service", "soc", "expiration_date", "client_id", "start_date", "update_ts", "update_month", "update_date"]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))


def _messages(spark, n, start=0, day="2024-03-01"):
    base = dt.datetime.fromisoformat(day + " 20:00:00")
    rows = []
    for i in range(start, start + n):
        # made-up payloads for the test
        value = f'{{"service":"sms","soc":"S{i}","client_id":"{i % 3}"}}'.encode()
        rows.append((str(i % 3).encode(), value, "t", 0, i, base + dt.timedelta(minutes=30 * i), 0))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _log(spark, table):
    return sorted((tuple(r) for r in ing.read_log(spark, table).collect()), key=repr)


def test_resume_reads_only_new_files(spark, scratch):
    folder, ck = os.path.join(scratch, "in"), os.path.join(scratch, "ck")
    path = os.path.join(scratch, "log")
    _messages(spark, 4).write.parquet(folder)
    ing.drain(ing.ingest(spark, file_stream(spark, folder), "resume_log", path, ck, clock="timestamp"))
    ing.drain(ing.ingest(spark, file_stream(spark, folder), "resume_log", path, ck, clock="timestamp"))
    assert spark.table("resume_log").count() == 4
    _messages(spark, 3, start=4).write.mode("append").parquet(folder)
    ing.drain(ing.ingest(spark, file_stream(spark, folder), "resume_log", path, ck, clock="timestamp"))
    got = _log(spark, "resume_log")
    want = sorted((tuple(r) for r in ing.log_rows(_messages(spark, 7), clock="timestamp").collect()), key=repr)
    assert got == want
    # 20:00 + 30 min steps: the shift moves later messages into the next day's partition
    assert {r[-1] for r in got} == {"2024-03-01", "2024-03-02"}


class _Crash:
    def __call__(self, batch_id):
        raise RuntimeError("made-up failure after the write")


@pytest.mark.parametrize("idempotent,factor", [(True, 1), (False, 2)])
def test_crash_after_write(spark, scratch, idempotent, factor):
    folder, ck = os.path.join(scratch, "in"), os.path.join(scratch, "ck")
    path, table = os.path.join(scratch, "log"), f"crash_log_{int(idempotent)}"
    _messages(spark, 5).write.parquet(folder)
    q = ing.ingest(spark, file_stream(spark, folder), table, path, ck, clock="timestamp", idempotent=idempotent,
                   after_write=_Crash())
    with pytest.raises(Exception):
        ing.drain(q)
    ing.drain(ing.ingest(spark, file_stream(spark, folder), table, path, ck, clock="timestamp",
                         idempotent=idempotent))
    assert spark.table(table).count() == 5 * factor


def test_append_to_unregistered_files_keeps_them(spark, scratch):
    folder, path = os.path.join(scratch, "in"), os.path.join(scratch, "log")
    _messages(spark, 3).write.parquet(folder)
    ing.drain(ing.ingest(spark, file_stream(spark, folder), "log_a", path, os.path.join(scratch, "ck1"),
                         clock="timestamp"))
    ing.drain(ing.ingest(spark, file_stream(spark, folder), "log_b", path, os.path.join(scratch, "ck2"),
                         clock="timestamp"))
    assert spark.table("log_b").count() == 6


def test_quarantine_and_dedupe(spark, scratch):
    folder = os.path.join(scratch, "in")
    msgs = _messages(spark, 3)
    bad = spark.createDataFrame([(None, b"not json", "t", 0, 10, dt.datetime(2024, 3, 1), 0),
                                 (None, None, "t", 0, 11, dt.datetime(2024, 3, 1), 0)], MESSAGE_SCHEMA)
    msgs.unionByName(bad).unionByName(msgs).write.parquet(folder)
    ing.drain(ing.ingest(spark, file_stream(spark, folder), "q_log", os.path.join(scratch, "log"),
                         os.path.join(scratch, "ck"), clock="timestamp", dedupe=True,
                         quarantine_table="q_bad", quarantine_path=os.path.join(scratch, "bad")))
    assert spark.table("q_log").count() == 3
    reasons = sorted(r.reason for r in spark.table("q_bad").collect())
    assert reasons == ["not_json_object", "null"]


def test_positions_then_new_commit(spark, scratch):
    from tidemark.sources.catalog import register_table
    pos_path = os.path.join(scratch, "pos")
    commits = spark.createDataFrame([("t", 0, 2, dt.datetime(2024, 1, 1)), ("t", 0, 5, dt.datetime(2024, 1, 2)),
                                     ("t", 0, 9, dt.datetime(2023, 12, 1))], ing.POSITIONS_SCHEMA)
    commits.write.parquet(pos_path)
    register_table(spark, "positions", pos_path, ing.POSITIONS_SCHEMA, [])
    ends = ing.ingest_from_positions(spark, _messages(spark, 8), "positions", "pos_log",
                                     os.path.join(scratch, "log"), clock="timestamp")
    assert ends == [("t", 0, 8)]
    assert spark.table("pos_log").count() == 3


def test_kafka_options_escape_and_verify():
    opts = kafka_options(["b1:9093", "b2:9093"], ["a", "b"], username='u"x', password="p\\w",
                         truststore_location="/secure/ts.jks", truststore_password="tp")
    assert opts["kafka.bootstrap.servers"] == "b1:9093,b2:9093" and opts["subscribe"] == "a,b"
    assert opts["kafka.sasl.jaas.config"].endswith('username="u\\"x" password="p\\\\w";')
    assert opts["kafka.ssl.endpoint.identification.algorithm"] == "https"
    assert opts["startingOffsets"] == "earliest"
    relaxed = kafka_options(["b"], ["a"], verify_hostnames=False)
    assert relaxed["kafka.ssl.endpoint.identification.algorithm"] == ""
    assert "kafka.sasl.jaas.config" not in relaxed
    with pytest.raises(ValueError):
        kafka_options([], ["a"])


def test_dedupe_within_horizon(spark, scratch):
    from tidemark.streaming.monitors import start_dedupe
    folder, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    msgs = _messages(spark, 4)
    msgs.unionByName(msgs).write.parquet(folder)
    ing.drain(start_dedupe(file_stream(spark, folder), out, os.path.join(scratch, "ck"), horizon="1 day"))
    assert spark.read.schema(MESSAGE_SCHEMA).parquet(out).count() == 4
    assert kafka_options(["b"], ["a"], min_partitions=64)["minPartitions"] == "64"


def test_processing_time_clock_is_fixed_per_batch(spark, scratch):
    folder = os.path.join(scratch, "in")
    _messages(spark, 5).write.parquet(folder)
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    ing.drain(ing.ingest(spark, file_stream(spark, folder), "clock_log", os.path.join(scratch, "log"),
                         os.path.join(scratch, "ck")))
    stamps = {r.update_ts for r in spark.table("clock_log").collect()}
    assert len(stamps) == 1
    (stamp,) = stamps
    assert before + dt.timedelta(hours=3) <= stamp <= before + dt.timedelta(hours=3, minutes=5)
    assert stamp.microsecond == 0


def test_saved_start_offsets(spark, scratch):
    from tidemark.sources.broker import starting_offsets_json
    from tidemark.sources.catalog import register_table
    assert starting_offsets_json([("a", 0, 5), ("a", 1, None), ("b", 0, 7)]) == '{"a": {"0": 5, "1": -2}, "b": {"0": 7}}'
    pos_path = os.path.join(scratch, "pos")
    spark.createDataFrame([("t", 0, 2, dt.datetime(2024, 1, 1)), ("t", 0, 5, dt.datetime(2024, 1, 2)),
                           ("t", 3, 9, dt.datetime(2024, 1, 2))], ing.POSITIONS_SCHEMA).write.parquet(pos_path)
    register_table(spark, "saved_pos", pos_path, ing.POSITIONS_SCHEMA, [])
    assert ing.saved_start_offsets(spark, "saved_pos") == '{"t": {"0": 5, "3": 9}}'


def test_quarantine_replay_is_idempotent(spark, scratch):
    folder = os.path.join(scratch, "in")
    bad = spark.createDataFrame([(None, b"{oops", "t", 0, 10, dt.datetime(2024, 3, 1), 0)], MESSAGE_SCHEMA)
    _messages(spark, 2).unionByName(bad).write.parquet(folder)
    kwargs = dict(clock="timestamp", idempotent=True, quarantine_table="q_idem",
                  quarantine_path=os.path.join(scratch, "bad"))
    q = ing.ingest(spark, file_stream(spark, folder), "q_idem_log", os.path.join(scratch, "log"),
                   os.path.join(scratch, "ck"), after_write=_Crash(), **kwargs)
    with pytest.raises(Exception):
        ing.drain(q)
    ing.drain(ing.ingest(spark, file_stream(spark, folder), "q_idem_log", os.path.join(scratch, "log"),
                         os.path.join(scratch, "ck"), **kwargs))
    assert spark.table("q_idem").count() == 1
    assert spark.table("q_idem_log").count() == 2


def test_a_new_checkpoint_at_the_same_path_keeps_earlier_rows(spark, scratch):
    path, table, ck = os.path.join(scratch, "log"), "renewed_checkpoint_log", os.path.join(scratch, "ck")
    for wave in (1, 2):
        folder = os.path.join(scratch, f"in{wave}")
        _messages(spark, 5).write.parquet(folder)
        ing.drain(ing.ingest(spark, file_stream(spark, folder), table, path, ck, clock="timestamp", idempotent=True))
        os.rename(ck, f"{ck}-{wave}")
    assert spark.table(table).count() == 10
