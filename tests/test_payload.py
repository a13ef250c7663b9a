import collections
import json
import os

from pyspark.sql import functions as F

from tidemark.functions.payload import PAYLOAD_FIELDS, bad_value_reason, decode_text, parse_struct
from tidemark.operators.messages import parsed_payload
from tidemark.sources.files import read_table

# (value bytes, service, soc) — lenient parsing, one row per message.
EDGE_CASES = [
    (b'{"service":"sms","soc":"A1"}', "sms", "A1"),
    (b'{"service":"sms"}', "sms", None),
    (b'{"service":"sms","extra":1}', "sms", None),
    (b'{"service":42,"soc":true}', "42", "true"),
    (b'{"service":1.50}', "1.5", None),
    (b'{"service":{"n": 1},"soc":[1, 2]}', '{"n":1}', "[1,2]"),
    (b'{"Service":"sms"}', None, None),
    (b'{"service":"a","service":"b"}', "b", None),
    (b"{'service':'sms'}", "sms", None),
    (b'{"service":"sms"} tail', "sms", None),
    (b'{"service":"sms","soc":', None, None),
    (b'[{"service":"sms"}]', None, None),
    (b"not json", None, None),
    (b"", None, None),
    (None, None, None),
    (b'{"service":" Caf\xc3\xa9\\t","soc":null}', " Café\t", None),
    (b'{"service":"raw\ttab"}', None, None),
]


def _messages(spark, values):
    rows = [(None, v, "t", 0, i, None, 0) for i, v in enumerate(values)]
    schema = ("key binary, value binary, topic string, partition int, offset bigint, "
              "timestamp timestamp, timestampType int")
    return spark.createDataFrame(rows, schema)


def test_edge_cases_give_one_row_each(spark):
    df = parsed_payload(_messages(spark, [v for v, _, _ in EDGE_CASES]))
    got = {r.offset: (r.service, r.soc) for r in df.collect()}
    assert len(got) == len(EDGE_CASES)
    for i, (_, service, soc) in enumerate(EDGE_CASES):
        assert got[i] == (service, soc), EDGE_CASES[i]


def test_bad_value_reasons(spark):
    values = [None, b"", b"\xff\xfe{}", b'{"service":"caf\xe9"}', b"[1]", b"plain", b"{}", b'{"soc":1}']
    df = _messages(spark, values)
    p = parse_struct(decode_text("value"))
    got = [r[0] for r in df.orderBy("offset").select(bad_value_reason("value", p)).collect()]
    assert got == ["null", "empty", "not_utf8", "not_utf8", "not_json_object", "not_json_object", None, None]


def test_decode_matches_python_on_whole_table(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    msgs = read_table(spark, data_dir, "broker_messages")
    rows = msgs.select("value", decode_text("value").alias("t"), "key", decode_text("key").alias("k")).collect()
    for r in rows:
        for raw, text in ((r.value, r.t), (r.key, r.k)):
            want = None if raw is None else bytes(raw).decode("utf-8", errors="replace")
            assert text == want


def _python_fields(raw):
    """Brute-force payload fields with the standard json module (double-quoted JSON only)."""
    if raw is None or len(raw) == 0:
        return (None,) * 5
    text = bytes(raw).decode("utf-8", errors="replace")
    try:
        obj, _ = json.JSONDecoder().raw_decode(text.lstrip(" \t\r\n"))
    except ValueError:
        return (None,) * 5
    if not isinstance(obj, dict):
        return (None,) * 5

    def render(v):
        if v is None:
            return None
        if isinstance(v, str):
            return v
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, (dict, list)):
            return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
        return repr(v)

    return tuple(render(obj.get(f)) for f in PAYLOAD_FIELDS)


def test_parse_matches_brute_force_on_whole_table(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    msgs = read_table(spark, data_dir, "broker_messages")
    got = parsed_payload(msgs, keep=("topic", "partition", "offset", "value")).collect()
    mismatches = [r for r in got if tuple(r[f] for f in PAYLOAD_FIELDS) != _python_fields(r.value)]
    single_quoted = [r for r in mismatches if r.value is not None and bytes(r.value).lstrip().startswith(b"{'")]
    assert len(mismatches) == len(single_quoted), mismatches[:3]


def test_service_key_normalisation(spark):
    from tidemark.functions.text import client_key, service_key
    df = spark.createDataFrame([(" Roaming",), ("ROAMING",), ("roaming\t",), ("Café",), ("Café",),
                                ("   ",), (None,), ("Écran_TV",)], "s string")
    got = [r[0] for r in df.select(service_key("s")).collect()]
    assert got == ["roaming", "roaming", "roaming", "café", "café", None, None, "écran_tv"]
    got = [r[0] for r in df.select(client_key("s")).collect()]
    assert got[0] == "Roaming" and got[5] is None and got[6] is None


def test_strict_date(spark):
    from tidemark.functions.dates import strict_date
    vals = ["2024-02-29", " 2024-03-01 ", "2024-02-30", "31.12.2024", "", None, "2024-2-01", "2023-02-29"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [None if r[0] is None else r[0].isoformat() for r in df.select(strict_date("s")).collect()]
    assert got == ["2024-02-29", "2024-03-01", None, None, None, None, None, None]


def test_counts_are_consistent(spark, data_root):
    from tidemark.operators.messages import quality_by_topic_day
    data_dir = os.path.join(data_root, "odd")
    q = quality_by_topic_day(read_table(spark, data_dir, "broker_messages"))
    for r in q.collect():
        assert r.null_values + r.empty_values + r.unreadable <= r.messages
        assert r.repeated_rows >= 0
    total = q.agg(F.sum("messages")).collect()[0][0]
    assert total == read_table(spark, data_dir, "broker_messages").count()


def test_events_by_topic_day_matches_brute_force(spark, data_root):
    import unicodedata

    from tidemark.plans.message_reports import service_events_by_topic_day
    data_dir = os.path.join(data_root, "sf0.01")
    rows = read_table(spark, data_dir, "broker_messages").collect()
    groups = collections.defaultdict(lambda: [0, set(), set()])
    for r in rows:
        service, _, _, client, _ = _python_fields(r.value)
        key = None
        if service is not None:
            key = unicodedata.normalize("NFC", service.strip(" \t\n\r\x0b\x0c")).lower() or None
        c = None if client is None else (client.strip(" \t\n\r\x0b\x0c") or None)
        g = groups[(r.timestamp.date(), r.topic, key)]
        g[0] += 1
        g[1].add((r.partition, r.offset))
        if c is not None:
            g[2].add(c)
    want = {k: (v[0], len(v[1]), len(v[2])) for k, v in groups.items()}
    got = {(r.day, r.topic, r.service_key): (r.messages, r.records, r.clients)
           for r in service_events_by_topic_day(spark, data_dir).collect()}
    assert got == want
