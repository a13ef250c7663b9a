"""Reports over raw broker messages (exported in the broker's record layout).

Each function takes a session and the folder holding the feed's tables and
returns a DataFrame without writing anything.  Where SQL can state the
result independently, a constant beside the function holds it (DuckDB,
tables registered under their names, UTC).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import messages as ops
from tidemark.sources.files import read_table, use_utc


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "broker_messages")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and value decoded as UTF-8 text (malformed bytes become U+FFFD), with the position."""
    return ops.decode(_messages(spark, data_dir))


def parse_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five payload fields of every message, null when the value is not one JSON object."""
    return ops.parsed_payload(_messages(spark, data_dir))


def stamp_audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load time and partition values of each message, with its timestamp as the clock."""
    return ops.stamp(_messages(spark, data_dir), clock="timestamp", offset_hours=3)


STAMP_AUDIT_COLUMNS_SQL = """
SELECT topic, "partition", "offset",
       date_trunc('second', "timestamp") + INTERVAL 3 HOUR AS update_ts,
       strftime(date_trunc('second', "timestamp") + INTERVAL 3 HOUR, '%Y-%m-%d') AS update_date,
       strftime(date_trunc('second', "timestamp") + INTERVAL 3 HOUR, '%Y-%m-01') AS update_month
FROM broker_messages
"""


def format_datetime_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message time as second, day and month texts, shifted three hours; payload dates read strictly."""
    return ops.datetime_fields(_messages(spark, data_dir), offset_hours=3)


def message_quality_by_topic_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and UTC day: null, empty, unreadable and soc-less messages and repeated deliveries."""
    return ops.quality_by_topic_day(_messages(spark, data_dir))


def dedupe_redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per broker position; producer retries at other offsets are kept."""
    return ops.dedupe_positions(_messages(spark, data_dir))


DEDUPE_REDELIVERED_MESSAGES_SQL = "SELECT DISTINCT * FROM broker_messages"


def repeated_payload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer retries: the same key and readable payload at two or more offsets of a partition."""
    return ops.producer_retries(_messages(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset ranges missing between the first and last offset seen in each topic partition."""
    return ops.offset_gaps(_messages(spark, data_dir))


OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM broker_messages),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: committed position, end offset and records not yet consumed."""
    msgs = _messages(spark, data_dir)
    commits = read_table(spark, data_dir, "committed_offsets")
    return ops.consumer_lag(msgs, commits)


CONSUMER_LAG_SQL = """
WITH c AS (SELECT topic, "partition", arg_max(next_offset, (committed_at, next_offset)) AS committed_offset
           FROM committed_offsets GROUP BY ALL),
m AS (SELECT m.topic, m."partition", m."offset", c.committed_offset
      FROM broker_messages m LEFT JOIN c ON m.topic = c.topic AND m."partition" = c."partition")
SELECT topic, "partition", any_value(committed_offset) AS committed_offset, max("offset") + 1 AS end_offset,
       count(DISTINCT "offset") FILTER (WHERE committed_offset IS NULL OR "offset" >= committed_offset) AS pending
FROM m GROUP BY ALL
"""


def partition_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: offset range, records, rows and message time range."""
    return ops.offset_ranges(_messages(spark, data_dir))


PARTITION_OFFSET_RANGES_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS records, count(*) AS rows,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM broker_messages GROUP BY ALL
"""


def approx_distinct_clients_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct message keys (clients) per UTC day of message time."""
    return ops.approx_clients_per_day(_messages(spark, data_dir))


# Exact counts the approximation is held against (within 5%).
EXACT_DISTINCT_CLIENTS_PER_DAY_SQL = """
SELECT CAST("timestamp" AS DATE) AS day, CAST(count(DISTINCT key) AS DOUBLE) AS approx_clients
FROM broker_messages GROUP BY ALL
"""


def service_events_by_topic_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily activations, changes, cancellations and renewals per normalised service (one topic each)."""
    return ops.events_by_topic_day(_messages(spark, data_dir))
