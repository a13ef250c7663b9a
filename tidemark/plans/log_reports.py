"""Reports over the ingested service log.

Each function takes a session and the folder holding the feed's tables and
returns a DataFrame without writing anything.  The SQL constants state the
same results for DuckDB (tables registered under their names, UTC).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import servicelog as ops
from tidemark.sources.files import read_table, use_utc

# Parameters of the reports: the report day, the look-ahead of expiries, lateness and top-k sizes.
REPORT_DAY = "2024-02-15"
EXPIRY_WINDOW_DAYS = 30
LATENESS_LIMIT_DAYS = 7
TOP_CLIENTS = 10


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "service_log")


# Shared DuckDB definitions: normalised keys and strict dates.
KEYS_CTE = r"""
k AS (
  SELECT *,
    nullif(lower(nfc_normalize(regexp_replace(service, '^\s+|\s+$', '', 'g'))), '') AS service_key,
    nullif(regexp_replace(client_id, '^\s+|\s+$', '', 'g'), '') AS client,
    CASE WHEN regexp_full_match(regexp_replace(start_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(regexp_replace(start_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS start_day,
    CASE WHEN regexp_full_match(regexp_replace(expiration_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(regexp_replace(expiration_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END
         AS expiration_day
  FROM service_log)
"""


def _latest_state_sql(where: str = "TRUE") -> str:
    return "WITH " + KEYS_CTE + f""",
s AS (SELECT client AS client_id, service_key, soc, start_date, expiration_date, update_ts, start_day, expiration_day
      FROM k WHERE client IS NOT NULL AND service_key IS NOT NULL AND {where}
      QUALIFY row_number() OVER (PARTITION BY client, service_key ORDER BY update_ts DESC NULLS LAST,
        start_date DESC NULLS LAST, expiration_date DESC NULLS LAST, soc DESC NULLS LAST) = 1)
"""


def service_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw service spelling under its normalised key, with row counts."""
    return ops.spelling_variants(_log(spark, data_dir))


SERVICE_SPELLING_VARIANTS_SQL = "WITH " + KEYS_CTE + """
SELECT service_key, service, count(*) AS rows FROM k WHERE service IS NOT NULL GROUP BY ALL
"""


def log_daily_volume_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows and distinct clients per normalised service."""
    return ops.daily_volume_by_service(_log(spark, data_dir))


LOG_DAILY_VOLUME_BY_SERVICE_SQL = "WITH " + KEYS_CTE + """
SELECT update_date, service_key, count(*) AS rows, count(DISTINCT client) AS clients FROM k GROUP BY ALL
"""


def latest_service_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent record of every client and normalised service."""
    return ops.latest_state(_log(spark, data_dir))


LATEST_SERVICE_STATE_SQL = _latest_state_sql() + """
SELECT client_id, service_key, soc, start_date, expiration_date, update_ts FROM s
"""


def active_services_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services each client held on the report day, from the latest record logged up to it."""
    return ops.active_on(_log(spark, data_dir), REPORT_DAY)


ACTIVE_SERVICES_ON_DATE_SQL = _latest_state_sql(f"update_date <= '{REPORT_DAY}'") + f"""
SELECT client_id, service_key, start_day, expiration_day FROM s
WHERE start_day <= DATE '{REPORT_DAY}'
  AND (expiration_date IS NULL OR expiration_day >= DATE '{REPORT_DAY}')
"""


def services_expiring_soon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients per service whose current subscription expires within 30 days after the report day."""
    return ops.expiring_soon(_log(spark, data_dir), REPORT_DAY, EXPIRY_WINDOW_DAYS)


SERVICES_EXPIRING_SOON_SQL = _latest_state_sql() + f"""
SELECT service_key, expiration_day, count(*) AS clients FROM s
WHERE expiration_day BETWEEN DATE '{REPORT_DAY}' AND DATE '{REPORT_DAY}' + INTERVAL {EXPIRY_WINDOW_DAYS} DAY
GROUP BY ALL
"""


def service_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscription length in days per normalised service."""
    return ops.duration_stats(_log(spark, data_dir))


SERVICE_DURATION_STATS_SQL = "WITH " + KEYS_CTE + """
SELECT service_key, count(*) AS dated_rows, CAST(min(expiration_day - start_day) AS INTEGER) AS min_days,
       CAST(max(expiration_day - start_day) AS INTEGER) AS max_days, avg(expiration_day - start_day) AS avg_days
FROM k WHERE service_key IS NOT NULL AND start_day IS NOT NULL AND expiration_day IS NOT NULL GROUP BY ALL
"""


def top_clients_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten clients with the most log records on each day."""
    return ops.top_clients(_log(spark, data_dir), TOP_CLIENTS)


TOP_CLIENTS_PER_DAY_SQL = "WITH " + KEYS_CTE + f""",
c AS (SELECT update_date, client, count(*) AS rows FROM k WHERE client IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY update_date ORDER BY rows DESC, client) AS INTEGER) AS rank
      FROM c)
SELECT update_date, rank, client AS client_id, rows FROM r WHERE rank <= {TOP_CLIENTS}
"""


def client_soc_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each client's service code changed per service over the log's history."""
    return ops.soc_changes(_log(spark, data_dir))


CLIENT_SOC_CHANGES_SQL = "WITH " + KEYS_CTE + """,
o AS (SELECT client, service_key, soc, update_ts,
             lag(soc) OVER (PARTITION BY client, service_key ORDER BY update_ts NULLS FIRST,
               start_date NULLS FIRST, expiration_date NULLS FIRST, soc NULLS FIRST) AS prev
      FROM k WHERE client IS NOT NULL AND service_key IS NOT NULL AND soc IS NOT NULL)
SELECT client AS client_id, service_key, count(*) AS records, count(DISTINCT soc) AS distinct_socs,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> soc) AS changes,
       min(update_ts) AS first_ts, max(update_ts) AS last_ts
FROM o GROUP BY ALL
"""


def log_partition_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and load batches per month and day partition of the log."""
    return ops.partition_row_counts(_log(spark, data_dir))


LOG_PARTITION_ROW_COUNTS_SQL = """
SELECT update_month, update_date, count(*) AS rows, count(DISTINCT update_ts) AS batches
FROM service_log GROUP BY ALL
"""


def replayed_batches_in_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: load batches, rows, and rows written after the day's first load."""
    return ops.replayed_batches(_log(spark, data_dir))


REPLAYED_BATCHES_IN_LOG_SQL = """
WITH f AS (SELECT update_date, min(update_ts) AS first_ts FROM service_log GROUP BY ALL)
SELECT l.update_date, count(DISTINCT update_ts) AS batches, count(*) AS rows,
       count(*) FILTER (WHERE update_ts > first_ts) AS rows_after_first_batch
FROM service_log l JOIN f USING (update_date) GROUP BY ALL
"""


def invalid_date_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows whose start or expiration date is present but not a valid calendar date."""
    return ops.invalid_dates(_log(spark, data_dir))


INVALID_DATE_FIELDS_SQL = "WITH " + KEYS_CTE + """
SELECT update_date, client_id, 'start_date' AS field, start_date AS bad_value FROM k
WHERE start_date IS NOT NULL AND start_day IS NULL
UNION ALL
SELECT update_date, client_id, 'expiration_date', expiration_date FROM k
WHERE expiration_date IS NOT NULL AND expiration_day IS NULL
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day: dated rows, rows logged more than seven days after start, and the largest delay."""
    return ops.late_arrivals(_log(spark, data_dir), LATENESS_LIMIT_DAYS)


LATE_ARRIVAL_REPORT_SQL = "WITH " + KEYS_CTE + f"""
SELECT update_date, count(*) AS dated_rows,
       count(*) FILTER (WHERE CAST(update_date AS DATE) - start_day > {LATENESS_LIMIT_DAYS}) AS late_rows,
       CAST(max(CAST(update_date AS DATE) - start_day) AS INTEGER) AS max_delay_days
FROM k WHERE start_day IS NOT NULL GROUP BY ALL
"""


def distinct_clients_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct trimmed clients per day of the log."""
    return ops.distinct_clients_per_day(_log(spark, data_dir))


DISTINCT_CLIENTS_PER_DAY_SQL = "WITH " + KEYS_CTE + """
SELECT update_date, count(*) AS rows, count(DISTINCT client) AS clients FROM k GROUP BY ALL
"""


def approx_distinct_socs_per_service_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct service codes per normalised service and load month."""
    return ops.approx_socs(_log(spark, data_dir))


# Exact counts the approximation is held against (within 5%).
EXACT_DISTINCT_SOCS_PER_SERVICE_MONTH_SQL = "WITH " + KEYS_CTE + """
SELECT update_month, service_key, CAST(count(DISTINCT soc) AS DOUBLE) AS approx_socs
FROM k WHERE service_key IS NOT NULL GROUP BY ALL
"""
