"""Reports over client snapshots and the monthly client table.

Each function takes a session and the folder holding the feed's tables and
returns a DataFrame; nothing is written.  The SQL constants state the same
results for an independent engine (DuckDB, tables registered under their
names) and serve as tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import monthly, partitions, snapshots
from tidemark.sources.files import read_table, use_utc


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "client_snapshots")


# The latest active version per month and client, shared by several statements below.
LATEST_ACTIVE_CTE = """
latest AS (
  SELECT client_id, bon, snapshot_timestamp, create_date, '2099-01-01' AS delete_date, mondate FROM (
    SELECT DISTINCT record_id AS client_id, bon, snapshot_timestamp,
           CAST(date_trunc('month', create_date) AS DATE) AS create_date, snapshot_month AS mondate
    FROM client_snapshots WHERE is_cancel = '0')
  QUALIFY row_number() OVER (PARTITION BY mondate, client_id
    ORDER BY snapshot_timestamp DESC NULLS LAST, bon DESC NULLS LAST, create_date DESC NULLS LAST) = 1)
"""


def filter_active_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active snapshot rows (flag exactly '0') of the months listed in load_calendar."""
    snaps = _snapshots(spark, data_dir)
    calendar = read_table(spark, data_dir, "load_calendar")
    return snapshots.active_versions(snaps, calendar)


FILTER_ACTIVE_MONTHS_SQL = """
SELECT * FROM client_snapshots
WHERE is_cancel = '0' AND snapshot_month IN (SELECT mondate FROM load_calendar)
"""


def rank_client_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each distinct active version within its client and requested month, newest first."""
    snaps = _snapshots(spark, data_dir)
    calendar = read_table(spark, data_dir, "load_calendar")
    return snapshots.rank_versions(snaps, calendar)


RANK_CLIENT_VERSIONS_SQL = """
SELECT mondate, client_id, bon, snapshot_timestamp, create_date,
       CAST(row_number() OVER (PARTITION BY mondate, client_id
         ORDER BY snapshot_timestamp DESC NULLS LAST, bon DESC NULLS LAST, create_date DESC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT DISTINCT snapshot_month AS mondate, record_id AS client_id, bon, snapshot_timestamp,
             CAST(date_trunc('month', create_date) AS DATE) AS create_date
      FROM client_snapshots
      WHERE is_cancel = '0' AND snapshot_month IN (SELECT mondate FROM load_calendar))
"""


def latest_active_per_client_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's latest active snapshot in every month, shaped like the monthly target."""
    return snapshots.latest_active(_snapshots(spark, data_dir))


LATEST_ACTIVE_PER_CLIENT_MONTH_SQL = "WITH " + LATEST_ACTIVE_CTE + "SELECT * FROM latest"


def distinct_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows with exact repeats removed."""
    return _snapshots(spark, data_dir).distinct()


DISTINCT_SNAPSHOT_ROWS_SQL = "SELECT DISTINCT * FROM client_snapshots"


def snapshot_timestamp_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client months whose newest active versions tie on the timestamp."""
    return snapshots.timestamp_ties(_snapshots(spark, data_dir))


SNAPSHOT_TIMESTAMP_TIES_SQL = """
WITH m AS (
  SELECT DISTINCT snapshot_month, record_id AS client_id, bon, snapshot_timestamp,
         CAST(date_trunc('month', create_date) AS DATE) AS create_date
  FROM client_snapshots WHERE is_cancel = '0'),
n AS (SELECT snapshot_month, client_id, max(snapshot_timestamp) AS newest_timestamp FROM m
      GROUP BY ALL HAVING max(snapshot_timestamp) IS NOT NULL)
SELECT n.snapshot_month, n.client_id, n.newest_timestamp, count(*) AS tied_rows
FROM n JOIN m ON n.snapshot_month = m.snapshot_month AND n.client_id IS NOT DISTINCT FROM m.client_id
  AND m.snapshot_timestamp = n.newest_timestamp
GROUP BY ALL HAVING count(*) >= 2
"""


def cancellations_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot month: cancelled versions and clients, and versions with an odd cancel flag."""
    return snapshots.cancellation_counts(_snapshots(spark, data_dir))


CANCELLATIONS_PER_MONTH_SQL = """
SELECT snapshot_month,
       count(*) FILTER (WHERE is_cancel = '1') AS cancelled_rows,
       count(DISTINCT record_id) FILTER (WHERE is_cancel = '1') AS cancelled_clients,
       count(*) FILTER (WHERE is_cancel IS NULL OR is_cancel NOT IN ('0', '1')) AS odd_flag_rows
FROM client_snapshots GROUP BY snapshot_month
"""


def late_snapshot_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot month, versions whose timestamp falls outside that month."""
    return snapshots.late_versions(_snapshots(spark, data_dir))


LATE_SNAPSHOT_VERSIONS_SQL = """
SELECT snapshot_month, count(*) AS rows,
  count(*) FILTER (WHERE snapshot_timestamp >= CAST(snapshot_month AS DATE) + INTERVAL 1 MONTH) AS after_month,
  count(*) FILTER (WHERE snapshot_timestamp < CAST(snapshot_month AS DATE)) AS before_month,
  count(*) FILTER (WHERE snapshot_timestamp IS NULL) AS no_timestamp
FROM client_snapshots GROUP BY snapshot_month
"""


def clients_latest_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client months whose newest version is cancelled while an older active version survives."""
    return snapshots.latest_cancelled(_snapshots(spark, data_dir))


CLIENTS_LATEST_CANCELLED_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_month, record_id ORDER BY snapshot_timestamp DESC NULLS LAST,
           bon DESC NULLS LAST, create_date DESC NULLS LAST, is_cancel DESC) AS rn
  FROM client_snapshots WHERE record_id IS NOT NULL AND is_cancel IN ('0', '1'))
SELECT snapshot_month, record_id AS client_id,
       max(snapshot_timestamp) FILTER (WHERE rn = 1) AS cancelled_ts,
       max(snapshot_timestamp) FILTER (WHERE is_cancel = '0') AS active_ts
FROM r GROUP BY ALL
HAVING bool_or(rn = 1 AND is_cancel = '1') AND bool_or(is_cancel = '0')
"""


def approx_bon_quantiles_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of active balances per snapshot month."""
    return snapshots.balance_quantiles(_snapshots(spark, data_dir))


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.latest_active(_snapshots(spark, data_dir))


def _presence(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.presence(snapshots.active_versions(_snapshots(spark, data_dir)))


def monthly_active_client_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: active clients and the total and mean balance of their latest versions."""
    return monthly.active_client_counts(_latest(spark, data_dir))


MONTHLY_ACTIVE_CLIENT_COUNTS_SQL = "WITH " + LATEST_ACTIVE_CTE + """
SELECT mondate, count(*) AS clients, sum(bon) AS total_bon, avg(bon) AS avg_bon
FROM latest WHERE client_id IS NOT NULL GROUP BY mondate
"""


def client_month_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: clients new, retained and lost against the previous calendar month."""
    return monthly.month_changes(_presence(spark, data_dir))


CLIENT_MONTH_CHANGES_SQL = "WITH " + LATEST_ACTIVE_CTE + """,
a AS (SELECT DISTINCT mondate, client_id FROM latest WHERE client_id IS NOT NULL),
p AS (SELECT strftime(CAST(mondate AS DATE) + INTERVAL 1 MONTH, '%Y-%m-%d') AS mondate, client_id FROM a),
j AS (SELECT coalesce(a.mondate, p.mondate) AS mondate, a.client_id IS NOT NULL AS in_now,
             p.client_id IS NOT NULL AS in_prev
      FROM a FULL JOIN p ON a.mondate = p.mondate AND a.client_id = p.client_id)
SELECT mondate, count(*) FILTER (WHERE in_now AND NOT in_prev) AS new_clients,
       count(*) FILTER (WHERE in_now AND in_prev) AS retained,
       count(*) FILTER (WHERE in_prev AND NOT in_now) AS lost
FROM j WHERE mondate IN (SELECT mondate FROM a) AND mondate > (SELECT min(mondate) FROM a)
GROUP BY mondate
"""


def client_bon_month_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in each client's latest active balance from one calendar month to the next."""
    return monthly.balance_deltas(_latest(spark, data_dir))


CLIENT_BON_MONTH_DELTA_SQL = "WITH " + LATEST_ACTIVE_CTE + """,
b AS (SELECT * FROM latest WHERE client_id IS NOT NULL)
SELECT b.client_id, b.mondate, p.bon AS bon_prev, b.bon, b.bon - p.bon AS delta
FROM b JOIN b AS p ON b.client_id = p.client_id
  AND CAST(b.mondate AS DATE) = CAST(p.mondate AS DATE) + INTERVAL 1 MONTH
"""


def client_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals (open-ended at the latest month) from monthly client presence."""
    return monthly.validity_intervals(_presence(spark, data_dir))


CLIENT_VALIDITY_INTERVALS_SQL = "WITH " + LATEST_ACTIVE_CTE + """,
a AS (SELECT client_id, mondate, year(CAST(mondate AS DATE)) * 12 + month(CAST(mondate AS DATE)) AS k
      FROM latest WHERE client_id IS NOT NULL),
i AS (SELECT *, k - row_number() OVER (PARTITION BY client_id ORDER BY k) AS island FROM a),
r AS (SELECT client_id, min(mondate) AS valid_from, max(mondate) AS last_month, CAST(count(*) AS INTEGER) AS months
      FROM i GROUP BY client_id, island)
SELECT client_id, valid_from,
  CASE WHEN last_month = (SELECT max(mondate) FROM a) THEN '2099-01-01'
       ELSE strftime(CAST(last_month AS DATE) + INTERVAL 1 MONTH, '%Y-%m-%d') END AS valid_to,
  months
FROM r
"""


def clients_by_create_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, active clients by the month they were created."""
    return monthly.clients_by_create_month(_latest(spark, data_dir))


CLIENTS_BY_CREATE_MONTH_SQL = "WITH " + LATEST_ACTIVE_CTE + """
SELECT mondate, strftime(create_date, '%Y-%m-%d') AS create_month, count(*) AS clients
FROM latest WHERE client_id IS NOT NULL GROUP BY ALL
"""


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested months with no row in the monthly target yet."""
    calendar = read_table(spark, data_dir, "load_calendar")
    target = read_table(spark, data_dir, "client_monthly")
    return partitions.missing_periods(calendar, target)


MISSING_MONTHS_SQL = """
SELECT DISTINCT mondate FROM load_calendar
WHERE mondate NOT IN (SELECT mondate FROM client_monthly)
"""


def target_partition_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct clients per month partition of the monthly target."""
    return partitions.partition_counts(read_table(spark, data_dir, "client_monthly"))


TARGET_PARTITION_ROW_COUNTS_SQL = """
SELECT mondate, count(*) AS rows, count(DISTINCT client_id) AS clients FROM client_monthly GROUP BY mondate
"""


def reconcile_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each requested month of the target with what the backfill rules compute."""
    calendar = read_table(spark, data_dir, "load_calendar")
    target = read_table(spark, data_dir, "client_monthly")
    expected = _latest(spark, data_dir)
    return partitions.multiset_reconcile(calendar, target.select(*snapshots.TARGET_COLUMNS), expected,
                                         list(snapshots.TARGET_COLUMNS))


RECONCILE_BACKFILL_SQL = "WITH " + LATEST_ACTIVE_CTE + """,
cal AS (SELECT DISTINCT mondate FROM load_calendar),
t AS (SELECT client_id, bon, snapshot_timestamp, create_date, delete_date, mondate, count(*) AS tn
      FROM client_monthly WHERE mondate IN (SELECT mondate FROM cal) GROUP BY ALL),
e AS (SELECT *, count(*) AS en FROM latest WHERE mondate IN (SELECT mondate FROM cal) GROUP BY ALL),
j AS (SELECT coalesce(t.mondate, e.mondate) AS mondate, coalesce(tn, 0) AS tn, coalesce(en, 0) AS en
      FROM t FULL JOIN e ON t.client_id IS NOT DISTINCT FROM e.client_id AND t.bon IS NOT DISTINCT FROM e.bon
       AND t.snapshot_timestamp IS NOT DISTINCT FROM e.snapshot_timestamp
       AND t.create_date IS NOT DISTINCT FROM e.create_date AND t.delete_date IS NOT DISTINCT FROM e.delete_date
       AND t.mondate = e.mondate),
g AS (SELECT mondate, sum(tn) AS target_rows, sum(en) AS expected_rows, bool_or(tn <> en) AS differs
      FROM j GROUP BY mondate)
SELECT cal.mondate, CAST(coalesce(target_rows, 0) AS BIGINT) AS target_rows,
       CAST(coalesce(expected_rows, 0) AS BIGINT) AS expected_rows,
       CASE WHEN coalesce(target_rows, 0) = 0 AND coalesce(expected_rows, 0) = 0 THEN 'empty'
            WHEN coalesce(target_rows, 0) = 0 THEN 'missing'
            WHEN NOT differs THEN 'match' ELSE 'differs' END AS status
FROM cal LEFT JOIN g ON cal.mondate = g.mondate
"""


def backfill_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested month: would the backfill skip it, load it (and how many rows), or find it empty."""
    calendar = read_table(spark, data_dir, "load_calendar")
    target = read_table(spark, data_dir, "client_monthly")
    return partitions.backfill_plan(calendar, target, _latest(spark, data_dir))


BACKFILL_DRY_RUN_SQL = "WITH " + LATEST_ACTIVE_CTE + """,
cal AS (SELECT DISTINCT mondate FROM load_calendar),
n AS (SELECT mondate, count(*) AS n FROM latest GROUP BY mondate)
SELECT cal.mondate,
  CASE WHEN cal.mondate IN (SELECT mondate FROM client_monthly) THEN 'skip'
       WHEN coalesce(n.n, 0) > 0 THEN 'load' ELSE 'empty' END AS status,
  CAST(CASE WHEN cal.mondate IN (SELECT mondate FROM client_monthly) THEN 0 ELSE coalesce(n.n, 0) END AS BIGINT)
    AS rows_to_write
FROM cal LEFT JOIN n ON cal.mondate = n.mondate
"""
