import os

import pytest

from tidemark.plans import log_reports as lr
from tidemark.plans import message_reports as mr
from tests.oracle import assert_same, duck, rows_of_duck, rows_of_spark

CASES = [
    (lr.service_spelling_variants, lr.SERVICE_SPELLING_VARIANTS_SQL),
    (lr.log_daily_volume_by_service, lr.LOG_DAILY_VOLUME_BY_SERVICE_SQL),
    (lr.latest_service_state, lr.LATEST_SERVICE_STATE_SQL),
    (lr.active_services_on_date, lr.ACTIVE_SERVICES_ON_DATE_SQL),
    (lr.services_expiring_soon, lr.SERVICES_EXPIRING_SOON_SQL),
    (lr.service_duration_stats, lr.SERVICE_DURATION_STATS_SQL),
    (lr.top_clients_per_day, lr.TOP_CLIENTS_PER_DAY_SQL),
    (lr.client_soc_changes, lr.CLIENT_SOC_CHANGES_SQL),
    (lr.log_partition_row_counts, lr.LOG_PARTITION_ROW_COUNTS_SQL),
    (lr.replayed_batches_in_log, lr.REPLAYED_BATCHES_IN_LOG_SQL),
    (lr.invalid_date_fields, lr.INVALID_DATE_FIELDS_SQL),
    (lr.late_arrival_report, lr.LATE_ARRIVAL_REPORT_SQL),
    (lr.distinct_clients_per_day, lr.DISTINCT_CLIENTS_PER_DAY_SQL),
    (mr.stamp_audit_columns, mr.STAMP_AUDIT_COLUMNS_SQL),
    (mr.dedupe_redelivered_messages, mr.DEDUPE_REDELIVERED_MESSAGES_SQL),
    (mr.offset_gaps, mr.OFFSET_GAPS_SQL),
    (mr.consumer_lag, mr.CONSUMER_LAG_SQL),
    (mr.partition_offset_ranges, mr.PARTITION_OFFSET_RANGES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb_statement(spark, data_root, scale, query, sql):
    data_dir = os.path.join(data_root, scale)
    assert_same(query(spark, data_dir), duck(data_dir), sql)


APPROX = [
    (lr.approx_distinct_socs_per_service_month, lr.EXACT_DISTINCT_SOCS_PER_SERVICE_MONTH_SQL, 2),
    (mr.approx_distinct_clients_per_day, mr.EXACT_DISTINCT_CLIENTS_PER_DAY_SQL, 1),
]


@pytest.mark.parametrize("query,sql,nkeys", APPROX, ids=[q.__name__ for q, _, _ in APPROX])
def test_approximations_within_five_percent(spark, sf001, query, sql, nkeys):
    got = {r[:nkeys]: r[nkeys] for r in rows_of_spark(query(spark, sf001))}
    want = {r[:nkeys]: r[nkeys] for r in rows_of_duck(duck(sf001), sql)}
    assert got.keys() == want.keys()
    for k, exact in want.items():
        assert abs(got[k] - exact) <= 0.05 * exact, (k, got[k], exact)
