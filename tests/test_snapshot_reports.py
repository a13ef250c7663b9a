import pytest

from tidemark.plans import snapshot_reports as r
from tests.oracle import assert_same, duck

CASES = [
    (r.filter_active_months, r.FILTER_ACTIVE_MONTHS_SQL),
    (r.rank_client_versions, r.RANK_CLIENT_VERSIONS_SQL),
    (r.latest_active_per_client_month, r.LATEST_ACTIVE_PER_CLIENT_MONTH_SQL),
    (r.distinct_snapshot_rows, r.DISTINCT_SNAPSHOT_ROWS_SQL),
    (r.snapshot_timestamp_ties, r.SNAPSHOT_TIMESTAMP_TIES_SQL),
    (r.cancellations_per_month, r.CANCELLATIONS_PER_MONTH_SQL),
    (r.late_snapshot_versions, r.LATE_SNAPSHOT_VERSIONS_SQL),
    (r.clients_latest_cancelled, r.CLIENTS_LATEST_CANCELLED_SQL),
    (r.monthly_active_client_counts, r.MONTHLY_ACTIVE_CLIENT_COUNTS_SQL),
    (r.client_month_changes, r.CLIENT_MONTH_CHANGES_SQL),
    (r.client_bon_month_delta, r.CLIENT_BON_MONTH_DELTA_SQL),
    (r.client_validity_intervals, r.CLIENT_VALIDITY_INTERVALS_SQL),
    (r.clients_by_create_month, r.CLIENTS_BY_CREATE_MONTH_SQL),
    (r.missing_months, r.MISSING_MONTHS_SQL),
    (r.target_partition_row_counts, r.TARGET_PARTITION_ROW_COUNTS_SQL),
    (r.reconcile_backfill, r.RECONCILE_BACKFILL_SQL),
    (r.backfill_dry_run, r.BACKFILL_DRY_RUN_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb_statement(spark, data_root, scale, query, sql):
    import os
    data_dir = os.path.join(data_root, scale)
    assert_same(query(spark, data_dir), duck(data_dir), sql)
