"""Every job with a plain-SQL statement of its result matches DuckDB on that SQL."""

from __future__ import annotations

import pytest

from partwise.jobs import analytics, history, ingest, keys, loads, monitoring, readiness, streams, windows
from tests.oracle import assert_matches

CASES = [
    (loads.customer_view_load, loads.CUSTOMER_VIEW_LOAD_SQL),
    (loads.left_join_enrich, loads.LEFT_JOIN_ENRICH_SQL),
    (loads.customer_view_backfill, loads.CUSTOMER_VIEW_BACKFILL_SQL),
    (loads.sales_consolidation_load, loads.SALES_CONSOLIDATION_LOAD_SQL),
    (loads.bounded_range_backfill, loads.BOUNDED_RANGE_BACKFILL_SQL),
    (loads.first_load, loads.FIRST_LOAD_SQL),
    (loads.full_refresh, loads.FULL_REFRESH_SQL),
    (loads.overwrite_partition, loads.OVERWRITE_PARTITION_SQL),
    (loads.clear_partition, loads.CLEAR_PARTITION_SQL),
    (loads.register_partitions, loads.REGISTER_PARTITIONS_SQL),
    (loads.incremental_load, loads.INCREMENTAL_LOAD_SQL),
    (loads.scan_partitioned, loads.SCAN_PARTITIONED_SQL),
    (loads.partition_row_count, loads.PARTITION_ROW_COUNT_SQL),
    (loads.group_by_dedup, loads.GROUP_BY_DEDUP_SQL),
    (loads.sql_transform, loads.SQL_TRANSFORM_SQL),
    (keys.partition_key, keys.PARTITION_KEY_SQL),
    (keys.expand_date_keys, keys.EXPAND_DATE_KEYS_SQL),
    (history.run_history_ingest, history.RUN_HISTORY_INGEST_SQL),
    (history.run_log_ingest, history.RUN_LOG_INGEST_SQL),
    (history.run_summary, history.RUN_SUMMARY_SQL),
    (history.latest_manifest, history.LATEST_MANIFEST_SQL),
    (history.lineage_edges, history.LINEAGE_EDGES_SQL),
    (history.log_analytics, history.LOG_ANALYTICS_SQL),
    (history.recurring_errors, history.RECURRING_ERRORS_SQL),
    (history.partition_attempt_history, history.PARTITION_ATTEMPT_HISTORY_SQL),
    (history.failed_partition_retry_plan, history.FAILED_PARTITION_RETRY_PLAN_SQL),
    (history.owner_reliability, history.OWNER_RELIABILITY_SQL),
    (history.slowest_runs, history.SLOWEST_RUNS_SQL),
    (history.ddl_change_history, history.DDL_CHANGE_HISTORY_SQL),
    (history.manifest_metrics_reconciliation, history.MANIFEST_METRICS_RECONCILIATION_SQL),
    (ingest.orders_daily_ingest, ingest.ORDERS_DAILY_INGEST_SQL),
    (ingest.billing_monthly_ingest, ingest.BILLING_MONTHLY_INGEST_SQL),
    (ingest.shipments_ingest, ingest.SHIPMENTS_INGEST_SQL),
    (ingest.clickstream_ingest, ingest.CLICKSTREAM_INGEST_SQL),
    (ingest.raw_sales_ingest, ingest.RAW_SALES_INGEST_SQL),
    (ingest.key_quality_report, ingest.KEY_QUALITY_REPORT_SQL),
    (ingest.billing_status_current, ingest.BILLING_STATUS_CURRENT_SQL),
    (analytics.daily_order_totals, analytics.DAILY_ORDER_TOTALS_SQL),
    (analytics.shipment_coverage, analytics.SHIPMENT_COVERAGE_SQL),
    (analytics.hot_key_report, analytics.HOT_KEY_REPORT_SQL),
    (analytics.calendar_dimension, analytics.CALENDAR_DIMENSION_SQL),
    (analytics.customer_month_view, analytics.CUSTOMER_MONTH_VIEW_SQL),
    (streams.clickstream_stream_ingest, ingest.CLICKSTREAM_INGEST_SQL),
    (streams.run_error_stream, streams.RUN_ERROR_STREAM_SQL),
    (streams.orders_stream_daily_totals, streams.ORDERS_STREAM_DAILY_TOTALS_SQL),
    (windows.load_window, windows.LOAD_WINDOW_SQL),
    (windows.reprocess_window, windows.REPROCESS_WINDOW_SQL),
    (windows.range_window, windows.RANGE_WINDOW_SQL),
    (readiness.partition_inventory, readiness.PARTITION_INVENTORY_SQL),
    (monitoring.arrival_delay_profile, monitoring.ARRIVAL_DELAY_PROFILE_SQL),
    (monitoring.catalog_drift_report, monitoring.CATALOG_DRIFT_REPORT_SQL),
    (monitoring.partition_volume_alerts, monitoring.PARTITION_VOLUME_ALERTS_SQL),
    (monitoring.sales_category_monthly, monitoring.SALES_CATEGORY_MONTHLY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize(
    "job,sql",
    [CASES[0], CASES[2], (history.lineage_edges, history.LINEAGE_EDGES_SQL), (windows.range_window, windows.RANGE_WINDOW_SQL)],
    ids=["customer_view_load", "customer_view_backfill", "lineage_edges", "range_window"],
)
def test_matches_sql_at_larger_scale(spark, mid_dir, job, sql):
    assert_matches(job(spark, mid_dir), mid_dir, sql)
