"""Each report and job against its equivalent DuckDB statement, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest
from oracle import diff, duck, duck_rows, spark_rows

from ridelake.plans import reports, runs

CASES = {
    "rides_scan": (reports.rides_scan, reports.RIDES_SCAN_SQL),
    "filter_completed": (reports.filter_completed, reports.FILTER_COMPLETED_SQL),
    "filter_event_day": (reports.filter_event_day, reports.FILTER_EVENT_DAY_SQL),
    "filter_positive_fare": (reports.filter_positive_fare, reports.FILTER_POSITIVE_FARE_SQL),
    "event_date": (reports.event_date, reports.EVENT_DATE_SQL),
    "rides_per_driver": (reports.rides_per_driver, reports.RIDES_PER_DRIVER_SQL),
    "revenue_per_driver": (reports.revenue_per_driver, reports.REVENUE_PER_DRIVER_SQL),
    "daily_driver_revenue": (reports.daily_driver_revenue, reports.DAILY_DRIVER_REVENUE_SQL),
    "daily_driver_revenue_float32": (reports.daily_driver_revenue_float32, reports.DAILY_DRIVER_REVENUE_FLOAT32_SQL),
    "cast_measures": (reports.cast_measures, reports.CAST_MEASURES_SQL),
    "daily_status_counts": (reports.daily_status_counts, reports.DAILY_STATUS_COUNTS_SQL),
    "duplicate_rides_audit": (reports.duplicate_rides_audit, reports.DUPLICATE_RIDES_AUDIT_SQL),
    "late_rides_audit": (reports.late_rides_audit, reports.LATE_RIDES_AUDIT_SQL),
    "driver_revenue_rollup": (reports.driver_revenue_rollup, reports.DRIVER_REVENUE_ROLLUP_SQL),
    "current_rides": (reports.current_rides, reports.CURRENT_RIDES_SQL),
    "mart_drift": (reports.mart_drift, reports.MART_DRIFT_SQL),
    "upsert_revenue": (runs.upsert_revenue, runs.UPSERT_REVENUE_SQL),
    "daily_refresh": (runs.daily_refresh, runs.DAILY_REFRESH_SQL),
    "skip_empty_result": (runs.skip_empty_result, runs.SKIP_EMPTY_RESULT_SQL),
    "revenue_backfill": (runs.revenue_backfill, runs.REVENUE_BACKFILL_SQL),
    "late_date_rerun": (runs.late_date_rerun, runs.LATE_DATE_RERUN_SQL),
    "time_ordered_layout": (runs.time_ordered_layout, runs.TIME_ORDERED_LAYOUT_SQL),
    "fact_deduplication": (runs.fact_deduplication, runs.FACT_DEDUPLICATION_SQL),
    "fact_compaction": (runs.fact_compaction, runs.FACT_COMPACTION_SQL),
    "archive_time_layout": (runs.archive_time_layout, runs.ARCHIVE_TIME_LAYOUT_SQL),
    "stream_source": (runs.stream_source, runs.STREAM_SOURCE_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_its_sql(spark, tables, name):
    folder, con = tables
    query, sql = CASES[name]
    got = spark_rows(query(spark, folder))
    assert diff(got, duck_rows(con, sql), float_digits=6) == ""
