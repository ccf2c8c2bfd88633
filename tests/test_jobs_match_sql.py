"""Every job with an exact result equals its SQL statement, on the shipped
table sets (clean, scaled and the odd set with nulls and repeats)."""

from __future__ import annotations

import pytest

from ledgerline.plans import (customers, daily, dimensions, duplicates, feed_quality, monthly,
                              open_orders)
from ledgerline.streaming import open_orders_stream, quarantine_stream

from .conftest import table_set
from .duckdb_check import assert_matches_sql

JOBS = {
    "open_orders_by_segment": (open_orders.open_orders_by_segment,
                               open_orders.OPEN_ORDERS_BY_SEGMENT_SQL),
    "open_order_feed_by_segment": (open_orders.open_order_feed_by_segment,
                                   open_orders.OPEN_ORDER_FEED_BY_SEGMENT_SQL),
    "open_orders_by_nation": (open_orders.open_orders_by_nation,
                              open_orders.OPEN_ORDERS_BY_NATION_SQL),
    "segment_priority_rollup": (open_orders.segment_priority_rollup,
                                open_orders.SEGMENT_PRIORITY_ROLLUP_SQL),
    "clerk_open_backlog": (open_orders.clerk_open_backlog, open_orders.CLERK_OPEN_BACKLOG_SQL),
    "top_customers_per_segment": (open_orders.top_customers_per_segment,
                                  open_orders.TOP_CUSTOMERS_PER_SEGMENT_SQL),
    "conform_customers": (customers.conform_customers, customers.CONFORM_CUSTOMERS_SQL),
    "customer_order_summary": (customers.customer_order_summary,
                               customers.CUSTOMER_ORDER_SUMMARY_SQL),
    "customer_running_totals": (customers.customer_running_totals,
                                customers.CUSTOMER_RUNNING_TOTALS_SQL),
    "customers_without_orders": (customers.customers_without_orders,
                                 customers.CUSTOMERS_WITHOUT_ORDERS_SQL),
    "customer_order_share": (customers.customer_order_share, customers.CUSTOMER_ORDER_SHARE_SQL),
    "dedupe_raw_orders": (feed_quality.dedupe_raw_orders, feed_quality.DEDUPE_RAW_ORDERS_SQL),
    "quarantine_raw_orders": (feed_quality.quarantine_raw_orders,
                              feed_quality.QUARANTINE_RAW_ORDERS_SQL),
    "repeated_order_keys": (feed_quality.repeated_order_keys,
                            feed_quality.REPEATED_ORDER_KEYS_SQL),
    "late_order_rows": (feed_quality.late_order_rows, feed_quality.LATE_ORDER_ROWS_SQL),
    "orphan_order_counts": (feed_quality.orphan_order_counts,
                            feed_quality.ORPHAN_ORDER_COUNTS_SQL),
    "column_null_profile": (feed_quality.column_null_profile,
                            feed_quality.COLUMN_NULL_PROFILE_SQL),
    "segment_value_profile": (feed_quality.segment_value_profile,
                              feed_quality.SEGMENT_VALUE_PROFILE_SQL),
    "monthly_orders_by_status": (monthly.monthly_orders_by_status,
                                 monthly.MONTHLY_ORDERS_BY_STATUS_SQL),
    "open_orders_by_segment_stream": (open_orders_stream.open_orders_by_segment_stream,
                                      open_orders_stream.OPEN_ORDERS_BY_SEGMENT_STREAM_SQL),
    "open_order_aging": (open_orders.open_order_aging, open_orders.OPEN_ORDER_AGING_SQL),
    "customer_phone_formats": (dimensions.customer_phone_formats,
                               dimensions.CUSTOMER_PHONE_FORMATS_SQL),
    "customer_nation_integrity": (dimensions.customer_nation_integrity,
                                  dimensions.CUSTOMER_NATION_INTEGRITY_SQL),
    "daily_feed_volume": (feed_quality.daily_feed_volume, feed_quality.DAILY_FEED_VOLUME_SQL),
    "order_version_diff": (feed_quality.order_version_diff, feed_quality.ORDER_VERSION_DIFF_SQL),
    "customer_order_gaps": (customers.customer_order_gaps, customers.CUSTOMER_ORDER_GAPS_SQL),
    "segment_month_value_trend": (monthly.segment_month_value_trend,
                                  monthly.SEGMENT_MONTH_VALUE_TREND_SQL),
    "clerk_status_mix": (open_orders.clerk_status_mix, open_orders.CLERK_STATUS_MIX_SQL),
    "late_row_share_by_month": (feed_quality.late_row_share_by_month,
                                feed_quality.LATE_ROW_SHARE_BY_MONTH_SQL),
    "customer_first_order_cohorts": (customers.customer_first_order_cohorts,
                                     customers.CUSTOMER_FIRST_ORDER_COHORTS_SQL),
    "clerk_month_open_backlog": (open_orders.clerk_month_open_backlog,
                                 open_orders.CLERK_MONTH_OPEN_BACKLOG_SQL),
    "customer_value_deciles": (customers.customer_value_deciles,
                               customers.CUSTOMER_VALUE_DECILES_SQL),
    "quarantine_raw_orders_stream": (quarantine_stream.quarantine_raw_orders_stream,
                                     quarantine_stream.QUARANTINE_RAW_ORDERS_STREAM_SQL),
    "nation_segment_matrix": (open_orders.nation_segment_matrix,
                              open_orders.NATION_SEGMENT_MATRIX_SQL),
    "customer_reactivations": (customers.customer_reactivations,
                               customers.CUSTOMER_REACTIVATIONS_SQL),
    "clerk_customer_spread": (open_orders.clerk_customer_spread,
                              open_orders.CLERK_CUSTOMER_SPREAD_SQL),
    "daily_volume_anomalies": (daily.daily_volume_anomalies, daily.DAILY_VOLUME_ANOMALIES_SQL),
    "dormant_customers_per_day": (daily.dormant_customers_per_day,
                                  daily.DORMANT_CUSTOMERS_PER_DAY_SQL),
    "customer_duplicates": (duplicates.customer_duplicates, duplicates.CUSTOMER_DUPLICATES_SQL),
}


@pytest.mark.parametrize("table_set_name", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job", sorted(JOBS))
def test_job_matches_sql(spark, data_root, job, table_set_name):
    folder = table_set(data_root, table_set_name)
    run, sql = JOBS[job]
    assert_matches_sql(run(spark, folder), sql, folder)


def test_planned_slice_values(spark, data_root):
    """Known values of the open-order report on the smallest clean tables."""
    rows = {r.segment: (r.n_orders, r.total_cents)
            for r in open_orders.open_orders_by_segment(spark, table_set(data_root, "sf0.001")).collect()}
    assert rows["AUTOMOBILE"] == (90, 2378472295)
    assert rows["MACHINERY"] == (99, 2533469159)
    assert len(rows) == 5


def test_planned_slice_values_at_larger_scale(spark, data_root):
    """Known values of the open-order report on the sf0.01 clean tables."""
    rows = {r.segment: (r.n_orders, r.total_cents)
            for r in open_orders.open_orders_by_segment(spark, table_set(data_root, "sf0.01")).collect()}
    assert rows == {"AUTOMOBILE": (947, 23189394446), "BUILDING": (994, 24943729295),
                    "FURNITURE": (999, 25178138933), "HOUSEHOLD": (1004, 25229512745),
                    "MACHINERY": (1035, 26646155981)}
