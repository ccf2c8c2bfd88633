"""Named jobs for the command line: each reads a table folder and returns a
DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .plans import (clerk_open_backlog, clerk_status_mix, column_null_profile,
                    conform_customers, customer_first_order_cohorts, customer_order_gaps,
                    late_row_share_by_month, segment_month_value_trend,
                    clerk_month_open_backlog, customer_value_deciles, nation_segment_matrix,
                    clerk_customer_spread, customer_reactivations, order_value_outliers,
                    customer_nation_integrity, customer_order_share, customer_order_summary,
                    customer_phone_formats, customer_running_totals, customers_without_orders,
                    daily_feed_volume, dedupe_raw_orders, late_order_rows, open_order_aging,
                    order_version_diff,
                    monthly_active_customers_approx, monthly_orders_by_status,
                    open_order_feed_by_segment, open_orders_by_nation, open_orders_by_segment,
                    order_value_quantiles, orphan_order_counts, quarantine_raw_orders,
                    repeated_order_keys, segment_priority_rollup, segment_value_profile,
                    top_customers_per_segment,
                    current_orders, order_facts, order_price_revisions, reconcile_order_totals,
                    redelivery_contents, customer_duplicates, daily_volume_anomalies,
                    dormant_customers_per_day, item_demand_forecast, items_bought_together,
                    order_book_by_delivery, order_history)
from .streaming import item_backlog_stream, open_orders_by_segment_stream, quarantine_raw_orders_stream

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job for job in (
        open_orders_by_segment, open_order_feed_by_segment, open_orders_by_nation,
        segment_priority_rollup, clerk_open_backlog, top_customers_per_segment,
        conform_customers, customer_order_summary, customer_running_totals,
        customers_without_orders, customer_order_share, dedupe_raw_orders,
        quarantine_raw_orders, repeated_order_keys, late_order_rows, orphan_order_counts,
        column_null_profile, segment_value_profile, monthly_orders_by_status,
        monthly_active_customers_approx, order_value_quantiles,
        open_orders_by_segment_stream, open_order_aging, customer_phone_formats,
        customer_nation_integrity, daily_feed_volume, order_version_diff,
        customer_order_gaps, segment_month_value_trend, clerk_status_mix,
        late_row_share_by_month, customer_first_order_cohorts,
        clerk_month_open_backlog, customer_value_deciles, quarantine_raw_orders_stream,
        nation_segment_matrix, clerk_customer_spread, customer_reactivations,
        order_value_outliers, order_facts, current_orders, order_price_revisions, reconcile_order_totals,
        redelivery_contents, customer_duplicates, daily_volume_anomalies,
        dormant_customers_per_day, item_backlog_stream, item_demand_forecast,
        items_bought_together, order_book_by_delivery, order_history)
}
