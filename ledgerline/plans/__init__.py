"""The report and cleaning jobs.

Each job comes as a DataFrame transform (for callers that already hold the
tables, e.g. a cleaned order table) and as a ``(spark, tables_dir)``
function that reads the tables from a folder and returns the result.
"""

from .customers import (conform_customers, customer_first_order_cohorts, customer_order_gaps,
                        customer_order_share, customer_order_summary, customer_running_totals,
                        customer_reactivations, customer_value_deciles,
                        customers_without_orders)
from .daily import daily_volume_anomalies, dormant_customers_per_day
from .dimensions import customer_nation_integrity, customer_phone_formats
from .duplicates import customer_duplicates
from .facts import order_facts
from .feed_quality import (column_null_profile, daily_feed_volume, dedupe_raw_orders,
                           late_order_rows, late_row_share_by_month, order_version_diff,
                           orphan_order_counts,
                           quarantine_raw_orders, repeated_order_keys, segment_value_profile)
from .history import order_book_by_delivery, order_history
from .items import item_demand_forecast, items_bought_together
from .monthly import (monthly_active_customers_approx, monthly_orders_by_status,
                      segment_month_value_trend)
from .open_orders import (clerk_customer_spread, clerk_month_open_backlog, clerk_open_backlog,
                          clerk_status_mix,
                          nation_segment_matrix, open_order_aging,
                          open_order_feed_by_segment,
                          open_orders_by_nation, open_orders_by_segment,
                          segment_priority_rollup, top_customers_per_segment)
from .redeliveries import (current_orders, order_price_revisions, reconcile_order_totals,
                           redelivery_contents)
from .value_distribution import order_value_outliers, order_value_quantiles

__all__ = [
    "clerk_open_backlog", "clerk_status_mix", "column_null_profile", "conform_customers",
    "clerk_customer_spread", "clerk_month_open_backlog", "customer_reactivations",
    "customer_value_deciles", "nation_segment_matrix",
    "customer_first_order_cohorts", "customer_order_gaps", "late_row_share_by_month",
    "segment_month_value_trend",
    "customer_order_share", "customer_order_summary", "customer_running_totals",
    "customer_nation_integrity", "customer_phone_formats", "customers_without_orders",
    "daily_feed_volume", "dedupe_raw_orders", "late_order_rows", "open_order_aging",
    "order_version_diff",
    "monthly_active_customers_approx", "monthly_orders_by_status",
    "open_order_feed_by_segment", "open_orders_by_nation", "open_orders_by_segment",
    "order_value_outliers", "order_value_quantiles", "orphan_order_counts", "quarantine_raw_orders",
    "repeated_order_keys", "segment_priority_rollup", "segment_value_profile",
    "top_customers_per_segment",
    "current_orders", "order_facts", "order_price_revisions", "reconcile_order_totals", "redelivery_contents",
    "customer_duplicates", "daily_volume_anomalies", "dormant_customers_per_day", "item_demand_forecast",
    "items_bought_together", "order_book_by_delivery", "order_history",
]
