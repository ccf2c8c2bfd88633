"""Write every report for one delivery of the feed, from one cleaned table.

This run stores the order table without copies, then builds each report from
that table.  Reports about the delivery
itself (repeated keys, daily volume with copies, rows per month, column
profiles) read the raw feed as delivered.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .operators import key_repeats, profile_tables
from .plans import customers, dimensions, feed_quality, monthly, open_orders, value_distribution
from .plans.common import distinct_orders, read_clean_orders
from .sources import read_table, write_table

# Report name -> (builder, names of its inputs).  "orders" is the cleaned
# order table, "raw_orders" the feed as delivered.
REPORTS: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "open_order_feed_by_segment": (open_orders.count_open_feed_orders_by_segment,
                                   ("orders", "customers")),
    "open_orders_by_nation": (open_orders.count_open_orders_by_nation,
                              ("orders", "customers", "nations")),
    "segment_priority_rollup": (open_orders.rollup_open_orders_by_segment_priority,
                                ("orders", "customers")),
    "clerk_open_backlog": (open_orders.summarize_clerk_backlog, ("orders",)),
    "top_customers_per_segment": (open_orders.rank_top_customers_per_segment,
                                  ("orders", "customers")),
    "open_order_aging": (open_orders.age_open_orders, ("orders", "customers")),
    "nation_segment_matrix": (open_orders.cross_tabulate_nation_segment,
                              ("orders", "customers", "nations")),
    "clerk_status_mix": (open_orders.mix_clerk_statuses, ("orders",)),
    "clerk_month_open_backlog": (open_orders.clerk_backlog_by_month, ("orders",)),
    "clerk_customer_spread": (open_orders.spread_clerk_customers, ("orders",)),
    "conform_customers": (customers.conform_customer_rows, ("customers",)),
    "customer_order_summary": (customers.summarize_customer_orders, ("orders", "customers")),
    "customer_running_totals": (customers.running_customer_totals, ("orders",)),
    "customers_without_orders": (customers.find_customers_without_orders,
                                 ("orders", "customers")),
    "customer_order_share": (customers.rank_customer_order_shares, ("orders",)),
    "customer_order_gaps": (customers.find_customer_order_gaps, ("orders",)),
    "customer_reactivations": (customers.find_customer_reactivations, ("orders",)),
    "customer_first_order_cohorts": (customers.cohort_customers_by_first_order, ("orders",)),
    "customer_value_deciles": (customers.split_customers_into_value_deciles, ("orders",)),
    "quarantine_raw_orders": (lambda orders, custs: feed_quality.quarantine_rows(
        feed_quality.check_order_rules(orders, custs)), ("orders", "customers")),
    "accepted_orders": (lambda orders, custs: feed_quality.accepted_rows(
        feed_quality.check_order_rules(orders, custs)), ("orders", "customers")),
    "repeated_order_keys": (lambda raw: key_repeats(raw, "o_orderkey"), ("raw_orders",)),
    "late_order_rows": (feed_quality.find_late_orders, ("orders",)),
    "late_row_share_by_month": (feed_quality.share_late_orders_by_month, ("orders",)),
    "orphan_order_counts": (feed_quality.count_orphan_orders, ("orders", "customers")),
    "daily_feed_volume": (feed_quality.measure_daily_volume, ("raw_orders",)),
    "order_version_diff": (feed_quality.diff_order_versions, ("orders",)),
    "segment_value_profile": (feed_quality.profile_segment_values, ("customers",)),
    "column_null_profile": (lambda raw, custs, nats: profile_tables(
        {"raw_orders": raw, "raw_customers": custs, "raw_nations": nats}),
        ("raw_orders", "customers", "nations")),
    "monthly_orders_by_status": (monthly.count_orders_by_month_status, ("orders",)),
    "monthly_active_customers_approx": (monthly.estimate_monthly_active_customers,
                                        ("raw_orders",)),
    "segment_month_value_trend": (monthly.trend_segment_month_value, ("orders", "customers")),
    "order_value_quantiles": (value_distribution.estimate_order_value_quantiles,
                              ("orders", "customers")),
    "order_value_outliers": (value_distribution.find_order_value_outliers,
                             ("orders", "customers")),
    "customer_phone_formats": (dimensions.profile_phone_formats, ("customers",)),
    "customer_nation_integrity": (dimensions.check_customer_nations, ("customers", "nations")),
}


def write_all_reports(spark: SparkSession, tables_dir: str, out_dir: str,
                      only: list[str] | None = None) -> dict[str, str]:
    """Store the cleaned order table under ``out_dir/clean_orders`` and each
    report (all, or those named in ``only``) under ``out_dir/<report>``;
    return the written paths by name."""
    base = out_dir.rstrip("/")
    raw = read_table(spark, tables_dir, "raw_orders")
    clean_path = write_table(distinct_orders(raw), f"{base}/clean_orders")
    inputs = {"raw_orders": raw, "orders": read_clean_orders(spark, clean_path),
              "customers": read_table(spark, tables_dir, "raw_customers"),
              "nations": read_table(spark, tables_dir, "raw_nations")}
    written = {"clean_orders": clean_path}
    for name, (build, needs) in REPORTS.items():
        if only is None or name in only:
            written[name] = write_table(build(*[inputs[n] for n in needs]), f"{base}/{name}")
    return written
