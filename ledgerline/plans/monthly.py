"""Calendar-month reports over the order feed: orders by status, active
customers (estimated) and the open and finished value trend per segment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import cent_total, cents, month_start
from ..operators import approx_distinct
from ..sources import read_table
from .common import SQL_CENT_TOTAL, SQL_CENTS, SQL_SEGMENT, customer_segments, distinct_orders

MONTHLY_ORDERS_BY_STATUS_SQL = f"""
SELECT CAST(date_trunc('month', o_orderdate) AS DATE) AS month, o_orderstatus,
       count(*) AS n_orders, {SQL_CENT_TOTAL} AS total_cents
FROM (SELECT DISTINCT * FROM raw_orders)
GROUP BY 1, 2
"""


def count_orders_by_month_status(raw_orders: DataFrame) -> DataFrame:
    """Distinct orders and cents per order-date month and stored status."""
    return distinct_orders(raw_orders).groupBy(
        month_start(F.col("o_orderdate")).alias("month"), "o_orderstatus").agg(
        F.count(F.lit(1)).alias("n_orders"),
        cent_total(F.col("o_totalprice")).alias("total_cents"))


def monthly_orders_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct order count and cents per calendar month and order status."""
    return count_orders_by_month_status(read_table(spark, tables_dir, "raw_orders"))


def estimate_monthly_active_customers(raw_orders: DataFrame) -> DataFrame:
    """Per order-date month: exact row count (copies included) and an
    estimate of the distinct non-null customer keys.

    The estimate is a theta sketch, merged map-side and across tasks, so no
    month's key set is ever gathered; it is exact while a month has up to
    65,536 distinct keys and within about 0.4% (one standard error) beyond.
    Copies hash to the same entry, so they never change the estimate.
    """
    return raw_orders.groupBy(month_start(F.col("o_orderdate")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        approx_distinct(F.col("o_custkey")).alias("customers"))


def monthly_active_customers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers placing orders in each calendar month."""
    return estimate_monthly_active_customers(read_table(spark, tables_dir, "raw_orders"))


SEGMENT_MONTH_VALUE_TREND_SQL = f"""
WITH m AS (
  SELECT {SQL_SEGMENT} AS segment,
         CAST(date_trunc('month', o.o_orderdate) AS DATE) AS month,
         CAST(sum({SQL_CENTS}) FILTER (WHERE o.o_orderstatus = 'O') AS BIGINT) AS open_cents,
         CAST(sum({SQL_CENTS}) FILTER (WHERE o.o_orderstatus = 'F') AS BIGINT) AS finished_cents
  FROM (SELECT DISTINCT * FROM raw_orders) o
  JOIN raw_customers c ON c.c_custkey = o.o_custkey
  WHERE o.o_orderstatus IN ('O', 'F')
  GROUP BY 1, 2)
SELECT segment, month, open_cents, finished_cents,
       open_cents - any_value(open_cents) OVER w AS open_change,
       finished_cents - any_value(finished_cents) OVER w AS finished_change
FROM m
WINDOW w AS (PARTITION BY segment ORDER BY month
             RANGE BETWEEN INTERVAL 1 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING)
"""


def trend_segment_month_value(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Per conformed segment and order month: cents of open and of finished
    distinct orders, and their change from the calendar month before (null when
    the segment has no such orders in that month or when either side is null).

    Orders fold per (customer, month) before the customer join; the lag runs
    over the small (segment, month) table.
    """
    orders = distinct_orders(raw_orders.where(
        F.col("o_orderstatus").isin("O", "F") & F.col("o_custkey").isNotNull()))
    price_cents = cents(F.col("o_totalprice"))
    month = month_start(F.col("o_orderdate")).alias("month")
    per_customer = orders.groupBy("o_custkey", month).agg(
        F.sum(F.when(F.col("o_orderstatus") == "O", price_cents)).alias("open_cents"),
        F.sum(F.when(F.col("o_orderstatus") == "F", price_cents)).alias("finished_cents"))
    joined = per_customer.join(customer_segments(raw_customers, conformed=True), "o_custkey")
    per_month = joined.groupBy("segment", "month").agg(
        F.sum("open_cents").cast("bigint").alias("open_cents"),
        F.sum("finished_cents").cast("bigint").alias("finished_cents"))
    previous = Window.partitionBy("segment").orderBy("month")
    follows = F.add_months(F.lag("month").over(previous), 1) == F.col("month")

    def change(name: str) -> Column:
        return F.when(follows, F.col(name) - F.lag(name).over(previous)).alias(name.replace("cents", "change"))

    return per_month.select(
        "segment", "month", "open_cents", "finished_cents",
        change("open_cents"), change("finished_cents"))


def segment_month_value_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open and finished order value per conformed segment and month, with
    the change from the previous month."""
    return trend_segment_month_value(read_table(spark, tables_dir, "raw_orders"),
                                     read_table(spark, tables_dir, "raw_customers"))
