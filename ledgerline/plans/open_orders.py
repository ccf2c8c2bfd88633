"""Open-order value reports: per market segment, nation, priority, clerk
and customer, plus each clerk's mix of order statuses.

The reports count open orders (status exactly 'O') and total their value in
whole cents.  The order side is first folded per customer (a partial,
map-side aggregate), so the join to the customer table is one row per
customer on each side: a customer holding a large share of all orders adds
one row, not a hot shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import cent_total, conform_segment, month_start
from ..operators import top_n_per_group
from ..sources import read_table
from .common import (SQL_CENT_TOTAL, SQL_SEGMENT, customer_segments,
                     distinct_open_orders, distinct_orders, fold_totals, order_totals)

OPEN_ORDERS_BY_SEGMENT_SQL = f"""
SELECT c.c_mktsegment AS segment,
       count(*) AS n_orders,
       {SQL_CENT_TOTAL} AS total_cents
FROM orders o JOIN customer c ON c.c_custkey = o.o_custkey
WHERE o.o_orderstatus = 'O'
GROUP BY c.c_mktsegment
"""


def count_open_orders_by_segment(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Open orders and their cents per stored ``c_mktsegment``.

    ``orders`` rows each count (the clean table has unique order keys);
    orders without a matching customer are left out.
    """
    open_orders = orders.where((F.col("o_orderstatus") == "O") & F.col("o_custkey").isNotNull())
    per_customer = order_totals(open_orders, ["o_custkey"])
    joined = per_customer.join(customer_segments(customers, conformed=False), "o_custkey")
    return fold_totals(joined, ["segment"])


def open_orders_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open order count and cent total per market segment over the clean
    ``orders`` and ``customer`` tables."""
    return count_open_orders_by_segment(read_table(spark, tables_dir, "orders"),
                                        read_table(spark, tables_dir, "customer"))


OPEN_ORDER_FEED_BY_SEGMENT_SQL = f"""
SELECT c.c_mktsegment AS segment,
       count(*) AS n_orders,
       {SQL_CENT_TOTAL} AS total_cents
FROM (SELECT DISTINCT * FROM raw_orders) o
JOIN raw_customers c ON c.c_custkey = o.o_custkey
WHERE o.o_orderstatus = 'O'
GROUP BY c.c_mktsegment
"""


def count_open_feed_orders_by_segment(raw_orders: DataFrame, raw_customers: DataFrame,
                                      conformed: bool = False) -> DataFrame:
    """Distinct open orders and their cents per customer segment, over the
    raw feed (copies count once).  Segments are compared as stored unless
    ``conformed`` asks for the one-spelling form."""
    per_customer = order_totals(distinct_open_orders(raw_orders), ["o_custkey"])
    joined = per_customer.join(customer_segments(raw_customers, conformed), "o_custkey")
    return fold_totals(joined, ["segment"])


def open_order_feed_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open order count and cents per stored market segment over the raw
    order and customer feeds."""
    return count_open_feed_orders_by_segment(read_table(spark, tables_dir, "raw_orders"),
                                             read_table(spark, tables_dir, "raw_customers"))


OPEN_ORDERS_BY_NATION_SQL = f"""
SELECT n.n_nationkey, n.n_name,
       count(*) AS n_orders,
       {SQL_CENT_TOTAL} AS total_cents
FROM (SELECT DISTINCT * FROM raw_orders) o
JOIN raw_customers c ON c.c_custkey = o.o_custkey
LEFT JOIN raw_nations n ON n.n_nationkey = c.c_nationkey
WHERE o.o_orderstatus = 'O'
GROUP BY n.n_nationkey, n.n_name
"""


def count_open_orders_by_nation(raw_orders: DataFrame, raw_customers: DataFrame,
                                raw_nations: DataFrame) -> DataFrame:
    """Distinct open orders and cents per customer nation.

    Orders fold per customer, then per ``c_nationkey``; only that handful of
    rows meets the nation table (small enough for Spark's size-checked
    broadcast).  Customers whose nation key is null or unknown end in the
    row with null ``n_nationkey`` and ``n_name``.
    """
    per_customer = order_totals(distinct_open_orders(raw_orders), ["o_custkey"])
    nation_of = raw_customers.select(F.col("c_custkey").alias("o_custkey"), "c_nationkey")
    per_nationkey = fold_totals(per_customer.join(nation_of, "o_custkey"), ["c_nationkey"])
    nations = raw_nations.select("n_nationkey", "n_name")
    named = per_nationkey.join(nations,
                               per_nationkey["c_nationkey"] == nations["n_nationkey"], "left")
    return fold_totals(named, ["n_nationkey", "n_name"])


def open_orders_by_nation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open order count and cents per customer nation, named from the nation table."""
    return count_open_orders_by_nation(read_table(spark, tables_dir, "raw_orders"),
                                       read_table(spark, tables_dir, "raw_customers"),
                                       read_table(spark, tables_dir, "raw_nations"))


SEGMENT_PRIORITY_ROLLUP_SQL = f"""
WITH j AS (
  SELECT {SQL_SEGMENT} AS segment, o.o_orderpriority, o.o_totalprice
  FROM (SELECT DISTINCT * FROM raw_orders) o
  JOIN raw_customers c ON c.c_custkey = o.o_custkey
  WHERE o.o_orderstatus = 'O')
SELECT CASE grouping(segment, o_orderpriority)
         WHEN 0 THEN 'detail' WHEN 1 THEN 'segment' ELSE 'total' END AS level,
       segment, o_orderpriority,
       count(*) AS n_orders,
       {SQL_CENT_TOTAL} AS total_cents
FROM j
GROUP BY ROLLUP (segment, o_orderpriority)
"""


def rollup_open_orders_by_segment_priority(raw_orders: DataFrame,
                                           raw_customers: DataFrame) -> DataFrame:
    """Detail rows per (conformed segment, priority), a subtotal per segment
    and one grand total, told apart by ``level``.

    Orders fold per (customer, priority) before the customer join, so the
    rollup runs over a few rows per customer.  The grand total is a global
    aggregate over the rollup's own segment rows (a handful), which yields
    its row even when no order is open.
    """
    per_customer = order_totals(distinct_open_orders(raw_orders), ["o_custkey", "o_orderpriority"])
    joined = per_customer.join(customer_segments(raw_customers, conformed=True), "o_custkey")
    rolled = (joined.rollup("segment", "o_orderpriority")
              .agg(F.sum("n_orders").cast("bigint").alias("n_orders"),
                   F.sum("total_cents").cast("bigint").alias("total_cents"),
                   F.grouping_id().alias("_level"))
              .where(F.col("_level") < 3))
    level = F.when(F.col("_level") == 0, "detail").otherwise("segment")
    parts = rolled.select(level.alias("level"), "segment", "o_orderpriority",
                          "n_orders", "total_cents")
    grand = parts.where(F.col("level") == "segment").agg(
        F.sum("n_orders").alias("n_orders"), F.sum("total_cents").alias("total_cents"))
    grand = grand.select(
        F.lit("total").alias("level"), F.lit(None).cast("string").alias("segment"),
        F.lit(None).cast("string").alias("o_orderpriority"),
        F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
        F.col("total_cents").cast("bigint").alias("total_cents"))
    return parts.unionByName(grand)


def segment_priority_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open order counts and cents by conformed segment and priority, with
    segment subtotals and a grand total."""
    return rollup_open_orders_by_segment_priority(read_table(spark, tables_dir, "raw_orders"),
                                                  read_table(spark, tables_dir, "raw_customers"))


CLERK_OPEN_BACKLOG_SQL = f"""
SELECT o_clerk,
       count(*) AS n_open,
       {SQL_CENT_TOTAL} AS open_cents,
       min(o_orderdate) AS oldest_open
FROM (SELECT DISTINCT * FROM raw_orders)
WHERE o_orderstatus = 'O'
GROUP BY o_clerk
"""


def summarize_clerk_backlog(raw_orders: DataFrame) -> DataFrame:
    """Per stored ``o_clerk`` (null included): open distinct orders, their
    cents and the oldest open order date."""
    open_orders = distinct_open_orders(raw_orders, with_customer=False)
    return open_orders.groupBy("o_clerk").agg(
        F.count(F.lit(1)).alias("n_open"),
        cent_total(F.col("o_totalprice")).alias("open_cents"),
        F.min("o_orderdate").alias("oldest_open"))


def clerk_open_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clerk, the open orders held, their cents and the oldest one's date."""
    return summarize_clerk_backlog(read_table(spark, tables_dir, "raw_orders"))


TOP_CUSTOMERS_PER_SEGMENT_SQL = f"""
WITH pc AS (
  SELECT o_custkey, {SQL_CENT_TOTAL} AS open_cents
  FROM (SELECT DISTINCT * FROM raw_orders)
  WHERE o_orderstatus = 'O' AND o_custkey IS NOT NULL
  GROUP BY o_custkey),
j AS (
  SELECT {SQL_SEGMENT} AS segment, c.c_custkey, pc.open_cents
  FROM pc JOIN raw_customers c ON c.c_custkey = pc.o_custkey),
r AS (
  SELECT *, row_number() OVER (PARTITION BY segment
                               ORDER BY open_cents DESC NULLS LAST, c_custkey) AS rk
  FROM j)
SELECT segment, CAST(rk AS INTEGER) AS rank, c_custkey, open_cents
FROM r WHERE rk <= 10
"""

TOP_CUSTOMERS = 10


def rank_top_customers_per_segment(raw_orders: DataFrame, raw_customers: DataFrame,
                                   n: int = TOP_CUSTOMERS) -> DataFrame:
    """The ``n`` customers with the highest open-order cents in each
    conformed segment; null totals rank last, ties go to the lower key."""
    per_customer = distinct_open_orders(raw_orders).groupBy("o_custkey").agg(
        cent_total(F.col("o_totalprice")).alias("open_cents"))
    joined = (per_customer.join(customer_segments(raw_customers, conformed=True), "o_custkey")
              .withColumnRenamed("o_custkey", "c_custkey"))
    ranked = top_n_per_group(joined, ["segment"],
                             [F.col("open_cents").desc_nulls_last(), F.col("c_custkey").asc()], n)
    return ranked.select("segment", "rank", "c_custkey", "open_cents")


def top_customers_per_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten customers by open order value in each conformed segment."""
    return rank_top_customers_per_segment(read_table(spark, tables_dir, "raw_orders"),
                                          read_table(spark, tables_dir, "raw_customers"))


# Age bands of open orders, in whole days before the feed's latest order date:
# (label, first day, last day); the last band has no upper end.
AGE_BANDS = (("0-30", 0, 30), ("31-90", 31, 90), ("91-365", 91, 365), ("over 365", 366, None))

OPEN_ORDER_AGING_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM raw_orders),
j AS (
  SELECT {SQL_SEGMENT} AS segment,
         date_diff('day', o.o_orderdate, (SELECT max(o_orderdate) FROM raw_orders)) AS age,
         o.o_orderdate, o.o_totalprice
  FROM d o JOIN raw_customers c ON c.c_custkey = o.o_custkey
  WHERE o.o_orderstatus = 'O')
SELECT segment,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90'
            WHEN age <= 365 THEN '91-365' ELSE 'over 365' END AS age_band,
       count(*) AS n_orders, {SQL_CENT_TOTAL} AS total_cents,
       min(o_orderdate) AS oldest_order
FROM j GROUP BY 1, 2
"""


def age_open_orders(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Distinct open orders per conformed segment and age band, counted in
    whole days before the latest order date anywhere in the feed, with their
    cents and the oldest order date: stale open orders stand out in a feed
    where old orders are mostly finished.

    The latest date is a scalar subquery (one global partial aggregate over
    the date column); orders fold per (customer, band) before meeting the
    customer table.
    """
    latest = raw_orders.select(F.max("o_orderdate")).scalar()
    age = F.timestamp_diff("DAY", F.col("o_orderdate"), latest)
    band = F.when(age <= AGE_BANDS[0][2], AGE_BANDS[0][0])
    for label, _, last in AGE_BANDS[1:-1]:
        band = band.when(age <= last, label)
    band = band.otherwise(AGE_BANDS[-1][0])
    per_customer = (distinct_open_orders(raw_orders)
                    .groupBy("o_custkey", band.alias("age_band"))
                    .agg(F.count(F.lit(1)).alias("n_orders"),
                         cent_total(F.col("o_totalprice")).alias("total_cents"),
                         F.min("o_orderdate").alias("oldest_order")))
    joined = per_customer.join(customer_segments(raw_customers, conformed=True), "o_custkey")
    return joined.groupBy("segment", "age_band").agg(
        F.sum("n_orders").cast("bigint").alias("n_orders"),
        F.sum("total_cents").cast("bigint").alias("total_cents"),
        F.min("oldest_order").alias("oldest_order"))


def open_order_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open orders per conformed segment and age band before the feed's latest date."""
    return age_open_orders(read_table(spark, tables_dir, "raw_orders"),
                           read_table(spark, tables_dir, "raw_customers"))


CLERK_STATUS_MIX_SQL = """
SELECT o_clerk, count(*) AS n_orders,
       count(*) FILTER (WHERE o_orderstatus = 'F') AS n_finished,
       count(*) FILTER (WHERE o_orderstatus = 'O') AS n_open,
       count(*) FILTER (WHERE o_orderstatus = 'P') AS n_partly,
       count(*) FILTER (WHERE o_orderstatus IS NULL OR o_orderstatus NOT IN ('F', 'O', 'P'))
         AS n_other,
       count(*) FILTER (WHERE o_orderstatus = 'O') / count(*) AS open_share
FROM (SELECT DISTINCT * FROM raw_orders)
GROUP BY o_clerk
"""

# Status codes counted in their own columns, with the column names.
STATUS_COLUMNS = (("F", "n_finished"), ("O", "n_open"), ("P", "n_partly"))


def mix_clerk_statuses(raw_orders: DataFrame) -> DataFrame:
    """Per stored clerk (null included): distinct orders by status (finished,
    open, partly shipped, anything else) and the share still open, to
    compare clerks' backlogs on an equal footing.

    One aggregate of conditional counts over a fixed list of statuses: no
    pass to discover the statuses, and partial counts per task.
    """
    status = F.col("o_orderstatus")
    known = [code for code, _ in STATUS_COLUMNS]
    counts = [F.count(F.when(status == code, F.lit(1))).alias(name)
              for code, name in STATUS_COLUMNS]
    other = F.count(F.when(status.isNull() | ~status.isin(*known), F.lit(1))).alias("n_other")
    mixed = distinct_orders(raw_orders).groupBy("o_clerk").agg(
        F.count(F.lit(1)).alias("n_orders"), *counts, other)
    return mixed.withColumn("open_share", (F.col("n_open") / F.col("n_orders")).cast("double"))


def clerk_status_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clerk, distinct orders by status and the share still open."""
    return mix_clerk_statuses(read_table(spark, tables_dir, "raw_orders"))


CLERK_MONTH_OPEN_BACKLOG_SQL = f"""
WITH m AS (
  SELECT o_clerk, CAST(date_trunc('month', o_orderdate) AS DATE) AS month,
         count(*) AS n_open, {SQL_CENT_TOTAL} AS open_cents
  FROM (SELECT DISTINCT * FROM raw_orders)
  WHERE o_orderstatus = 'O'
  GROUP BY 1, 2)
SELECT o_clerk, month, n_open, open_cents,
       CAST(sum(n_open) OVER w AS BIGINT) AS backlog_orders,
       CAST(sum(open_cents) OVER w AS BIGINT) AS backlog_cents
FROM m
WINDOW w AS (PARTITION BY o_clerk ORDER BY month
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def clerk_backlog_by_month(raw_orders: DataFrame) -> DataFrame:
    """Per stored clerk (null included) and order month with open orders:
    the month's open distinct orders and cents, and the clerk's backlog of
    open orders dated up to that month, as the history behind the clerk
    report.  The running sums go over a (clerk, month) table, at most one row
    per month for any clerk."""
    per_month = distinct_open_orders(raw_orders, with_customer=False).groupBy(
        "o_clerk", month_start(F.col("o_orderdate")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_open"),
        cent_total(F.col("o_totalprice")).alias("open_cents"))
    upto = (Window.partitionBy("o_clerk").orderBy("month")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_month.select(
        "o_clerk", "month", "n_open", "open_cents",
        F.sum("n_open").over(upto).cast("bigint").alias("backlog_orders"),
        F.sum("open_cents").over(upto).cast("bigint").alias("backlog_cents"))


def clerk_month_open_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clerk and month, open orders and the running backlog of open orders."""
    return clerk_backlog_by_month(read_table(spark, tables_dir, "raw_orders"))


NATION_SEGMENT_MATRIX_SQL = f"""
SELECT n.n_nationkey, n.n_name, {SQL_SEGMENT} AS segment,
       count(*) AS n_orders, {SQL_CENT_TOTAL} AS total_cents
FROM (SELECT DISTINCT * FROM raw_orders) o
JOIN raw_customers c ON c.c_custkey = o.o_custkey
LEFT JOIN raw_nations n ON n.n_nationkey = c.c_nationkey
WHERE o.o_orderstatus = 'O'
GROUP BY 1, 2, 3
"""


def cross_tabulate_nation_segment(raw_orders: DataFrame, raw_customers: DataFrame,
                                  raw_nations: DataFrame) -> DataFrame:
    """Distinct open orders and cents per customer nation and conformed
    segment: the two-way view behind the nation and segment reports.
    Unknown or null nation keys fall in the null nation row.

    Orders fold per customer, then per (nation key, segment); only those
    few rows meet the nation table.
    """
    per_customer = order_totals(distinct_open_orders(raw_orders), ["o_custkey"])
    customer_cells = raw_customers.select(
        F.col("c_custkey").alias("o_custkey"), "c_nationkey",
        conform_segment(F.col("c_mktsegment")).alias("segment"))
    per_cell = fold_totals(per_customer.join(customer_cells, "o_custkey"),
                           ["c_nationkey", "segment"])
    nations = raw_nations.select("n_nationkey", "n_name")
    named = per_cell.join(nations, per_cell["c_nationkey"] == nations["n_nationkey"], "left")
    return fold_totals(named, ["n_nationkey", "n_name", "segment"])


def nation_segment_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open orders and cents per customer nation and conformed segment."""
    return cross_tabulate_nation_segment(read_table(spark, tables_dir, "raw_orders"),
                                         read_table(spark, tables_dir, "raw_customers"),
                                         read_table(spark, tables_dir, "raw_nations"))


CLERK_CUSTOMER_SPREAD_SQL = """
WITH pc AS (SELECT o_clerk, o_custkey, count(*) AS n
            FROM (SELECT DISTINCT * FROM raw_orders) GROUP BY o_clerk, o_custkey)
SELECT o_clerk, CAST(sum(n) AS BIGINT) AS n_orders, count(o_custkey) AS n_customers,
       max(n) FILTER (WHERE o_custkey IS NOT NULL) / sum(n) AS top_customer_share
FROM pc GROUP BY o_clerk
"""


def spread_clerk_customers(raw_orders: DataFrame) -> DataFrame:
    """Per stored clerk (null included): distinct orders, distinct customer
    keys served, and the largest share of the clerk's orders placed by one
    customer key (null when no order names a customer), to spot clerks tied
    to one account.  Two partial aggregates: per (clerk, customer), then
    per clerk."""
    per_pair = distinct_orders(raw_orders).groupBy("o_clerk", "o_custkey").agg(
        F.count(F.lit(1)).alias("_n"))
    return per_pair.groupBy("o_clerk").agg(
        F.sum("_n").cast("bigint").alias("n_orders"),
        F.count("o_custkey").alias("n_customers"),
        (F.max(F.when(F.col("o_custkey").isNotNull(), F.col("_n"))) / F.sum("_n"))
        .cast("double").alias("top_customer_share"))


def clerk_customer_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clerk, customers served and the largest single-customer share."""
    return spread_clerk_customers(read_table(spark, tables_dir, "raw_orders"))
