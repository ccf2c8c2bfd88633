"""Customer-level jobs: the conformed customer dimension, per-customer order
summaries, running totals and order gaps, customers without orders, the
customers holding the largest shares of the order feed, first-order cohorts
and value deciles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import (cent_total, cents, conform_segment, is_open, month_start,
                         trim_edges, whole_days_between)
from ..operators import default_ranges, hot_keys, previous_in_group, running_count_and_sum, top_n
from ..session import scratch_path
from ..sources import read_table, write_and_reload, write_table
from .common import (SQL_CENT_TOTAL, SQL_CENTS, SQL_SEGMENT, SQL_TRIMMED_NAME,
                     distinct_orders)

CONFORM_CUSTOMERS_SQL = f"""
SELECT c_custkey, {SQL_TRIMMED_NAME} AS c_name, c_address, c_nationkey, c_phone,
       c_acctbal, {SQL_SEGMENT} AS c_mktsegment, c_comment
FROM raw_customers
"""


def conform_customer_rows(raw_customers: DataFrame) -> DataFrame:
    """The customer dimension: names without edge white space and one
    upper-case spelling per segment (empty becomes null); every other column
    is copied.  A narrow projection: no shuffle, and running it on its own
    output changes nothing."""
    return raw_customers.select(
        "c_custkey",
        trim_edges(F.col("c_name")).alias("c_name"),
        "c_address", "c_nationkey", "c_phone", "c_acctbal",
        conform_segment(F.col("c_mktsegment")).alias("c_mktsegment"),
        "c_comment")


def write_conformed_customers(spark: SparkSession, tables_dir: str, out_path: str) -> str:
    """Job: write the conformed customer dimension as a Parquet table."""
    return write_table(conform_customer_rows(read_table(spark, tables_dir, "raw_customers")),
                       out_path)


def conform_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conform the raw customer feed, store it as a Parquet table in a fresh
    folder below the checkpoint root and return the stored table."""
    rows = conform_customer_rows(read_table(spark, tables_dir, "raw_customers"))
    return write_and_reload(spark, rows, scratch_path(spark, "conform_customers"))


CUSTOMER_ORDER_SUMMARY_SQL = f"""
WITH pc AS (
  SELECT o_custkey, count(*) AS n_orders,
         count(*) FILTER (WHERE o_orderstatus = 'O') AS n_open,
         {SQL_CENT_TOTAL} AS total_cents,
         min(o_orderdate) AS first_order, max(o_orderdate) AS last_order
  FROM (SELECT DISTINCT * FROM raw_orders)
  WHERE o_custkey IS NOT NULL
  GROUP BY o_custkey)
SELECT c.c_custkey, coalesce(pc.n_orders, 0) AS n_orders, coalesce(pc.n_open, 0) AS n_open,
       pc.total_cents, pc.first_order, pc.last_order
FROM raw_customers c LEFT JOIN pc ON pc.o_custkey = c.c_custkey
"""


def summarize_customer_orders(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """One row per customer: distinct orders, open ones, cents, first and
    last order date (zeros and nulls for customers without orders)."""
    per_customer = (distinct_orders(raw_orders)
                    .where(F.col("o_custkey").isNotNull())
                    .groupBy("o_custkey")
                    .agg(F.count(F.lit(1)).alias("n_orders"),
                         F.count(F.when(is_open(F.col("o_orderstatus")), F.lit(1))).alias("n_open"),
                         cent_total(F.col("o_totalprice")).alias("total_cents"),
                         F.min("o_orderdate").alias("first_order"),
                         F.max("o_orderdate").alias("last_order")))
    customers = raw_customers.select("c_custkey")
    joined = customers.join(per_customer,
                            customers["c_custkey"] == per_customer["o_custkey"], "left")
    return joined.select(
        "c_custkey",
        F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
        F.coalesce("n_open", F.lit(0)).cast("bigint").alias("n_open"),
        "total_cents", "first_order", "last_order")


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: order count, open count, cents and first/last order dates."""
    return summarize_customer_orders(read_table(spark, tables_dir, "raw_orders"),
                                     read_table(spark, tables_dir, "raw_customers"))


CUSTOMER_RUNNING_TOTALS_SQL = f"""
WITH x AS (
  SELECT o_custkey, o_orderkey, o_orderdate, {SQL_CENTS} AS c
  FROM (SELECT DISTINCT * FROM raw_orders)
  WHERE o_custkey IS NOT NULL)
SELECT o_custkey, o_orderkey, o_orderdate,
       count(*) OVER w AS seq,
       CAST(sum(c) OVER w AS BIGINT) AS running_cents
FROM x
WINDOW w AS (PARTITION BY o_custkey ORDER BY o_orderdate, o_orderkey, c NULLS FIRST
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def running_customer_totals(raw_orders: DataFrame, ranges: int | None = None) -> DataFrame:
    """For each customer's distinct orders by date, then key, then cents
    (nulls first): the running order count and cent total, ties sharing a
    step.  Customers holding at least 1/``ranges`` of the feed (counted on
    the raw key column) are scanned over contiguous ranges of their ordered
    orders, by many tasks; the others take a plain window per customer."""
    ranges = ranges or default_ranges(raw_orders.sparkSession)
    orders = (distinct_orders(raw_orders)
              .where(F.col("o_custkey").isNotNull())
              .select("o_custkey", "o_orderkey", "o_orderdate",
                      cents(F.col("o_totalprice")).alias("_cents")))
    scanned = running_count_and_sum(orders, ["o_custkey"], ["o_orderdate", "o_orderkey", "_cents"],
                                    "_cents", "seq", "running_cents", ranges,
                                    hot_groups=hot_keys(raw_orders, "o_custkey", limit=ranges))
    return scanned.select("o_custkey", "o_orderkey", "o_orderdate", "seq", "running_cents")


def customer_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running order count and cents through each customer's orders in date order."""
    return running_customer_totals(read_table(spark, tables_dir, "raw_orders"))


CUSTOMERS_WITHOUT_ORDERS_SQL = f"""
SELECT c_custkey, {SQL_TRIMMED_NAME} AS c_name, {SQL_SEGMENT} AS segment
FROM raw_customers c
WHERE NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.o_custkey = c.c_custkey)
"""


def find_customers_without_orders(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Customers no order row names, with trimmed name and conformed segment.

    The order side shrinks to its distinct customer keys (partial aggregate,
    so the hot customer is one row per task) before the anti join."""
    ordering = (raw_orders.select("o_custkey").where(F.col("o_custkey").isNotNull()).distinct())
    lonely = raw_customers.join(ordering, raw_customers["c_custkey"] == ordering["o_custkey"],
                                "left_anti")
    return lonely.select("c_custkey",
                         trim_edges(F.col("c_name")).alias("c_name"),
                         conform_segment(F.col("c_mktsegment")).alias("segment"))


def customers_without_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers in the customer feed with no order in the order feed."""
    return find_customers_without_orders(read_table(spark, tables_dir, "raw_orders"),
                                         read_table(spark, tables_dir, "raw_customers"))


CUSTOMER_ORDER_SHARE_SQL = """
WITH d AS (SELECT DISTINCT * FROM raw_orders),
g AS (SELECT o_custkey, count(*) AS n_orders FROM d GROUP BY o_custkey),
r AS (SELECT *, row_number() OVER (ORDER BY n_orders DESC, o_custkey ASC NULLS LAST) AS rk FROM g)
SELECT CAST(rk AS INTEGER) AS rank, o_custkey, n_orders,
       n_orders / (SELECT count(*) FROM d) AS share
FROM r WHERE rk <= 20
"""

TOP_SHARES = 20


def rank_customer_order_shares(raw_orders: DataFrame, k: int = TOP_SHARES) -> DataFrame:
    """The ``k`` customer keys (null is one key) with the most distinct
    orders and their share of all distinct orders, to spot join-key skew."""
    per_key = distinct_orders(raw_orders).groupBy("o_custkey").agg(
        F.count(F.lit(1)).alias("n_orders"))
    total = per_key.select(F.sum("n_orders")).scalar()
    best = top_n(per_key, [F.col("n_orders").desc(), F.col("o_custkey").asc_nulls_last()], k)
    return best.select("rank", "o_custkey", "n_orders",
                       (F.col("n_orders") / total).cast("double").alias("share"))


def customer_order_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty customers holding the largest shares of distinct orders."""
    return rank_customer_order_shares(read_table(spark, tables_dir, "raw_orders"))


CUSTOMER_ORDER_GAPS_SQL = """
WITH d AS (SELECT DISTINCT * FROM raw_orders WHERE o_custkey IS NOT NULL),
g AS (SELECT o_custkey,
             date_diff('day', lag(o_orderdate) OVER (PARTITION BY o_custkey ORDER BY o_orderdate),
                       o_orderdate) AS gap
      FROM d)
SELECT o_custkey, count(*) AS n_orders, CAST(max(gap) AS INTEGER) AS longest_gap_days
FROM g GROUP BY o_custkey HAVING count(*) >= 2
"""


def find_customer_order_gaps(raw_orders: DataFrame, ranges: int | None = None) -> DataFrame:
    """Per customer key with two or more distinct orders: how many, and the
    longest gap in whole days between consecutive orders by date (0 when
    all fall on one day), to flag dormant accounts.

    Orders fold to distinct (customer, date) pairs with their counts; the
    previous date per customer comes from a range-split scan for customers
    holding at least 1/``ranges`` of the feed, so their dates are spread over
    many tasks, and from a plain LAG for all others.
    """
    ranges = ranges or default_ranges(raw_orders.sparkSession)
    per_day = (distinct_orders(raw_orders)
               .where(F.col("o_custkey").isNotNull())
               .groupBy("o_custkey", "o_orderdate")
               .agg(F.count(F.lit(1)).alias("_orders")))
    with_previous = previous_in_group(per_day, ["o_custkey"], "o_orderdate", "_previous", ranges,
                                      hot_groups=hot_keys(raw_orders, "o_custkey", limit=ranges))
    gap = whole_days_between(F.col("_previous"), F.col("o_orderdate"))
    # Orders sharing a day are consecutive with no gap between them.
    day_gap = F.when(F.col("_orders") > 1, F.greatest(gap, F.lit(0))).otherwise(gap)
    per_customer = with_previous.groupBy("o_custkey").agg(
        F.sum("_orders").cast("bigint").alias("n_orders"),
        F.max(day_gap).alias("longest_gap_days"))
    return (per_customer.where(F.col("n_orders") >= 2)
            .select("o_custkey", "n_orders",
                    F.coalesce("longest_gap_days", F.lit(0)).cast("int").alias("longest_gap_days")))


def customer_order_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest gap between consecutive orders of each customer with several orders."""
    return find_customer_order_gaps(read_table(spark, tables_dir, "raw_orders"))


CUSTOMER_FIRST_ORDER_COHORTS_SQL = """
WITH a AS (SELECT DISTINCT o_custkey, CAST(date_trunc('month', o_orderdate) AS DATE) AS month
           FROM raw_orders WHERE o_custkey IS NOT NULL),
f AS (SELECT o_custkey, min(month) AS cohort FROM a GROUP BY o_custkey)
SELECT f.cohort, a.month, CAST(date_diff('month', f.cohort, a.month) AS INTEGER) AS months_after,
       count(*) AS n_customers
FROM a JOIN f USING (o_custkey)
GROUP BY 1, 2, 3
"""


def cohort_customers_by_first_order(raw_orders: DataFrame) -> DataFrame:
    """Customer keys grouped by the month of their first order (the cohort):
    for each cohort and each month, how many of its customers ordered that
    month (``months_after`` 0 is the cohort's own month), as a retention
    view of the feed.

    Orders shrink to distinct (customer, month) pairs first (copies and
    several orders in a month count once), so the hot customer is at most
    one row per month in the window that finds each customer's first month.
    """
    active = (raw_orders.where(F.col("o_custkey").isNotNull())
              .select("o_custkey", month_start(F.col("o_orderdate")).alias("month"))
              .distinct())
    first = F.min("month").over(Window.partitionBy("o_custkey"))
    months_after = F.months_between(F.col("month"), F.col("cohort")).cast("int")
    return active.withColumn("cohort", first).groupBy("cohort", "month", months_after.alias("months_after")).agg(
        F.count(F.lit(1)).alias("n_customers"))


def customer_first_order_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per first-order month and how many order again in each later month."""
    return cohort_customers_by_first_order(read_table(spark, tables_dir, "raw_orders"))


DECILES = 10

CUSTOMER_VALUE_DECILES_SQL = f"""
WITH v AS (
  SELECT o_custkey, sum({SQL_CENTS}) AS cents
  FROM (SELECT DISTINCT * FROM raw_orders)
  WHERE o_custkey IS NOT NULL
  GROUP BY o_custkey
  HAVING sum({SQL_CENTS}) IS NOT NULL),
r AS (SELECT *, ntile({DECILES}) OVER (ORDER BY cents, o_custkey) AS decile FROM v)
SELECT CAST(decile AS INTEGER) AS decile, count(*) AS n_customers,
       CAST(min(cents) AS BIGINT) AS min_cents, CAST(max(cents) AS BIGINT) AS max_cents,
       CAST(sum(cents) AS BIGINT) AS total_cents
FROM r GROUP BY decile
"""


def split_customers_into_value_deciles(raw_orders: DataFrame, tiles: int = DECILES,
                                       ranges: int | None = None) -> DataFrame:
    """Customer keys with a non-null cent total over their distinct orders,
    split into ``tiles`` groups of equal count (SQL NTILE: the first
    ``count % tiles`` groups hold one more) by ascending cents, ties by key;
    per group its customers, cent range and total.

    The position of each customer in the global order is a running count
    over one group that spans all customers, cut into checkpointed key
    ranges, so no task ranks the whole customer list.
    """
    per_customer = (distinct_orders(raw_orders)
                    .where(F.col("o_custkey").isNotNull())
                    .groupBy("o_custkey")
                    .agg(cent_total(F.col("o_totalprice")).alias("cents"))
                    .where(F.col("cents").isNotNull())
                    .withColumn("_all", F.lit(0)))
    ranked = running_count_and_sum(per_customer, ["_all"], ["cents", "o_custkey"], "cents",
                                   "_position", "_running", ranges)
    n = ranked.select(F.max("_position")).scalar()
    size = F.floor(n / tiles)
    extra = n - size * tiles
    big = extra * (size + 1)
    position = F.col("_position")
    tile = (F.when(position <= big, F.floor((position - 1) / (size + 1)) + 1)
            .otherwise(extra + F.floor((position - 1 - big) / size) + 1))
    return ranked.groupBy(tile.cast("int").alias("decile")).agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.min("cents").alias("min_cents"), F.max("cents").alias("max_cents"),
        F.sum("cents").cast("bigint").alias("total_cents"))


def customer_value_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers in ten equal-count groups by order value, with each group's range."""
    return split_customers_into_value_deciles(read_table(spark, tables_dir, "raw_orders"))


DORMANT_DAYS = 180

CUSTOMER_REACTIVATIONS_SQL = f"""
WITH d AS (SELECT DISTINCT o_custkey, o_orderdate FROM raw_orders WHERE o_custkey IS NOT NULL),
g AS (SELECT o_custkey, o_orderdate,
             lag(o_orderdate) OVER (PARTITION BY o_custkey ORDER BY o_orderdate) AS previous_order
      FROM d)
SELECT o_custkey, o_orderdate AS returned_on, previous_order,
       CAST(date_diff('day', previous_order, o_orderdate) AS INTEGER) AS gap_days
FROM g WHERE date_diff('day', previous_order, o_orderdate) > {DORMANT_DAYS}
"""


def find_customer_reactivations(raw_orders: DataFrame, dormant_days: int = DORMANT_DAYS,
                                ranges: int | None = None) -> DataFrame:
    """Each time a customer key orders again after more than ``dormant_days``
    whole days without orders: the day it returned, its previous order day
    and the gap, to follow dormant accounts coming back.

    Orders shrink to distinct (customer, day) pairs; the previous day per
    customer comes from the same scan as the order gaps, range-split for
    customers holding at least 1/``ranges`` of the feed.
    """
    ranges = ranges or default_ranges(raw_orders.sparkSession)
    days = (raw_orders.where(F.col("o_custkey").isNotNull())
            .select("o_custkey", "o_orderdate").distinct())
    with_previous = previous_in_group(days, ["o_custkey"], "o_orderdate", "previous_order",
                                      ranges,
                                      hot_groups=hot_keys(raw_orders, "o_custkey", limit=ranges))
    gap = whole_days_between(F.col("previous_order"), F.col("o_orderdate"))
    return (with_previous.where(gap > dormant_days)
            .select("o_custkey", F.col("o_orderdate").alias("returned_on"), "previous_order",
                    gap.alias("gap_days")))


def customer_reactivations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers ordering again after more than 180 days without orders."""
    return find_customer_reactivations(read_table(spark, tables_dir, "raw_orders"))
