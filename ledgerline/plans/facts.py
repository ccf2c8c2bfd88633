"""The order fact table: current orders with their customer, nation and lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import cents, conform_segment
from ..operators import distinct_rows, hot_keys, join_splitting_hot_keys
from ..session import scratch_path
from ..sources import read_table, write_and_reload
from .common import SQL_CENTS, SQL_SEGMENT
from .redeliveries import CURRENT_ORDERS_SQL, latest_orders

ORDER_FACTS_SQL = f"""
WITH c AS (SELECT c_custkey, {SQL_SEGMENT} AS segment, n_name
           FROM raw_customers LEFT JOIN raw_nations ON n_nationkey = c_nationkey),
l AS (SELECT l_orderkey, count(*) AS n_lines, CAST(sum(l_quantity) AS BIGINT) AS n_pieces
      FROM (SELECT DISTINCT * FROM raw_order_lines) GROUP BY l_orderkey)
SELECT o_orderkey, o_orderdate, o_orderstatus, o_custkey, {SQL_CENTS} AS order_cents,
       c_custkey IS NOT NULL AS customer_known, segment, n_name,
       coalesce(n_lines, 0) AS n_lines, coalesce(n_pieces, 0) AS n_pieces
FROM ({CURRENT_ORDERS_SQL})
LEFT JOIN c ON c_custkey = o_custkey LEFT JOIN l ON l_orderkey = o_orderkey
"""


def build_order_facts(orders: DataFrame, lines: DataFrame, customers: DataFrame,
                      nations: DataFrame, hot_customers: DataFrame | None = None) -> DataFrame:
    """One row per row of ``orders`` with its cents, its customer's conformed
    segment and nation, and how many distinct lines and pieces it has.

    Lines are shuffled by order once, to drop copies, fold and meet the orders.  Customers with a large
    share of the orders (``hot_customers``, a ``hot_keys`` result, counted here
    when not given) are joined by a bounded broadcast.
    """
    per_order = distinct_rows(lines.repartition("l_orderkey")).groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("l_quantity").cast("bigint").alias("n_pieces"))
    customer = (customers.join(nations, F.col("c_nationkey") == F.col("n_nationkey"), "left")
                .select(F.col("c_custkey").alias("o_custkey"), F.lit(True).alias("_known"),
                        conform_segment(F.col("c_mktsegment")).alias("segment"), "n_name"))
    priced = (orders.select("o_orderkey", "o_orderdate", "o_orderstatus", "o_custkey",
                            cents(F.col("o_totalprice")).alias("order_cents"))
              .join(per_order, "o_orderkey", "left"))
    facts = join_splitting_hot_keys(priced, customer, "o_custkey", how="left", hot=hot_customers)
    return facts.select(
        "o_orderkey", "o_orderdate", "o_orderstatus", "o_custkey", "order_cents",
        F.coalesce("_known", F.lit(False)).alias("customer_known"), "segment", "n_name",
        *(F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("n_lines", "n_pieces")))


def order_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders with customer, nation and line totals, stored as a table in
    a fresh folder below the checkpoint root.

    The current orders are stored first: the join reads them once for the hot
    customers and once for the others.
    """
    orders = write_and_reload(
        spark, latest_orders(read_table(spark, tables_dir, "raw_orders"),
                             read_table(spark, tables_dir, "raw_redeliveries"))
        .select("o_orderkey", "o_orderdate", "o_orderstatus", "o_custkey", "o_totalprice"),
        scratch_path(spark, "current_order_columns"))
    facts = build_order_facts(orders, read_table(spark, tables_dir, "raw_order_lines"),
                              read_table(spark, tables_dir, "raw_customers"),
                              read_table(spark, tables_dir, "raw_nations"),
                              hot_keys(orders, "o_custkey"))
    return write_and_reload(spark, facts, scratch_path(spark, "order_facts"))
