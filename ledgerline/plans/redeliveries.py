"""Jobs over the first order delivery and the later ones that correct it: the
current order table, price revisions, an audit of each delivery, and orders
whose price does not agree with their lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import cents
from ..operators import distinct_rows, tasks_for
from ..session import scratch_path
from ..sources import RAW_ORDERS, read_table, write_and_reload

_SQL_ALL_DELIVERIES = """
SELECT *, CAST(NULL AS BIGINT) AS d_delivery FROM raw_orders
UNION ALL BY NAME SELECT * FROM raw_redeliveries
"""


def _all_deliveries(raw_orders: DataFrame, redeliveries: DataFrame) -> DataFrame:
    """Rows of every delivery; ``d_delivery`` is null for the first one."""
    return (raw_orders.withColumn("d_delivery", F.lit(None).cast("bigint"))
            .unionByName(redeliveries))


CURRENT_ORDERS_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT * FROM ({_SQL_ALL_DELIVERIES})
  QUALIFY d_delivery IS NOT DISTINCT FROM max(d_delivery) OVER (PARTITION BY o_orderkey))
"""


def latest_orders(raw_orders: DataFrame, redeliveries: DataFrame) -> DataFrame:
    """Distinct rows of each order key's latest delivery, with ``d_delivery``
    (null: the first delivery).  Rows of one key that differ within that
    delivery all stay.

    Only the redelivered keys with their latest delivery meet the feeds, so
    each feed is shuffled once, by key, and loses its copies on the way.  The
    feeds are cut into as many parts as keep a task's share small.
    """
    tasks = max(tasks_for(raw_orders), tasks_for(redeliveries))
    raw_orders = raw_orders.repartition(tasks, "o_orderkey")
    redeliveries = redeliveries.repartition(tasks, "o_orderkey")
    latest = redeliveries.groupBy("o_orderkey").agg(F.max("d_delivery").alias("_latest"))
    untouched = distinct_rows(raw_orders.join(latest.hint("merge"), "o_orderkey", "left_anti"))
    replaced = distinct_rows(redeliveries.join(latest.hint("merge"), "o_orderkey")
                             .where("d_delivery = _latest").drop("_latest"))
    return (_all_deliveries(untouched, replaced)
            .select(*RAW_ORDERS.fieldNames(), "d_delivery"))


def current_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order as its latest delivery states it, stored as a table in a
    fresh folder below the checkpoint root."""
    rows = latest_orders(read_table(spark, tables_dir, "raw_orders"),
                         read_table(spark, tables_dir, "raw_redeliveries"))
    return write_and_reload(spark, rows, scratch_path(spark, "current_orders"))


ORDER_PRICE_REVISIONS_SQL = f"""
SELECT o_orderkey, min(o_totalprice) AS min_price, max(o_totalprice) AS max_price,
       count(DISTINCT o_orderstatus) + CAST(count(*) > count(o_orderstatus) AS INT) > 1
         AS status_differs
FROM ({_SQL_ALL_DELIVERIES})
GROUP BY o_orderkey
HAVING count(DISTINCT o_totalprice) + CAST(count(*) > count(o_totalprice) AS INT) > 1
"""


def find_price_revisions(raw_orders: DataFrame, redeliveries: DataFrame) -> DataFrame:
    """Order keys delivered with at least two prices (a missing one counts as a
    price of its own): the lowest and highest, and whether the status differs
    too, to tell price corrections from other re-deliveries.

    Extremes and counts per key decide this, so copies need not be removed.
    """
    columns = ("o_orderkey", "o_totalprice", "o_orderstatus")
    per_key = raw_orders.select(*columns).unionByName(redeliveries.select(*columns)).groupBy(
        "o_orderkey").agg(
        F.min("o_totalprice").alias("min_price"), F.max("o_totalprice").alias("max_price"),
        F.min("o_orderstatus").alias("_first"), F.max("o_orderstatus").alias("_last"),
        F.count(F.lit(1)).alias("_rows"), F.count("o_totalprice").alias("_prices"),
        F.count("o_orderstatus").alias("_statuses"))

    def differ(low: str, high: str, known: str):
        some_missing = (F.col(known) > 0) & (F.col(known) < F.col("_rows"))
        return F.coalesce(F.col(low) != F.col(high), F.lit(False)) | some_missing

    return (per_key.where(differ("min_price", "max_price", "_prices"))
            .select("o_orderkey", "min_price", "max_price",
                    differ("_first", "_last", "_statuses").alias("status_differs")))


def order_price_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders delivered with different prices, and whether their status differs too."""
    return find_price_revisions(read_table(spark, tables_dir, "raw_orders"),
                                read_table(spark, tables_dir, "raw_redeliveries"))


_SAME_ORDER_SQL = " AND ".join(f"a.{c} IS NOT DISTINCT FROM r.{c}" for c in RAW_ORDERS.fieldNames())

REDELIVERY_CONTENTS_SQL = f"""
WITH a AS ({_SQL_ALL_DELIVERIES}),
e AS (SELECT r.d_delivery,
             EXISTS (SELECT 1 FROM a WHERE a.o_orderkey = r.o_orderkey
                     AND (a.d_delivery IS NULL OR a.d_delivery < r.d_delivery)) AS known,
             EXISTS (SELECT 1 FROM a WHERE {_SAME_ORDER_SQL}
                     AND (a.d_delivery IS NULL OR a.d_delivery < r.d_delivery)) AS copied
      FROM (SELECT DISTINCT * FROM raw_redeliveries) r),
k AS (SELECT d_delivery, count(*) FILTER (WHERE NOT known) AS n_new,
             count(*) FILTER (WHERE known AND NOT copied) AS n_changed,
             count(*) FILTER (WHERE copied) AS n_copies
      FROM e GROUP BY d_delivery),
n AS (SELECT d_delivery, count(*) AS n_rows, min(o_orderdate) AS oldest_order
      FROM raw_redeliveries GROUP BY d_delivery)
SELECT d_delivery, n_rows, n_new, n_changed, n_copies, oldest_order FROM n JOIN k USING (d_delivery)
"""


def audit_redeliveries(raw_orders: DataFrame, redeliveries: DataFrame) -> DataFrame:
    """Per later delivery: its rows, how many of its distinct orders are new,
    changed or copies of what earlier deliveries held, and its oldest order.

    An order is new in the delivery that brings its key first, and a copy when
    an earlier delivery brought the same row.  Both firsts are window minima
    over the redelivered keys; other keys of the first delivery play no part.
    """
    columns = RAW_ORDERS.fieldNames()
    touched = raw_orders.join(redeliveries.select("o_orderkey").distinct(), "o_orderkey", "left_semi")
    # Null, the first delivery, sorts before every number inside a struct.
    records = (_all_deliveries(touched, redeliveries).groupBy(*columns, "d_delivery")
               .agg(F.count(F.lit(1)).alias("_rows"))
               .withColumn("_place", F.struct("d_delivery")))
    placed = (records
              .withColumn("_key_first", F.min("_place").over(Window.partitionBy("o_orderkey")))
              .withColumn("_row_first", F.min("_place").over(Window.partitionBy(*columns)))
              .where(F.col("d_delivery").isNotNull()))
    is_new = F.col("_key_first") == F.col("_place")
    is_copy = F.col("_row_first") < F.col("_place")
    return placed.groupBy("d_delivery").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count_if(is_new).alias("n_new"),
        F.count_if(~is_new & ~is_copy).alias("n_changed"),
        F.count_if(is_copy).alias("n_copies"),
        F.min("o_orderdate").alias("oldest_order"))


def redelivery_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, changed and merely copied orders of each later delivery."""
    return audit_redeliveries(read_table(spark, tables_dir, "raw_orders"),
                              read_table(spark, tables_dir, "raw_redeliveries"))


RECONCILE_ORDER_TOTALS_SQL = f"""
WITH c AS (SELECT o_orderkey, CAST(round(o_totalprice * 100) AS BIGINT) AS order_cents
           FROM ({CURRENT_ORDERS_SQL})),
l AS (SELECT l_orderkey, count(*) AS n,
             CASE WHEN count(l_price) = count(*)
                  THEN CAST(sum(CAST(round(l_price * 100) AS BIGINT)) AS BIGINT) END AS lines_cents
      FROM (SELECT DISTINCT * FROM raw_order_lines) GROUP BY l_orderkey),
j AS (SELECT coalesce(o_orderkey, l_orderkey) AS o_orderkey, order_cents, lines_cents,
             coalesce(n, 0) AS n_lines,
             CASE WHEN o_orderkey IS NULL THEN 'unknown_order' WHEN n IS NULL THEN 'no_lines'
                  WHEN order_cents IS NULL OR lines_cents IS NULL THEN 'missing_price'
                  WHEN order_cents <> lines_cents THEN 'different_total' END AS reason
      FROM c FULL JOIN l ON o_orderkey = l_orderkey)
SELECT * FROM j WHERE reason IS NOT NULL
"""


def find_unreconciled_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders of the current order table whose cents differ from the sum of
    their distinct lines, with the first reason that applies, and line keys
    that no order has.  Lines are shuffled by order once, to drop copies, fold and
    meet the orders."""
    per_order = distinct_rows(lines.repartition("l_orderkey")).groupBy(F.col("l_orderkey").alias("_key")).agg(
        F.count(F.lit(1)).alias("_lines"), F.count("l_price").alias("_prices"),
        F.sum(cents(F.col("l_price"))).alias("_cents"))
    joined = (orders.select("o_orderkey", cents(F.col("o_totalprice")).alias("order_cents"))
              .join(per_order, F.col("o_orderkey") == F.col("_key"), "full")
              .withColumn("lines_cents", F.when(F.col("_prices") == F.col("_lines"), F.col("_cents"))))
    reasons = {
        "unknown_order": F.col("o_orderkey").isNull(),
        "no_lines": F.col("_key").isNull(),
        "missing_price": F.col("order_cents").isNull() | F.col("lines_cents").isNull(),
        "different_total": F.col("order_cents") != F.col("lines_cents"),
    }
    first = reduce(lambda chain, item: chain.when(item[1], item[0]), reasons.items(), F)
    return joined.select(
        F.coalesce("o_orderkey", "_key").alias("o_orderkey"), "order_cents", "lines_cents",
        F.coalesce("_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        first.alias("reason")).where(F.col("reason").isNotNull())


def reconcile_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders whose price does not agree with the sum of their lines."""
    orders = latest_orders(read_table(spark, tables_dir, "raw_orders"),
                           read_table(spark, tables_dir, "raw_redeliveries"))
    return find_unreconciled_orders(orders, read_table(spark, tables_dir, "raw_order_lines"))
