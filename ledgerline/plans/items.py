"""Jobs over the ordered items: which sell together, and what will be ordered next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import distinct_rows, tasks_for, top_n_per_group
from ..session import scratch_path
from ..sources import read_table, write_and_reload

N_COMPANIONS = 5

ITEMS_BOUGHT_TOGETHER_SQL = f"""
WITH i AS (SELECT DISTINCT l_orderkey AS k, l_item AS item FROM raw_order_lines WHERE l_item IS NOT NULL),
n AS (SELECT item, count(*) AS n_orders FROM i GROUP BY item),
p AS (SELECT a.item, b.item AS companion, count(*) AS n_together
      FROM i a JOIN i b ON a.k = b.k AND a.item <> b.item GROUP BY ALL),
r AS (SELECT CAST(row_number() OVER (PARTITION BY item ORDER BY n_together DESC, companion) AS INT) AS rank,
             * FROM p QUALIFY rank <= {N_COMPANIONS})
SELECT r.item, rank, companion, n_together, n_together / a.n_orders AS share,
       share / (b.n_orders / (SELECT count(DISTINCT k) FROM i)) AS lift
FROM r JOIN n a ON a.item = r.item JOIN n b ON b.item = companion
"""


def items_of_orders(lines: DataFrame) -> DataFrame:
    """The different items of each order as a sorted array; orders without any are
    left out.  Repeated lines collapse before the shuffle, so an order's rows can be
    many while its items are few."""
    return (lines.where(F.col("l_item").isNotNull())
            .groupBy("l_orderkey").agg(F.array_sort(F.collect_set("l_item")).alias("items")))


def _pairs(items: Column) -> Column:
    """Every pair of different items of a sorted array, once."""
    return F.flatten(F.transform(items, lambda first, i: F.transform(
        F.slice(items, i + 2, F.size(items)),
        lambda second: F.struct(first.alias("item"), second.alias("companion")))))


def find_companions(orders: DataFrame, n: int = N_COMPANIONS) -> DataFrame:
    """For each item of ``orders`` (a table with one array ``items`` per order), the
    ``n`` items most often found in the same orders, with their share of the item's
    orders and how much that share exceeds the one among all orders.

    Pairs are counted in part by each task, so an item that most orders hold adds a
    row per task and companion to the shuffle, not one per order.
    """
    pairs = (orders.select(F.explode(_pairs(F.col("items"))).alias("pair"))
             .groupBy("pair").agg(F.count(F.lit(1)).alias("n_together")))
    both_ways = pairs.select(F.explode(F.array(
        F.struct(F.col("pair.item").alias("item"), F.col("pair.companion").alias("companion")),
        F.struct(F.col("pair.companion").alias("item"), F.col("pair.item").alias("companion"))))
        .alias("pair"), "n_together").select("pair.*", "n_together")
    best = top_n_per_group(both_ways, ["item"], [F.col("n_together").desc(), F.col("companion")], n)
    counts = orders.select(F.explode("items").alias("item")).groupBy("item").agg(
        F.count(F.lit(1)).alias("n_orders"))
    n_orders = orders.select(F.count(F.lit(1))).scalar()
    share = F.col("n_together") / F.col("n_orders")
    return (best.join(counts, "item")
            .join(counts.select(F.col("item").alias("companion"), F.col("n_orders").alias("n_companion")),
                  "companion")
            .select("item", "rank", "companion", "n_together", share.alias("share"),
                    (share / (F.col("n_companion") / n_orders)).alias("lift")))


def items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five items most often ordered with each item.  The orders' items are stored
    once below the checkpoint root, as three counts read them."""
    orders = write_and_reload(spark, items_of_orders(read_table(spark, tables_dir, "raw_order_lines")),
                              scratch_path(spark, "items_of_orders"))
    return find_companions(orders)


# Months that are looked back on, in the report and by each forecast.
REPORT_MONTHS = 12
PAST_MONTHS = 12

ITEM_DEMAND_FORECAST_SQL = f"""
WITH o AS (SELECT o_orderkey, date_trunc('month', min(o_orderdate)) AS month FROM (
             SELECT o_orderkey, o_orderdate FROM raw_orders
             UNION ALL SELECT o_orderkey, o_orderdate FROM raw_redeliveries) GROUP BY 1),
d AS (SELECT l_item AS item, month, sum(coalesce(l_quantity, 0)) AS demand
      FROM (SELECT DISTINCT * FROM raw_order_lines) JOIN o ON o_orderkey = l_orderkey
      WHERE l_item IS NOT NULL GROUP BY ALL),
s AS (SELECT min(month) AS first, max(month) AS last FROM o),
m AS (SELECT CAST(last + to_months(CAST(i AS INT)) AS DATE) AS month, i, first, last
      FROM s, range({1 - REPORT_MONTHS}, 2) t(i)),
f AS (SELECT item, m.month, i, last, first,
             coalesce(sum(demand) FILTER (d.month = m.month), 0) AS demand,
             coalesce(sum(demand) FILTER (d.month < m.month AND d.month >= m.month - to_months({PAST_MONTHS})), 0) AS past
      FROM d CROSS JOIN m GROUP BY ALL)
SELECT item, month, CASE WHEN i < 1 THEN CAST(demand AS BIGINT) END AS demand,
       CAST(past AS DOUBLE) / greatest(1, least({PAST_MONTHS}, date_diff('month', first, month))) AS forecast
FROM f
"""


def order_months(raw_orders: DataFrame, redeliveries: DataFrame) -> DataFrame:
    """``l_orderkey`` -> ``month_no`` (months since year 0) of the order's earliest date."""
    dates = raw_orders.select("o_orderkey", "o_orderdate").unionByName(
        redeliveries.select("o_orderkey", "o_orderdate"))
    first = dates.groupBy(F.col("o_orderkey").alias("l_orderkey")).agg(F.min("o_orderdate").alias("day"))
    return first.select("l_orderkey", (F.year("day") * 12 + F.month("day") - 1).alias("month_no"))


def forecast_demand(months: DataFrame, lines: DataFrame) -> DataFrame:
    """Each item's demand in the last twelve months of ``months`` (an ``order_months``
    result), and what was to be expected from the months before: their mean over at
    most a year, months without demand included.  One more month is forecast.

    Lines meet their orders' months before copies are removed, so they are shuffled
    once, into as many parts as keep a task's share small.  Every month's demand then counts towards the forecasts that look back on it.
    """
    first, last = months.agg(F.min("month_no"), F.max("month_no")).first()
    if last is None:
        first = last = 0
    tasks = tasks_for(lines)
    known = distinct_rows(lines.where(F.col("l_item").isNotNull()).repartition(tasks, "l_orderkey")
                          .join(months.repartition(tasks, "l_orderkey").hint("merge"), "l_orderkey"))
    demand = known.groupBy(F.col("l_item").alias("item"), "month_no").agg(
        F.sum(F.coalesce("l_quantity", F.lit(0))).cast("bigint").alias("pieces"))
    reported = F.sequence(F.lit(last - REPORT_MONTHS + 1), F.lit(last + 1))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(PAST_MONTHS)))
    looked_at = (demand.select("item", "month_no", "pieces", ahead.alias("ahead"))
                 .select("item", (F.col("month_no") + F.col("ahead")).alias("for_month"), "ahead", "pieces")
                 .where(F.col("for_month").between(last - REPORT_MONTHS + 1, last + 1)))
    every_month = demand.select("item").distinct().select(
        "item", F.explode(reported).alias("for_month"), F.lit(0).alias("ahead"),
        F.lit(0).cast("bigint").alias("pieces"))
    is_own = F.col("ahead") == 0
    totals = looked_at.unionByName(every_month).groupBy("item", "for_month").agg(
        F.sum(F.when(is_own, F.col("pieces"))).cast("bigint").alias("demand"),
        F.sum(F.when(~is_own, F.col("pieces")).otherwise(0)).alias("past"))
    n_past = F.greatest(F.lit(1), F.least(F.lit(PAST_MONTHS), F.col("for_month") - first))
    return totals.select(
        "item", F.make_date(F.floor(F.col("for_month") / 12).cast("int"), F.col("for_month") % 12 + 1,
                            F.lit(1)).alias("month"),
        F.when(F.col("for_month") <= last, F.col("demand")).alias("demand"),
        (F.col("past").cast("double") / n_past).alias("forecast"))


def item_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand and forecast of every item for the last year and the month to come."""
    months = write_and_reload(
        spark, order_months(read_table(spark, tables_dir, "raw_orders"),
                            read_table(spark, tables_dir, "raw_redeliveries")),
        scratch_path(spark, "order_months"))
    return forecast_demand(months, read_table(spark, tables_dir, "raw_order_lines"))
