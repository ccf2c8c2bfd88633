"""Day by day: the customer base, and orders compared with what is usual."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import distinct_rows
from ..sources import read_table

DORMANT_AFTER_DAYS = 180
WEEKS_COMPARED = 25
TOLERATED_SPREADS = 6

_SQL_DAYS = """
SELECT CAST(unnest(generate_series(min(o_orderdate)::DATE, max(o_orderdate)::DATE, INTERVAL 1 DAY)) AS DATE) AS day
FROM raw_orders
"""

DORMANT_CUSTOMERS_PER_DAY_SQL = f"""
WITH c AS (SELECT DISTINCT o_custkey, o_orderdate::DATE AS day FROM raw_orders WHERE o_custkey IS NOT NULL),
s AS (SELECT day, lead(day) OVER (PARTITION BY o_custkey ORDER BY day) AS next FROM c)
SELECT d.day, count(*) FILTER (d.day - s.day <= {DORMANT_AFTER_DAYS}) AS n_active,
       count(*) FILTER (d.day - s.day > {DORMANT_AFTER_DAYS}) AS n_dormant
FROM ({_SQL_DAYS}) d LEFT JOIN s ON s.day <= d.day AND (next IS NULL OR next > d.day)
GROUP BY 1
"""


def _calendar(orders: DataFrame) -> DataFrame:
    """Every day from the first to the last order date."""
    span = orders.agg(F.min(F.to_date("o_orderdate")).alias("first"),
                      F.max(F.to_date("o_orderdate")).alias("last"))
    return span.select(F.explode(F.sequence("first", "last")).alias("day"))


def count_dormant_customers(orders: DataFrame, after_days: int = DORMANT_AFTER_DAYS) -> DataFrame:
    """Per calendar day, customers whose last order until then is at most ``after_days``
    days old (``n_active``), and those whose last order is older (``n_dormant``).

    A customer changes sides on few days: with the first order, when too many days
    pass without another, and on coming back.  These changes are summed per day;
    running sums over the days then give the counts.  A customer with very many orders
    adds one row per day at most.
    """
    days = (orders.where(F.col("o_custkey").isNotNull())
            .select("o_custkey", F.to_date("o_orderdate").alias("day")).distinct())
    of_customer = Window.partitionBy("o_custkey").orderBy("day")
    gaps = days.select("day", F.lag("day").over(of_customer).alias("before"),
                       F.lead("day").over(of_customer).alias("next"))
    lapses = F.date_add("day", after_days + 1)

    def change(day: Column, active: int, dormant: int, happens: Column) -> Column:
        return F.struct(F.when(happens, day).alias("day"), F.lit(active).alias("active"),
                        F.lit(dormant).alias("dormant"))

    returned = F.date_diff("day", "before") > after_days
    changes = gaps.select(F.explode(F.array(
        change(F.col("day"), 1, 0, F.col("before").isNull()),
        change(F.col("day"), 1, -1, returned),
        change(lapses, -1, 1, F.col("next").isNull() | (F.col("next") >= lapses)))).alias("change")
    ).select("change.*").groupBy("day").agg(F.sum("active").alias("active"), F.sum("dormant").alias("dormant"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return _calendar(orders).join(changes, "day", "left").select(
        "day", *(F.sum(F.coalesce(name, F.lit(0))).over(so_far).alias(f"n_{name}")
                 for name in ("active", "dormant")))


def dormant_customers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active and dormant customers on every day of the order feed."""
    return count_dormant_customers(read_table(spark, tables_dir, "raw_orders"))


DAILY_VOLUME_ANOMALIES_SQL = f"""
WITH n AS (SELECT o_orderdate::DATE AS day, count(*) AS n FROM (SELECT DISTINCT * FROM raw_orders) GROUP BY 1),
d AS (SELECT day, coalesce(n, 0) AS n_orders FROM ({_SQL_DAYS}) LEFT JOIN n USING (day)),
e AS (SELECT a.day, a.n_orders, list(b.n_orders) AS past, median(b.n_orders) AS expected
      FROM d a LEFT JOIN d b ON a.day - b.day BETWEEN 1 AND {7 * WEEKS_COMPARED} AND (a.day - b.day) % 7 = 0
      GROUP BY ALL HAVING true),
s AS (SELECT day, n_orders, CASE WHEN len(past) = {WEEKS_COMPARED} AND past[1] IS NOT NULL
                            THEN CAST(expected AS BIGINT) END AS expected,
             CAST(list_median(list_transform(past, lambda x: abs(x - expected))) AS BIGINT) AS spread FROM e)
SELECT day, n_orders, expected, CASE WHEN expected IS NOT NULL THEN spread END AS spread,
       CASE WHEN expected - n_orders > {TOLERATED_SPREADS} * greatest(spread, 1) THEN 'gap'
            WHEN n_orders - expected > {TOLERATED_SPREADS} * greatest(spread, 1) THEN 'peak' END AS finding
FROM s
"""


def _median(values: Column, n: int) -> Column:
    """The middle one of an odd number ``n`` of values."""
    return F.get(F.array_sort(values), n // 2)


def find_volume_anomalies(orders: DataFrame, weeks: int = WEEKS_COMPARED,
                          spreads: int = TOLERATED_SPREADS) -> DataFrame:
    """Every calendar day's distinct orders, what the same weekday of the last ``weeks``
    weeks (an odd number) leads to expect, and whether the day is a ``gap`` or a ``peak``.

    ``expected`` is the median of those days, ``spread`` their median distance from it.
    A day stands out when it lies more than ``spreads`` times the spread away.  The orders
    are counted per day first; the comparison runs over one row per day.
    """
    counted = (distinct_rows(orders).groupBy(F.to_date("o_orderdate").alias("day"))
               .agg(F.count(F.lit(1)).alias("n")))
    past = Window.partitionBy(F.dayofweek("day")).orderBy("day").rowsBetween(-weeks, -1)
    days = (_calendar(orders).join(counted, "day", "left")
            .select("day", F.coalesce("n", F.lit(0)).alias("n_orders"))
            .withColumn("past", F.collect_list("n_orders").over(past)))
    expected = days.withColumn("expected", F.when(F.size("past") == weeks, _median(F.col("past"), weeks)))
    spread = _median(F.transform("past", lambda n: F.abs(n - F.col("expected"))), weeks)
    limit = spreads * F.greatest("spread", F.lit(1))
    return (expected.withColumn("spread", F.when(F.col("expected").isNotNull(), spread))
            .select("day", "n_orders", "expected", "spread",
                    F.when(F.col("expected") - F.col("n_orders") > limit, "gap")
                    .when(F.col("n_orders") - F.col("expected") > limit, "peak").alias("finding")))


def daily_volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with far fewer or more orders than is usual for their weekday."""
    return find_volume_anomalies(read_table(spark, tables_dir, "raw_orders"))
