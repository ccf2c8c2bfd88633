"""Order value distribution per conformed market segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import row_digest
from ..operators import distinct_rows, hot_keys, join_splitting_hot_keys
from ..sources import read_table
from .common import customer_segments

QUANTILES = (0.5, 0.9, 0.99)
# Rank error of a sketch of this size: about n/800.  Prices fewer than it are exact.
SKETCH_SIZE = 4096
# Sketches of a segment are first merged by this many tasks, then by one.
MERGE_TASKS = 64


def _price_sketches(orders: DataFrame, size: int) -> DataFrame:
    """Per segment: how many prices there are, and a KLL sketch of them."""
    parts = (orders.withColumn("_part", F.spark_partition_id() % MERGE_TASKS)
             .groupBy("segment", "_part")
             .agg(F.count("o_totalprice").alias("_n"),
                  F.kll_sketch_agg_double("o_totalprice", size).alias("_sketch")))
    return parts.groupBy("segment").agg(
        F.sum("_n").cast("bigint").alias("n_values"),
        F.kll_merge_agg_double("_sketch", size).alias("_sketch"))


def estimate_order_value_quantiles(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Per conformed segment: how many prices were used and their
    approximate 50th, 90th and 99th percentiles.

    Each distinct priced order needs its customer's segment, so the join is
    per order; hot customer keys go through a bounded broadcast and only
    the rest is shuffled.  The percentiles come from KLL sketches, built per
    task and merged in two levels, so no task receives those of all tasks.
    """
    summary = _price_sketches(priced_orders_with_segment(raw_orders, raw_customers), SKETCH_SIZE)
    return summary.select("segment", "n_values",
                          *[F.kll_sketch_get_quantile_double("_sketch", F.lit(q)).alias(name)
                            for q, name in zip(QUANTILES, ("p50", "p90", "p99"))])


def order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per segment."""
    return estimate_order_value_quantiles(read_table(spark, tables_dir, "raw_orders"),
                                          read_table(spark, tables_dir, "raw_customers"))


OUTLIER_QUANTILE = 0.999
# The largest sketch there is, as the threshold lies near the end: rank error about n/9,600.
OUTLIER_SKETCH_SIZE = 65535


def priced_orders_with_segment(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Key, customer and price of the distinct orders with a price and a known
    customer, with the customer's conformed segment; hot customer keys join through
    a bounded broadcast.  A digest stands for the other columns when copies are
    removed, so tasks hold short rows."""
    kept = ["o_orderkey", "o_custkey", "o_totalprice"]
    digest = row_digest([name for name in raw_orders.columns if name not in kept])
    priced = distinct_rows(
        raw_orders.where(F.col("o_custkey").isNotNull() & F.col("o_totalprice").isNotNull())
        .withColumns(digest).select(*kept, *digest)).select(*kept)
    return join_splitting_hot_keys(priced, customer_segments(raw_customers, conformed=True),
                                   "o_custkey", how="inner",
                                   hot=hot_keys(raw_orders, "o_custkey"))


def find_order_value_outliers(raw_orders: DataFrame, raw_customers: DataFrame,
                              quantile: float = OUTLIER_QUANTILE) -> DataFrame:
    """Distinct orders priced above the approximate ``quantile`` (99.9th
    percentile by default) of their conformed segment's prices, with that
    threshold, to review unusually large orders.

    The thresholds come from quantile sketches, merged in two levels: a price of the
    segment whose rank is within about n/9,600 of the requested one.  The per-segment
    table is small and joins back to the orders.
    """
    orders = priced_orders_with_segment(raw_orders, raw_customers)
    thresholds = _price_sketches(orders, OUTLIER_SKETCH_SIZE).select(
        F.col("segment").alias("_threshold_segment"),
        F.kll_sketch_get_quantile_double("_sketch", F.lit(quantile)).alias("threshold"))
    flagged = orders.join(thresholds, F.col("segment").eqNullSafe(F.col("_threshold_segment")))
    return (flagged.where(F.col("o_totalprice") > F.col("threshold"))
            .select("segment", "o_orderkey", "o_custkey", "o_totalprice", "threshold"))


def order_value_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders priced above their segment's 99.9th percentile."""
    return find_order_value_outliers(read_table(spark, tables_dir, "raw_orders"),
                                     read_table(spark, tables_dir, "raw_customers"))
