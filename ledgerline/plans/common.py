"""Building blocks shared by the order-feed jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import cent_total, conform_segment, is_open
from ..operators import distinct_rows
from ..sources import RAW_ORDERS

# DuckDB spelling of the cent and segment rules, for the SQL statements that
# state what each job returns.
SQL_CENTS = "CAST(round(o_totalprice * 100) AS BIGINT)"
SQL_CENT_TOTAL = f"CAST(sum({SQL_CENTS}) AS BIGINT)"
SQL_SEGMENT = r"NULLIF(upper(regexp_replace(c_mktsegment, '^\s+|\s+$', '', 'g')), '')"
SQL_TRIMMED_NAME = r"regexp_replace(c_name, '^\s+|\s+$', '', 'g')"


def distinct_orders(raw_orders: DataFrame) -> DataFrame:
    """The feed's orders: rows equal in every column are one order."""
    return distinct_rows(raw_orders)


def read_clean_orders(spark: SparkSession, path: str) -> DataFrame:
    """Read a cleaned order table written by ``write_clean_orders``, with the
    declared order schema.  It can be united with new deliveries: reports
    remove copies again, whatever they are given."""
    return spark.read.schema(RAW_ORDERS).parquet(path)


def distinct_open_orders(raw_orders: DataFrame, with_customer: bool = True) -> DataFrame:
    """Distinct open orders (status exactly 'O'), optionally only those that
    name a customer.  The filters run before the dedupe shuffle and reach
    the Parquet scan; filtering rows first never changes which rows are
    copies of each other."""
    keep = is_open(F.col("o_orderstatus"))
    if with_customer:
        keep = keep & F.col("o_custkey").isNotNull()
    return distinct_orders(raw_orders.where(keep))


def order_totals(orders: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: n_orders (every row counts) and total_cents."""
    return orders.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_orders"),
        cent_total(F.col("o_totalprice")).alias("total_cents"))


def customer_segments(customers: DataFrame, conformed: bool) -> DataFrame:
    """``o_custkey`` -> ``segment`` lookup from a customer table."""
    segment = F.col("c_mktsegment")
    return customers.select(
        F.col("c_custkey").alias("o_custkey"),
        (conform_segment(segment) if conformed else segment).alias("segment"))


def fold_totals(df: DataFrame, keys: list[str]) -> DataFrame:
    """Re-aggregate pre-aggregated ``n_orders``/``total_cents`` rows."""
    return df.groupBy(*keys).agg(
        F.sum("n_orders").cast("bigint").alias("n_orders"),
        F.sum("total_cents").cast("bigint").alias("total_cents"))
