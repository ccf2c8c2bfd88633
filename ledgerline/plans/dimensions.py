"""Checks of the customer dimension: phone formats and nation references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import read_table

# The phone layout most of the feed uses: two, three, three and four digits.
STANDARD_PHONE = r"^[0-9]{2}-[0-9]{3}-[0-9]{3}-[0-9]{4}$"

CUSTOMER_PHONE_FORMATS_SQL = f"""
SELECT CASE WHEN c_phone IS NULL THEN 'missing'
            WHEN regexp_full_match(c_phone, '{STANDARD_PHONE}') THEN 'standard'
            ELSE 'other' END AS phone_format,
       count(*) AS n_customers, min(c_custkey) AS example_custkey
FROM raw_customers GROUP BY 1
"""


def profile_phone_formats(raw_customers: DataFrame) -> DataFrame:
    """Customers per phone layout ('standard' NN-NNN-NNN-NNNN, 'other',
    'missing') with the smallest customer key of each as an example."""
    phone = F.col("c_phone")
    # In Java's patterns "$" also matches before a last line end; "\z" does not.
    layout = (F.when(phone.isNull(), "missing")
              .when(phone.rlike(STANDARD_PHONE.removesuffix("$") + r"\z"), "standard")
              .otherwise("other"))
    return raw_customers.groupBy(layout.alias("phone_format")).agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.min("c_custkey").alias("example_custkey"))


def customer_phone_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers use each phone layout, to size the phone conforming work."""
    return profile_phone_formats(read_table(spark, tables_dir, "raw_customers"))


CUSTOMER_NATION_INTEGRITY_SQL = """
SELECT c.c_nationkey, n.n_name,
       CASE WHEN c.c_nationkey IS NULL THEN 'missing'
            WHEN n.n_nationkey IS NULL THEN 'unknown' ELSE 'known' END AS status,
       count(*) AS n_customers
FROM raw_customers c LEFT JOIN raw_nations n ON n.n_nationkey = c.c_nationkey
GROUP BY 1, 2, 3
"""


def check_customer_nations(raw_customers: DataFrame, raw_nations: DataFrame) -> DataFrame:
    """Customers per stored nation key, with the nation's name and whether
    the key is 'known', 'unknown' to the nation table or 'missing'.

    Customers fold per nation key first (a partial aggregate), so only one
    row per key meets the nation table.
    """
    per_key = raw_customers.groupBy("c_nationkey").agg(F.count(F.lit(1)).alias("n_customers"))
    nations = raw_nations.select("n_nationkey", "n_name")
    named = per_key.join(nations, per_key["c_nationkey"] == nations["n_nationkey"], "left")
    status = (F.when(F.col("c_nationkey").isNull(), "missing")
              .when(F.col("n_nationkey").isNull(), "unknown").otherwise("known"))
    return named.groupBy("c_nationkey", "n_name", status.alias("status")).agg(
        F.sum("n_customers").cast("bigint").alias("n_customers"))


def customer_nation_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per nation key, with unknown and missing keys called out."""
    return check_customer_nations(read_table(spark, tables_dir, "raw_customers"),
                                  read_table(spark, tables_dir, "raw_nations"))
