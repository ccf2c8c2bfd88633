"""Feed cleaning and quality jobs over the raw order feed: copy removal,
rule checks (quarantine and accepted orders), repeated keys and the columns
their versions differ in, late rows and their share per month, orphan
orders, daily volume and copy rate, and column profiles of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import (ORDER_STATUSES, cent_total, conform_segment, month_start,
                         whole_days_between)
from ..operators import (copies_per_row, hot_keys, join_splitting_hot_keys, key_repeats,
                         max_over_smaller_keys, profile_tables)
from ..session import scratch_path
from ..sources import (RAW_CUSTOMERS, RAW_NATIONS, RAW_ORDERS, read_table,
                       write_and_reload, write_table)
from .common import SQL_CENT_TOTAL, SQL_SEGMENT, distinct_orders

DEDUPE_RAW_ORDERS_SQL = "SELECT DISTINCT * FROM raw_orders"


def write_clean_orders(spark: SparkSession, tables_dir: str, out_path: str) -> str:
    """Job: read the raw order feed with its declared schema and write its
    distinct rows as the cleaned order table (see
    ``read_clean_orders``)."""
    clean = distinct_orders(read_table(spark, tables_dir, "raw_orders"))
    return write_table(clean, out_path)


def dedupe_raw_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove re-delivered copies from the raw order feed, store the
    distinct orders in a fresh folder below the checkpoint root and return
    the stored table."""
    clean = distinct_orders(read_table(spark, tables_dir, "raw_orders"))
    return write_and_reload(spark, clean, scratch_path(spark, "dedupe_raw_orders"))


# Rule names, in the order they are checked.
QUARANTINE_RULES = ("missing_customer", "unknown_customer", "bad_status",
                    "missing_price", "negative_price")

QUARANTINE_RAW_ORDERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM raw_orders),
f AS (SELECT d.*, EXISTS (SELECT 1 FROM raw_customers c WHERE c.c_custkey = d.o_custkey) AS known
      FROM d)
SELECT o_orderkey, o_custkey, o_orderstatus, 'missing_customer' AS reason FROM f
  WHERE o_custkey IS NULL
UNION ALL
SELECT o_orderkey, o_custkey, o_orderstatus, 'unknown_customer' FROM f
  WHERE o_custkey IS NOT NULL AND NOT known
UNION ALL
SELECT o_orderkey, o_custkey, o_orderstatus, 'bad_status' FROM f
  WHERE o_orderstatus IS NULL OR o_orderstatus NOT IN ('F', 'O', 'P')
UNION ALL
SELECT o_orderkey, o_custkey, o_orderstatus, 'missing_price' FROM f
  WHERE o_totalprice IS NULL
UNION ALL
SELECT o_orderkey, o_custkey, o_orderstatus, 'negative_price' FROM f
  WHERE o_totalprice < 0
"""


def check_order_rules(raw_orders: DataFrame, raw_customers: DataFrame,
                      already_distinct: bool = False) -> DataFrame:
    """Distinct orders with ``broken_rules``: the names of every rule each
    one breaks (empty when it breaks none).

    Whether a customer key is known needs the customer table per order; the
    join sends the few keys holding a large share of the orders (counted on
    the raw key column) through a bounded broadcast and shuffles only the
    rest.  ``already_distinct`` says that no two rows are equal, and saves
    the search for copies.
    """
    orders = raw_orders if already_distinct else distinct_orders(raw_orders)
    known = raw_customers.select(F.col("c_custkey").alias("o_custkey"),
                                 F.lit(True).alias("_known"))
    flagged = join_splitting_hot_keys(orders, known, "o_custkey", how="left",
                                      hot=hot_keys(raw_orders, "o_custkey"))
    custkey, status, price = F.col("o_custkey"), F.col("o_orderstatus"), F.col("o_totalprice")
    checks = {
        "missing_customer": custkey.isNull(),
        "unknown_customer": custkey.isNotNull() & F.col("_known").isNull(),
        "bad_status": status.isNull() | ~status.isin(*ORDER_STATUSES),
        "missing_price": price.isNull(),
        "negative_price": price < 0,
    }
    reasons = F.filter(F.array(*[F.when(checks[name], F.lit(name)) for name in QUARANTINE_RULES]),
                       lambda r: r.isNotNull())
    return flagged.select(*RAW_ORDERS.fieldNames(), reasons.alias("broken_rules"))


def quarantine_rows(checked: DataFrame) -> DataFrame:
    """One row per checked order and broken rule."""
    return checked.select("o_orderkey", "o_custkey", "o_orderstatus",
                          F.explode("broken_rules").alias("reason"))


def accepted_rows(checked: DataFrame) -> DataFrame:
    """Checked orders breaking no rule, with the feed's columns."""
    return checked.where(F.size("broken_rules") == 0).select(*RAW_ORDERS.fieldNames())


def write_quarantine(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Job: check the distinct orders once, store the checked rows, then
    write ``quarantine`` (order and broken rule) and ``accepted`` (orders
    breaking no rule) tables from the stored copy."""
    base = out_dir.rstrip("/")
    checked = write_and_reload(
        spark,
        check_order_rules(read_table(spark, tables_dir, "raw_orders"),
                          read_table(spark, tables_dir, "raw_customers")),
        f"{base}/checked")
    return {"quarantine": write_table(quarantine_rows(checked), f"{base}/quarantine"),
            "accepted": write_table(accepted_rows(checked), f"{base}/accepted")}


def quarantine_raw_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine and accepted tables to a fresh folder below the
    checkpoint root and return the stored quarantine table."""
    paths = write_quarantine(spark, tables_dir, scratch_path(spark, "quarantine_raw_orders"))
    return spark.read.parquet(paths["quarantine"])


REPEATED_ORDER_KEYS_SQL = """
WITH v AS (SELECT *, count(*) AS copies FROM raw_orders GROUP BY ALL)
SELECT o_orderkey, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_versions
FROM v GROUP BY o_orderkey HAVING sum(copies) >= 2
"""


def repeated_order_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order keys delivered more than once, with row and version counts."""
    return key_repeats(read_table(spark, tables_dir, "raw_orders"), "o_orderkey")


LATE_AFTER_DAYS = 30

LATE_ORDER_ROWS_SQL = f"""
WITH k AS (SELECT o_orderkey, max(o_orderdate) AS kmax FROM raw_orders GROUP BY o_orderkey),
p AS (SELECT o_orderkey,
             max(kmax) OVER (ORDER BY o_orderkey
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM k)
SELECT d.o_orderkey, d.o_orderdate, p.prior_max,
       CAST(date_diff('day', d.o_orderdate, p.prior_max) AS INTEGER) AS days_late
FROM (SELECT DISTINCT * FROM raw_orders) d JOIN p USING (o_orderkey)
WHERE d.o_orderdate < p.prior_max - INTERVAL {LATE_AFTER_DAYS} DAY
"""


def find_late_orders(raw_orders: DataFrame, lag_days: int = LATE_AFTER_DAYS,
                     ranges: int | None = None) -> DataFrame:
    """Distinct orders dated more than ``lag_days`` before the latest date
    among orders with a smaller key (keys grow with the feed).

    Distinct orders fold to (key, date, how many); the running maximum over
    smaller keys runs range by range over the key order, with ranges cut at
    quantiles of the raw key column (see ``max_over_smaller_keys``); late
    (key, date) pairs expand back to one row per distinct order.
    """
    per_key_date = distinct_orders(raw_orders).groupBy("o_orderkey", "o_orderdate").agg(
        F.count(F.lit(1)).alias("_orders"))
    with_prior = max_over_smaller_keys(per_key_date, "o_orderkey", "o_orderdate",
                                       "prior_max", ranges, key_source=raw_orders)
    late = with_prior.where(
        F.col("o_orderdate") < F.col("prior_max") - F.make_interval(days=F.lit(lag_days)))
    return late.select(
        "o_orderkey", "o_orderdate", "prior_max",
        whole_days_between(F.col("o_orderdate"), F.col("prior_max")).alias("days_late"),
        F.explode(F.array_repeat(F.lit(0), F.col("_orders").cast("int"))).alias("_copy"),
    ).drop("_copy")


def late_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders dated more than 30 days before an order the feed delivered earlier."""
    return find_late_orders(read_table(spark, tables_dir, "raw_orders"))


ORPHAN_ORDER_COUNTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM raw_orders),
k AS (SELECT d.*, CASE WHEN d.o_custkey IS NULL THEN 'null_customer'
                       WHEN c.c_custkey IS NULL THEN 'unknown_customer'
                       ELSE 'known_customer' END AS kind
      FROM d LEFT JOIN raw_customers c ON c.c_custkey = d.o_custkey)
SELECT kind, count(*) AS n_orders, count(DISTINCT o_custkey) AS n_custkeys,
       {SQL_CENT_TOTAL} AS total_cents
FROM k GROUP BY kind
"""


def count_orphan_orders(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Distinct orders split into null, unknown and known customer keys,
    with order counts, distinct key counts and cents per kind.  Orders fold
    per customer key before meeting the customer table."""
    per_key = distinct_orders(raw_orders).groupBy("o_custkey").agg(
        F.count(F.lit(1)).alias("n_orders"),
        cent_total(F.col("o_totalprice")).alias("total_cents"))
    known = raw_customers.select(F.col("c_custkey").alias("o_custkey"), F.lit(True).alias("_known"))
    kinds = per_key.join(known, "o_custkey", "left").withColumn(
        "kind",
        F.when(F.col("o_custkey").isNull(), "null_customer")
        .when(F.col("_known").isNull(), "unknown_customer")
        .otherwise("known_customer"))
    return kinds.groupBy("kind").agg(
        F.sum("n_orders").cast("bigint").alias("n_orders"),
        F.count("o_custkey").alias("n_custkeys"),
        F.sum("total_cents").cast("bigint").alias("total_cents"))


def orphan_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct orders naming no customer or an unknown one, and their value."""
    return count_orphan_orders(read_table(spark, tables_dir, "raw_orders"),
                               read_table(spark, tables_dir, "raw_customers"))


def _profile_sql(table: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS n_rows, "
        f"count(*) - count({col}) AS n_nulls, count(DISTINCT {col}) AS n_distinct FROM {table}"
        for col in columns)


PROFILED_TABLES = {"raw_orders": RAW_ORDERS, "raw_customers": RAW_CUSTOMERS,
                   "raw_nations": RAW_NATIONS}

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_sql(name, schema.fieldNames()) for name, schema in PROFILED_TABLES.items())


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, nulls and distinct values of every column of the three raw
    tables, copies included: the feed's quality report."""
    return profile_tables({name: read_table(spark, tables_dir, name) for name in PROFILED_TABLES})


SEGMENT_VALUE_PROFILE_SQL = f"""
WITH s AS (SELECT c_mktsegment, {SQL_SEGMENT} AS conformed, count(*) AS n_customers
           FROM raw_customers GROUP BY c_mktsegment)
SELECT c_mktsegment AS raw_segment, conformed, n_customers,
       CASE WHEN c_mktsegment IS NULL THEN NULL
            ELSE c_mktsegment IS DISTINCT FROM conformed END AS is_variant
FROM s
"""


def profile_segment_values(raw_customers: DataFrame) -> DataFrame:
    """Each stored segment spelling, its conformed form, how many customers
    carry it and whether it is a variant of the conformed spelling."""
    counts = raw_customers.groupBy(F.col("c_mktsegment").alias("raw_segment")).agg(
        F.count(F.lit(1)).alias("n_customers"))
    raw = F.col("raw_segment")
    conformed = conform_segment(raw)
    return counts.select(
        "raw_segment", conformed.alias("conformed"), "n_customers",
        F.when(raw.isNotNull(), ~raw.eqNullSafe(conformed)).alias("is_variant"))


def segment_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored market segment spellings with conformed form and customer counts."""
    return profile_segment_values(read_table(spark, tables_dir, "raw_customers"))


DAILY_FEED_VOLUME_SQL = """
WITH v AS (SELECT *, count(*) AS copies FROM raw_orders GROUP BY ALL)
SELECT CAST(o_orderdate AS DATE) AS order_date,
       CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_orders,
       CAST(sum(copies) - count(*) AS BIGINT) AS n_copies
FROM v GROUP BY 1
"""


def measure_daily_volume(raw_orders: DataFrame) -> DataFrame:
    """Per order date: rows delivered, distinct orders among them and the
    extra exact copies, to watch the feed's volume and copy rate."""
    versions = copies_per_row(raw_orders, "_copies")
    return versions.groupBy(F.to_date("o_orderdate").alias("order_date")).agg(
        F.sum("_copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_orders"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("n_copies"))


def daily_feed_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct orders and copies per order date."""
    return measure_daily_volume(read_table(spark, tables_dir, "raw_orders"))


def _differs_sql(col: str) -> str:
    return (f"CASE WHEN count(DISTINCT {col}) > 1 "
            f"OR (count({col}) > 0 AND count({col}) < count(*)) THEN '{col}' END")


_VERSIONED_COLUMNS = [c for c in RAW_ORDERS.fieldNames() if c != "o_orderkey"]

ORDER_VERSION_DIFF_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM raw_orders)
SELECT o_orderkey, count(*) AS n_versions,
       concat_ws(',', {", ".join(_differs_sql(c) for c in _VERSIONED_COLUMNS)})
         AS differing_columns
FROM d GROUP BY o_orderkey HAVING count(*) >= 2
"""


def diff_order_versions(raw_orders: DataFrame) -> DataFrame:
    """For order keys delivered in two or more distinct versions: how many,
    and which columns differ between them (comma-separated, in table order).

    A column differs when its versions hold two different values or a value
    and a null.  Only min, max and counts per key are kept (partial
    aggregates), so a key with very many versions never gathers them.  Rows
    are partitioned by key first: that one shuffle serves the search for copies
    and the totals per key.
    """
    aggs = [F.count(F.lit(1)).alias("n_versions")]
    for c in _VERSIONED_COLUMNS:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"),
                 F.count(c).alias(f"_n_{c}")]
    by_key = raw_orders.repartition("o_orderkey")
    per_key = distinct_orders(by_key).groupBy("o_orderkey").agg(*aggs)
    differs = [F.when((F.col(f"_min_{c}") != F.col(f"_max_{c}"))
                      | ((F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("n_versions"))),
                      F.lit(c)) for c in _VERSIONED_COLUMNS]
    return (per_key.where(F.col("n_versions") >= 2)
            .select("o_orderkey", "n_versions",
                    F.concat_ws(",", *differs).alias("differing_columns")))


def order_version_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which columns differ between the versions of each repeated order key."""
    return diff_order_versions(read_table(spark, tables_dir, "raw_orders"))


_IS_LATE_SQL = f"d.o_orderdate < p.prior_max - INTERVAL {LATE_AFTER_DAYS} DAY"

LATE_ROW_SHARE_BY_MONTH_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM raw_orders),
k AS (SELECT o_orderkey, max(o_orderdate) AS kmax FROM raw_orders GROUP BY o_orderkey),
p AS (SELECT o_orderkey,
             max(kmax) OVER (ORDER BY o_orderkey
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM k)
SELECT CAST(date_trunc('month', d.o_orderdate) AS DATE) AS month,
       count(*) AS n_orders,
       count(*) FILTER (WHERE {_IS_LATE_SQL}) AS n_late,
       count(*) FILTER (WHERE {_IS_LATE_SQL}) / count(*) AS late_share
FROM d JOIN p USING (o_orderkey)
GROUP BY 1
"""


def share_late_orders_by_month(raw_orders: DataFrame, lag_days: int = LATE_AFTER_DAYS,
                               ranges: int | None = None) -> DataFrame:
    """Per order-date month: distinct orders, how many of them arrived late
    (as in ``find_late_orders``) and that share, to see which periods the
    late deliveries belong to.

    The same range-split running maximum marks each (key, date) pair; the
    pairs carry their order counts, so the month totals need no second
    pass over the orders.
    """
    per_key_date = distinct_orders(raw_orders).groupBy("o_orderkey", "o_orderdate").agg(
        F.count(F.lit(1)).alias("_orders"))
    with_prior = max_over_smaller_keys(per_key_date, "o_orderkey", "o_orderdate",
                                       "_prior_max", ranges, key_source=raw_orders)
    late = F.col("o_orderdate") < F.col("_prior_max") - F.make_interval(days=F.lit(lag_days))
    per_month = with_prior.groupBy(month_start(F.col("o_orderdate")).alias("month")).agg(
        F.sum("_orders").cast("bigint").alias("n_orders"),
        F.coalesce(F.sum(F.when(late, F.col("_orders"))), F.lit(0)).cast("bigint").alias("n_late"))
    return per_month.withColumn("late_share", (F.col("n_late") / F.col("n_orders")).cast("double"))


def late_row_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct orders and late-arriving ones per order month."""
    return share_late_orders_by_month(read_table(spark, tables_dir, "raw_orders"))
