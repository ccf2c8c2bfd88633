"""Declared schemas of the tables the jobs read.

Reading with a declared schema (instead of trusting each file's footer)
keeps every job's types fixed when a source starts writing files with a
different physical type, and lets a stream start before any file exists.
"""

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The raw order feed as the source system delivers it.
RAW_ORDERS = _schema(
    ("o_orderkey", LongType()),
    ("o_custkey", LongType()),
    ("o_orderstatus", StringType()),
    ("o_totalprice", DoubleType()),
    ("o_orderdate", TimestampNTZType()),
    ("o_orderpriority", StringType()),
    ("o_clerk", StringType()),
    ("o_shippriority", IntegerType()),
    ("o_comment", StringType()),
)

# Later deliveries of orders; a higher d_delivery is later.
RAW_REDELIVERIES = StructType([StructField("d_delivery", LongType(), True), *RAW_ORDERS.fields])

# The lines of the delivered orders.
RAW_ORDER_LINES = _schema(
    ("l_orderkey", LongType()),
    ("l_linenumber", IntegerType()),
    ("l_item", StringType()),
    ("l_quantity", IntegerType()),
    ("l_price", DoubleType()),
)

# The raw customer feed; c_custkey is unique.
RAW_CUSTOMERS = _schema(
    ("c_custkey", LongType()),
    ("c_name", StringType()),
    ("c_address", StringType()),
    ("c_nationkey", IntegerType()),
    ("c_phone", StringType()),
    ("c_acctbal", DoubleType()),
    ("c_mktsegment", StringType()),
    ("c_comment", StringType()),
)

# The nation dimension.
RAW_NATIONS = _schema(
    ("n_nationkey", IntegerType()),
    ("n_name", StringType()),
    ("n_comment", StringType()),
)

# The clean shared order and customer tables.
ORDERS = _schema(
    ("o_orderkey", LongType()),
    ("o_custkey", LongType()),
    ("o_orderstatus", StringType()),
    ("o_totalprice", DoubleType()),
    ("o_orderdate", TimestampNTZType()),
    ("o_orderpriority", StringType()),
)

CUSTOMER = _schema(
    ("c_custkey", LongType()),
    ("c_name", StringType()),
    ("c_nationkey", IntegerType()),
    ("c_acctbal", DoubleType()),
    ("c_mktsegment", StringType()),
)

TABLE_SCHEMAS = {
    "raw_orders": RAW_ORDERS,
    "raw_redeliveries": RAW_REDELIVERIES,
    "raw_order_lines": RAW_ORDER_LINES,
    "raw_customers": RAW_CUSTOMERS,
    "raw_nations": RAW_NATIONS,
    "orders": ORDERS,
    "customer": CUSTOMER,
}
