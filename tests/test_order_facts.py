"""The order fact table against SQL, and rows worked out by hand (made up)."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.plans import facts
from ledgerline.sources import RAW_CUSTOMERS, RAW_NATIONS, RAW_ORDERS

from .conftest import table_set
from .duckdb_check import assert_matches_sql


@pytest.mark.parametrize("table_set_name", ["sf0.001", "sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, table_set_name):
    folder = table_set(data_root, table_set_name)
    assert_matches_sql(facts.order_facts(spark, folder), facts.ORDER_FACTS_SQL, folder)


def row(schema, **values):
    return tuple(values.get(name) for name in schema.fieldNames())


def test_no_order_is_dropped_or_doubled(spark):
    day = dt.datetime(2020, 1, 1)
    orders = spark.createDataFrame([
        row(RAW_ORDERS, o_orderkey=key, o_custkey=customer, o_totalprice=price, o_orderdate=day)
        for key, customer, price in [(1, 7, 1.25), (1, 7, 2.0), (2, 8, None), (3, 9, 1.0), (4, None, 1.0)]],
        RAW_ORDERS)
    customers = spark.createDataFrame([
        row(RAW_CUSTOMERS, c_custkey=7, c_name="a", c_nationkey=1, c_mktsegment=" building "),
        row(RAW_CUSTOMERS, c_custkey=8, c_name="b", c_nationkey=5, c_mktsegment=" ")], RAW_CUSTOMERS)
    nations = spark.createDataFrame([row(RAW_NATIONS, n_nationkey=1, n_name="PERU")], RAW_NATIONS)
    lines = spark.createDataFrame(
        [(1, 1, "a", 2, 2.0), (1, 1, "a", 2, 2.0), (1, 2, "a", None, 2.0), (3, 1, "b", None, 1.0)],
        "l_orderkey long, l_linenumber int, l_item string, l_quantity int, l_price double")
    rows = facts.build_order_facts(orders, lines, customers, nations).drop("o_orderdate", "o_orderstatus")
    assert sorted(map(tuple, rows.collect()), key=str) == [
        (1, 7, 125, True, "BUILDING", "PERU", 2, 2),
        (1, 7, 200, True, "BUILDING", "PERU", 2, 2),
        (2, 8, None, True, None, None, 0, 0),
        (3, 9, 100, False, None, None, 1, 0),
        (4, None, 100, False, None, None, 0, 0)]
