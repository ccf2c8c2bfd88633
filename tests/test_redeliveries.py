"""Later deliveries against SQL, and rows worked out by hand (made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.plans import redeliveries as plans
from ledgerline.sources import RAW_ORDERS, RAW_REDELIVERIES

from .conftest import table_set
from .duckdb_check import assert_matches_sql

JOBS = {
    "current_orders": (plans.current_orders, plans.CURRENT_ORDERS_SQL),
    "order_price_revisions": (plans.order_price_revisions, plans.ORDER_PRICE_REVISIONS_SQL),
    "redelivery_contents": (plans.redelivery_contents, plans.REDELIVERY_CONTENTS_SQL),
    "reconcile_order_totals": (plans.reconcile_order_totals, plans.RECONCILE_ORDER_TOTALS_SQL),
}


@pytest.mark.parametrize("table_set_name", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job", sorted(JOBS))
def test_job_matches_sql(spark, data_root, job, table_set_name):
    folder = table_set(data_root, table_set_name)
    run, sql = JOBS[job]
    assert_matches_sql(run(spark, folder), sql, folder)


def order(key, price, status="O"):
    return key, 1, status, price, dt.datetime(2020, 1, key), "5-LOW", "clerk-1", 0, "c"


def feeds(spark):
    first = [order(1, 5.0), order(1, 5.0), order(2, 7.0), order(3, 1.0)]
    later = [(1, *order(2, None)), (1, *order(4, 2.0)), (1, *order(4, 2.0)),
             (2, *order(2, 7.0)), (2, *order(3, 4.0, "F")), (2, *order(3, 5.0, "F"))]
    return spark.createDataFrame(first, RAW_ORDERS), spark.createDataFrame(later, RAW_REDELIVERIES)


def test_latest_delivery_replaces_all_earlier_rows(spark):
    rows = plans.latest_orders(*feeds(spark)).collect()
    assert sorted((r.o_orderkey, r.o_totalprice, r.d_delivery or 0) for r in rows) == [
        (1, 5.0, 0), (2, 7.0, 2), (3, 4.0, 2), (3, 5.0, 2), (4, 2.0, 1)]


def test_a_missing_price_is_a_revision(spark):
    rows = plans.find_price_revisions(*feeds(spark)).collect()
    assert sorted(map(tuple, rows)) == [(2, 7.0, 7.0, False), (3, 1.0, 5.0, True)]


def test_a_row_sent_again_after_another_version_is_a_copy(spark):
    rows = plans.audit_redeliveries(*feeds(spark)).collect()
    assert sorted(tuple(r)[:5] for r in rows) == [(1, 3, 1, 1, 0), (2, 3, 0, 2, 1)]


def test_first_reason_of_an_order_that_does_not_reconcile(spark):
    lines = spark.createDataFrame(
        [(1, 1, "a", 1, 2.0), (1, 2, "a", 1, 3.0), (1, 2, "a", 1, 3.0), (2, 1, "a", 1, None),
         (3, 1, "a", 1, 4.0), (9, 1, "a", 1, 1.0)],
        "l_orderkey long, l_linenumber int, l_item string, l_quantity int, l_price double")
    rows = plans.find_unreconciled_orders(plans.latest_orders(*feeds(spark)), lines).collect()
    assert sorted(tuple(r) for r in rows if r.order_cents) == [
        (2, 700, None, 1, "missing_price"), (3, 500, 400, 1, "different_total"),
        (4, 200, None, 0, "no_lines")]
    assert [tuple(r) for r in rows if not r.order_cents] == [(9, None, 100, 1, "unknown_order")]


def test_schema_adds_the_delivery_to_the_order_columns():
    assert RAW_REDELIVERIES == StructType([StructField("d_delivery", LongType()), *RAW_ORDERS.fields])
