"""Rare inputs with results worked out by hand; all rows are made up."""

from __future__ import annotations

import datetime as dt

from ledgerline.functions import cent_total
from ledgerline.operators.joins import join_splitting_hot_keys
from ledgerline.plans import dimensions, monthly
from ledgerline.sources import RAW_CUSTOMERS, RAW_ORDERS
from ledgerline.streaming.open_orders_stream import open_orders_by_segment_stream
from ledgerline.streaming.quarantine_stream import quarantine_raw_orders_stream


def order(key, price, month, status="O", customer=1):
    return (key, customer, status, price, dt.datetime(2020, month, 5), "5-LOW", "clerk-1", 0, "c")


def customers(spark, phones=("10-100-100-1000",)):
    return spark.createDataFrame([(i + 1, "n", "a", 1, phone, 1.0, "BUILDING", "c")
                                  for i, phone in enumerate(phones)], RAW_CUSTOMERS)


def test_phone_with_a_line_end_is_not_standard(spark):
    rows = dimensions.profile_phone_formats(
        customers(spark, ["10-100-100-1000", "10-100-100-1000\n", None])).collect()
    assert {r.phone_format: r.n_customers for r in rows} == {"standard": 1, "other": 1, "missing": 1}


def test_trend_has_no_change_over_a_missing_month(spark):
    orders = spark.createDataFrame([order(1, 1.0, 1), order(2, 3.0, 2), order(3, 9.0, 4)], RAW_ORDERS)
    rows = monthly.trend_segment_month_value(orders, customers(spark)).collect()
    assert {r.month.month: (r.open_cents, r.open_change) for r in rows} == {
        1: (100, None), 2: (300, 200), 4: (900, None)}


def test_rows_without_a_key_are_not_shuffled_by_it(spark):
    fact = spark.range(4000).selectExpr("if(id % 2 = 0, null, id % 7) k", "id v").repartition(8)
    dim = spark.range(5).selectExpr("id k", "id * 10 w")
    joined = join_splitting_hot_keys(fact, dim, "k", how="left")
    assert sorted(map(str, joined.collect())) == sorted(map(str, fact.join(dim, "k", "left").collect()))
    tasks = joined.where("k is null").selectExpr("spark_partition_id() p").distinct().count()
    assert tasks > 1


def test_streams_count_copies_with_a_negative_zero_once(spark, tmp_path):
    orders = [order(1, 0.0, 1), order(1, -0.0, 1), order(2, -0.0, 1, customer=None)]
    folder = str(tmp_path / "feed")
    spark.createDataFrame(orders, RAW_ORDERS).write.parquet(f"{folder}/raw_orders.parquet")
    customers(spark).write.parquet(f"{folder}/raw_customers.parquet")
    assert [r.n_orders for r in open_orders_by_segment_stream(spark, folder).collect()] == [1]
    assert quarantine_raw_orders_stream(spark, folder).count() == 1


def test_a_price_that_is_no_amount_adds_nothing(spark):
    orders = spark.createDataFrame([order(1, float("nan"), 1), order(2, float("inf"), 1),
                                    order(3, 2.5, 1)], RAW_ORDERS)
    assert orders.agg(cent_total(orders.o_totalprice)).first()[0] == 250
