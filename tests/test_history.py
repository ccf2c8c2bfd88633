"""Order history and order book against SQL, and against replaying made-up deliveries."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import history as plans
from ledgerline.plans.redeliveries import current_orders
from ledgerline.sources import RAW_ORDERS, RAW_REDELIVERIES, read_table

from .conftest import table_set
from .duckdb_check import assert_matches_sql, normalized


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_jobs_match_sql(spark, data_root, tables):
    folder = table_set(data_root, tables)
    assert_matches_sql(plans.order_history(spark, folder), plans.ORDER_HISTORY_SQL, folder)
    assert_matches_sql(plans.order_book_by_delivery(spark, folder), plans.ORDER_BOOK_BY_DELIVERY_SQL, folder)


def test_standing_rows_are_the_current_orders(spark, data_root):
    folder = table_set(data_root, "odd")
    standing = plans.order_history(spark, folder).where("valid_to IS NULL").select(plans.ORDER_COLUMNS)
    assert normalized(map(tuple, standing.collect())) == normalized(
        map(tuple, current_orders(spark, folder).select(plans.ORDER_COLUMNS).collect()))


def order(key, price, status="O"):
    return key, 1, status, price, dt.datetime(2020, 1, 1), "5-LOW", None, 0, "c"


def made_up_deliveries(seed):
    """Rows by delivery: copies, several versions of a key, versions that return."""
    rng = random.Random(seed)
    return {number: [order(rng.randrange(6), rng.choice([1.0, 2.0, None]), rng.choice("OF"))
                     for _ in range(rng.randrange(1, 7))] for number in (None, 3, 4, 9, 10, 12)}


def replayed(deliveries):
    """The history, one delivery after the other."""
    standing, ended, book = defaultdict(dict), [], []
    for number, rows in deliveries.items():
        for key in {row[0] for row in rows}:
            new = {row: None for row in rows if row[0] == key}
            ended += [(*row, since, number) for row, since in standing[key].items() if row not in new]
            standing[key] = {row: standing[key].get(row, number) for row in new}
        states = defaultdict(list)
        for row in (row for rows in standing.values() for row in rows):
            states[row[2]].append(row[3])
        book += [(number, status, len(prices), sum(100 * p for p in prices if p) if any(prices) else None)
                 for status, prices in states.items()]
    return ended + [(*row, since, None) for rows in standing.values() for row, since in rows.items()], book


def feeds(spark, deliveries):
    later = [(number, *row) for number, rows in deliveries.items() if number for row in rows]
    return (spark.createDataFrame(deliveries[None], RAW_ORDERS), spark.createDataFrame(later, RAW_REDELIVERIES))


@pytest.mark.parametrize("seed", range(5))
def test_all_at_once_equals_one_by_one(spark, tmp_path, seed):
    deliveries = made_up_deliveries(seed)
    expected, book = replayed(deliveries)
    first, later = feeds(spark, deliveries)
    whole = plans.build_history(first, later)
    assert normalized(map(tuple, whole.collect())) == normalized(expected)
    numbers = later.select("d_delivery").unionByName(spark.createDataFrame([(None,)], "d_delivery long"))
    assert normalized(map(tuple, plans.book_after_deliveries(whole, numbers).collect())) == normalized(book)

    path = str(tmp_path / "history")
    plans.write_history(plans.build_history(first, later.limit(0)), path)
    for number in (3, 4, 9, 10, 12):
        plans.take_delivery(spark, path, later.where(F.col("d_delivery") == number), number)
    assert normalized(map(tuple, plans.read_history(spark, path).collect())) == normalized(expected)


def test_deliveries_come_in_order(spark, tmp_path):
    path, rows = str(tmp_path / "history"), spark.createDataFrame([order(1, 1.0)], RAW_ORDERS)
    with pytest.raises(ValueError):
        plans.take_delivery(spark, path, rows, 1)
    plans.write_history(plans.build_history(rows, spark.createDataFrame([], RAW_REDELIVERIES)), path)
    plans.take_delivery(spark, path, rows, 5)
    with pytest.raises(ValueError):
        plans.take_delivery(spark, path, rows, 5)
    assert [r.valid_from for r in plans.read_history(spark, path).collect()] == [None]


def test_unfinished_delivery_is_not_read_and_can_be_repeated(spark, tmp_path):
    path = str(tmp_path / "history")
    rows, later = (spark.createDataFrame([order(1, price)], RAW_ORDERS) for price in (1.0, 2.0))
    plans.write_history(plans.build_history(rows, spark.createDataFrame([], RAW_REDELIVERIES)), path)
    # What a run leaves that stops between its two writes.
    plans.read_history(spark, path).withColumn("valid_to", F.lit(2).cast("bigint")).write.parquet(
        f"{path}/ended/up_to=2")
    assert [r.valid_to for r in plans.read_history(spark, path).collect()] == [None]
    plans.take_delivery(spark, path, later, 2)
    assert sorted((r.o_totalprice, r.valid_from, r.valid_to) for r in plans.read_history(spark, path).collect()) == [
        (1.0, None, 2), (2.0, 2, None)]


def test_first_orders_are_shuffled_once(spark, data_root):
    """Orders delivered again and all others are two parts of one table."""
    folder = table_set(data_root, "sf0.001")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        history = plans.build_history(*(read_table(spark, folder, name)
                                        for name in ("raw_orders", "raw_redeliveries")))
        history.collect()
        plan = history._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "LeftSemi" in plan and "LeftAnti" in plan
    reused = [line for line in plan.splitlines() if "ReusedExchange" in line]
    assert any("o_comment" in line for line in reused)


def test_orders_without_a_key_replace_nothing_of_the_first_delivery(spark, tmp_path):
    first = spark.createDataFrame([order(None, 1.0), order(None, 1.0), order(1, 1.0)], RAW_ORDERS)
    later = spark.createDataFrame([(3, *order(None, 2.0)), (3, *order(1, 2.0))], RAW_REDELIVERIES)

    def found(history):
        return normalized((r.o_orderkey, r.o_totalprice, r.valid_from, r.valid_to) for r in history.collect())

    expected = normalized([(None, 1.0, None, None), (None, 2.0, 3, None), (1, 1.0, None, 3), (1, 2.0, 3, None)])
    assert found(plans.build_history(first, later)) == expected
    path = str(tmp_path / "history")
    plans.write_history(plans.build_history(first, later.limit(0)), path)
    plans.take_delivery(spark, path, later, 3)
    assert found(plans.read_history(spark, path)) == expected
