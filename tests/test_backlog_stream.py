"""The item backlog stream: rows arriving in any order, restarts and replays."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.session import COUNT_STATE_ROWS, keep_stream_state_on_disk
from ledgerline.sources import read_table, table_path
from ledgerline.streaming import backlog_stream as backlog

from .conftest import table_set
from .duckdb_check import assert_matches_sql

TABLES = ("raw_orders", "raw_redeliveries", "raw_order_lines")


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_stream_matches_sql(spark, data_root, tables):
    folder = table_set(data_root, tables)
    assert_matches_sql(backlog.item_backlog_stream(spark, folder), backlog.ITEM_BACKLOG_STREAM_SQL, folder)


def test_restarts_and_any_order_of_arrival(spark, data_root, tmp_path):
    """Lines come before their orders, later deliveries before earlier ones, and copies."""
    folder = table_set(data_root, "sf0.001")
    feeds = {name: tmp_path / name for name in TABLES}
    for feed in feeds.values():
        feed.mkdir()

    def land(name, part, condition):
        rows = read_table(spark, folder, name).where(condition)
        rows.coalesce(1).write.parquet(str(tmp_path / f"{name}-{part}"))
        for file in (tmp_path / f"{name}-{part}").glob("part-*.parquet"):
            file.rename(feeds[name] / f"{part}-{file.name}")

    def run():
        backlog.start_item_backlog_stream(spark, *map(str, feeds.values()), str(tmp_path / "result"),
                                          str(tmp_path / "progress")).awaitTermination()

    def total():
        return backlog.read_item_backlog(spark, str(tmp_path / "result")).agg(F.sum("n_orders")).first()[0]

    land("raw_order_lines", 0, "l_orderkey % 3 > 0")
    run()
    assert total() is None
    land("raw_redeliveries", 0, "d_delivery % 2 = 0")
    land("raw_orders", 0, "o_orderkey % 2 = 0")
    run()
    assert total() > 0
    land("raw_orders", 1, "o_orderkey % 2 = 1 OR o_orderkey % 5 = 0")
    land("raw_redeliveries", 1, "d_delivery % 2 = 1")
    land("raw_order_lines", 1, "l_orderkey % 3 = 0 OR l_orderkey % 4 = 0")
    run()
    run()
    assert_matches_sql(backlog.read_item_backlog(spark, str(tmp_path / "result")),
                       backlog.ITEM_BACKLOG_STREAM_SQL, folder)


def test_a_replayed_batch_changes_nothing(spark, data_root, tmp_path):
    folder = table_set(data_root, "sf0.001")
    tables = [read_table(spark, folder, name) for name in TABLES]
    before = backlog.order_states(tables[0], tables[1].limit(0), tables[2])
    for batch_id, states in ((0, before), (1, backlog.order_states(*tables)), (1, backlog.order_states(*tables))):
        backlog.fold_batch_into_backlog(spark, states, batch_id, str(tmp_path))
    assert_matches_sql(backlog.read_item_backlog(spark, str(tmp_path)), backlog.ITEM_BACKLOG_STREAM_SQL, folder)


def test_keys_are_not_looked_up_to_count_the_state(spark, data_root, tmp_path):
    """The first batch has no earlier state, so nothing needs to be read from the store."""
    folder = table_set(data_root, "sf0.001")
    query = backlog.start_item_backlog_stream(spark, *(table_path(folder, name) for name in TABLES),
                                              str(tmp_path / "result"), str(tmp_path / "progress"))
    query.awaitTermination()
    store = query.recentProgress[0].stateOperators[0]
    assert store.numRowsUpdated > 0
    assert store.customMetrics["rocksdbPutCount"] == store.numRowsUpdated
    assert store.customMetrics["rocksdbGetCount"] == 0


def test_a_session_can_ask_for_the_count_of_state_rows(spark):
    spark.conf.set(COUNT_STATE_ROWS, "true")
    keep_stream_state_on_disk(spark)
    assert spark.conf.get(COUNT_STATE_ROWS) == "true"
    spark.conf.unset(COUNT_STATE_ROWS)
    keep_stream_state_on_disk(spark)
    assert spark.conf.get(COUNT_STATE_ROWS) == "false"
