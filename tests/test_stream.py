"""The incremental open-order totals: restarts neither lose nor double count."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ledgerline.session import ROCKSDB_STATE_STORE, STATE_STORE
from ledgerline.sources import RAW_ORDERS, read_table
from ledgerline.streaming import open_orders_stream as stream

from .conftest import table_set
from .duckdb_check import assert_matches_sql


def _land(spark, df, folder, name):
    """Write ``df`` as one new Parquet file in ``folder``, atomically."""
    staging = f"{folder}/_staging_{name}"
    df.coalesce(1).write.parquet(staging)
    part = next(f for f in os.listdir(staging) if f.endswith(".parquet"))
    os.rename(f"{staging}/{part}", f"{folder}/{name}.parquet")


def test_restart_resumes_without_loss_or_double_count(spark, data_root, tmp_path):
    tables = table_set(data_root, "odd")
    raw = read_table(spark, tables, "raw_orders").withColumn("_slice", F.abs(F.xxhash64("o_orderkey")) % 3)
    feed = tmp_path / "feed"
    feed.mkdir()
    segments = stream.segment_lookup(read_table(spark, tables, "raw_customers"))
    result, progress = str(tmp_path / "result"), str(tmp_path / "progress")

    _land(spark, raw.where("_slice = 0").drop("_slice"), str(feed), "part-0")
    stream.start_open_order_stream(spark, str(feed), segments, result, progress).awaitTermination()
    first = {r.segment: r.n_orders for r in stream.read_stream_result(spark, result).collect()}

    # Stopped; more files arrive, including copies of rows already counted.
    _land(spark, raw.where("_slice = 1").drop("_slice"), str(feed), "part-1")
    _land(spark, raw.where("_slice = 2").drop("_slice"), str(feed), "part-2")
    _land(spark, raw.where("_slice = 0").drop("_slice").limit(500), str(feed), "part-3-copies")
    stream.start_open_order_stream(spark, str(feed), segments, result, progress).awaitTermination()
    # A restart with nothing new changes nothing.
    stream.start_open_order_stream(spark, str(feed), segments, result, progress).awaitTermination()

    segments.unpersist()
    final = stream.read_stream_result(spark, result)
    assert sum(first.values()) < sum(r.n_orders for r in final.collect())
    assert_matches_sql(final, stream.OPEN_ORDERS_BY_SEGMENT_STREAM_SQL, tables)


def test_stream_reads_one_file_per_trigger(spark, data_root, tmp_path):
    tables = table_set(data_root, "sf0.001")
    raw = read_table(spark, tables, "raw_orders")
    feed = tmp_path / "feed"
    feed.mkdir()
    for i, part in enumerate(raw.randomSplit([1.0, 1.0, 1.0], seed=1)):
        _land(spark, part, str(feed), f"part-{i}")
    result, progress = str(tmp_path / "result"), str(tmp_path / "progress")
    segments = stream.segment_lookup(read_table(spark, tables, "raw_customers"))
    query = stream.start_open_order_stream(spark, str(feed), segments,
                                           result, progress, max_files_per_trigger=1)
    query.awaitTermination()
    segments.unpersist()
    assert len([p for p in query.recentProgress if p["numInputRows"] > 0]) == 3
    assert_matches_sql(stream.read_stream_result(spark, result),
                       stream.OPEN_ORDERS_BY_SEGMENT_STREAM_SQL, tables)


def test_schema_is_declared(spark, data_root, tmp_path):
    assert read_table(spark, table_set(data_root, "sf0.001"), "raw_orders").schema == RAW_ORDERS


def test_quarantine_stream_restarts_without_loss_or_repeats(spark, data_root, tmp_path):
    from ledgerline.streaming import quarantine_stream as checking

    tables = table_set(data_root, "odd")
    raw = read_table(spark, tables, "raw_orders").withColumn("_slice", F.abs(F.xxhash64("o_orderkey")) % 2)
    feed = tmp_path / "feed"
    feed.mkdir()
    customers = read_table(spark, tables, "raw_customers")
    out, progress = str(tmp_path / "out"), str(tmp_path / "progress")
    _land(spark, raw.where("_slice = 0").drop("_slice"), str(feed), "part-0")
    checking.start_quarantine_stream(spark, str(feed), customers, out, progress).awaitTermination()
    _land(spark, raw.where("_slice = 1").drop("_slice"), str(feed), "part-1")
    _land(spark, raw.where("_slice = 0").drop("_slice").limit(800), str(feed), "part-2-copies")
    checking.start_quarantine_stream(spark, str(feed), customers, out, progress).awaitTermination()
    checking.start_quarantine_stream(spark, str(feed), customers, out, progress).awaitTermination()
    assert_matches_sql(checking.read_checked_table(spark, out, "quarantine"),
                       checking.QUARANTINE_RAW_ORDERS_STREAM_SQL, tables)
    accepted = checking.read_checked_table(spark, out, "accepted")
    assert accepted.count() == accepted.distinct().count()


def test_lost_totals_stop_the_stream(spark, data_root, tmp_path):
    tables = table_set(data_root, "sf0.001")
    raw = read_table(spark, tables, "raw_orders")
    feed, progress = tmp_path / "feed", str(tmp_path / "progress")
    feed.mkdir()
    segments = stream.segment_lookup(read_table(spark, tables, "raw_customers"))
    _land(spark, raw.where("o_orderkey % 2 = 0"), str(feed), "part-0")
    stream.start_open_order_stream(spark, str(feed), segments, str(tmp_path / "totals"),
                                   progress).awaitTermination()
    assert spark.conf.get(STATE_STORE) == ROCKSDB_STATE_STORE
    _land(spark, raw.where("o_orderkey % 2 = 1"), str(feed), "part-1")
    with pytest.raises(StreamingQueryException):
        stream.start_open_order_stream(spark, str(feed), segments, str(tmp_path / "elsewhere"),
                                       progress).awaitTermination()
    segments.unpersist()


def test_a_replayed_batch_changes_nothing(spark, data_root, tmp_path):
    from ledgerline.streaming import quarantine_stream as checking

    tables = table_set(data_root, "sf0.001")
    orders = read_table(spark, tables, "raw_orders").distinct()
    customers = read_table(spark, tables, "raw_customers")
    segments = stream.segment_lookup(customers)
    totals, out = str(tmp_path / "totals"), str(tmp_path / "out")
    for batch_id in (0, 1, 1):
        batch = orders.where(f"o_orderkey % 2 = {batch_id}")
        stream.fold_batch_into_totals(spark, stream.new_open_orders(batch), batch_id, segments, totals)
        checking.check_batch(batch, batch_id, customers, out)
    segments.unpersist()
    assert_matches_sql(stream.read_stream_result(spark, totals),
                       stream.OPEN_ORDERS_BY_SEGMENT_STREAM_SQL, tables)
    assert_matches_sql(checking.read_checked_table(spark, out, "quarantine"),
                       checking.QUARANTINE_RAW_ORDERS_STREAM_SQL, tables)
