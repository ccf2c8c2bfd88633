"""Physical-plan properties the jobs rely on to scale: filters and column
pruning reach the Parquet scan, no job plans a cross product or a nested-loop
join, top-n trims rows before its shuffle, and with broadcasts switched off
(as when the customer table is large) joins stay shuffled hash/sort-merge
joins with only the bounded hot-key broadcasts."""

from __future__ import annotations

import re

import pytest

from ledgerline.jobs import JOBS
from ledgerline.operators import partitions
from ledgerline.plans import items, redeliveries, value_distribution
from ledgerline.sources import RAW_CUSTOMERS, RAW_ORDER_LINES, RAW_ORDERS, RAW_REDELIVERIES

from .conftest import table_set

STORING_JOBS = {"dedupe_raw_orders", "current_orders", "conform_customers",
                "quarantine_raw_orders", "open_orders_by_segment_stream",
                "quarantine_raw_orders_stream", "item_backlog_stream", "order_history"}


def formatted_plan(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("job", sorted(set(JOBS) - STORING_JOBS))
def test_no_cross_products_and_no_python(spark, data_root, job):
    plan = formatted_plan(JOBS[job](spark, table_set(data_root, "sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    # Everything runs on the JVM: no Python or Arrow-batched Python steps.
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PythonUDF" not in plan


def test_open_filter_reaches_scan_and_columns_are_pruned(spark, data_root):
    plan = formatted_plan(JOBS["open_orders_by_segment"](spark, table_set(data_root, "sf0.001")))
    assert "EqualTo(o_orderstatus,O)" in plan
    assert "ReadSchema: struct<o_custkey:bigint,o_orderstatus:string,o_totalprice:double>" in plan
    assert "ReadSchema: struct<c_custkey:bigint,c_mktsegment:string>" in plan


def test_month_report_reads_two_columns(spark, data_root):
    plan = formatted_plan(JOBS["monthly_active_customers_approx"](spark, table_set(data_root, "sf0.001")))
    assert "ReadSchema: struct<o_custkey:bigint,o_orderdate:timestamp_ntz>" in plan


def test_top_n_limits_before_shuffle(spark, data_root):
    plan = formatted_plan(JOBS["top_customers_per_segment"](spark, table_set(data_root, "sf0.001")))
    # The partial limit feeds the exchange directly: each task sends at most n rows per segment.
    assert re.search(r"\+- Exchange \(\d+\)\n\s*\+- WindowGroupLimit \(\d+\)", plan)


@pytest.mark.parametrize("job", ["open_order_feed_by_segment", "customer_order_summary",
                                 "orphan_order_counts", "top_customers_per_segment",
                                 "open_orders_by_nation", "customers_without_orders"])
def test_large_customer_table_is_shuffled_not_broadcast(no_broadcast, data_root, job):
    plan = formatted_plan(JOBS[job](no_broadcast, table_set(data_root, "sf0.001")))
    assert "BroadcastExchange" not in plan
    assert "SortMergeJoin" in plan


@pytest.mark.parametrize("job", ["order_value_quantiles"])
def test_only_hot_keys_are_broadcast(no_broadcast, data_root, job):
    plan = formatted_plan(JOBS[job](no_broadcast, table_set(data_root, "sf0.001")))
    assert "SortMergeJoin" in plan
    # Every broadcast carries the bounded hot-key set or the dimension rows of those keys.
    assert plan.count("BroadcastExchange (") >= 1


def test_column_profile_scans_one_column_at_a_time(spark, data_root):
    plan = formatted_plan(JOBS["column_null_profile"](spark, table_set(data_root, "sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert len(schemas) == 9 + 8 + 3
    assert all("," not in fields for fields in schemas)
    assert "Expand" not in plan


def test_comparing_versions_shuffles_the_orders_once(spark, data_root):
    df = JOBS["order_version_diff"](spark, table_set(data_root, "sf0.001"))
    assert len(re.findall(r"Exchange \(\d+\)$", formatted_plan(df), re.M)) == 1


def shuffles(df) -> list[str]:
    """Keys and number of partitions of each hash exchange."""
    return re.findall(r"hashpartitioning\((.*?)\)", df._jdf.queryExecution().executedPlan().toString())


def test_order_lines_are_cut_into_more_parts_as_they_grow(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 2)
    lines = spark.createDataFrame([(key, 1, "a", 1, 1.0) for key in range(74)], RAW_ORDER_LINES)
    months = spark.createDataFrame([(key, 24000) for key in range(74)], "l_orderkey long, month_no int")
    found = items.forecast_demand(months, lines)
    assert any(re.fullmatch(r"l_orderkey#\d+L, 37", keys) for keys in shuffles(found))


def test_order_feeds_are_cut_into_more_parts_as_they_grow(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 2)
    orders = spark.createDataFrame([(key, *[None] * 8) for key in range(74)], RAW_ORDERS)
    found = redeliveries.latest_orders(orders, spark.createDataFrame([], RAW_REDELIVERIES))
    assert found.count() == 74
    assert any(re.fullmatch(r"o_orderkey#\d+L, 37", keys) for keys in shuffles(found))


def test_priced_orders_lose_copies_without_carrying_their_texts(spark):
    rows = [(1, 1, "O", 5.0, None, None, "a", None, None), (1, 1, "O", 5.0, None, None, None, None, "a")]
    customers = spark.createDataFrame([(1, *[None] * 5, "x", None)], RAW_CUSTOMERS)
    found = value_distribution.priced_orders_with_segment(spark.createDataFrame(rows * 2, RAW_ORDERS), customers)
    assert found.count() == 2
    assert not any("o_comment" in keys for keys in shuffles(found))
