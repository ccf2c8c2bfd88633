"""Properties the cleaning jobs promise: idempotence, indifference to copies
and row order, and the tables written by the jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.operators import distinct_rows
from ledgerline.plans import customers, feed_quality, open_orders
from ledgerline.sources import read_table

from .conftest import table_set


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_dedupe_is_idempotent_and_ignores_copies(spark, data_root):
    raw = read_table(spark, table_set(data_root, "odd"), "raw_orders")
    once = distinct_rows(raw)
    assert _rows(distinct_rows(once)) == _rows(once)
    with_more_copies = raw.unionByName(raw.limit(300)).orderBy(F.rand(5))
    assert _rows(distinct_rows(with_more_copies)) == _rows(once)


def test_feed_report_ignores_copies(spark, data_root):
    folder = table_set(data_root, "odd")
    raw = read_table(spark, folder, "raw_orders")
    cust = read_table(spark, folder, "raw_customers")
    base = open_orders.count_open_feed_orders_by_segment(raw, cust)
    more = open_orders.count_open_feed_orders_by_segment(raw.unionByName(raw.limit(1000)), cust)
    assert _rows(base) == _rows(more)


def test_conform_is_idempotent(spark, data_root):
    raw = read_table(spark, table_set(data_root, "odd"), "raw_customers")
    once = customers.conform_customer_rows(raw)
    assert _rows(customers.conform_customer_rows(once)) == _rows(once)
    variants = raw.withColumn("c_mktsegment", F.lower(F.concat(F.lit(" "), "c_mktsegment")))
    assert _rows(customers.conform_customer_rows(variants).select("c_mktsegment")) == \
        _rows(once.select("c_mktsegment"))


def test_write_jobs_store_tables(spark, data_root, tmp_path):
    folder = table_set(data_root, "odd")
    clean = feed_quality.write_clean_orders(spark, folder, str(tmp_path / "clean"))
    assert spark.read.parquet(clean).count() == \
        distinct_rows(read_table(spark, folder, "raw_orders")).count()
    conformed = customers.write_conformed_customers(spark, folder, str(tmp_path / "customers"))
    assert spark.read.parquet(conformed).count() == read_table(spark, folder, "raw_customers").count()
    paths = feed_quality.write_quarantine(spark, folder, str(tmp_path / "quarantine"))
    quarantined = spark.read.parquet(paths["quarantine"])
    accepted = spark.read.parquet(paths["accepted"])
    bad_orders = quarantined.select("o_orderkey").distinct().count()
    assert accepted.count() > 0 and bad_orders > 0
    assert accepted.where(F.col("o_custkey").isNull() | F.col("o_totalprice").isNull()).count() == 0
    # Accepted orders and orders with a broken rule together are the distinct orders.
    checked = spark.read.parquet(str(tmp_path / "quarantine" / "checked"))
    assert checked.where(F.size("broken_rules") > 0).count() + accepted.count() == \
        distinct_rows(read_table(spark, folder, "raw_orders")).count()


def test_late_rows_do_not_depend_on_the_range_cut(spark, data_root):
    raw = read_table(spark, table_set(data_root, "odd"), "raw_orders")
    one = feed_quality.find_late_orders(raw, ranges=1)
    many = feed_quality.find_late_orders(raw, ranges=13)
    assert _rows(one) == _rows(many)
    assert one.count() > 0


def test_running_totals_do_not_depend_on_the_range_cut(spark, data_root):
    raw = read_table(spark, table_set(data_root, "odd"), "raw_orders")
    assert _rows(customers.running_customer_totals(raw, ranges=1)) == \
        _rows(customers.running_customer_totals(raw, ranges=11))


def test_reports_on_the_cleaned_table_equal_those_on_the_feed(spark, data_root, tmp_path):
    from ledgerline.plans import common, monthly

    folder = table_set(data_root, "odd")
    raw = read_table(spark, folder, "raw_orders")
    clean = common.read_clean_orders(
        spark, feed_quality.write_clean_orders(spark, folder, str(tmp_path / "clean")))
    for union in (clean.unionByName(raw), raw.unionByName(clean)):
        assert common.distinct_orders(union).count() == clean.count()
    from_clean = monthly.count_orders_by_month_status(clean)
    assert _rows(from_clean) == _rows(monthly.count_orders_by_month_status(raw))
    custs = read_table(spark, folder, "raw_customers")
    assert _rows(open_orders.count_open_feed_orders_by_segment(clean, custs)) == \
        _rows(open_orders.count_open_feed_orders_by_segment(raw, custs))


def test_orphan_kinds_add_up_to_distinct_orders(spark, data_root):
    folder = table_set(data_root, "odd")
    kinds = feed_quality.orphan_order_counts(spark, folder).collect()
    assert sum(r.n_orders for r in kinds) == distinct_rows(read_table(spark, folder, "raw_orders")).count()
    assert {r.kind for r in kinds} <= {"null_customer", "unknown_customer", "known_customer"}
    assert all(r.n_custkeys == 0 for r in kinds if r.kind == "null_customer")


def test_segment_profile_adds_up_to_customers(spark, data_root):
    folder = table_set(data_root, "odd")
    rows = feed_quality.segment_value_profile(spark, folder).collect()
    assert sum(r.n_customers for r in rows) == read_table(spark, folder, "raw_customers").count()
    assert all((r.is_variant is None) == (r.raw_segment is None) for r in rows)


def test_repeated_key_counts_are_consistent(spark, data_root):
    rows = feed_quality.repeated_order_keys(spark, table_set(data_root, "odd")).collect()
    assert rows
    assert all(r.n_rows >= 2 and r.n_rows >= r.n_versions >= 1 for r in rows)


def test_rollup_levels_add_up(spark, data_root):
    rows = open_orders.segment_priority_rollup(spark, table_set(data_root, "odd")).collect()
    total = [r for r in rows if r.level == "total"]
    segments = [r for r in rows if r.level == "segment"]
    details = [r for r in rows if r.level == "detail"]
    assert len(total) == 1
    assert total[0].n_orders == sum(r.n_orders for r in segments)
    for seg in segments:
        assert seg.n_orders == sum(r.n_orders for r in details if r.segment == seg.segment)
        assert seg.total_cents == sum(r.total_cents or 0 for r in details if r.segment == seg.segment)


def test_customers_without_orders_ignore_order_copies(spark, data_root):
    folder = table_set(data_root, "odd")
    raw = read_table(spark, folder, "raw_orders")
    custs = read_table(spark, folder, "raw_customers")
    assert _rows(customers.find_customers_without_orders(raw, custs)) == \
        _rows(customers.find_customers_without_orders(raw.unionByName(raw.limit(700)), custs))
