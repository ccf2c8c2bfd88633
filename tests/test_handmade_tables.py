"""Jobs over small hand-made tables with copies, versions, nulls, unknown
keys, padded and variant text, ties, a hot customer and empty tables."""

from __future__ import annotations

import pytest

from ledgerline.plans import customers, feed_quality, monthly, open_orders

from .handmade import write_clean_tables, write_tables
from .duckdb_check import assert_matches_sql
from .test_jobs_match_sql import JOBS

RAW_JOBS = sorted(name for name in JOBS if name != "open_orders_by_segment")


@pytest.fixture(scope="module")
def handmade(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("handmade")))


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("empty")), empty=True)


@pytest.mark.parametrize("job", RAW_JOBS)
def test_handmade_matches_sql(spark, handmade, job):
    run, sql = JOBS[job]
    assert_matches_sql(run(spark, handmade), sql, handmade)


@pytest.mark.parametrize("job", RAW_JOBS)
def test_empty_tables_match_sql(spark, empty_tables, job):
    run, sql = JOBS[job]
    assert_matches_sql(run(spark, empty_tables), sql, empty_tables)


def test_empty_profile_has_zero_rows_per_column(spark, empty_tables):
    rows = feed_quality.column_null_profile(spark, empty_tables).collect()
    assert len(rows) == 9 + 8 + 3
    assert all((r.n_rows, r.n_nulls, r.n_distinct) == (0, 0, 0) for r in rows)


def test_cents_round_half_away_from_zero(spark, handmade):
    rows = {r.segment: r.total_cents
            for r in open_orders.open_order_feed_by_segment(spark, handmade).collect()}
    # order 2 (0.125 -> 13 cents) and order 3 (1.005 -> 100 cents: times 100
    # the double is just under the half) both belong to 'building'.
    assert rows["building"] == 13 + 100


def test_all_null_prices_give_null_total(spark, handmade):
    summary = {r.c_custkey: r for r in customers.customer_order_summary(spark, handmade).collect()}
    assert summary[3].n_orders == 3 and summary[3].total_cents == 500
    assert summary[13].n_orders == 0 and summary[13].total_cents is None
    assert summary[13].first_order is None


def test_versions_count_separately_and_copies_once(spark, handmade):
    repeats = {r.o_orderkey: (r.n_rows, r.n_versions)
               for r in feed_quality.repeated_order_keys(spark, handmade).collect()}
    assert repeats[1] == (5, 3)
    assert repeats[13] == (2, 2)


def test_ties_share_a_running_step(spark, handmade):
    rows = [r for r in customers.customer_running_totals(spark, handmade).collect()
            if r.o_custkey == 6]
    assert sorted((r.o_orderkey, r.seq, r.running_cents) for r in rows) == [
        (13, 2, 2600), (13, 2, 2600), (14, 3, 4000)]


def test_month_rows_keep_copies(spark, handmade):
    rows = {r.month.isoformat(): (r.n_rows, r.customers)
            for r in monthly.monthly_active_customers_approx(spark, handmade).collect()}
    assert rows["2020-01-01"] == (5 + 1, 2)


@pytest.mark.parametrize("empty", [False, True])
def test_open_orders_by_segment_handmade(spark, tmp_path, empty):
    folder = write_clean_tables(spark, str(tmp_path / "clean"), empty=empty)
    run, sql = JOBS["open_orders_by_segment"]
    result = run(spark, folder)
    assert_matches_sql(result, sql, folder)
    if not empty:
        rows = {r.segment: (r.n_orders, r.total_cents) for r in result.collect()}
        # Null prices count as orders and add nothing; an all-null segment totals null.
        assert rows == {"BUILDING": (2, 1000), "building": (1, 13), None: (1, None)}


def test_customers_with_only_null_prices_rank_last(spark, handmade):
    rows = sorted((r for r in open_orders.top_customers_per_segment(spark, handmade).collect()
                   if r.segment == "BUILDING"), key=lambda r: r.rank)
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert (rows[-1].c_custkey, rows[-1].open_cents) == (14, None)
    assert all(r.open_cents is not None for r in rows[:-1])
