"""Approximate jobs against exact brute-force answers."""

from __future__ import annotations

import math

import duckdb
import pytest

from ledgerline.plans import monthly, value_distribution

from .conftest import table_set
from .handmade import write_tables


@pytest.mark.parametrize("table_set_name", ["sf0.01", "odd"])
def test_monthly_active_customers_within_bounds(spark, data_root, table_set_name):
    folder = table_set(data_root, table_set_name)
    exact = dict(((m, (n, c)) for m, n, c in duckdb.sql(
        f"SELECT CAST(date_trunc('month', o_orderdate) AS DATE), count(*), count(DISTINCT o_custkey) "
        f"FROM read_parquet('{folder}/raw_orders.parquet') GROUP BY 1").fetchall()))
    got = {r.month: (r.n_rows, r.customers)
           for r in monthly.monthly_active_customers_approx(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for month, (n_rows, customers) in got.items():
        want_rows, want_customers = exact[month]
        assert n_rows == want_rows
        if want_customers < 100:
            assert customers == want_customers
        else:
            assert abs(customers - want_customers) <= 0.02 * want_customers


def _rank_ok(values: list[float], answer: float, q: float) -> bool:
    ordered = sorted(values)
    n = len(ordered)
    if answer not in ordered:
        return False
    first = ordered.index(answer) + 1
    last = n - ordered[::-1].index(answer)
    return last >= math.floor(n * (q - 0.01)) and first <= math.ceil(n * (q + 0.01))


def _check_quantiles(spark, folder):
    prices = {}
    for segment, price in duckdb.sql(f"""
        SELECT NULLIF(upper(trim(c.c_mktsegment)), ''), o.o_totalprice
        FROM (SELECT DISTINCT * FROM read_parquet('{folder}/raw_orders.parquet')) o
        JOIN read_parquet('{folder}/raw_customers.parquet') c ON c.c_custkey = o.o_custkey
        WHERE o.o_totalprice IS NOT NULL""").fetchall():
        prices.setdefault(segment, []).append(price)
    got = value_distribution.order_value_quantiles(spark, folder).collect()
    assert {r.segment for r in got} == set(prices)
    for r in got:
        values = prices[r.segment]
        assert r.n_values == len(values)
        for q, answer in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, answer, q), (r.segment, q, answer)


@pytest.mark.parametrize("table_set_name", ["sf0.01", "odd"])
def test_order_value_quantiles_rank_bounds(spark, data_root, table_set_name):
    _check_quantiles(spark, table_set(data_root, table_set_name))


def test_order_value_quantiles_handmade(spark, tmp_path):
    _check_quantiles(spark, write_tables(spark, str(tmp_path / "t")))


def _check_outliers(spark, folder):
    from ledgerline.plans import value_distribution

    prices = {}
    for segment, key, price in duckdb.sql(f"""
        SELECT NULLIF(upper(trim(c.c_mktsegment)), ''), o.o_orderkey, o.o_totalprice
        FROM (SELECT DISTINCT * FROM read_parquet('{folder}/raw_orders.parquet')) o
        JOIN read_parquet('{folder}/raw_customers.parquet') c ON c.c_custkey = o.o_custkey
        WHERE o.o_totalprice IS NOT NULL""").fetchall():
        prices.setdefault(segment, []).append((key, price))
    got = value_distribution.order_value_outliers(spark, folder).collect()
    thresholds = {r.segment: r.threshold for r in got}
    for segment, threshold in thresholds.items():
        values = [p for _, p in prices[segment]]
        assert _rank_ok(values, threshold, 0.999)
        want = sorted(p for _, p in prices[segment] if p > threshold)
        assert sorted(r.o_totalprice for r in got if r.segment == segment) == want
    # The top thousandth of a segment with thousands of prices is never empty.
    assert thresholds and {segment for segment, rows in prices.items() if len(rows) > 2000} <= set(thresholds)


@pytest.mark.parametrize("table_set_name", ["sf0.01", "odd"])
def test_order_value_outliers_against_brute_force(spark, data_root, table_set_name):
    _check_outliers(spark, table_set(data_root, table_set_name))
