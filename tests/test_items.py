"""Items bought together and demand forecasts: SQL, plain Python and made-up orders."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import permutations

import pytest

from ledgerline.plans import items as plans
from ledgerline.sources import RAW_ORDER_LINES, RAW_ORDERS, RAW_REDELIVERIES

from .conftest import table_set
from .duckdb_check import assert_matches_sql


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_jobs_match_sql(spark, data_root, tables):
    folder = table_set(data_root, tables)
    assert_matches_sql(plans.items_bought_together(spark, folder), plans.ITEMS_BOUGHT_TOGETHER_SQL, folder)
    assert_matches_sql(plans.item_demand_forecast(spark, folder), plans.ITEM_DEMAND_FORECAST_SQL, folder)


def lines(spark, orders):
    rows = [(key, n, item, 1, 1.0) for key, items in enumerate(orders) for n, item in enumerate(items)]
    return spark.createDataFrame(rows, RAW_ORDER_LINES)


def test_companions_equal_counting_every_pair(spark):
    rng = random.Random(5)
    # Item "every" is in all orders; lines repeat and some have no item.
    orders = [["every", *(rng.choice(["a", "b", "B", "é", "z", None, f"i{rng.randrange(9)}"])
                          for _ in range(rng.randrange(6)))] for _ in range(300)] + [[None], ["alone"]]
    held, together = Counter(), Counter()
    for order in orders:
        known = set(order) - {None}
        held.update(known)
        together.update(permutations(known, 2))
    want = []
    for item in held:
        best = sorted((-n, b) for (a, b), n in together.items() if a == item)[:5]
        want += [(item, rank, b, -n, -n / held[item], -n / held[item] / (held[b] / 301))
                 for rank, (n, b) in enumerate(best, 1)]
    found = plans.find_companions(plans.items_of_orders(lines(spark, orders))).collect()
    assert len(found) == len(want) and "alone" not in {r.item for r in found}
    for row, expected in zip(sorted(map(tuple, found)), sorted(want)):
        assert row[:4] == expected[:4] and row[4:] == pytest.approx(expected[4:])


def test_no_orders_have_no_companions(spark):
    assert plans.find_companions(plans.items_of_orders(lines(spark, [[None]]))).collect() == []


def test_forecasts_beat_repeating_the_last_month(spark, data_root):
    for tables in ("sf0.001", "sf0.01", "odd"):
        rows = plans.item_demand_forecast(spark, table_set(data_root, tables)).collect()
        demand = {(r.item, r.month): r.demand for r in rows}
        months = sorted({r.month for r in rows})[1:-1]
        error = naive = 0
        for r in rows:
            if r.month in months:
                before = (r.month - dt.timedelta(days=1)).replace(day=1)
                error += (r.forecast - r.demand) ** 2
                naive += (demand[r.item, before] - r.demand) ** 2
        assert error <= 0.7 * naive


def test_forecast_looks_at_earlier_months_only(spark):
    orders = [(key, 1, "O", 1.0, dt.datetime(2024, month, 9), None, None, 0, None)
              for key, month in enumerate((1, 2, 3, 3))]
    again = [(1, 2, 1, "O", 1.0, dt.datetime(2024, 2, 1), None, None, 0, None)]
    sold = spark.createDataFrame([(0, 1, "a", 4, 1.0), (0, 1, "a", 4, 1.0), (1, 1, "a", None, 1.0), (2, 1, "a", 5, 1.0),
                                  (3, 1, "b", 7, 1.0), (9, 1, "c", 7, 1.0), (3, 2, None, 7, 1.0)], RAW_ORDER_LINES)
    months = plans.order_months(spark.createDataFrame(orders, RAW_ORDERS),
                                spark.createDataFrame(again, RAW_REDELIVERIES))
    rows = {(r.item, r.month.isoformat()): (r.demand, r.forecast)
            for r in plans.forecast_demand(months, sold).collect()}
    assert len(rows) == 26
    assert [rows["a", f"2024-0{m}-01"] for m in (1, 2, 3, 4)] == [(4, 0), (5, 4), (0, 4.5), (None, 3)]
    assert [rows["b", f"2024-0{m}-01"] for m in (2, 3, 4)] == [(0, 0), (7, 0), (None, pytest.approx(7 / 3))]
