"""Dormant customers, unusual days and duplicate customers on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from ledgerline.plans import daily, duplicates
from ledgerline.sources import RAW_CUSTOMERS, RAW_ORDERS

START = dt.datetime(2023, 1, 1)


def orders(spark, rows):
    """One order per (customer, day number); each is delivered twice."""
    return spark.createDataFrame([(key, customer, "O", 1.0, START + dt.timedelta(day), None, None, 0, None)
                                  for key, (customer, day) in enumerate(rows)] * 2, RAW_ORDERS)


@pytest.mark.parametrize("after_days", [0, 3, 20])
def test_dormant_customers_equal_counting_each_day(spark, after_days):
    rng = random.Random(after_days)
    rows = [(rng.choice([None, 1, 1, *range(15)]), rng.randrange(90)) for _ in range(150)]
    first, last = min(day for _, day in rows), max(day for _, day in rows)
    want = []
    for today in range(first, last + 1):
        latest = defaultdict(int)
        for customer, day in rows:
            if customer is not None and day <= today:
                latest[customer] = max(latest[customer], day)
        active = sum(today - day <= after_days for day in latest.values())
        want.append(((START + dt.timedelta(today)).date(), active, len(latest) - active))
    found = daily.count_dormant_customers(orders(spark, rows), after_days).collect()
    assert sorted(map(tuple, found)) == want


def test_planted_gaps_and_peaks_are_found(spark):
    volume = {day: 10 + day % 7 for day in range(7 * 27)}
    volume[7 * 26], volume[7 * 26 + 1], volume[7 * 26 + 2] = 0, 60, 18
    rows = [(1, day) for day, n in volume.items() for _ in range(n)]
    found = {(r.day - START.date()).days: tuple(r)[1:] for r in
             daily.find_volume_anomalies(orders(spark, rows)).collect()}
    assert len(found) == 7 * 27
    assert found[7 * 26] == (0, 10, 0, "gap") and found[7 * 26 + 1] == (60, 11, 0, "peak")
    assert found[7 * 26 + 2] == (18, 12, 0, None)
    assert found[7 * 25 - 1] == (16, None, None, None) and found[7 * 25] == (10, 10, 0, None)


def customers(spark, names):
    return spark.createDataFrame([(key, name, None, nation, None, None, None, None)
                                  for key, (name, nation) in enumerate(names)], RAW_CUSTOMERS)


def is_alike(a, b):
    if not a or not b:
        return False
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) < 2
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_duplicates_equal_comparing_all_customers(spark):
    rng = random.Random(8)
    names = [("".join(rng.choices("aáb𝄞 ", k=rng.randrange(1, 6))), rng.choice([None, 1, 2])) for _ in range(250)]
    names += [("Hot Name", 1)] * 60 + [("hot  nam ", 1), ("  HOT NAMES", None), ("Ana", 3), ("Aná", 3)]
    plain = [" ".join(name.lower().split()) for name, _ in names]
    want = []
    for key, name in enumerate(plain):
        alike = [other for other in range(len(names)) if other != key and is_alike(name, plain[other])]
        if alike:
            same = sum(names[key][1] is not None and names[key][1] == names[other][1] for other in alike)
            want.append((key, len(alike), same, alike[0]))
    assert sorted(map(tuple, duplicates.find_duplicate_customers(customers(spark, names)).collect())) == want


def test_every_pair_of_names_comes_once(spark):
    names = spark.createDataFrame([("aab",), ("ab",), ("aabb",), ("b",), ("bb",), ("xy",)], "name string")
    pairs = sorted(map(tuple, duplicates.alike_names(names).collect()))
    assert pairs == sorted(set(pairs)) and len(pairs) == 10


def test_only_names_with_a_possible_partner_are_joined(spark):
    names = [(chr(200 + i) * 3,) for i in range(100)] + [("mara",), ("mira",), ("mar",)]
    pairs = duplicates.alike_names(spark.createDataFrame(names, "name string"))
    assert {row.name for row in spark.read.parquet(*pairs.inputFiles()).collect()} == {"mara", "mira", "mar"}
    assert pairs.count() == 4
