"""Column expressions on hand-picked odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.functions import (conform_segment, cents, is_open, month_start, trim_edges,
                                  whole_days_between)


def test_cents_round_halves_away_from_zero(spark):
    prices = [0.125, -0.125, 1.005, 10.005, 2.5, None, 0.0, -0.0, 123456789.99]
    df = spark.createDataFrame([(p,) for p in prices], "price double")
    got = [r.c for r in df.select(cents(F.col("price")).alias("c")).collect()]
    # 1.005 * 100 is just under 100.5 as a double; 10.005 * 100 just over 1000.5.
    assert got == [13, -13, 100, 1001, 250, None, 0, 0, 12345678999]


def test_trim_edges_keeps_inner_text(spark):
    # Made-up names with spaces, tabs and (around Zoë) no-break spaces at the edges.
    names = ["  Ana Núñez ", "\tTab\t", " Zoë ", "inner  space", "", None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r.t for r in df.select(trim_edges(F.col("name")).alias("t")).collect()]
    assert got == ["Ana Núñez", "Tab", "Zoë", "inner  space", "", None]


def test_conform_segment_spellings(spark):
    raw = ["building", "Building", "BUILDING ", " building\t", "   ", "", None, "MACHINERY"]
    df = spark.createDataFrame([(s,) for s in raw], "s string")
    got = [r.c for r in df.select(conform_segment(F.col("s")).alias("c")).collect()]
    assert got == ["BUILDING"] * 4 + [None, None, None, "MACHINERY"]


def test_conform_segment_is_idempotent(spark):
    df = spark.createDataFrame([(" household ",), ("Household",)], "s string")
    once = df.select(conform_segment(F.col("s")).alias("s"))
    twice = once.select(conform_segment(F.col("s")).alias("s"))
    assert once.collect() == twice.collect()


def test_is_open_only_for_the_exact_code(spark):
    df = spark.createDataFrame([("O",), ("o",), ("O ",), (None,), ("F",)], "s string")
    assert df.where(is_open(F.col("s"))).count() == 1


def test_month_start_and_whole_days(spark):
    rows = [(dt.datetime(2020, 2, 29, 13, 5), dt.datetime(2020, 3, 30, 13, 4)),
            (dt.datetime(2019, 12, 31), dt.datetime(2020, 1, 31))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = df.select(month_start(F.col("a")).alias("m"),
                    whole_days_between(F.col("a"), F.col("b")).alias("d")).collect()
    assert [(r.m, r.d) for r in got] == [(dt.date(2020, 2, 1), 29), (dt.date(2019, 12, 1), 31)]
