"""Exact copy removal and copy/version counting.

Two rows are the same when they are equal in every column, with nulls equal
to nulls and doubles compared by value (Spark normalises -0.0 and NaN in
grouping keys).  Spark plans ``distinct`` as a two-phase hash aggregate: each
map task first collapses the copies it holds, then only one row per distinct
value and task crosses the shuffle.  A group of copies holding a large share
of the feed is therefore shrunk before it can overload one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct full row of ``df``."""
    return df.distinct()


def copies_per_row(df: DataFrame, copies_col: str = "copies") -> DataFrame:
    """Each distinct full row with the number of times it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies_col))


def key_repeats(df: DataFrame, key: str) -> DataFrame:
    """Per value of ``key`` occurring in two or more rows: rows and versions.

    ``n_rows`` counts rows with the key, copies included; ``n_versions``
    counts its distinct full rows.  The first aggregate collapses copies
    (map-side first), the second folds versions per key; both are partial
    aggregates, so neither a hot key nor a hot group of copies lands whole
    on one task.
    """
    versions = copies_per_row(df, "_copies")
    return (versions.groupBy(key)
            .agg(F.sum("_copies").cast("bigint").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_versions"))
            .where(F.col("n_rows") >= 2))
