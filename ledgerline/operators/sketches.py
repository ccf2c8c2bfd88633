"""Approximate aggregates built on mergeable sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Theta sketch size (log2 of nominal entries).  Up to 2**16 distinct values
# the sketch keeps every hash and the count is exact; beyond that its
# relative standard error is about 1/256 (0.4%).
DISTINCT_LG_ENTRIES = 16

# percentile_approx accuracy: the answer's rank is within n/accuracy of the
# requested rank, and the answer is always one of the input values.
QUANTILE_ACCURACY = 10000


def approx_distinct(col: Column, lg_entries: int = DISTINCT_LG_ENTRIES) -> Column:
    """Aggregate: estimated number of distinct non-null values (bigint)."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(col, lg_entries)).cast("bigint")


def approx_quantiles(col: Column, probabilities: list[float],
                     accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Aggregate: an array with one input value per requested probability."""
    return F.percentile_approx(col, probabilities, accuracy)
