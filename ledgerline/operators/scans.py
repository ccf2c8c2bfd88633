"""Ordered scans (running totals, running maxima) split by key range.

A window partitioned by a hot key, or not partitioned at all, runs on one
task.  These operators instead cut the ordered rows into contiguous key
ranges of similar size.  Each range is scanned on its own; what a range
needs from the ranges before it is a small per-range summary (one row per
range, or per range and group), combined with a second, tiny window.

Over one numeric key the ranges come from quantile boundaries, so a row's
range is a function of its key.  Over a composite order (group, then sort
columns) ``repartitionByRange`` cuts the rows, ``spark_partition_id()``
numbers the ranges and a reliable ``checkpoint`` (in
``spark.checkpoint.dir``) pins that cut, so every later stage and every retry
sees the same ranges.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

_PART = "_range_id"
# Quantiles that the driver computes at most; finer ranges divide them evenly.
MAX_QUANTILE_CUTS = 64


def default_ranges(spark: SparkSession) -> int:
    """How many key ranges to cut: the session's shuffle parallelism."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def split_into_ranges(df: DataFrame, order_cols: list[str],
                      ranges: int | None = None) -> DataFrame:
    """``df`` range-partitioned on ``order_cols``, each row tagged with its
    range number (ranges ascend with the key), pinned by a checkpoint.

    Rows equal in all ``order_cols`` always fall in the same range.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ranges = ranges or default_ranges(spark)
    ranged = (df.repartitionByRange(ranges, *[F.col(c).asc_nulls_first() for c in order_cols])
              .withColumn(_PART, F.spark_partition_id()))
    return ranged.checkpoint(eager=True)


def key_range_splits(keys: DataFrame, key: str, ranges: int | None = None) -> list[float]:
    """Boundaries cutting the values of the numeric column ``key`` into about
    ``ranges`` slices of similar row counts, at most ``MAX_QUANTILE_CUTS``, from
    approximate quantiles (one scan of the column; the summary is a partial
    aggregate).  The list starts at minus and ends at plus infinity, ready for
    ``Bucketizer``."""
    ranges = min(ranges or default_ranges(keys.sparkSession), MAX_QUANTILE_CUTS)
    cuts: list[float] = []
    if ranges > 1:
        probabilities = [i / ranges for i in range(1, ranges)]
        column = keys.select(F.col(key).cast("double").alias(key)).where(F.col(key).isNotNull())
        cuts = sorted(set(column.approxQuantile(key, probabilities, 1.0 / (4 * ranges))))
    return [float("-inf"), *cuts, float("inf")]


def divide_slices(df: DataFrame, key: str, slice_col: str, parts: int) -> DataFrame:
    """``df`` with every slice of ``slice_col`` cut into ``parts`` equally wide spans of
    ``key``, numbered so that they still ascend with the key.  The ends of the slices
    are one small broadcast row each."""
    if parts == 1:
        return df
    ends = df.groupBy(slice_col).agg(F.min(key).alias("_low"), F.max(key).alias("_high"))
    span = F.floor((F.col(key) - F.col("_low")) / (F.col("_high") - F.col("_low") + 1) * parts)
    return (df.join(F.broadcast(ends), slice_col)
            .withColumn(slice_col, F.col(slice_col) * parts + span).drop("_low", "_high"))


def bucket_by_splits(df: DataFrame, key: str, splits: list[float], out_col: str) -> DataFrame:
    """Add ``out_col``: the slice of ``key`` between consecutive ``splits``
    (binary search on the JVM).  The slice never decreases as the key grows
    and equal keys share a slice, so slices are contiguous key ranges."""
    if len(splits) < 3:
        return df.withColumn(out_col, F.lit(0))
    with_double = df.withColumn("_key_double", F.col(key).cast("double"))
    bucketizer = Bucketizer(splits=splits, inputCol="_key_double", outputCol=out_col)
    bucketed = bucketizer.transform(with_double)
    return bucketed.withColumn(out_col, F.col(out_col).cast("int")).drop("_key_double")


def max_over_smaller_keys(df: DataFrame, key: str, value: str, out_col: str,
                          ranges: int | None = None,
                          key_source: DataFrame | None = None) -> DataFrame:
    """Add ``out_col``: the greatest ``value`` among rows whose ``key`` is
    strictly smaller (null when there is none).  ``key`` must be a non-null
    integral column.

    Rows are cut into contiguous key ranges by quantile boundaries of the
    key, divided further where many ranges are asked for.  The quantiles are read from ``key_source`` (any table holding the key column, such as
    the raw table the rows derive from: one cheap scan) or else from
    ``df``.  Within a range a window with a RANGE frame ending one key below
    the current one gives the local maximum; the maximum of all earlier
    ranges comes from one row per range, which is broadcast (its size is the
    number of ranges, not the data).  The range of a row is a pure function
    of its key, so recomputing any part of the plan after a lost executor
    gives the same ranges.
    """
    splits = key_range_splits(key_source if key_source is not None else df, key, ranges)
    ranges = ranges or default_ranges(df.sparkSession)
    sliced = divide_slices(bucket_by_splits(df, key, splits, _PART), key, _PART,
                           -(-ranges // MAX_QUANTILE_CUTS))
    per_range = sliced.groupBy(_PART).agg(F.max(value).alias("_range_max"))
    earlier_ranges = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_range.select(
        _PART, F.max("_range_max").over(earlier_ranges).alias("_carry"))
    earlier_keys = (Window.partitionBy(_PART).orderBy(key)
                    .rangeBetween(Window.unboundedPreceding, -1))
    local = sliced.withColumn("_local", F.max(value).over(earlier_keys))
    return (local.join(F.broadcast(carry), _PART)
            .withColumn(out_col, F.greatest("_local", "_carry"))
            .drop(_PART, "_local", "_carry"))


def _split_hot_groups(df: DataFrame, group_cols: list[str],
                      hot_groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of the hot groups and all other rows.  ``hot_groups`` comes from
    ``hot_keys`` and so has a size bound; it is broadcast."""
    hot = F.broadcast(hot_groups.select(*group_cols))
    return (df.join(hot, group_cols, "left_semi").select(*df.columns),
            df.join(hot, group_cols, "left_anti").select(*df.columns))


def _plain_running(df: DataFrame, group_cols: list[str], order_cols: list[str], value: str,
                   count_col: str, sum_col: str) -> DataFrame:
    within = (Window.partitionBy(*group_cols)
              .orderBy(*[F.col(c).asc_nulls_first() for c in order_cols]))
    return df.select(*df.columns, F.count(F.lit(1)).over(within).alias(count_col),
                     F.sum(value).over(within).alias(sum_col))


def _ranged_running(df: DataFrame, group_cols: list[str], order_cols: list[str], value: str,
                    count_col: str, sum_col: str, ranges: int | None) -> DataFrame:
    pinned = split_into_ranges(df, list(group_cols) + list(order_cols), ranges)
    per_range = pinned.groupBy(_PART, *group_cols).agg(
        F.count(F.lit(1)).alias("_range_n"), F.sum(value).alias("_range_s"))
    earlier = (Window.partitionBy(*group_cols).orderBy(_PART)
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_range.select(
        _PART, *group_cols,
        F.sum("_range_n").over(earlier).alias("_carry_n"),
        F.sum("_range_s").over(earlier).alias("_carry_s"))
    within = (Window.partitionBy(_PART, *group_cols)
              .orderBy(*[F.col(c).asc_nulls_first() for c in order_cols]))
    local = (pinned.withColumn("_local_n", F.count(F.lit(1)).over(within))
             .withColumn("_local_s", F.sum(value).over(within)))
    joined = local.join(carry, [_PART, *group_cols])
    running_sum = (F.when(F.col("_carry_s").isNull(), F.col("_local_s"))
                   .when(F.col("_local_s").isNull(), F.col("_carry_s"))
                   .otherwise(F.col("_carry_s") + F.col("_local_s")))
    return joined.select(
        *df.columns,
        (F.col("_local_n") + F.coalesce("_carry_n", F.lit(0))).cast("bigint").alias(count_col),
        running_sum.alias(sum_col))


def running_count_and_sum(df: DataFrame, group_cols: list[str],
                          order_cols: list[str], value: str,
                          count_col: str, sum_col: str,
                          ranges: int | None = None,
                          hot_groups: DataFrame | None = None) -> DataFrame:
    """Per group, in ``order_cols`` order, the running row count and the
    running sum of ``value``; rows tied on every order column form one step
    and share the totals (SQL RANGE-frame semantics).  ``sum_col`` is null
    until the first non-null value.  Group columns must be non-null.

    ``order_cols`` are names sorted ascending with nulls first.  A group that
    holds a large share of all rows is spread over several ranges; each range
    adds the totals of the same group in all earlier ranges, read from a
    per-(range, group) summary whose window holds at most one row per range
    for any group.

    With ``hot_groups`` (a ``hot_keys`` result with the group columns) only
    the rows of those groups take the range split; every other group holds
    too few rows to matter and takes a plain window partitioned by group.
    Without hot groups nothing is split or checkpointed.
    """
    if hot_groups is None:
        return _ranged_running(df, group_cols, order_cols, value, count_col, sum_col, ranges)
    if hot_groups.isEmpty():
        return _plain_running(df, group_cols, order_cols, value, count_col, sum_col)
    hot_rows, cold_rows = _split_hot_groups(df, group_cols, hot_groups)
    return (_ranged_running(hot_rows, group_cols, order_cols, value, count_col, sum_col, ranges)
            .unionByName(_plain_running(cold_rows, group_cols, order_cols, value,
                                        count_col, sum_col)))


def _ranged_previous(df: DataFrame, group_cols: list[str], order_col: str, out_col: str,
                     ranges: int | None) -> DataFrame:
    pinned = split_into_ranges(df, list(group_cols) + [order_col], ranges)
    per_range = pinned.groupBy(_PART, *group_cols).agg(F.max(order_col).alias("_range_last"))
    earlier = (Window.partitionBy(*group_cols).orderBy(_PART)
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_range.select(_PART, *group_cols,
                             F.max("_range_last").over(earlier).alias("_carry"))
    within = Window.partitionBy(_PART, *group_cols).orderBy(order_col)
    local = pinned.withColumn("_local", F.lag(order_col).over(within))
    return (local.join(carry, [_PART, *group_cols])
            .select(*df.columns, F.coalesce("_local", "_carry").alias(out_col)))


def previous_in_group(df: DataFrame, group_cols: list[str], order_col: str, out_col: str,
                      ranges: int | None = None,
                      hot_groups: DataFrame | None = None) -> DataFrame:
    """Add ``out_col``: the ``order_col`` value of the row just before each
    row within its group, in ascending order (a LAG over the group; null for
    the group's first row).  Group columns and ``order_col`` must be non-null.

    The group-then-order rows are cut into checkpointed ranges as in
    ``running_count_and_sum``.  Within a range the previous value is a plain
    LAG; a range's first row of a group takes the greatest value the group
    reached in the ranges before it, read from one summary row per (range,
    group), so a group spread over many ranges is never gathered.  With
    ``hot_groups`` only those groups are split, the rest take a plain LAG.
    """
    if hot_groups is None:
        return _ranged_previous(df, group_cols, order_col, out_col, ranges)
    plain = Window.partitionBy(*group_cols).orderBy(order_col)
    if hot_groups.isEmpty():
        return df.withColumn(out_col, F.lag(order_col).over(plain))
    hot_rows, cold_rows = _split_hot_groups(df, group_cols, hot_groups)
    return (_ranged_previous(hot_rows, group_cols, order_col, out_col, ranges)
            .unionByName(cold_rows.withColumn(out_col, F.lag(order_col).over(plain))))
