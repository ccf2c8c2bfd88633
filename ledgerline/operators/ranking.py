"""Top-n selections that never gather a whole group on one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group_cols: list[str], order_by: list[Column],
                    n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group under ``order_by``, numbered 1..n.

    ``order_by`` must end in a unique tie-breaker so the numbering is a total
    order.  The ``row_number() <= n`` filter is planned by Spark as a
    window group limit: each map task keeps only its own first ``n`` rows
    per group before the shuffle, so a group with millions of members sends
    at most ``n`` rows per task to the reducer that ranks it.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return (df.withColumn(rank_col, F.row_number().over(window))
            .where(F.col(rank_col) <= n)
            .withColumn(rank_col, F.col(rank_col).cast("int")))


def top_n(df: DataFrame, order_by: list[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of ``df`` under ``order_by``, numbered 1..n.

    ``orderBy(...).limit(n)`` runs as a distributed take-ordered: every task
    keeps its own best ``n`` and only those meet in the final merge.  The
    numbering then runs over at most ``n`` rows.
    """
    best = df.orderBy(*order_by).limit(n)
    return best.withColumn(
        rank_col, F.row_number().over(Window.orderBy(*order_by)).cast("int"))
