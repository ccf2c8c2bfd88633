"""Column profiles: row, null and distinct counts for every column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _profile_one_column(df: DataFrame, table_name: str, column: str) -> DataFrame:
    col = F.col(f"`{column}`")
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count(F.lit(1)) - F.count(col)).alias("n_nulls"),
        F.count_distinct(col).alias("n_distinct"),
    ).select(F.lit(table_name.lower()).alias("table_name"),
             F.lit(column.lower()).alias("column_name"),
             F.col("n_rows").cast("bigint").alias("n_rows"),
             F.col("n_nulls").cast("bigint").alias("n_nulls"),
             F.col("n_distinct").cast("bigint").alias("n_distinct"))


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column of ``df``: table_name, column_name, n_rows,
    n_nulls and n_distinct (exact, over non-null values).

    Each column is profiled by its own small aggregate over that one column:
    the Parquet scan reads only it, its distinct values are collapsed map-side
    and counted after one shuffle keyed by the value, and the branches run
    side by side in one job.  (Several exact distinct counts in one aggregate
    would instead copy every row once per column.)  A global aggregate yields
    its row even for an empty table, giving zeros.
    """
    return reduce(DataFrame.unionByName,
                  [_profile_one_column(df, table_name, name) for name in df.columns])


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Column profiles of several tables, stacked."""
    return reduce(DataFrame.unionByName,
                  [column_profile(df, name) for name, df in tables.items()])
