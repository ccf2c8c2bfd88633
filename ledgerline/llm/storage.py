"""Keep intermediate tables where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.session import scratch_path
from ledgerline.sources.sinks import write_and_reload


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet below ``spark.checkpoint.dir`` and read back.

    Later steps start from the files, so several of them can share one costly
    computation and a lost executor never forces it to run again.
    """
    spark = df.sparkSession
    return write_and_reload(spark, df, scratch_path(spark, purpose))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
