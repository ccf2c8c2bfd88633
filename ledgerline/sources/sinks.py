"""Write job results as Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a Parquet table at ``path`` and return the path.

    The default mode refuses to replace an existing table; pass
    ``mode="overwrite"`` to rebuild one on purpose.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_reload(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the table as read back.

    Reading the written table starts a fresh lineage, so later stages (and
    retries after a lost executor) start from the stored files instead of
    recomputing the upstream shuffles.
    """
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)
