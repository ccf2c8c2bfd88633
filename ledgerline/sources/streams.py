"""File-stream sources with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions import row_digest


def stream_source_pattern(path: str) -> str:
    """Turn a table path into a pattern Spark's file stream can watch.

    The path becomes a one-name glob (``parent/{name}``).  The file source
    refuses a bare file path, but a glob works both for a single Parquet
    file and for a folder that new part files keep landing in, on any
    Hadoop file system.
    """
    trimmed = path.rstrip("/")
    parent, _, name = trimmed.rpartition("/")
    if not name or "{" in name or "*" in name:
        return trimmed
    return f"{parent}/{{{name}}}"


def read_parquet_stream(spark: SparkSession, path: str, schema: StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet files at ``path`` read with ``schema``,
    optionally at most ``max_files_per_trigger`` new files per micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_source_pattern(path))


def drop_copies(rows: DataFrame) -> DataFrame:
    """``rows`` of a stream without those seen before, equal in every column.

    The stream's state keeps a 128-bit digest of every row instead of the row.
    """
    digest = row_digest(rows.columns)
    return rows.withColumns(digest).dropDuplicates(list(digest)).drop(*digest)


def with_plain_zero(orders: DataFrame) -> DataFrame:
    """``orders`` with -0.0 prices as 0.0.  Grouping treats the two as equal, but a
    stream that drops copies would keep both copies of such an order."""
    return orders.withColumn("o_totalprice", F.col("o_totalprice") + F.lit(0.0))
