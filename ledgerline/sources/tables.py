"""Read the order and customer tables from a caller-supplied folder.

A table ``name`` lives at ``<tables_dir>/<name>.parquet``, which may be a
single Parquet file or a folder of part files.  Known tables are read with
their declared schema; only the columns a plan touches are scanned because
Catalyst prunes the rest and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Where table ``name`` lives in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read one table, with its declared schema when it has one."""
    schema = schema or TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_if_exists(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``, empty when nothing is there yet.  Any
    other failure to read it is an error."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_raw_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw order feed, copies included."""
    return read_table(spark, tables_dir, "raw_orders")


def read_raw_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw customer feed (one row per customer key)."""
    return read_table(spark, tables_dir, "raw_customers")


def read_raw_nations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nation dimension."""
    return read_table(spark, tables_dir, "raw_nations")
