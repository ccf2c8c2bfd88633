"""The quarantine of bad orders, kept up to date while order files arrive.

The stream drops exact copies (each distinct order passes once, whatever
batch its copies arrive in) and hands every micro-batch of new orders to
``foreachBatch``.  There the batch is persisted, flagged as distinct and run
through the same rule check as the batch job, hot customer keys included;
the customer keys are read once per stream run and kept persisted; the
batch's quarantine rows and accepted orders are written under
``<out>/quarantine/batch_id=N`` and ``<out>/accepted/batch_id=N``.  A batch
replayed after a failure rewrites its own folders, so with the stream's
checkpoint a restart neither loses nor repeats rows.  Readers read each
table folder whole.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..plans.feed_quality import (QUARANTINE_RAW_ORDERS_SQL, accepted_rows, check_order_rules,
                                  quarantine_rows)
from ..session import keep_stream_state_on_disk, scratch_path
from ..sources import (RAW_ORDERS, drop_copies, read_if_exists, read_parquet_stream, read_table,
                       table_path, with_plain_zero)

QUARANTINE_SCHEMA = "o_orderkey bigint, o_custkey bigint, o_orderstatus string, reason string"

# The stream's final result is the batch quarantine of the whole feed.
QUARANTINE_RAW_ORDERS_STREAM_SQL = QUARANTINE_RAW_ORDERS_SQL


def customer_keys(customers: DataFrame) -> DataFrame:
    """The known customer keys, persisted for reuse by every micro-batch."""
    return customers.select("c_custkey").persist(StorageLevel.MEMORY_AND_DISK)


def check_batch(batch: DataFrame, batch_id: int, customers: DataFrame, out_dir: str) -> None:
    """Check one micro-batch of new distinct orders and store its quarantine
    rows and accepted orders as version ``batch_id`` of both tables."""
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        checked = check_order_rules(batch, customers, already_distinct=True)
        checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            quarantine_rows(checked).write.mode("overwrite").parquet(
                f"{out_dir}/quarantine/batch_id={batch_id}")
            accepted_rows(checked).write.mode("overwrite").parquet(
                f"{out_dir}/accepted/batch_id={batch_id}")
        finally:
            checked.unpersist()
    finally:
        batch.unpersist()


def start_quarantine_stream(spark: SparkSession, orders_source: str, customers: DataFrame,
                            out_dir: str, checkpoint_path: str, available_now: bool = True,
                            max_files_per_trigger: int | None = None,
                            processing_time: str | None = None) -> StreamingQuery:
    """Start checking the orders arriving at ``orders_source`` against the
    feed's rules, writing ``quarantine`` and ``accepted`` under ``out_dir``;
    ``customers`` needs only ``c_custkey`` (see ``customer_keys``).
    Restarting with the same ``checkpoint_path`` carries on where the
    previous run stopped."""
    keep_stream_state_on_disk(spark)
    orders = read_parquet_stream(spark, orders_source, RAW_ORDERS, max_files_per_trigger)
    writer = (drop_copies(with_plain_zero(orders)).writeStream
              .outputMode("append")
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda batch, batch_id: check_batch(batch, batch_id, customers,
                                                                out_dir)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_checked_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """All batches of the ``quarantine`` or ``accepted`` table; empty before
    the first batch."""
    schema = QUARANTINE_SCHEMA if name == "quarantine" else RAW_ORDERS
    return read_if_exists(spark, f"{out_dir}/{name}", schema).drop("batch_id")


def quarantine_raw_orders_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the quarantine stream once over the order feed in ``tables_dir``
    (fresh folders below the checkpoint root) and return its quarantine."""
    run = scratch_path(spark, "quarantine_raw_orders_stream")
    keys = customer_keys(read_table(spark, tables_dir, "raw_customers"))
    try:
        query = start_quarantine_stream(spark, table_path(tables_dir, "raw_orders"), keys,
                                        f"{run}/tables", f"{run}/progress")
        query.awaitTermination()
    finally:
        keys.unpersist()
    return read_checked_table(spark, f"{run}/tables", "quarantine")
