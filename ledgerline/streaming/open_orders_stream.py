"""Open-order count and cents per conformed segment, kept up to date while
raw order files keep arriving.

The stream reads the order folder with the declared schema, keeps only open
orders that name a customer and drops exact copies: the dedupe state holds
a digest of each distinct open order, spread over the state-store partitions by a
hash of the whole row, and each micro-batch emits only orders never seen
before.  ``foreachBatch`` then folds those new orders per customer, looks up
the customers' conformed segments and adds the per-segment counts and cents
to the previous totals.  Inside ``foreachBatch`` the batch is an ordinary
DataFrame, so adaptive execution sees its real size: a small batch of
per-customer rows is broadcast against the customer lookup (scanned, never
shuffled), a large one falls back to a shuffled join.  The lookup (customer
key and conformed segment) is built once when the stream starts and kept
persisted in memory and on disk (recomputed from the customer table if an
executor is lost), so batches neither re-read the customer files nor redo
the conforming; restart the stream to pick up changed customers.

The totals are a small table versioned by batch id
(``<totals>/batch_id=N``).  A batch that is replayed after a failure reads
the same previous version and rewrites the same folder, so together with the
stream's checkpoint (offsets and dedupe state) a restart neither loses nor
double counts orders.  A batch whose previous version is gone fails instead
of counting from zero.  Readers take the newest version.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import is_open
from ..plans.common import (SQL_CENT_TOTAL, SQL_SEGMENT, customer_segments, fold_totals,
                            order_totals)
from ..session import keep_stream_state_on_disk, scratch_path
from ..sources import (RAW_ORDERS, drop_copies, read_if_exists, read_parquet_stream, read_table, table_path,
                       with_plain_zero)

RESULT_SCHEMA = "segment string, n_orders bigint, total_cents bigint"
_VERSIONED_SCHEMA = RESULT_SCHEMA + ", batch_id bigint"

OPEN_ORDERS_BY_SEGMENT_STREAM_SQL = f"""
SELECT {SQL_SEGMENT} AS segment,
       count(*) AS n_orders,
       {SQL_CENT_TOTAL} AS total_cents
FROM (SELECT DISTINCT * FROM raw_orders) o
JOIN raw_customers c ON c.c_custkey = o.o_custkey
WHERE o.o_orderstatus = 'O'
GROUP BY 1
"""


def new_open_orders(orders: DataFrame) -> DataFrame:
    """Open orders naming a customer, each distinct row once.  On a stream
    this is the stateful dedupe; each micro-batch holds only new orders."""
    return drop_copies(with_plain_zero(orders).where(
        is_open(F.col("o_orderstatus")) & F.col("o_custkey").isNotNull()))


def segment_lookup(customers: DataFrame) -> DataFrame:
    """``o_custkey`` -> conformed ``segment``, persisted for reuse by every
    micro-batch (memory first, spilling to disk)."""
    return customer_segments(customers, conformed=True).persist(StorageLevel.MEMORY_AND_DISK)


def segment_totals_of(orders: DataFrame, segments: DataFrame) -> DataFrame:
    """Counts and cents per segment of distinct open ``orders``, given the
    ``o_custkey`` -> ``segment`` lookup; orders fold per customer first."""
    per_customer = order_totals(orders, ["o_custkey"])
    return fold_totals(per_customer.join(segments, "o_custkey"), ["segment"])


def read_stream_result(spark: SparkSession, totals_path: str) -> DataFrame:
    """The newest totals version; empty before the stream's first batch."""
    versions = read_if_exists(spark, totals_path, _VERSIONED_SCHEMA)
    newest = versions.select(F.max("batch_id")).scalar()
    return versions.where(F.col("batch_id") == newest).drop("batch_id")


def fold_batch_into_totals(spark: SparkSession, batch: DataFrame, batch_id: int,
                           segments: DataFrame, totals_path: str) -> None:
    """Add one micro-batch of new distinct open orders to the totals and
    store the sums as version ``batch_id`` (rewritten whole on a replay)."""
    totals = segment_totals_of(batch, segments)
    if batch_id > 0:
        previous = spark.read.schema(RESULT_SCHEMA).parquet(f"{totals_path}/batch_id={batch_id - 1}")
        totals = fold_totals(previous.unionByName(totals), ["segment"])
    totals.coalesce(1).write.mode("overwrite").parquet(f"{totals_path}/batch_id={batch_id}")


def start_open_order_stream(spark: SparkSession, orders_source: str, segments: DataFrame,
                            totals_path: str, checkpoint_path: str,
                            available_now: bool = True,
                            max_files_per_trigger: int | None = None,
                            processing_time: str | None = None) -> StreamingQuery:
    """Start the stream over ``orders_source`` (a Parquet file or a folder
    that new files land in), keeping versioned totals at ``totals_path``.
    ``segments`` is the customer lookup from ``segment_lookup``.  Restarting
    with the same ``checkpoint_path`` carries on where the previous run
    stopped.

    ``available_now`` processes what has arrived and stops; otherwise the
    query keeps running, triggering every ``processing_time``.
    """
    keep_stream_state_on_disk(spark)
    orders = read_parquet_stream(spark, orders_source, RAW_ORDERS, max_files_per_trigger)

    def fold(batch: DataFrame, batch_id: int) -> None:
        fold_batch_into_totals(spark, batch, batch_id, segments, totals_path)

    writer = (new_open_orders(orders).writeStream
              .outputMode("append")
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(fold))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def open_orders_by_segment_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the stream once over the order feed in ``tables_dir`` (fresh
    progress and totals folders below the checkpoint root), then return the
    totals it wrote."""
    run = scratch_path(spark, "open_orders_by_segment_stream")
    segments = segment_lookup(read_table(spark, tables_dir, "raw_customers"))
    try:
        query = start_open_order_stream(spark, table_path(tables_dir, "raw_orders"), segments,
                                        f"{run}/totals", f"{run}/progress")
        query.awaitTermination()
    finally:
        segments.unpersist()
    return read_stream_result(spark, f"{run}/totals")
