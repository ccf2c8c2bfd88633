"""Pieces of each item on open orders, kept up to date while orders, later deliveries
and order lines arrive apart.

The three folders are read as one stream of events per order key.  The stream's state
holds, per key, whether its latest delivery is open and the key's distinct lines; each
micro-batch emits the keys that changed.  ``foreachBatch`` stores what those keys now
add to the backlog (``<result>/changes/batch_id=N``), finds what they added before and
moves the totals by the difference (``<result>/totals/batch_id=N``).  A batch that is
replayed after a failure reads the same earlier versions and rewrites the same folders,
so together with the stream's checkpoint a restart neither loses nor double counts rows.
Readers take the newest totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import is_open
from ..session import keep_stream_state_on_disk, scratch_path
from ..sources import (RAW_ORDER_LINES, RAW_ORDERS, RAW_REDELIVERIES, read_if_exists,
                       read_parquet_stream, table_path)

RESULT_SCHEMA = "l_item string, n_orders bigint, n_pieces bigint"
CHANGES_SCHEMA = "o_orderkey bigint, items array<struct<l_item:string,n_pieces:bigint>>, batch_id bigint"
# Stands for the delivery of the first order table; later ones are higher.
FIRST_DELIVERY = -(1 << 63)

ITEM_BACKLOG_STREAM_SQL = """
WITH a AS (SELECT o_orderkey, o_orderstatus, NULL AS d_delivery FROM raw_orders
           UNION ALL BY NAME SELECT o_orderkey, o_orderstatus, d_delivery FROM raw_redeliveries),
o AS (SELECT DISTINCT o_orderkey FROM (
        SELECT * FROM a QUALIFY d_delivery IS NOT DISTINCT FROM max(d_delivery) OVER (PARTITION BY o_orderkey))
      WHERE o_orderstatus = 'O')
SELECT l_item, count(DISTINCT l_orderkey) AS n_orders, CAST(sum(coalesce(l_quantity, 0)) AS BIGINT) AS n_pieces
FROM (SELECT DISTINCT * FROM raw_order_lines) JOIN o ON o_orderkey = l_orderkey
GROUP BY l_item
"""


def order_states(orders: DataFrame, redeliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order key: its ``latest`` delivery, with whether any of its rows is open, and
    the set of its ``lines``.  Works on streams and on tables."""
    status = F.coalesce(is_open(F.col("o_orderstatus")), F.lit(False)).alias("is_open")

    def of_delivery(number: Column) -> Column:
        return F.struct(number.cast("bigint").alias("delivery"), status).alias("delivered")

    line = F.struct("l_linenumber", "l_item", "l_quantity", (F.col("l_price") + F.lit(0.0)).alias("l_price"))
    events = (orders.select("o_orderkey", of_delivery(F.lit(FIRST_DELIVERY)))
              .unionByName(redeliveries.select("o_orderkey", of_delivery(F.col("d_delivery"))))
              .unionByName(lines.select(F.col("l_orderkey").alias("o_orderkey"), line.alias("line")),
                           allowMissingColumns=True))
    return events.groupBy("o_orderkey").agg(F.max("delivered").alias("latest"),
                                            F.collect_set("line").alias("lines"))


def backlog_of_orders(states: DataFrame) -> DataFrame:
    """What each order adds to the backlog: its ``items`` with their pieces, none unless it
    is open.  Orders that can't ever have added anything are left out."""
    is_open_now = F.col("latest.is_open")
    relevant = states.where(is_open_now | (F.col("latest.delivery") > FIRST_DELIVERY))
    items = F.array_distinct(F.transform("lines", lambda line: line["l_item"]))

    def pieces(item: Column) -> Column:
        return F.aggregate(F.filter("lines", lambda line: line["l_item"].eqNullSafe(item)),
                           F.lit(0).cast("bigint"),
                           lambda total, line: total + F.coalesce(line["l_quantity"], F.lit(0)))

    counted = F.transform(items, lambda item: F.struct(item.alias("l_item"), pieces(item).alias("n_pieces")))
    return relevant.select("o_orderkey", F.when(is_open_now, counted).otherwise(F.array()).alias("items"))


def _item_totals(changes: DataFrame, sign: int) -> DataFrame:
    return changes.select(F.explode("items").alias("item")).select(
        "item.l_item", F.lit(sign).alias("n_orders"), (F.col("item.n_pieces") * sign).alias("n_pieces"))


def fold_batch_into_backlog(spark: SparkSession, states: DataFrame, batch_id: int, path: str) -> None:
    """Move the totals at ``path`` by what the orders of one micro-batch add now and no
    longer add, and store them as version ``batch_id`` (rewritten whole on a replay)."""
    backlog_of_orders(states).write.mode("overwrite").parquet(f"{path}/changes/batch_id={batch_id}")
    changes = spark.read.schema(CHANGES_SCHEMA).parquet(f"{path}/changes")
    now = changes.where(F.col("batch_id") == batch_id)
    before = (changes.where(F.col("batch_id") < batch_id).join(now.select("o_orderkey"), "o_orderkey", "left_semi")
              .groupBy("o_orderkey").agg(F.max_by("items", "batch_id").alias("items")))
    rows = _item_totals(now, 1).unionByName(_item_totals(before, -1))
    if batch_id > 0:
        rows = rows.unionByName(spark.read.schema(RESULT_SCHEMA).parquet(f"{path}/totals/batch_id={batch_id - 1}"))
    totals = rows.groupBy("l_item").agg(*(F.sum(name).cast("bigint").alias(name)
                                          for name in ("n_orders", "n_pieces")))
    totals.where("n_orders > 0").write.mode("overwrite").parquet(f"{path}/totals/batch_id={batch_id}")


def read_item_backlog(spark: SparkSession, path: str) -> DataFrame:
    """The newest totals; empty before the stream's first batch."""
    versions = read_if_exists(spark, f"{path}/totals", f"{RESULT_SCHEMA}, batch_id bigint")
    newest = versions.agg(F.max("batch_id")).first()[0]
    return versions.where(F.col("batch_id") == newest).drop("batch_id")


def start_item_backlog_stream(spark: SparkSession, orders_source: str, redeliveries_source: str,
                              lines_source: str, path: str, checkpoint_path: str,
                              available_now: bool = True, max_files_per_trigger: int | None = None,
                              processing_time: str | None = None) -> StreamingQuery:
    """Start the stream over the three sources (Parquet files or folders that new files
    land in), keeping its versioned result at ``path``.  Restarting with the same
    ``checkpoint_path`` carries on where the previous run stopped.

    ``available_now`` processes what has arrived and stops; otherwise the query keeps
    running, triggering every ``processing_time``.
    """
    keep_stream_state_on_disk(spark)
    sources = [read_parquet_stream(spark, source, schema, max_files_per_trigger)
               for source, schema in ((orders_source, RAW_ORDERS), (redeliveries_source, RAW_REDELIVERIES),
                                      (lines_source, RAW_ORDER_LINES))]

    def fold(batch: DataFrame, batch_id: int) -> None:
        fold_batch_into_backlog(spark, batch, batch_id, path)

    writer = (order_states(*sources).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_path).foreachBatch(fold))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def item_backlog_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the stream once over the tables in ``tables_dir`` (fresh progress and result
    folders below the checkpoint root), then return the totals it wrote."""
    run = scratch_path(spark, "item_backlog_stream")
    start_item_backlog_stream(
        spark, *(table_path(tables_dir, name) for name in ("raw_orders", "raw_redeliveries", "raw_order_lines")),
        f"{run}/backlog", f"{run}/progress").awaitTermination()
    return read_item_backlog(spark, f"{run}/backlog")
