"""The order table through time: which version of an order stood from which delivery
to which, kept as a table that takes in further deliveries, and the order book after
each delivery.

A delivery replaces all rows standing for the order keys it holds.  A row that it
repeats goes on standing; other keys stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import cents
from ..operators import distinct_rows
from ..session import scratch_path
from ..sources import RAW_ORDERS, read_if_exists, read_table, write_table
from .common import SQL_CENTS

ORDER_COLUMNS = RAW_ORDERS.fieldNames()
HISTORY_COLUMNS = [*ORDER_COLUMNS, "valid_from", "valid_to"]
HISTORY_SCHEMA = ", ".join([f"{field.name} {field.dataType.simpleString()}" for field in RAW_ORDERS.fields]
                           + ["valid_from bigint", "valid_to bigint"])
# Stands for the first delivery where one number is needed; later ones are higher.
FIRST_DELIVERY = -(1 << 63)

_SQL_NUMBERED = """
SELECT DISTINCT *, coalesce(d_delivery, -1) AS n FROM (
  SELECT *, CAST(NULL AS BIGINT) AS d_delivery FROM raw_orders
  UNION ALL BY NAME SELECT * FROM raw_redeliveries)
"""

ORDER_HISTORY_SQL = f"""
WITH a AS (SELECT *, dense_rank() OVER (ORDER BY {", ".join(ORDER_COLUMNS)}) AS v FROM ({_SQL_NUMBERED})),
k AS (SELECT o_orderkey, n, lag(n) OVER (PARTITION BY o_orderkey ORDER BY n) AS before
      FROM (SELECT DISTINCT o_orderkey, n FROM a)),
lacks AS (SELECT v, k.n FROM (SELECT DISTINCT o_orderkey, v FROM a) x JOIN k USING (o_orderkey)
          WHERE NOT EXISTS (SELECT 1 FROM a b WHERE b.v = x.v AND b.n = k.n)),
starts AS (SELECT a.* FROM a JOIN k ON k.o_orderkey = a.o_orderkey AND k.n = a.n
           WHERE NOT EXISTS (SELECT 1 FROM a b WHERE b.v = a.v AND b.n = k.before))
SELECT {", ".join(f"s.{name}" for name in ORDER_COLUMNS)}, s.d_delivery AS valid_from, min(lacks.n) AS valid_to
FROM starts s LEFT JOIN lacks ON lacks.v = s.v AND lacks.n > s.n
GROUP BY {", ".join(f"s.{name}" for name in ORDER_COLUMNS)}, s.d_delivery
"""


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``rows`` whose ``o_orderkey`` is among ``keys``, those with another one and those
    with none.

    The first two read the same rows, so a plan that needs both shuffles them once.
    """
    keyed = rows.where(F.col("o_orderkey").isNotNull())
    return (keyed.join(keys, "o_orderkey", "left_semi"), keyed.join(keys, "o_orderkey", "left_anti"),
            rows.where(F.col("o_orderkey").isNull()))


def build_history(raw_orders: DataFrame, redeliveries: DataFrame) -> DataFrame:
    """One row per version of an order and unbroken stretch of deliveries in which it
    stood: the order columns, ``valid_from`` (null: the first delivery) and
    ``valid_to``, the delivery that replaced it (null: it stands).

    Only keys that were delivered again are put in order; both parts of the first
    delivery come from one shuffle by key.
    """
    again = redeliveries.select("o_orderkey").distinct()
    none = F.lit(None).cast("bigint")
    replaced, others, keyless = split_by_keys(raw_orders, again)
    untouched = (distinct_rows(others).unionByName(distinct_rows(keyless))
                 .withColumns({"valid_from": none, "valid_to": none}))
    delivered = distinct_rows(replaced.withColumn("d_delivery", none).unionByName(redeliveries))
    # ``step`` counts the deliveries of the row's key; unbroken stretches of one version
    # have a constant distance between it and the number of the version's own row.
    by_key = Window.partitionBy("o_orderkey")
    steps = delivered.withColumn("step", F.dense_rank().over(
        by_key.orderBy(F.col("d_delivery").asc_nulls_first())))
    placed = steps.withColumn("next", F.max("d_delivery").over(by_key.orderBy("step").rangeBetween(1, 1)))
    stretch = F.col("step") - F.row_number().over(Window.partitionBy(*ORDER_COLUMNS).orderBy("step"))
    stood = placed.withColumn("stretch", stretch).groupBy(*ORDER_COLUMNS, "stretch").agg(
        F.min_by("d_delivery", "step").alias("valid_from"), F.max_by("next", "step").alias("valid_to"))
    return untouched.select(HISTORY_COLUMNS).unionByName(stood.select(HISTORY_COLUMNS))


def write_history(history: DataFrame, path: str, delivery: int = FIRST_DELIVERY) -> None:
    """Store a history that is complete up to ``delivery`` as a new table at ``path``.

    Rows that no longer stand never change and are only added to; the standing ones
    are stored anew with every delivery, in a folder of its own.
    """
    ended = F.col("valid_to").isNotNull()
    write_table(history.where(ended), f"{path}/ended/up_to={delivery}")
    write_table(history.where(~ended), f"{path}/standing/up_to={delivery}")


def _newest(spark: SparkSession, path: str) -> tuple[DataFrame, int | None]:
    standing = read_if_exists(spark, f"{path}/standing", f"{HISTORY_SCHEMA}, up_to bigint")
    return standing, standing.agg(F.max("up_to")).first()[0]


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history stored at ``path``, up to the last delivery taken in completely."""
    standing, newest = _newest(spark, path)
    ended = read_if_exists(spark, f"{path}/ended", f"{HISTORY_SCHEMA}, up_to bigint")
    return (standing.where(F.col("up_to") == newest)
            .unionByName(ended.where(F.col("up_to") <= newest)).select(HISTORY_COLUMNS))


def take_delivery(spark: SparkSession, path: str, orders: DataFrame, delivery: int) -> None:
    """Take the rows of a further ``delivery`` into the history stored at ``path``.

    Readers see the old state until the new standing rows are complete.  After a
    failure the same call can be repeated.
    """
    standing, newest = _newest(spark, path)
    if newest is None or delivery <= newest:
        raise ValueError(f"delivery {delivery} doesn't come after what {path} holds: {newest}")
    standing = standing.where(F.col("up_to") == newest).select(*ORDER_COLUMNS, "valid_from")
    replaced, others, keyless = split_by_keys(standing, orders.select("o_orderkey").distinct())
    met = (replaced.withColumn("old", F.lit(True))
           .unionByName(distinct_rows(orders.select(ORDER_COLUMNS)).withColumn("old", F.lit(False)),
                        allowMissingColumns=True)
           .groupBy(*ORDER_COLUMNS).agg(
               F.bool_or("old").alias("stood"), F.bool_and("old").alias("ends"),
               F.max("valid_from").alias("valid_from")))
    number = F.lit(delivery).cast("bigint")
    merged = met.select(*ORDER_COLUMNS,
                        F.when(F.col("stood"), F.col("valid_from")).otherwise(number).alias("valid_from"),
                        F.when(F.col("ends"), number).alias("valid_to"))
    ended = F.col("valid_to").isNotNull()
    write_table(merged.where(ended), f"{path}/ended/up_to={delivery}", mode="overwrite")
    write_table(others.unionByName(keyless).withColumn("valid_to", F.lit(None).cast("bigint"))
                .unionByName(merged.where(~ended)), f"{path}/standing/up_to={delivery}", mode="overwrite")


def order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every order with the deliveries between which it stood.

    The history up to the last delivery but one is built at once and stored in a
    fresh folder below the checkpoint root; the last delivery is taken into it.
    """
    path = scratch_path(spark, "order_history")
    raw_orders = read_table(spark, tables_dir, "raw_orders")
    redeliveries = read_table(spark, tables_dir, "raw_redeliveries")
    last = redeliveries.agg(F.max("d_delivery")).first()[0]
    write_history(build_history(raw_orders, redeliveries.where(F.col("d_delivery") < F.lit(last))), path)
    if last is not None:
        take_delivery(spark, path, redeliveries.where(F.col("d_delivery") == last), last)
    return read_history(spark, path)


ORDER_BOOK_BY_DELIVERY_SQL = f"""
WITH a AS ({_SQL_NUMBERED}), d AS (SELECT DISTINCT d_delivery AS upto, n AS upto_n FROM a),
t AS (SELECT upto, o_orderstatus, {SQL_CENTS} AS c FROM d JOIN a ON n <= upto_n
      QUALIFY n = max(n) OVER (PARTITION BY upto_n, o_orderkey))
SELECT upto AS d_delivery, o_orderstatus, count(*) AS n_orders, CAST(sum(c) AS BIGINT) AS total_cents
FROM t GROUP BY ALL
"""


def book_after_deliveries(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Orders and cents per status after each of ``deliveries`` (``d_delivery``, null for
    the first), from a history of orders.

    A row enters the book with the delivery that brought it and leaves it with the one
    that replaced it.  These changes are summed per delivery and status; the running
    sums over them, a table as small as the report, give every state of the book.
    """
    numbered = deliveries.distinct().select(
        "d_delivery", (F.row_number().over(Window.orderBy(F.col("d_delivery").asc_nulls_first())) - 1)
        .alias("place"))
    price = cents(F.col("o_totalprice"))
    change = F.explode(F.array(*(F.struct(F.col(name).alias("d_delivery"), F.lit(sign).alias("sign"))
                                 for name, sign in (("valid_from", 1), ("valid_to", -1)))))
    changes = (history.select("o_orderstatus", price.alias("cents"), change.alias("change"))
               .where("change.sign = 1 OR change.d_delivery IS NOT NULL")
               .groupBy("change.d_delivery", "o_orderstatus").agg(
                   F.sum("change.sign").alias("orders"),
                   F.sum(F.when(F.col("cents").isNotNull(), F.col("change.sign"))).alias("priced"),
                   F.sum(F.col("cents") * F.col("change.sign")).alias("cents")))
    placed = changes.join(numbered, changes.d_delivery.eqNullSafe(numbered.d_delivery)).drop("d_delivery")
    running = Window.partitionBy("o_orderstatus").orderBy("place")
    so_far = running.rowsBetween(Window.unboundedPreceding, 0)
    n_deliveries = F.lit(numbered.select(F.count(F.lit(1))).scalar())
    until = F.coalesce(F.lead("place").over(running), n_deliveries) - 1
    states = placed.select(
        "o_orderstatus", F.sum("orders").over(so_far).alias("n_orders"),
        F.sum("priced").over(so_far).alias("priced"), F.sum("cents").over(so_far).alias("cents"),
        F.sequence(F.col("place"), until).alias("places")).where("n_orders > 0")
    return states.withColumn("place", F.explode("places")).join(numbered, "place").select(
        "d_delivery", "o_orderstatus", "n_orders",
        F.when(F.col("priced") > 0, F.col("cents")).alias("total_cents"))


def order_book_by_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and their value per status, as the order table stood after each delivery."""
    raw_orders = read_table(spark, tables_dir, "raw_orders")
    redeliveries = read_table(spark, tables_dir, "raw_redeliveries")
    first = raw_orders.select(F.lit(None).cast("bigint").alias("d_delivery")).limit(1)
    return book_after_deliveries(build_history(raw_orders, redeliveries),
                                 redeliveries.select("d_delivery").unionByName(first))
