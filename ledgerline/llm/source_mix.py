"""Mix sources to target weights by weighted fair queueing.

Every source queues its documents in shuffled order, up to ``max_repeats`` times
over.  A document's finish time is the tokens queued in its source up to and
including it, divided by the source's target.  Taking documents by finish time
until the total budget is spent serves each source in proportion to its target
at every moment.  All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.scans import default_ranges

from .storage import stored, unused_name

WORDS = r"[^\x20\x09-\x0D]+"
# Each source's shuffled order is cut into so many stretches, summed apart.
STRETCHES = 1 << 12
_SHUFFLE_SEED = 17
# A stretch of the mix that one task sorts holds about so many words at most.
WORDS_PER_TASK = 1 << 24


def _numbered(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` with a 0-based ``position`` in ``order``, counted without bringing
    the rows to one task: only row counts per task are summed in one place."""
    tagged = stored(df.orderBy(*order).withColumn("tag", F.monotonically_increasing_id()),
                    "numbered-rows").withColumn("task", F.shiftright("tag", 33))
    counts = tagged.groupBy("task").count()
    ahead = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("task", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("start"))
    in_task = F.col("tag").bitwiseAND(F.lit((1 << 33) - 1))
    return (tagged.join(F.broadcast(starts), "task")
            .withColumn("position", F.col("start") + in_task).drop("task", "tag", "start"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for a table of ``source`` and ``size``.

    Sources take ``weights`` in turn, in code point order with null last, and
    share the total size by weight.  A target stops at ``max_repeats`` times its
    source's size; what is over is shared again among the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.array(*(F.lit(float(w)) for w in weights))
    sources = stored(_numbered(totals, F.col("source").asc_nulls_last()).select(
        "source", "source_size", (F.col("source_size") * max_repeats).alias("most"),
        F.get(turn, F.col("position") % len(weights)).alias("weight")), "source-weights")
    share = 0.0
    while True:
        full = F.col("most") <= F.col("weight") * share
        row = sources.agg(F.sum("source_size").alias("total"),
                          F.sum(F.when(full, F.col("most"))).alias("fixed"),
                          F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        level = ((row.total or 0) - (row.fixed or 0)) / row.open if row.open else share
        if level <= share:
            break
        share = level
    return sources.select("source", "source_size",
                          F.least(F.col("most"), F.col("weight") * share).alias("target"))


def _words(text: str) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORDS)).cast("bigint")


def _place() -> Column:
    """Where a row stands in its source's shuffled queue, but for rows of one id."""
    return F.xxhash64(F.lit(_SHUFFLE_SEED), "doc_id")


def _queued(sizes: DataFrame) -> DataFrame:
    """``sizes`` with ``ahead``, its source's tokens up to and including the row.

    Sums of fixed stretches of the shuffled order come first, so that a source
    with a large share of all rows is spread over many tasks.
    """
    placed = sizes.withColumn("place", _place()).withColumn(
        "stretch", F.shiftright("place", 52))
    stretches = placed.groupBy("source", "stretch").agg(F.sum("size").alias("sum"))
    before = (Window.partitionBy("source").orderBy("stretch")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = stretches.select(F.col("source").alias("k"), F.col("stretch").alias("s"),
                              F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("start"))
    within = (Window.partitionBy("source", "stretch").orderBy("place", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, 0))
    return (placed.withColumn("in_stretch", F.sum("size").over(within))
            .join(starts, F.col("source").eqNullSafe(F.col("k")) & (F.col("stretch") == F.col("s")))
            .withColumn("ahead", F.col("start") + F.col("in_stretch"))
            .drop("k", "s", "start", "in_stretch", "place", "stretch"))


def _finish(repeat: int | Column) -> Column:
    """When the fair queue has served the row for the ``repeat``-th time."""
    return (F.col("source_size") * (repeat - 1) + F.col("ahead")) / F.col("target")


def _closing_time(queue: DataFrame, budget: int, max_repeats: int) -> float:
    """The last finish time at which the documents taken still fit the budget.

    The finish times are range-sorted over all tasks; one sum per task finds the
    task in which the budget runs out, and only its rows are summed one by one.
    """
    times = F.explode(F.array(*(_finish(r) for r in range(1, max_repeats + 1))))
    ordered = stored(queue.where("size > 0").select("size", times.alias("finish"))
                     .orderBy("finish").withColumn("task", F.spark_partition_id()), "mix-order")
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = ordered.groupBy("task").agg(F.sum("size").alias("sum"), F.max("finish").alias("last"))
    full = (tasks.select("task", "sum", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("start"),
                         F.coalesce(F.max("last").over(before), F.lit(0.0)).alias("reached"))
            .where(F.col("start") + F.col("sum") > budget).orderBy("task").first())
    if full is None:
        return float("inf")
    running = F.sum("size").over(Window.orderBy("finish")) + full.start
    fits = (ordered.where(F.col("task") == full.task).select("finish", running.alias("running"))
            .where(F.col("running") <= budget).agg(F.max("finish")).first()[0])
    return full.reached if fits is None else fits


def _fair_queue(docs: DataFrame, weights: tuple[float, ...],
                max_repeats: int) -> tuple[DataFrame, int, float]:
    """Every row of ``docs`` with its place in its source's queue, the words to take,
    and the finish time at which they are taken."""
    sizes = stored(docs.select("doc_id", "source", _words("text").alias("size")), "document-sizes")
    targets = source_targets(sizes, weights, max_repeats).withColumnRenamed("source", "of_source")
    queue = stored(_queued(sizes).join(targets, F.col("source").eqNullSafe(F.col("of_source"))),
                   "source-queues")
    budget = sizes.agg(F.sum("size")).first()[0] or 0
    return queue, budget, _closing_time(queue, budget, max_repeats)


def mixed_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3),
                  max_repeats: int = 3) -> DataFrame:
    """How often the mix takes each row of ``docs``.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size`` and
    ``target`` (both of its source), ``repeats`` (0 to ``max_repeats``) and
    ``finish``, the time at which the row is first taken.  The total budget is
    the size of all documents.  The same rows always give the same mix.  Null
    and wordless texts have size 0 and are never taken; rows without a source
    are a source of their own; only ``doc_id``, ``text`` and ``source`` are read.
    """
    queue, _, closing = _fair_queue(docs, weights, max_repeats)
    taken = [F.when(_finish(r) <= closing, 1).otherwise(0) for r in range(1, max_repeats + 1)]
    served = F.col("size") > 0
    return queue.select("doc_id", "source", "size", "source_size", "target",
                        F.when(served, sum(taken[1:], taken[0])).otherwise(0).alias("repeats"),
                        F.when(served, _finish(1)).alias("finish"))


def _marks(queue: DataFrame, closing: float, max_repeats: int, tasks: int) -> DataFrame:
    """Where each source's queue passes from one stretch of the mix to the next.

    The mix takes as many words in any two equal spans of time, so ``tasks`` equal
    spans cut it evenly.  Per source and turn through its queue, ``marks`` lists the
    spans with the last row in each and the words queued ahead of the first.
    """
    turn = F.explode(F.sequence(F.lit(1), F.lit(max_repeats)))
    times = (queue.where("size > 0").withColumn("turn", turn)
             .withColumn("finish", _finish(F.col("turn"))).where(F.col("finish") <= closing))
    span = F.least(F.lit(tasks - 1), F.floor(F.col("finish") * tasks)).cast("int")
    ends = times.groupBy("source", "turn", "source_size", "target", span.alias("span")).agg(
        F.max(F.struct(_place().alias("place"), "doc_id", "size")).alias("last"),
        F.min(F.col("ahead") - F.col("size")).alias("start"))
    return ends.groupBy(F.col("source").alias("of_source"), "turn", "source_size", "target").agg(
        F.array_sort(F.collect_list(F.struct("last", "span", "start"))).alias("marks"))


def _first_reached(marks: Column, row: Column, most: int) -> Column:
    """The first of up to ``most`` ordered ``marks`` whose last row isn't before ``row``
    (null if all are), by halving steps."""
    steps = F.array(*(F.lit(1 << bit) for bit in reversed(range(most.bit_length()))))
    before = F.aggregate(steps, F.lit(0), lambda passed, step: passed + F.when(
        F.get(marks, passed + step - 1)["last"] < row, step).otherwise(0))
    return F.get(marks, before)


def take_mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3),
             max_repeats: int = 3) -> DataFrame:
    """The rows of ``docs`` as the mix takes them, repeats included, in the order
    of their finish times.

    A row's source and id tell the stretch of the mix that it belongs to, so every
    text moves once, straight to the task that sorts this stretch.
    """
    queue, budget, closing = _fair_queue(docs, weights, max_repeats)
    tasks = max(default_ranges(docs.sparkSession), -(-budget // WORDS_PER_TASK))
    marks = stored(_marks(queue, closing, max_repeats, tasks), "mix-stretches")
    own = {name: unused_name(docs, f"mix_{name}") for name in ("row", "mark", "at")}
    row, mark = F.col(own["row"]), F.col(own["mark"])
    has_words = F.regexp_like(F.coalesce("text", F.lit("")), F.lit(WORDS))
    key = F.struct(_place().alias("place"), "doc_id", _words("text").alias("size"))
    found = (docs.where(has_words).withColumn(own["row"], key).alias("d")
             .join(marks.alias("m"), F.col("d.source").eqNullSafe(F.col("m.of_source")))
             .select("d.*", F.struct("m.turn", "m.source_size", "m.target",
                                     _first_reached(F.col("m.marks"), row, tasks).alias("of")).alias(own["mark"]))
             .where(mark["of"].isNotNull()))
    queued = (Window.partitionBy(mark["of"]["span"], "source", mark["turn"]).orderBy(row)
              .rowsBetween(Window.unboundedPreceding, 0))
    ahead = mark["of"]["start"] + F.sum(row["size"]).over(queued)
    finish = (mark["source_size"] * (mark["turn"] - 1) + ahead) / mark["target"]
    return (found.repartitionById(tasks, mark["of"]["span"]).withColumn(own["at"], finish)
            .sortWithinPartitions(own["at"]).select(*docs.columns))
