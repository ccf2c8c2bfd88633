"""Number of tasks that keeps each task's share of a feed small."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows of a feed that one task sorts, joins and compares.
ROWS_PER_TASK = 300_000


def tasks_for(rows: DataFrame) -> int:
    """How many partitions to shuffle ``rows`` into, so that each gets about
    ``ROWS_PER_TASK`` of them at any size of the table.

    ``rows`` should be a stored table, whose rows are counted without reading them.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))
