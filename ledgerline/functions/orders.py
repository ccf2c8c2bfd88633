"""Predicates over the order feed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order status codes the feed may carry: finished, open, partly shipped.
ORDER_STATUSES = ("F", "O", "P")
OPEN_STATUS = "O"


def is_open(status: Column) -> Column:
    """The exact open code; other text or padding is false and null is null.

    Kept a plain equality so that, used in a filter, it reaches the Parquet
    reader as a pushed-down predicate (a null status is dropped there too).
    """
    return status == F.lit(OPEN_STATUS)
