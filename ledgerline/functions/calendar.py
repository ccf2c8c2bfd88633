"""Calendar expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(ts: Column) -> Column:
    """The first day (a date) of the calendar month of ``ts``."""
    return F.trunc(F.to_date(ts), "month")


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end`` as an int (partial days dropped)."""
    return F.timestamp_diff("DAY", start, end).cast("int")
