"""Money expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(price: Column) -> Column:
    """A price in currency units as whole cents (bigint).

    ``price * 100`` rounded to the nearest integer with halves going away
    from zero (Spark's ``round`` is HALF_UP on the decimal value), so the
    sums built on it are exact integers whatever the addition order.
    A null price stays null and therefore adds nothing to a ``sum``.  So does a
    price that is no amount: NaN, infinite or beyond what a bigint holds.
    """
    return F.round(price * 100).try_cast("bigint")


def cent_total(price: Column) -> Column:
    """Aggregate: sum of the cents of ``price``; null when every price is null."""
    return F.sum(cents(price))
