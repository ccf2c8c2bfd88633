"""Joins of a large fact table to a keyed dimension that survive hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key holding at least 1/HOT_KEY_LIMIT of the fact rows is joined by
# broadcast.  At most HOT_KEY_LIMIT keys can qualify, so the broadcast side
# has a size bound that does not grow with the data.
HOT_KEY_LIMIT = 1000


def hot_keys(rows: DataFrame, key: str, limit: int = HOT_KEY_LIMIT) -> DataFrame:
    """Non-null keys holding at least 1/``limit`` of the rows (<= limit keys).

    Only the key column is read and counted with a partial aggregate, so the
    cost is one narrow scan.  ``rows`` may be the raw input of a derived
    table (say, before copies are removed): a key that is hot in the
    derived table is hot in its input too, unless copies of other keys
    swamp the input.
    """
    keys = rows.select(key)
    total = keys.select(F.count(F.lit(1))).scalar()
    counts = keys.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") * F.lit(limit) >= total).select(key)


def join_splitting_hot_keys(fact: DataFrame, dim: DataFrame, key: str,
                            how: str = "inner", limit: int = HOT_KEY_LIMIT,
                            hot: DataFrame | None = None) -> DataFrame:
    """``fact`` joined to ``dim`` on ``key`` (unique in ``dim``), inner or left.

    Rows of hot keys meet their dimension rows through a broadcast of at
    most ``limit`` dimension rows, so they never pass through the shuffle;
    the remaining rows take an ordinary shuffled join in which no key holds
    more than about 1/``limit`` of the rows.  Rows without a key match nothing
    and are not shuffled either; a left join picks them together with those of
    hot keys, in one pass over ``fact``.  ``hot`` is a result of
    ``hot_keys`` (computed from ``fact`` when not given); its size bound is
    what makes the broadcasts safe.  The result is the plain join's,
    whichever keys are called hot.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    hot = F.broadcast(hot if hot is not None else hot_keys(fact, key, limit))
    hot_dim = F.broadcast(dim.join(hot, key, "left_semi"))
    named = fact.where(F.col(key).isNotNull())
    apart = (named.join(hot, key, "left_semi") if how == "inner"
             else fact.where(F.col(key).isNull() | F.col(key).isin(hot)))
    cold_rows = named.join(hot, key, "left_anti").join(dim, key, how)
    return apart.join(hot_dim, key, how).unionByName(cold_rows)
