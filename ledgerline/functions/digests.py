"""Digests that stand for whole rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_digest(names: list[str]) -> dict[str, Column]:
    """Two columns with a 128-bit digest of the columns ``names``.  Hashes skip nulls,
    so the digest also covers which columns are null."""
    nulls = F.concat(*(F.when(F.col(name).isNull(), "1").otherwise("0") for name in names))
    return {f"_digest_{seed}": F.xxhash64(F.lit(seed), nulls, *names) for seed in (1, 2)}
