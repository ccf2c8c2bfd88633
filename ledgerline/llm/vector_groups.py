"""Near-duplicate vectors through randomly rotated binary codes.

A vector's code is the signs of its coordinates after random rotations.  Stretches
of the code serve as keys under which similar vectors meet.  For each pair that
meets, one vector and the other's code, with the correction factors stored beside
it, give an unbiased estimate of their cosine and a bound on its error.  Only
pairs that the bound can't rule out are computed exactly.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .storage import stored

# Rotations whose codes are kept for estimates, and standard errors to allow.
ROTATIONS = 4
ERRORS = 5.0
# Chance that a pair just at the threshold meets under no key.
MISS = 1e-5
_TOGETHER = 4096


@lru_cache(maxsize=256)
def rotation(dimension: int, number: int) -> np.ndarray:
    """The ``number``-th random rotation of ``dimension`` coordinates."""
    q, r = np.linalg.qr(np.random.default_rng([dimension, number]).normal(size=(dimension,) * 2))
    return q * np.sign(np.diag(r))


def key_layout(rows: int, threshold: float) -> tuple[int, int]:
    """Bits per key and number of keys.

    Keys get longer with the number of rows, so that unlike vectors seldom meet
    at any size, and then as many as keep a pair at the threshold from being
    missed more often than ``MISS``.
    """
    bits = max(8, math.ceil(math.log2(rows + 1)))
    same = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(MISS) / math.log1p(-same))


def _rows(vectors: pa.Array) -> np.ndarray:
    """Unit vectors of one dimension as a matrix."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _by_dimension(vectors: pa.Array):
    """Row numbers and matrices of the vectors, for each dimension by itself."""
    sizes = np.diff(vectors.offsets.to_numpy())
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        for part in np.array_split(at, -(-len(at) // _TOGETHER)):
            yield part, _rows(vectors.take(pa.array(part)))


def meeting_keys(vector: Column, bits: int, keys: int) -> Column:
    """Array of ``keys`` numbers, each made of ``bits`` signs after rotation."""

    @F.arrow_udf("array<bigint>")
    def of_vectors(vectors: pa.Array) -> pa.Array:
        out = np.zeros((len(vectors), keys), np.int64)
        for rows, x in _by_dimension(vectors):
            turns = range(-(-bits * keys // x.shape[1]))
            signs = np.hstack([x @ rotation(x.shape[1], turn) > 0 for turn in turns])
            signs = signs[:, :bits * keys].reshape(len(x), keys, bits)
            out[rows] = signs @ (1 << np.arange(bits, dtype=np.int64))
        return pa.ListArray.from_arrays(np.arange(0, out.size + 1, keys, dtype=np.int32),
                                        pa.array(out.ravel()))

    return of_vectors(vector)


def binary_code(vector: Column) -> Column:
    """Struct of ``signs`` (bits of all rotations) and ``factors``: per rotation,
    the cosine between the vector and the corner that its signs stand for."""

    @F.arrow_udf("struct<signs:binary,factors:array<double>>")
    def of_vectors(vectors: pa.Array) -> pa.Array:
        out: list = [None] * len(vectors)
        for rows, x in _by_dimension(vectors):
            turned = np.stack([x @ rotation(x.shape[1], turn) for turn in range(ROTATIONS)], axis=1)
            factors = np.abs(turned).sum(axis=2) / math.sqrt(x.shape[1])
            signs = np.packbits(turned > 0, axis=2)
            for i, sign, factor in zip(rows, signs, factors):
                out[i] = {"signs": sign.tobytes(), "factors": factor.tolist()}
        return pa.array(out, pa.struct([("signs", pa.binary()), ("factors", pa.list_(pa.float64()))]))

    return of_vectors(vector)


def highest_cosine(vector: Column, code: Column) -> Column:
    """The largest cosine that the estimate from ``vector`` and another's ``code``
    leaves likely."""

    @F.arrow_udf("double")
    def bound(vectors: pa.Array, signs: pa.Array, factors: pa.Array) -> pa.Array:
        out = np.zeros(len(vectors))
        for rows, x in _by_dimension(vectors):
            n, at = x.shape[1], pa.array(rows)
            packed = np.frombuffer(b"".join(signs.take(at).to_pylist()), np.uint8)
            corner = np.unpackbits(packed.reshape(len(x), ROTATIONS, -1), axis=2, count=n) * 2.0 - 1
            f = factors.take(at).flatten().to_numpy().reshape(len(x), ROTATIONS)
            turned = np.stack([x @ rotation(n, turn) for turn in range(ROTATIONS)], axis=1)
            estimate = (turned * corner).sum(axis=2) / math.sqrt(n) / f
            variance = np.maximum(1 - f ** 2, 0) / f ** 2 / max(1, n - 1)
            out[rows] = estimate.mean(axis=1) + ERRORS * np.sqrt(variance.sum(axis=1)) / ROTATIONS + 1e-9
        return pa.array(out)

    return bound(vector, code.signs, code.factors)


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two vectors of one dimension, in double precision."""

    @F.arrow_udf("double")
    def exact(left: pa.Array, right: pa.Array) -> pa.Array:
        out = np.zeros(len(left))
        for rows, x in _by_dimension(left):
            out[rows] = np.einsum("ij,ij->i", x, _rows(right.take(pa.array(rows))))
        return pa.array(out)

    return exact(a, b)


def linked_vectors(vectors: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a < b`` of ``rep`` whose ``vector`` has a cosine of at least
    ``threshold``, within one ``label`` and dimension.

    Spark counts an array as one number when it guesses a table's size, so it would
    broadcast vectors through the driver.  The joins therefore name their method.
    """
    bits, keys = key_layout(vectors.count(), threshold)
    met = vectors.select("rep", "label", F.size("vector").alias("size"), F.posexplode(
        meeting_keys(F.col("vector"), bits, keys)).alias("place", "key"))
    other = met.withColumnRenamed("rep", "b")
    pairs = (met.withColumnRenamed("rep", "a").join(other.hint("merge"), ["label", "size", "place", "key"])
             .where("a < b").select("a", "b").distinct())
    coded = stored(vectors.select("rep", "vector", binary_code(F.col("vector")).alias("code")),
                   "vector-codes")
    left = coded.select(F.col("rep").alias("a"), F.col("vector").alias("vector_a"))
    code = coded.select(F.col("rep").alias("b"), "code")
    right = coded.select(F.col("rep").alias("b"), F.col("vector").alias("vector_b"))
    likely = (pairs.join(left.hint("merge"), "a").join(code.hint("merge"), "b")
              .where(highest_cosine(F.col("vector_a"), F.col("code")) >= threshold))
    return (likely.join(right.hint("merge"), "b")
            .where(cosine(F.col("vector_a"), F.col("vector_b")) >= threshold).select("a", "b"))


def vector_groups(embeddings: DataFrame, threshold: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Vectors link when their labels are equal and their cosine is at least
    ``threshold``.  Rows without a label, and vectors that are null, empty, zero
    or hold null or non-finite numbers, link with nothing.  Equal vectors are
    compared as one and counted as many, so copies cost nothing.  Reads
    ``vec_id``, ``embedding`` and ``label``.
    """
    rows = embeddings.select("vec_id", "label", F.col("embedding").alias("vector"))
    number = F.array_max(F.transform("vector", lambda x: F.when(
        x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")), float("inf")).otherwise(F.abs(x))))
    usable = F.coalesce(F.col("label").isNotNull() & (number > 0) & (number < float("inf")), F.lit(False))
    distinct = stored(rows.where(usable).groupBy("label", "vector").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("rep", F.monotonically_increasing_id()), "distinct-vectors")
    links = stored(linked_vectors(distinct.select("rep", "label", "vector"), threshold), "vector-links")
    both = links.union(links.select("b", "a"))
    others = (both.join(distinct.select(F.col("rep").alias("b"), "copies").hint("merge"), "b")
              .groupBy(F.col("a").alias("rep")).agg(F.sum("copies").alias("others")))
    tops = connected_components(links).withColumnRenamed("node", "rep")
    grouped = distinct.join(others.hint("merge"), "rep", "left").join(tops.hint("merge"), "rep", "left") \
        .withColumn("top", F.coalesce("component", "rep"))
    named = grouped.groupBy("top").agg(F.min("first_id").alias("component_id"))
    found = grouped.join(named.hint("merge"), "top").select(
        "label", "vector", "component_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n"))
    linked = rows.where(usable).join(found.hint("merge"), ["label", "vector"]).select("vec_id", "n", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("bigint"), "vec_id")
    return linked.union(alone).toDF("vec_id", "n_links", "component_id").withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
