"""Near-duplicate documents by SimHash fingerprints.

A fingerprint condenses a text's word shingles to 64 bits; texts that share
most shingles get fingerprints that differ in few bits.  Pairs within
``max_bits`` are found through deletion variants: the 64 bits are cut into
``max_bits // 2 + 1`` segments, so that two linked fingerprints have a segment
that differs in at most one bit.  Each fingerprint is indexed under every
segment with one bit blanked out; linked fingerprints meet under an equal key
and are then compared in full.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from .storage import stored, unused_name

BITS = 64
SEED = 42
# Keys shared by more fingerprints than this are not compared pair by pair.
CROWDED = 500
_BLOCK = 1 << 16


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of one UTF-8 text as a signed 64-bit number.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.  Repeated shingles count each time.  A text with fewer words
    than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:i + n] for i in range(shingle_words)))) \
        if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", n)
    set_in = np.zeros(BITS, np.int64)
    for start in range(0, n, _BLOCK):
        block = hashes[start:start + _BLOCK].view(np.uint8).reshape(-1, 8)
        set_in += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Column with the SimHash of ``text`` (bigint; null text: 0)."""

    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(x, shingle_words)
                         for x in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return of_texts(text)


def _one_blanked(fingerprints: DataFrame, segments: int) -> DataFrame:
    """``fp`` under one ``key`` for each of its bits: the segment that the bit is
    in, without that bit.  Keys are hashes; collisions only add pairs to compare."""
    cuts = [BITS * i // segments for i in range(segments + 1)]
    masks = [((1 << hi) - (1 << lo)) & ~(1 << bit)
             for lo, hi in zip(cuts, cuts[1:]) for bit in range(lo, hi)]
    keys = [F.xxhash64(F.col("fp").bitwiseAND(F.lit(mask - (mask >> BITS - 1 << BITS))), F.lit(bit))
            for bit, mask in enumerate(masks)]
    return fingerprints.select("fp", F.explode(F.array(*keys)).alias("key"))


def _all_blanked(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """``fp`` under one ``key`` for each choice of ``max_bits`` of its bits: the
    whole fingerprint without them."""
    rows = fingerprints.select("fp", F.lit(-1).alias("bit"), F.lit(-1).cast("bigint").alias("left"))
    for still in reversed(range(max_bits)):
        rows = rows.select("fp", "left", F.explode(
            F.sequence(F.col("bit") + 1, F.lit(BITS - 1 - still))).alias("bit"))
        rows = rows.select("fp", "bit", F.expr("left & ~shiftleft(1L, bit)").alias("left"))
    return rows.select("fp", F.xxhash64(F.col("fp").bitwiseAND(F.col("left")), "left").alias("key"))


def _pairs(indexed: DataFrame, max_bits: int) -> DataFrame:
    a = indexed.select("key", F.col("fp").alias("a"))
    b = indexed.select("key", F.col("fp").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return a.join(b, (a.key == b.key) & (F.col("a") < F.col("b")) & near).select("a", "b")


def linked_fingerprints(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``a < b`` of the distinct values in column ``fp`` that differ in at
    most ``max_bits`` bits; a pair may come more than once.

    Keys under which many fingerprints meet would cost the square of their
    number.  Fingerprints under such a key are indexed anew with every choice
    of ``max_bits`` blanked bits, where at most ``2 ** max_bits`` can meet, so
    no pair is lost and the work stays in proportion to their number.
    """
    sharing = F.count("*").over(Window.partitionBy("key"))
    met = stored(_one_blanked(fingerprints, max_bits // 2 + 1).withColumn("n", sharing)
                 .where("n > 1"), "fingerprint-keys")
    crowded = met.where(F.col("n") > CROWDED).select("fp").distinct()
    return (_pairs(met.where(F.col("n") <= CROWDED), max_bits)
            .unionByName(_pairs(_all_blanked(crowded, max_bits), max_bits)))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fp``, ``component_id`` and ``root`` for every row of ``docs``.

    ``fp`` is the fingerprint (bigint), ``root`` the smallest fingerprint that a
    chain of links reaches, and ``component_id`` the smallest ``doc_id`` there.
    Only ``doc_id`` and ``text`` are read.  Null and wordless texts have
    fingerprint 0 and link like any other; repeated rows stay; rows without a
    ``doc_id`` join their group but can't name it.
    """
    marked = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")),
                    "fingerprints")
    distinct = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")),
                      "distinct-fingerprints")
    linked = connected_components(linked_fingerprints(distinct.select("fp"), max_bits))
    rooted = (distinct.join(linked, distinct.fp == linked.node, "left")
              .select("fp", "first_id", F.coalesce("component", "fp").alias("root")))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(named, "root").select("fp", "root", "component_id")
    return marked.join(groups, "fp").select("doc_id", "fp", "component_id", "root")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row left of each near-duplicate group: that with the
    smallest ``doc_id``.  All columns stay as they are."""
    key, fp = unused_name(docs, "kept_key"), unused_name(docs, "kept_fp")
    no_id = F.lit(-(1 << 63))
    kept = (near_duplicate_groups(docs, shingle_words, max_bits)
            .where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .groupBy("root").agg(F.coalesce(F.min("component_id"), no_id).alias(key),
                                 F.min("fp").alias(fp)))
    marked = (docs.withColumn(key, F.coalesce(F.col("doc_id"), no_id))
              .withColumn(fp, fingerprint(F.col("text"), shingle_words)))
    return marked.join(kept, [key, fp], "left_semi").dropDuplicates([key, fp]).drop(key, fp)
