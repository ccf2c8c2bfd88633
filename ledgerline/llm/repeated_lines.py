"""Drop lines that many documents share, such as menus, notices and sign-offs.

Every text is exploded into lines, each known by a hash of its normalised form.
Lines found in too many different documents are dropped everywhere; the others
are put together again in their order.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.joins import HOT_KEY_LIMIT, join_splitting_hot_keys

from .storage import stored, unused_name

EDGES = " \t\n\x0b\x0c\r"


def _line_hashes(text: Column, min_chars: int) -> Column:
    """A 128-bit hash of every line's key, null for lines that are always kept.

    The key is the line without white space at its ends and with A-Z in lower case.
    """
    lowered = F.translate(text, ascii_uppercase, ascii_lowercase)
    keys = F.transform(F.split(lowered, "\n"), lambda line: F.btrim(line, F.lit(EDGES)))
    return F.transform(keys, lambda key: F.when(
        F.char_length(key) >= min_chars,
        F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))))


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """``docs`` with the lines of ``text`` dropped that ``min_docs`` documents have.

    Two columns are added: ``n_lines``, the lines before dropping, and
    ``n_dropped``.  Lines whose key has fewer than ``min_chars`` characters always
    stay.  A null text is one empty line and becomes an empty text.  Rows with the
    same ``doc_id`` count as one document, rows without one as a document per
    distinct text; all rows and other columns stay as they are.

    Only hashes are shuffled to count the lines.  A line with a large share of all
    lines is counted in parts and looked up by a broadcast of at most
    ``HOT_KEY_LIMIT`` such lines.  Full texts are shuffled once, to meet the
    positions that they lose.
    """
    doc, digest = unused_name(docs, "line_owner"), unused_name(docs, "line_digest")
    lines, dropped = unused_name(docs, "line_texts"), unused_name(docs, "line_places")
    text = F.coalesce("text", F.lit(""))
    owner = [F.coalesce("doc_id", F.lit(-1)).alias(doc), F.xxhash64(text).alias(digest)]
    hashed = stored(docs.select("doc_id", *owner, _line_hashes(text, min_chars).alias("keys")),
                    "line-hashes")

    document = F.coalesce("doc_id", digest)
    frequent = stored(
        hashed.select(document.alias("document"), F.explode(F.array_distinct("keys")).alias("key"))
        .where("key IS NOT NULL").groupBy("key").agg(F.count_distinct("document").alias("n_docs"))
        .where(F.col("n_docs") >= min_docs), "repeated-lines")
    n_lines = hashed.agg(F.sum(F.size("keys"))).first()[0] or 0
    hot = frequent.where(F.col("n_docs") * HOT_KEY_LIMIT >= n_lines).select("key")

    found = join_splitting_hot_keys(
        hashed.select(doc, digest, F.posexplode("keys").alias("place", "key"))
        .where("key IS NOT NULL"), frequent, "key", hot=hot)
    lost = found.groupBy(doc, digest).agg(F.collect_set("place").alias(dropped))

    # Lines are split before the join, so that they aren't split again per line below.
    split = docs.select("*", *owner, F.split(text, "\n").alias(lines))
    places = F.coalesce(dropped, F.array().cast("array<int>"))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
    names = [F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n").alias("text")
             if name == "text" else F.col(name) for name in docs.columns]
    return split.join(lost, [doc, digest], "left").select(
        *names, F.size(lines).cast("bigint").alias("n_lines"),
        F.size(places).cast("bigint").alias("n_dropped"))
