"""Find the documents that match each of a set of queries best.

Documents are searched in parts.  Within a part a query's terms are taken one at a
time, the rarest first, each adding to the accumulators of the documents that hold
it.  Once the terms still to come can't lift a new document to the ``k``-th best
score, no accumulator is created any more; those that can still reach it are
brought up to date exactly.  The best of all parts are then ranked.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.ranking import top_n_per_group

from .storage import stored

# Queries are read into memory in blocks of about so many bytes of text.
BLOCK_BYTES = 1 << 23
_NO_ID = (1 << 63) - 1
# Letters, digits and all bytes of other characters than ASCII; A-Z in lower case.
_FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_INDEX_SCHEMA = "doc_id bigint, n_terms bigint, terms array<int>, counts array<int>"
_BEST_SCHEMA = "query int, doc_id bigint, score bigint"


def text_terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters and digits and of any other
    characters than ASCII, with A-Z in lower case."""
    return (text or b"").translate(_FOLDED).split()


class Term(NamedTuple):
    """A query's term: its number, and its weight times its repeats in the query."""

    number: int
    weight: int


class Postings:
    """Which documents of a part hold each term, and what a unit of weight gains there."""

    def __init__(self, documents: pa.RecordBatch, n_numbers: int, n_docs: int, n_terms: int):
        self.size = documents.num_rows
        self.doc_ids = documents["doc_id"].to_numpy()
        terms, counts = documents["terms"], documents["counts"].flatten().to_numpy().astype(np.int64)
        lengths = 25 + 75 * documents["n_terms"].to_numpy() * n_docs // max(1, n_terms)
        holders = np.repeat(np.arange(self.size), np.diff(terms.offsets.to_numpy()))
        numbers = terms.flatten().to_numpy()
        order = np.argsort(numbers, kind="stable")
        self.holders = holders[order]
        self.gains = (1_000_000_000 * counts // (1000 * counts + 8 * lengths[holders]))[order]
        self.starts = np.searchsorted(numbers[order], np.arange(n_numbers + 1))
        self.most = np.zeros(n_numbers, np.int64)
        held = np.flatnonzero(np.diff(self.starts))
        if held.size:
            self.most[held] = np.maximum.reduceat(self.gains, self.starts[held])

    def of(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.starts[number], self.starts[number + 1])
        return self.holders[part], self.gains[part]


def best_in_part(query: list[Term], postings: Postings, k: int, floor: int = 0) -> dict[int, int]:
    """Places of documents with their exact scores, among them every one of the
    part's ``k`` best that scores at least ``floor``.  ``query`` has its rarest terms first."""
    gains = [term.weight * int(postings.most[term.number]) for term in query]
    to_come = [*np.cumsum(gains[::-1], dtype=np.int64)[::-1].tolist(), 0]
    scores, reach, taken = np.zeros(postings.size, np.int64), floor, 0
    while taken < len(query) and to_come[taken] >= max(reach, 1):
        holders, gain = postings.of(query[taken].number)
        scores[holders] += query[taken].weight * gain
        taken += 1
        if postings.size > k and to_come[taken] < scores.max():
            reach = max(reach, int(np.partition(scores, -k)[-k]))
    survivors = np.flatnonzero((scores > 0) & (scores + to_come[taken] >= reach))
    for place in range(taken, len(query)):
        holders, gain = postings.of(query[place].number)
        if holders.size and survivors.size:
            at = np.minimum(np.searchsorted(holders, survivors), holders.size - 1)
            scores[survivors] += np.where(holders[at] == survivors, query[place].weight * gain[at], 0)
        survivors = survivors[scores[survivors] + to_come[place + 1] >= reach]
    return dict(zip(survivors.tolist(), scores[survivors].tolist()))


def _index(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Every document's number of terms, and its counts of the terms in ``numbers``."""

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"].cast(pa.binary()):
                terms = text_terms(text.as_py())
                known = {numbers[t]: n for t, n in Counter(terms).items() if t in numbers}
                rows.append((len(terms), list(known), list(known.values())))
            columns = zip(*rows) if rows else ([], [], [])
            types = pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, columns, types)],
                ["doc_id", "n_terms", "terms", "counts"])

    rows = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).cast("bigint").alias("doc_id"), "text")
    return stored(rows.mapInArrow(index, _INDEX_SCHEMA), "query-terms-of-documents")


def _search_block(docs: DataFrame, texts: list[bytes | None], k: int) -> DataFrame:
    """The ``k`` best documents of every text, by the text's place in the list."""
    counts = [Counter(text_terms(text)) for text in texts]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*counts)))}
    index = _index(docs, numbers)
    n_docs, n_terms = index.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    held = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())

    def weight(number: int) -> int:
        return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[number] + 1)))

    queries = [[Term(number, weight(number) * repeats) for number, repeats in
                sorted(((numbers[t], n) for t, n in count.items() if numbers[t] in held),
                       key=lambda known: (held[known[0]], known[0]))] for count in counts]

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        for batch in batches:
            postings = Postings(batch, len(numbers), n_docs, n_terms)
            for place, query in enumerate(queries):
                floor = -best[place][-1][0] if len(best[place]) == k else 0
                found = best_in_part(query, postings, k, floor)
                if found:
                    best[place] = sorted(best[place] + [(-score, int(postings.doc_ids[i]))
                                                        for i, score in found.items()])[:k]
        rows = [(place, doc_id, -score) for place, top in enumerate(best) for score, doc_id in top]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in
             zip(zip(*rows) if rows else ([], [], []), (pa.int32(), pa.int64(), pa.int64()))],
            ["query", "doc_id", "score"])

    return top_n_per_group(index.mapInArrow(search, _BEST_SCHEMA), ["query"],
                           [F.col("score").desc(), F.col("doc_id")], k)


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` best rows of
    ``docs`` for every different row of ``queries`` (``item_id`` and ``text``).

    A term weighs more the fewer documents hold it, and counts for more the more
    often a document repeats it and the shorter that document is.  Equal scores rank
    by ``doc_id``, rows without one last.  Documents that hold no term of a query, or
    only terms that all documents hold, aren't returned for it.  Null texts have no
    terms.  Repeated rows of ``docs`` are documents of their own.

    Every document's terms are counted, but only those that a query asks for are
    kept.  Queries are searched in blocks of bounded size, each in one pass over the
    documents; a task returns ``k`` rows per query at most.
    """
    spark = docs.sparkSession
    queries = stored(queries.select("item_id", "text").distinct(), "search-queries")
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = None
    for number in range(blocks):
        rows = queries.where(block == number).collect()
        ids = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)],
                                    f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        texts = [None if row.text is None else row.text.encode() for row in rows]
        best = _search_block(docs, texts, k).join(ids, "query").select(
            "item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")
        found = best if found is None else found.unionByName(best)
    return found
