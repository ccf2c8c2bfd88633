"""Ranked search against scores of every document; all texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from ledgerline.llm import ranked_search
from ledgerline.llm.ranked_search import search_documents, text_terms

from .rows import SCHEMA, documents, odd_texts, random_text

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER_TO_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def terms(text):
    return [term.translate(UPPER_TO_LOWER) for term in TERM.findall(text or "")]


def expected(docs, queries, k):
    counts = [(row.doc_id, Counter(terms(row.text))) for row in docs]
    n_docs = sum(1 for _, count in counts if count)
    n_terms = sum(count.total() for _, count in counts)
    held = Counter(term for _, count in counts for term in count)
    out = []
    for query in queries:
        scores = []
        for doc_id, count in counts:
            length = 25 + 75 * count.total() * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (10**9 * count[t] // (1000 * count[t] + 8 * length))
                        for t in terms(query.text) if count[t])
            if score > 0:
                scores.append((-score, doc_id))
        out += [(query.item_id, rank, doc_id, -score)
                for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def queries(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


@pytest.mark.parametrize("k, vocabulary", [(1, 30), (3, 400), (10, 3000), (500, 50)])
def test_equals_scoring_every_document(spark, k, vocabulary):
    rng = random.Random(k)
    texts = [random_text(rng, rng.randrange(1, 60), vocabulary) for _ in range(300)]
    docs = documents(spark, odd_texts() + texts + texts[:20])
    asked = queries(spark, [random_text(rng, 12, vocabulary) for _ in range(20)] + odd_texts())
    found = search_documents(docs, asked, k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == expected(docs.collect(), asked.collect(), k)


def test_blocks_of_queries_change_nothing(spark, monkeypatch):
    rng = random.Random(1)
    docs = documents(spark, [random_text(rng, 30) for _ in range(50)])
    asked = queries(spark, [random_text(rng, 5) for _ in range(10)])
    whole = sorted(map(tuple, search_documents(docs, asked, 4).collect()))
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 60)
    assert sorted(map(tuple, search_documents(docs, asked, 4).collect())) == whole


def test_search_stops_creating_accumulators(spark):
    """A common last term can't lift a document without the rare one."""
    class Part:
        size, most, asked = 1000, {0: 900, 1: 10}, []

        def of(self, number):
            self.asked.append(number)
            holders = ranked_search.np.arange(0, 1000, 100 if number == 0 else 1)
            return holders, ranked_search.np.full(holders.size, self.most[number])

    found = ranked_search.best_in_part([ranked_search.Term(0, 5), ranked_search.Term(1, 1)], Part(), 5)
    assert found == {place: 4510 for place in range(0, 1000, 100)}


def test_terms_of_odd_texts():
    for text in odd_texts():
        assert [t.decode() for t in text_terms(text and text.encode())] == terms(text)


def test_rows_without_an_id_and_equal_queries(spark):
    docs = spark.createDataFrame([(None, "a"), (7, "a"), (8, "b c")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "item_id long, text string")
    rows = [tuple(r)[:3] for r in search_documents(docs, asked).collect()]
    assert sorted(rows, key=str) == [(1, 1, 7), (1, 2, None), (None, 1, 8)]


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert search_documents(nothing, queries(spark, ["a"])).collect() == []
    assert search_documents(documents(spark, ["a"]), queries(spark, []).limit(0)).collect() == []
