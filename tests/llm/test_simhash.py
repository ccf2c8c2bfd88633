"""Fingerprints and groups against a plain computation over all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from ledgerline.llm import simhash

from .rows import SCHEMA, documents, odd_texts, random_text


def plain_fingerprint(text: str | None, n: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in words]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64)
               if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(ids, fingerprints, max_bits=2):
    root = list(range(len(ids)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(ids)):
        for j in range(i):
            if (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_bits:
                root[top(i)] = top(j)
    smallest = {}
    for i, doc in enumerate(ids):
        smallest[top(i)] = min(doc, smallest.get(top(i), doc))
    return {doc: smallest[top(i)] for i, doc in enumerate(ids)}


def texts():
    rng = random.Random(5)
    base = [random_text(rng, 300, 5000) for _ in range(12)]
    near = [text.replace("w1", "v1", 1 + k) for text in base for k in range(4)]
    return odd_texts() + base + near + base[:3] + ["a b c", "A B c"]


@pytest.mark.parametrize("crowded", [simhash.CROWDED, 2])
def test_groups_match_all_pairs(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    docs = documents(spark, texts())
    rows = simhash.near_duplicate_groups(docs).collect()
    want = {3 * i: plain_fingerprint(text) for i, text in enumerate(texts())}
    assert {row.doc_id: row.fp % (1 << 64) for row in rows} == want
    groups = plain_groups(list(want), list(want.values()))
    assert {row.doc_id: row.component_id for row in rows} == groups
    assert len(set(groups.values())) < len(groups)


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_every_pair_within_the_distance_is_linked(spark, max_bits):
    rng = random.Random(max_bits)
    values = set()
    for _ in range(25):
        start = rng.getrandbits(64)
        values |= {start} | {start ^ sum(1 << b for b in rng.sample(range(64), k))
                             for k in range(1, 6) for _ in range(3)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    pairs = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "fp long"),
                                        max_bits)
    found = {(row.a, row.b) for row in pairs.collect()}
    near = {(a, b) for a in signed for b in signed
            if a < b and ((a ^ b) % (1 << 64)).bit_count() <= max_bits}
    assert found == near


def test_dropping_near_copies_keeps_one_row_of_each_group(spark):
    docs = documents(spark, texts())
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    prints = {3 * i: plain_fingerprint(text) for i, text in enumerate(texts())}
    groups = plain_groups(list(prints), list(prints.values()))
    assert sorted(row.doc_id for row in kept.collect()) == sorted(set(groups.values()))


def test_repeated_rows_and_rows_without_id(spark):
    rows = [(1, "a b c d", "en", "s", 1, "x", 1)] * 2 + [(None, "a b c d", "en", "s", 1, "x", 1),
                                                         (None, "q r s t", "en", "s", 1, "x", 1),
                                                         (None, "u v w x", "en", "s", 1, "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = simhash.drop_near_duplicates(docs).collect()
    assert sorted(row.text for row in kept) == ["a b c d", "q r s t", "u v w x"]
    assert simhash.near_duplicate_groups(docs).where("component_id = 1").count() == 3


def test_empty_table(spark):
    docs = documents(spark, ["x"]).limit(0)
    assert simhash.near_duplicate_groups(docs).count() == 0
    assert simhash.drop_near_duplicates(docs).count() == 0
