"""The mix against its targets, worked out one source at a time."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from ledgerline.llm import source_mix

from .rows import SCHEMA, documents, random_text


def targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    order = sorted((s for s in sizes if s is not None), key=str.encode) + [None] * (None in sizes)
    weight = {source: 1 + i % 3 for i, source in enumerate(order)}
    total, full = sum(sizes.values()), set()
    while True:
        rest = total - sum(3 * sizes[s] for s in full)
        share = rest / max(1, sum(weight[s] for s in order if s not in full))
        over = {s for s in order if s not in full and weight[s] * share > 3 * sizes[s]}
        if not over:
            return {s: 3 * sizes[s] if s in full else weight[s] * share for s in order}
        full |= over


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    sources = ["big"] * 60 + ["zß", "a", "Z", "é"] * 9 + [None, None, "tiny", ""]
    rng.shuffle(sources)
    texts = [random_text(rng, rng.randrange(0, 60)) for _ in range(900)] + [None, ""]
    return documents(spark, texts, sources)


def test_sources_meet_their_targets(docs):
    rows = source_mix.mixed_sources(docs).collect()
    sizes, taken, longest = defaultdict(int), defaultdict(int), 0
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.repeats
        longest = max(longest, r.size)
        assert 0 <= r.repeats <= 3
    want = targets(sizes)
    assert len(rows) == docs.count()
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
    for source, target in want.items():
        assert abs(taken[source] - target) <= 2 * longest
    assert sum(sizes.values()) - longest * len(sizes) <= sum(taken.values()) <= sum(sizes.values())


def test_reruns_and_partitioning_change_nothing(docs):
    columns = ["doc_id", "repeats", "finish"]
    first = sorted(map(tuple, source_mix.mixed_sources(docs).select(columns).fillna(0).collect()))
    again = source_mix.mixed_sources(docs.repartition(7)).select(columns).fillna(0).collect()
    assert first == sorted(map(tuple, again))


def test_taken_rows_repeat(docs):
    plan = {r.doc_id: r.repeats for r in source_mix.mixed_sources(docs).collect()}
    mixed = source_mix.take_mix(docs)
    assert mixed.columns == docs.columns
    got = defaultdict(int)
    for r in mixed.collect():
        got[r.doc_id] += 1
    assert dict(got) == {doc: n for doc, n in plan.items() if n}


@pytest.mark.parametrize("words_per_task", [1 << 24, 500])
def test_taken_rows_come_in_finish_order(spark, docs, monkeypatch, words_per_task):
    monkeypatch.setattr(source_mix, "WORDS_PER_TASK", words_per_task)
    times = []
    for r in source_mix.mixed_sources(docs).where("repeats > 0").collect():
        queued = round(r.finish * r.target)
        times += [((queued + r.source_size * turn) / r.target, r.doc_id) for turn in range(r.repeats)]
    finish_of = defaultdict(list)
    for finish, doc_id in sorted(times):
        finish_of[doc_id].append(finish)
    mixed = [finish_of[r.doc_id].pop(0) for r in source_mix.take_mix(docs).collect()]
    assert mixed == sorted(finish for finish, _ in times)


def test_odd_tables(spark, docs):
    assert source_mix.mixed_sources(docs.limit(0)).count() == 0
    assert source_mix.take_mix(docs.limit(0)).count() == 0
    rows = [(None, "a b", "en", None, 1, "x", 1)] * 3 + [(1, None, "en", "s", 1, "x", 1)]
    odd = spark.createDataFrame(rows, SCHEMA)
    assert sorted(r.repeats for r in source_mix.mixed_sources(odd).collect()) == [0, 1, 1, 1]
    assert source_mix.take_mix(odd).count() == 3
