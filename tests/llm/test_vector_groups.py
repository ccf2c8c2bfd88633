"""Vector links and groups against all pairs."""

from __future__ import annotations

import numpy as np

from ledgerline.llm import vector_groups as groups

SCHEMA = "vec_id long, embedding array<float>, label int, copies int, rep string"


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    vectors, labels = [], []
    for _ in range(40):
        start = rng.normal(size=24)
        for noise in (0, 0, 0.1, 0.15, 0.2, 0.25):
            vectors.append((start + noise * rng.normal(size=24)).astype(np.float32) * rng.uniform(1, 9))
            labels.append(int(rng.integers(2)))
    vectors += vectors[:5]
    labels += labels[:5]
    unit = np.array(vectors, float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == labels)
    np.fill_diagonal(near, False)
    top = np.arange(len(near))
    for _ in range(len(near)):
        top = np.minimum(top, np.where(near, top[None], len(near)).min(axis=1))
    odd = [None, [], [0.0] * 24, [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0]]
    rows = [(i, v.tolist(), label, 1, "r") for i, (v, label) in enumerate(zip(vectors, labels))]
    rows += [(1000 + i, v, 1, 1, "r") for i, v in enumerate(odd)]
    rows += [(2000 + i, vectors[0].tolist(), None, 1, "r") for i in range(2)]
    rows += [(3000 + i, [3.0], 1, 1, "r") for i in range(2)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept)
           for r in groups.vector_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = {i: (int(near[i].sum()), int(top[i]), top[i] == i) for i in range(len(near))}
    want |= {row[0]: (0, row[0], True) for row in rows if 1000 <= row[0] < 3000}
    want |= {3000: (1, 3000, True), 3001: (1, 3000, False)}
    assert near.any() and got == want


def test_estimates_hold_the_true_cosine(spark):
    rng = np.random.default_rng(1)
    pairs = [(a.tolist(), (a + t * rng.normal(size=48)).tolist())
             for t in (0.05, 0.3, 1, 5) for a in rng.normal(size=(200, 48))]
    df = spark.createDataFrame(pairs, "a array<float>, b array<float>")
    df = df.withColumn("code", groups.binary_code(df.b))
    rows = df.select(groups.highest_cosine(df.a, df.code).alias("most"),
                     groups.cosine(df.a, df.b).alias("true")).collect()
    assert all(r.most >= r.true for r in rows)
    assert np.mean([r.most - r.true for r in rows]) < 0.6


def test_empty_table(spark):
    assert groups.vector_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_no_vector_or_link_is_broadcast(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).tolist(), 1, 1, "r") for i in range(20)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    links = groups.linked_vectors(vectors.selectExpr("vec_id AS rep", "label", "embedding AS vector"), 0.98)
    for df in (links, groups.vector_groups(vectors)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
