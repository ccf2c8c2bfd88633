"""The line model: exact marginals, held-out accuracy and odd texts."""

from __future__ import annotations

import os
import tracemalloc
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import line_quality as lines

from .rows import documents, odd_texts


def test_marginals_match_all_labelings():
    rng = np.random.default_rng(0)
    n = np.array([5, 3, 1])
    own, moves = rng.normal(size=(3, 5)), rng.normal(size=(2, 2))
    good, pairs = lines.marginals(own, n, moves)
    total_pairs = np.zeros((2, 2))
    for row, k, p in zip(own, n, good):
        weights, ones = 0.0, np.zeros(k)
        moved = np.zeros((2, 2))
        for labels in product((0, 1), repeat=int(k)):
            w = np.exp(np.dot(row[:k], labels) + sum(moves[a, b] for a, b in zip(labels, labels[1:])))
            weights += w
            ones += w * np.array(labels)
            for a, b in zip(labels, labels[1:]):
                moved[a, b] += w
        assert p[:k] == pytest.approx(ones / weights)
        total_pairs += moved / weights
    assert pairs == pytest.approx(total_pairs)


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = lines.train_line_model(docs, labels.where("doc_id % 2 = 0"), sample=1500)
    score = lines.quality_score(F.col("text"), model)
    rows = (docs.join(labels.where("doc_id % 2 = 1"), "doc_id").where("quality is not null")
            .select("quality", score.alias("score")).collect())
    right = sum((r.score >= 0.5) == (r.quality == 1) for r in rows)
    assert len(rows) > 500 and right / len(rows) > 0.97
    assert sum(r.quality == 0 and r.score < 0.5 for r in rows) > 0.9 * sum(r.quality == 0 for r in rows)


def test_odd_texts_get_a_score(spark):
    model = lines.fit_line_model([b"a fine line of text\nand more", b"### ### $$$\n###", None], [1, 0, 0])
    docs = documents(spark, odd_texts())
    rows = docs.select("doc_id", lines.quality_score(F.col("text"), model).alias("s")).collect()
    assert len(rows) == len(odd_texts()) and all(0 <= r.s <= 1 for r in rows)
    assert lines.keep_good(docs, model, 0.0).columns == docs.columns
    assert lines.keep_good(docs, model, 0.0).count() == len(rows)
    assert lines.keep_good(docs.limit(0), model).count() == 0


def test_without_labels_every_text_scores_one_half(spark):
    none = spark.createDataFrame([(0, None), (None, 1)], "doc_id long, quality int")
    docs = documents(spark, odd_texts())
    for table in (docs, docs.limit(0)):
        model = lines.train_line_model(table, none)
        scores = docs.select(lines.quality_score(F.col("text"), model).alias("s")).collect()
        assert all(row.s == 0.5 for row in scores)
        assert lines.keep_good(docs, model).count() == len(odd_texts())


def score_of(text, model):
    """The document score from the definition: every labelling of its lines."""
    features, lengths = lines.line_features(text)
    own = model.inputs(features) @ model.weights
    total, good = 0.0, np.zeros(len(own))
    for labels in product((0, 1), repeat=len(own)):
        weight = np.exp(np.dot(own, labels) + sum(model.moves[a, b] for a, b in zip(labels, labels[1:])))
        total, good = total + weight, good + weight * np.array(labels)
    return float(good / total @ lengths / lengths.sum())


def test_document_score_matches_all_labelings():
    model = lines.fit_line_model([b"a fine line of text\nand more", b"### ### $$$\n###", None], [1, 0, 0])
    texts = [b"one", b"", b"a b c\n\n### 7\na b c", b"x\ny\nz z z z\n#\nThe end.\n"]
    assert lines.score_texts(texts, model) == pytest.approx([score_of(text, model) for text in texts])


def test_one_long_text_among_short_ones_stays_small():
    model = lines.fit_line_model([b"fine words here", b"###"], [1, 0])
    texts = [b"short text\nof two lines"] * 255 + [b"many lines\n" * 50_000]
    tracemalloc.start()
    scores = lines.score_texts(texts, model)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(scores) == 256 and peak < 60_000_000
