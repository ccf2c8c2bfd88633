"""Lattice scores against every segmentation written out."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import subword_lattice as lattice

from .rows import documents, odd_texts

PIECES = lattice.Pieces({b"a": math.log(0.3), b"b": math.log(0.2), b"ab": math.log(0.2),
                         b"ba": math.log(0.1)}, math.log(0.2))


def segmentations(word: bytes):
    if not word:
        yield ()
    for size in (1, 2):
        if word[:size] in PIECES.logs and len(word) >= size:
            yield from ((word[:size], *rest) for rest in segmentations(word[size:]))


def test_all_segmentations_count():
    for word in (b"", b"a", b"ab", b"abba", b"babab"):
        ways = {way: math.exp(sum(PIECES.logs[p] for p in way)) for way in segmentations(word)}
        assert lattice.word_log(word, PIECES) == pytest.approx(math.log(sum(ways.values()) * 0.2))
        want, got = Counter(), Counter()
        for way, p in ways.items():
            for piece in way:
                want[piece] += p / sum(ways.values())
        for piece, times in lattice.expected_pieces(word, PIECES):
            got[piece] += times
        assert dict(got) == pytest.approx(dict(want))


@pytest.mark.parametrize("common", [lattice.COMMON_SHARE, 2.0])
def test_counts_and_base_score(spark, monkeypatch, common):
    monkeypatch.setattr(lattice, "COMMON_SHARE", common)
    texts = odd_texts() + ["one two three", "one unseen"]
    docs = documents(spark, texts)
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = lattice.score_documents(docs, F.col("doc_id") % 2 == 0, model).collect()
    words = [[*(t or "").encode().lower().split(), b""] for t in texts]
    seen = Counter(w for i, ws in enumerate(words) if i % 2 == 0 for w in ws)
    n = sum(seen.values())
    assert len(rows) == len(texts)
    for r in rows:
        own = words[r.doc_id // 3]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in seen for w in own), n)
        assert r.base_score == pytest.approx(
            sum(math.log10((seen[w] + 1) / (n + len(seen) + 1)) for w in own))
        assert -1e6 < r.score < 0
    assert lattice.score_documents(docs.limit(0), F.lit(True), model).count() == 0
