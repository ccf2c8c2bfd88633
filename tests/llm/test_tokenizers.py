"""Token counts and ids against the tokenizer libraries themselves."""

from __future__ import annotations

import base64
import os
import random

import regex
import sentencepiece
import tiktoken

from ledgerline.llm import byte_bpe, token_counts

from .rows import documents, odd_texts, random_text

ALPHABET = "ab é\n\t  '’sdt1٣²\x1c\x85 　字!?.😀▁<>s/"


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts():
    rng = random.Random(4)
    mixed = ["".join(rng.choices(ALPHABET, k=rng.randrange(40))) for _ in range(300)]
    long = [random_text(rng, 20000, 3000), "y" * 70000 + " end", " " * 70000 + "x", "ab, " * 20000]
    return odd_texts() + mixed + long + long[:1] + mixed[:5]


def reference_encoding() -> tiktoken.Encoding:
    with open(path("byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


def test_ids_match_the_library_and_decode_to_the_text(spark):
    ranks = path("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_texts(documents(spark, texts()), ranks)
    rows = encoded.withColumn("back", byte_bpe.decoded(encoded.ids, ranks)).collect()
    plain = reference_encoding()
    assert len(rows) == len(texts())
    for row in rows:
        text = texts()[row.doc_id // 3] or ""
        assert row.ids == plain.encode_ordinary(text)
        assert bytes(row.back) == text.encode()


def test_chunks_of_any_size_stitch_to_the_same_pieces():
    rng = random.Random(6)
    for _ in range(3000):
        text = "".join(rng.choices(ALPHABET, k=rng.randrange(60)))
        size, overlap = rng.randrange(1, 12), rng.randrange(1, 8)
        parts = [(start, chunk, byte_bpe.boundaries(start, chunk))
                 for start, chunk in byte_bpe.chunks(text, size, overlap)]
        assert list(byte_bpe.stitched(parts)) == regex.findall(byte_bpe.PATTERN, text)


def test_counts_match_the_library_and_are_kept(spark, tmp_path):
    model = path("piece_bpe_32k.model")
    plain = sentencepiece.SentencePieceProcessor(model_file=model)
    docs, cache = documents(spark, texts()), str(tmp_path / "counts")
    want = {3 * i: (len((t or "").encode()), len(plain.encode(t or "")))
            for i, t in enumerate(texts())}
    for _ in range(2):
        got = token_counts.count_tokens(docs, model, cache).collect()
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in got} == want
        stored = spark.read.parquet(cache)
        assert stored.count() == len({(t or "").replace("▁", " ") for t in texts()})


def test_only_misses_are_encoded(spark, tmp_path):
    model, cache = path("piece_bpe_32k.model"), str(tmp_path / "counts")
    digest = "2cf24dba5fb0a30e26e83b2ac5b9e29e1b161e5c1fa7425e73043362938b9824"  # of "hello"
    version = token_counts.tokenizer_version(model)
    spark.createDataFrame([(version, digest, 77), ("other", digest, 5)],
                          token_counts.CACHE_SCHEMA).write.parquet(cache)
    rows = token_counts.count_tokens(documents(spark, ["hello", "hello"]), model, cache).collect()
    assert [r.n_tokens for r in rows] == [77, 77]


def test_later_runs_encode_only_new_texts(spark, tmp_path):
    model, cache = path("piece_bpe_32k.model"), str(tmp_path / "counts")
    for stored, n in ((5, 5), (5, 5), (8, 8)):
        docs = documents(spark, [f"text {i}" for i in range(n)])
        assert token_counts.count_tokens(docs, model, cache).count() == n
        assert spark.read.parquet(cache).count() == stored


def test_other_rules_or_library_share_no_counts(monkeypatch):
    model = path("piece_bpe_32k.model")
    versions = {token_counts.tokenizer_version(model)}
    monkeypatch.setattr(token_counts, "COUNTING_RULES", 0)
    versions.add(token_counts.tokenizer_version(model))
    monkeypatch.setattr(sentencepiece, "__version__", "0")
    assert len(versions | {token_counts.tokenizer_version(model)}) == 3


def test_empty_tables(spark, tmp_path):
    none = documents(spark, ["x"]).limit(0)
    assert byte_bpe.encode_texts(none, path("byte_bpe_50k.tiktoken")).count() == 0
    assert token_counts.count_tokens(none, path("piece_bpe_32k.model"), str(tmp_path / "c")).count() == 0
