"""Language-model scores from a lattice of subwords.

A word can be cut into pieces of an existing tokenizer vocabulary in many ways.
Its probability is the sum over all of them, found by one forward pass in log
space.  Words that the corpus holds are entries of the vocabulary too, with the
share of the text that they make up; the pieces carry what is left for words not
seen before.  The vocabulary's own scores set the first weights of the pieces,
and the words seen only once, which are most like unseen ones, refine them.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

END = b""
ROUNDS = 2
# Words with at least this share of all tokens, which at most 1 / share words
# have, are known to every task; the others are joined.
COMMON_SHARE = 1e-6
_PARTIAL_WORDS = 1 << 19
_TOGETHER = 1024
_NO_PIECE = object()


@dataclass(frozen=True)
class Pieces:
    """Log-probabilities of byte pieces and of a word's end.

    Beginnings of pieces that are no pieces themselves are there with None, so that
    a search can stop where no piece goes on.
    """

    logs: dict[bytes, float | None]
    end: float


def vocabulary_pieces(model_path: str) -> Pieces:
    """The pieces of a SentencePiece vocabulary, weighted by its scores.

    Scores of a merge vocabulary fall by one per rank, so a piece weighs as the
    inverse of its rank (Zipf's law).  Every single byte is a piece as well, so
    that any word has a segmentation.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    weights = {bytes([byte]): 1e-6 for byte in range(256)}
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            piece = model.id_to_piece(i).strip("▁").lower().encode()
            if piece:
                weights[piece] = weights.get(piece, 0) + 1 / (10 + max(0.0, -model.get_score(i)))
    return _normalised(weights, 0.25)


def _normalised(weights: dict[bytes, float], ends: float) -> Pieces:
    total = math.log(sum(weights.values()))
    logs: dict[bytes, float | None] = {
        piece[:size]: None for piece in weights for size in range(1, len(piece))}
    logs |= {piece: math.log(w) - total + math.log1p(-ends) for piece, w in weights.items()}
    return Pieces(logs, math.log(ends))


def _log_sum(terms: list[float]) -> float:
    top = max(terms)
    return top if len(terms) == 1 else top + math.log(sum([math.exp(t - top) for t in terms]))


def forward(word: bytes, pieces: Pieces) -> tuple[list[float], list[list[tuple[int, bytes, float]]]]:
    """Log-probability of each prefix of ``word`` over all its segmentations, and
    the (start, piece, log) that end there."""
    size, get = len(word), pieces.logs.get
    reach = [0.0] * (size + 1)
    arcs: list[list[tuple[int, bytes, float]]] = [[] for _ in reach]
    for start in range(size + 1):
        if start:
            reach[start] = _log_sum([reach[at] + log for at, _, log in arcs[start]])
        for end in range(start + 1, size + 1):
            piece = word[start:end]
            log = get(piece, _NO_PIECE)
            if log is _NO_PIECE:
                break
            if log is not None:
                arcs[end].append((start, piece, log))
    return reach, arcs


def word_log(word: bytes, pieces: Pieces) -> float:
    """Natural log of the probability of ``word`` as a sequence of pieces."""
    return forward(word, pieces)[0][-1] + pieces.end


def expected_pieces(word: bytes, pieces: Pieces) -> Iterator[tuple[bytes, float]]:
    """How often each piece occurs in ``word``, averaged over all segmentations."""
    reach, arcs = forward(word, pieces)
    onward: list[list[float]] = [[] for _ in reach]
    onward[-1].append(0.0)
    for end in range(len(word), 0, -1):
        after = _log_sum(onward[end]) if onward[end] else -math.inf
        for start, piece, log in arcs[end]:
            onward[start].append(after + log)
            yield piece, math.exp(reach[start] + log + after - reach[-1])


def refined(words: DataFrame, pieces: Pieces) -> Pieces:
    """Piece weights after one round of expectation and maximisation over all rows
    of ``words`` (``word`` binary), each counting once.  One number per piece is
    all that reaches the driver."""

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[bytes, float] = defaultdict(float)
        for batch in batches:
            for word in batch["word"].to_pylist():
                sums[END] += 1
                for piece, times in expected_pieces(word, pieces):
                    sums[piece] += times
        yield pa.RecordBatch.from_pydict({"piece": pa.array(sums.keys(), pa.binary()),
                                          "times": pa.array(sums.values(), pa.float64())})

    sums = {bytes(row.piece): row.times for row in
            words.select("word").mapInArrow(expect, "piece binary, times double")
            .groupBy("piece").agg(F.sum("times").alias("times")).collect()}
    n_words = sums.pop(END, 0.0)
    if not n_words:
        return pieces
    total = sum(sums.values())
    weights = {piece: sums.get(piece, 0.0) + 0.01
               for piece, log in pieces.logs.items() if log is not None}
    return _normalised(weights, n_words / (n_words + total))


def _words(text: bytes | None) -> list[bytes]:
    """Tokens of a text: words without ASCII white space, A-Z in lower case, and an end."""
    return [*(text or b"").lower().split(), END]


def count_words(docs: DataFrame, learns: Column) -> DataFrame:
    """``word``, ``key`` (its 64-bit hash), ``n`` in texts learnt from, ``n_all``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learnt, others = Counter(), Counter()

        def rows() -> pa.RecordBatch:
            words = list(learnt.keys() | others.keys())
            batch = pa.RecordBatch.from_pydict({
                "word": pa.array(words, pa.binary()),
                "n": pa.array([learnt[word] for word in words], pa.int64()),
                "n_all": pa.array([learnt[word] + others[word] for word in words], pa.int64())})
            learnt.clear()
            others.clear()
            return batch

        for batch in batches:
            for text, learn in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["learn"].to_pylist()):
                (learnt if learn else others).update(_words(text))
                if len(learnt) + len(others) > _PARTIAL_WORDS:
                    yield rows()
        yield rows()

    return (docs.select("text", F.coalesce(learns, F.lit(False)).alias("learn"))
            .mapInArrow(count, "word binary, n bigint, n_all bigint")
            .groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_all").alias("n_all"))
            .withColumn("key", F.xxhash64("word")))


def score_documents(docs: DataFrame, learns: Column, model_path: str) -> DataFrame:
    """Log10 probabilities of every row of ``docs``, learnt from those where
    ``learns`` holds.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in the texts
    learnt from), ``train_tokens``, ``base_score`` (word counts with one added) and
    ``score`` (the lattice).  A text's end is a token, so null and empty texts have
    one.  Repeated rows are counted and scored each.  Reads ``doc_id``, ``text``
    and what ``learns`` needs.  Words are told apart by 64-bit hashes.
    """
    words = stored(count_words(docs, learns), "corpus-words")
    total = words.agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("distinct"),
                      F.count_if(F.col("n") == 1).alias("once"), F.sum("n_all").alias("n_all")).first()
    tokens, distinct, n_all = total.n or 0, total.distinct or 0, total.n_all or 0
    unseen = (total.once + 1) / (tokens + 2) if tokens else 1.0
    pieces = vocabulary_pieces(model_path)
    for _ in range(ROUNDS):
        pieces = refined(words.where((F.col("n") == 1) & (F.octet_length("word") > 0)), pieces)

    @F.arrow_udf("double")
    def spelled(column: pa.Array) -> pa.Array:
        return pa.array([word_log(word, pieces) for word in column.to_pylist()], pa.float64())

    known = F.col("n") > 0
    spelling, share = F.col("spelling"), F.col("n") / max(tokens, 1) * (1 - unseen)
    scored = stored(words.withColumn("spelling", spelled("word")).select(
        "word", "key", "n_all", known.cast("bigint").alias("known"),
        F.log10((F.col("n") + 1) / (tokens + distinct + 1.0)).alias("base"),
        F.when(known, F.log10(share + F.exp(spelling) * unseen))
        .otherwise(spelling / math.log(10) + math.log10(unseen)).alias("score")), "word-scores")
    common = {bytes(row.word): (row.known, row.base, row.score) for row in
              scored.where(F.col("n_all") >= max(2, n_all * COMMON_SHARE)).collect()}
    parts = (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
             .mapInArrow(_partly_scored(common), _PARTS))
    times = F.col("times")
    sums = (parts.join(scored.select("key", "known", "base", "score"), "key", "left")
            .groupBy("row").agg(
                F.max("doc_id").alias("doc_id"), F.sum(F.col("some_tokens") + times).alias("n_tokens"),
                *(F.sum(F.col(f"some_{name}") + F.coalesce(times * F.col(name), F.lit(0))).alias(name)
                  for name in ("known", "base", "score"))))
    return sums.select("doc_id", "n_tokens", F.col("known").alias("n_known"),
                       F.lit(tokens).cast("bigint").alias("train_tokens"),
                       F.col("base").alias("base_score"), "score")


_PARTS = ("row bigint, doc_id bigint, key bigint, times bigint, some_tokens bigint, "
          "some_known bigint, some_base double, some_score double")


def _partly_scored(common: dict[bytes, tuple[int, float, float]]):
    """Per text one row with the sums over its common words, and one row for each
    other word with its hash and how often it occurs.  The first has a key of its
    own, its number, and occurs 0 times there, so it adds to no word."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed, get = xxhash.xxh64_intdigest, common.get
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            for start in range(0, len(texts), _TOGETHER):
                part = batch.slice(start, _TOGETHER)
                rows, keys, times, sums = array("q"), array("Q"), array("q"), []
                for row, text in zip(part["row"].to_pylist(), texts[start:start + _TOGETHER].to_pylist()):
                    tokens = n_known = 0
                    base = score = 0.0
                    for word, n in Counter(_words(text)).items():
                        if found := get(word):
                            tokens += n
                            n_known += n * found[0]
                            base += n * found[1]
                            score += n * found[2]
                        else:
                            rows.append(row)
                            keys.append(hashed(word, 42))
                            times.append(n)
                    sums.append((tokens, n_known, base, score))
                others, none = len(rows), np.zeros(len(rows), np.int64)
                own = part["row"].to_numpy()
                columns = [np.concatenate([own, rows]), None,
                           np.concatenate([own, np.array(keys, np.uint64).view(np.int64)]),
                           np.concatenate([np.zeros(len(own), np.int64), times]),
                           *(np.concatenate([column, none]) for column in np.array(sums).T)]
                arrays = [None if c is None else pa.array(c.astype(np.int64 if i < 6 else float))
                          for i, c in enumerate(columns)]
                arrays[1] = pa.concat_arrays([part["doc_id"], pa.nulls(others, pa.int64())])
                yield pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in _PARTS.split(", ")])

    return score
