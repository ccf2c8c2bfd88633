"""Byte-level BPE: texts to token ids and back.

A text is first split into pre-tokens, which are then merged by rank.  Long
texts are split in overlapping chunks, as rows of their own on any task.  A
chunk may begin inside a pre-token, so its first boundaries can be wrong; but
where it has a boundary in common with the chunk before, both agree from there
on.  The chunks are stitched at such a point.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files of this vocabulary family.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 1 << 10
_CACHED_PIECES = 1 << 17
# Texts of a batch that are in memory as Python objects at a time.
_TOGETHER = 512
_PRE_TOKEN = regex.compile(PATTERN)


class Vocabulary(dict):
    """Pre-token -> its token ids, packed as 32-bit numbers; also ``token_bytes`` by id.

    Ids are worked out on first use.  The table is emptied when it gets large.
    """

    def __init__(self, ranks_path: str):
        super().__init__()
        lines = Path(ranks_path).read_bytes().split()
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in zip(lines[::2], lines[1::2])}
        self.token_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.token_bytes[rank] = token
        # The pattern takes any string whole: splitting is done here.
        self._merge = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks,
                                        special_tokens={}).encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= _CACHED_PIECES:
            self.clear()
        ids = self[piece] = array("i", self._merge(piece)).tobytes()
        return ids

    def encode(self, pieces: Iterable[str]) -> bytes:
        return b"".join(map(self.__getitem__, pieces))


@lru_cache(maxsize=4)
def vocabulary(ranks_path: str) -> Vocabulary:
    """The vocabulary of a rank file, read once per process."""
    return Vocabulary(ranks_path)


def chunks(text: str, size: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS
           ) -> Iterator[tuple[int, str]]:
    """``text`` as (start, chunk), each chunk reaching ``overlap`` into the next."""
    for start in range(0, max(1, len(text)), size):
        yield start, text[start:start + size + overlap]
        if start + size + overlap >= len(text):
            return


def boundaries(start: int, chunk: str) -> list[int]:
    """Where the pre-tokens of a chunk end, counted from the start of its text."""
    return [start + match.end() for match in _PRE_TOKEN.finditer(chunk)]


def stitched(parts: list[tuple[int, str, list[int]]]) -> Iterator[str]:
    """The pre-tokens of a whole text from its chunks (start, chunk, boundaries).

    A boundary at a chunk's end may be due to the cut and is not trusted.  If two
    chunks never agree in their overlap, the rest of the first is joined to the
    second and split again.
    """
    at = 0
    for k, (start, chunk, ends) in enumerate(parts):
        last = k + 1 == len(parts)
        cut = start + len(chunk)
        agreed = None if last else {parts[k + 1][0], *parts[k + 1][2]}
        met = last
        for end in ends:
            if end <= at:
                continue
            if end == cut and not last:
                break
            yield chunk[at - start:end - start]
            at = end
            if not last and end >= parts[k + 1][0] and end in agreed:
                met = True
                break
        if not met:
            after, text, _ = parts[k + 1]
            joined = chunk[at - start:] + text[cut - after:]
            parts[k + 1] = (at, joined, boundaries(at, joined))


def _lists(rows: Iterable[bytes]) -> pa.Array:
    """Packed ids as an Arrow array of lists that shares their memory."""
    ids, ends = bytearray(), [0]
    for row in rows:
        ids += row
        ends.append(len(ids) // 4)
    values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(ids)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def _encode_short(text: Column, ranks_path: str) -> Column:
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        table = vocabulary(ranks_path)
        return _lists(table.encode(_PRE_TOKEN.findall(text or ""))
                      for start in range(0, len(texts), _TOGETHER)
                      for text in texts[start:start + _TOGETHER].to_pylist())

    # Otherwise Spark encodes a text again for every function that takes its ids.
    return ids.asNondeterministic()(text)


def _encode_long(texts: DataFrame, ranks_path: str) -> DataFrame:
    """``digest``, ``ids`` of distinct long texts, given as ``digest``, ``text``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, text in zip(*(column.to_pylist() for column in batch.columns)):
                rows = [{"digest": digest, "start": start, "chunk": chunk}
                        for start, chunk in chunks(text)]
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                    [("digest", pa.string()), ("start", pa.int64()), ("chunk", pa.string())]))

    @F.arrow_udf("array<bigint>")
    def ends(starts: pa.Array, parts: pa.Array) -> pa.Array:
        return pa.array([boundaries(start, part) for start, part in
                         zip(starts.to_pylist(), parts.to_pylist())], pa.list_(pa.int64()))

    def join(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda row: row["start"])
        pieces = stitched([(row["start"], row["chunk"], row["ends"]) for row in rows])
        return pa.table({"digest": [rows[0]["digest"]],
                         "ids": _lists([vocabulary(ranks_path).encode(pieces)])})

    return (texts.mapInArrow(cut, "digest string, start bigint, chunk string")
            .repartition("digest", "start").withColumn("ends", ends("start", "chunk"))
            .groupBy("digest").applyInArrow(join, "digest string, ids array<int>"))


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``text`` and ``ids`` (array<int>) for every row of ``docs``.

    ``ranks_path`` is a rank file that every executor can open.  Strings that
    look like special tokens are ordinary text.  Null texts encode like empty
    ones, to no ids; repeated rows stay.  Columns other than ``doc_id`` and
    ``text`` are not read.  Texts longer than a chunk are encoded once each,
    from chunks on many tasks.
    """
    rows = docs.select("doc_id", "text")
    is_long = F.coalesce(F.length("text"), F.lit(0)) > CHUNK_CHARS + OVERLAP_CHARS
    long = rows.where(is_long).withColumn("digest", F.sha2("text", 256))
    encoded = _encode_long(long.groupBy("digest").agg(F.first("text").alias("text")), ranks_path)
    return (rows.where(~is_long).withColumn("ids", _encode_short(F.col("text"), ranks_path))
            .unionByName(long.join(encoded, "digest").drop("digest")))


def decoded(ids: Column, ranks_path: str) -> Column:
    """The bytes that ``ids`` stand for: those of each token, one after another."""

    @F.arrow_udf("binary")
    def joined(lists: pa.Array) -> pa.Array:
        token = vocabulary(ranks_path).token_bytes.__getitem__
        return pa.array([b"".join(map(token, row.values.to_numpy().tolist())) if row.is_valid
                         else None for row in lists], pa.binary())

    return joined(ids)
