"""Token counts kept in a cache of text digests.

The cache is a Parquet table of (tokenizer, digest, n_tokens).  A run encodes
only texts that the cache doesn't hold yet for this version of the tokenizer,
each distinct text once, and adds their counts in a folder of its own, so that runs
side by side don't disturb each other.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.joins import join_splitting_hot_keys

from .storage import stored

CACHE_SCHEMA = "tokenizer string, digest string, n_tokens bigint"
# To be raised with every change of what ``TokenCounter`` counts.
COUNTING_RULES = 1
SPACE = "▁"
_CACHED_CHUNKS = 1 << 20
_CHUNK = re.compile(" +[^ ]*")


def tokenizer_version(model_path: str) -> str:
    """What a count depends on besides its text: the tokenizer's file, the library's
    version and ``COUNTING_RULES``.  Where one of them differs, no count is shared."""
    content = hashlib.sha256(Path(model_path).read_bytes()).hexdigest()
    return f"{content}-{sentencepiece.__version__}-{COUNTING_RULES}"


class TokenCounter(dict):
    """Counts the tokens of a text as the SentencePiece model gives them.

    No piece of such a model goes from a character on into a space, so merges
    never cross from a word into the space behind it.  A text can then be
    counted as the sum over its space-led chunks, most of which come again and
    again.  Models without this property encode whole texts.
    """

    def __init__(self, model_path: str):
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        keeps_text = self.model.normalize("  a Ω\n b ") == f"{SPACE * 3}a{SPACE}Ω\n{SPACE}b{SPACE}"
        self.lone_space = len(self.model.encode("a ")) - len(self.model.encode("a"))
        self.splits = keeps_text and not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces)

    def __missing__(self, chunk: str) -> int:
        if len(self) >= _CACHED_CHUNKS:
            self.clear()
        # The model puts a space in front of what it is given, unless that is nothing.
        count = self[chunk] = self.lone_space if chunk == " " else len(self.model.encode(chunk[1:]))
        return count

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if not self.splits:
            return len(self.model.encode(text))
        return sum(map(self.__getitem__, _CHUNK.findall(" " + text.replace(SPACE, " "))))


@lru_cache(maxsize=4)
def token_counter(model_path: str) -> TokenCounter:
    """The counter of a model file, read once per process."""
    return TokenCounter(model_path)


def _count(text: Column, model_path: str) -> Column:
    @F.arrow_udf("bigint")
    def counts(texts: pa.Array) -> pa.Array:
        return pa.array(map(token_counter(model_path).count, texts.to_pylist()), pa.int64())

    return counts(text)


def read_cache(spark: SparkSession, cache_path: str, version: str) -> DataFrame:
    """``digest`` and ``n_tokens`` stored for one tokenizer version; a cache that
    doesn't exist yet is empty.  Runs side by side may store a count twice."""
    try:
        cache = spark.read.schema(CACHE_SCHEMA).option("recursiveFileLookup", "true").parquet(cache_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        cache = spark.createDataFrame([], CACHE_SCHEMA)
    return (cache.where(F.col("tokenizer") == version)
            .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))


def count_tokens(docs: DataFrame, model_path: str, cache_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row of ``docs``.

    ``model_path`` is a SentencePiece model that every executor can open.  Counts
    hold whole texts without begin, end or other added tokens.  The digest is that
    of the text as the tokenizer sees it, which doesn't tell its own sign for a
    space from a space.  Null texts count like empty ones, as 0; repeated rows
    stay; only ``doc_id`` and ``text`` are read.  New counts are appended to
    ``cache_path``.  Rows of a text that much of the table repeats meet their count
    without a shuffle.
    """
    spark = docs.sparkSession
    version = tokenizer_version(model_path)
    text = F.coalesce("text", F.lit(""))
    seen = F.replace(text, F.lit(SPACE), F.lit(" "))
    digest = F.sha2(seen, 256).alias("digest")
    texts = docs.select(digest, seen.alias("text")).groupBy("digest").agg(F.first("text").alias("text"))
    misses = texts.join(read_cache(spark, cache_path, version), "digest", "left_anti")
    (misses.select(F.lit(version).alias("tokenizer"), "digest",
                   _count(F.col("text"), model_path).alias("n_tokens"))
     .write.parquet(f"{cache_path}/run={uuid.uuid4().hex}"))
    rows = stored(docs.select("doc_id", digest, F.octet_length(text).cast("bigint").alias("n_bytes")),
                  "text-digests")
    return (join_splitting_hot_keys(rows, read_cache(spark, cache_path, version), "digest")
            .select("doc_id", "n_bytes", "n_tokens"))
