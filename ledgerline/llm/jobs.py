"""The operators of this package applied to whole tables of a folder.

Every job takes a session and the folder that holds the tables, and returns one
DataFrame.  Tokenizer files come from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import scratch_path
from ledgerline.sources.tables import read_table

from . import (byte_bpe, line_quality, page_text, quality_rules, ranked_search, repeated_lines,
               simhash, source_mix, subword_lattice, token_counts, vector_groups, warc)
from .storage import stored

MAX_TOKENS = 4096


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(column: str, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, by the CRC-32 of its id as text."""
    return F.crc32(F.col(column).cast("string")) % folds


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"),
                                           shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                         "component_id")


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document.  The ledger is stored
    once; the verdicts of both policies are read from it."""
    ledger = stored(quality_rules.rule_ledger(read_table(spark, tables_dir, "documents")), "rule-ledger")
    failed = [quality_rules.rejecting_bits(F.col("failures"), policy) != 0
              for policy in (quality_rules.BASE_POLICY, quality_rules.CURRENT_POLICY)]
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", failed[0].alias("base_failed"),
                         (~(failed[0] | failed[1])).alias("kept"), "failures")


def quality_rule_ablations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per quality rule, how many documents fail it and how many it alone rejects."""
    ledger = stored(quality_rules.rule_ledger(read_table(spark, tables_dir, "documents")), "rule-ledger")
    return quality_rules.ablations(ledger, quality_rules.CURRENT_POLICY)


def source_mix_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix of all sources takes of every document."""
    mix = source_mix.mixed_sources(read_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("size") * F.col("repeats")).alias("taken"), "source", "finish")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document and whether they exceed a context of 4096.

    The cache starts empty, so every distinct text is encoded.  Call ``count_tokens``
    with a lasting folder to encode only what is new since the last run.
    """
    counts = token_counts.count_tokens(
        read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"),
        scratch_path(spark, "token-count-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line-based quality of every document; a third of the ids is never learnt from."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(_fold("doc_id", 3) != 1)
    model = line_quality.train_line_model(docs, labels)
    scored = docs.select("doc_id", line_quality.quality_score(F.col("text"), model).alias("score"))
    return scored.select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "score",
                         F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def document_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_texts(read_table(spark, tables_dir, "documents"), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2(byte_bpe.decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and tell what their records hold."""
    folder = scratch_path(spark, "page-archives")
    index = warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    records = warc.read_records(index, folder)
    return records.select("page_id", F.coalesce(F.octet_length("payload").cast("bigint"), "payload_bytes")
                          .alias("payload_bytes"),
                          F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
                          "record_type", "refers_to")


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return vector_groups.vector_groups(read_table(spark, tables_dir, "embeddings"), threshold=0.98)


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    texts = page_text.extract_text(read_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under the subword lattice model."""
    held_out = _fold("doc_id", 7) == 2
    docs = read_table(spark, tables_dir, "documents")
    scores = subword_lattice.score_documents(docs, ~held_out, tokenizer_file("piece_bpe_32k.model"))
    return scores.withColumn("held_out", held_out)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that every document loses because ten documents share them, and a digest
    of what it keeps."""
    docs = repeated_lines.drop_repeated_lines(read_table(spark, tables_dir, "documents"),
                                              min_docs=10, min_chars=1)
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match every benchmark item best."""
    return ranked_search.search_documents(read_table(spark, tables_dir, "documents"),
                                          read_table(spark, tables_dir, "benchmark"), k=10)
