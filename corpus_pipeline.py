"""From raw documents to token ids, in stages that are stored one by one.

Every stage takes the session, the documents that the stage before kept, and
the folder of tables; it returns documents, the last one their token ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import byte_bpe, jobs, line_quality, quality_rules, simhash, source_mix
from ledgerline.llm.storage import stored
from ledgerline.sources.tables import read_table


def keep_good_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the line classifier takes for bad.  It learns from
    the labelled ones among ``docs``."""
    model = line_quality.train_line_model(docs, read_table(spark, sf_dir, "labels"))
    return line_quality.keep_good(docs, model)


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail a quality rule."""
    return quality_rules.keep_passing(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by their source's target weight; small sources repeat."""
    return source_mix.take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, ready for training."""
    ids = byte_bpe.encode_texts(docs, jobs.tokenizer_file("byte_bpe_50k.tiktoken"))
    return ids.select("doc_id", "ids", F.size("ids").alias("n_tokens"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", keep_good_lines),
    ("quality_rules", keep_by_rules),
    ("near_duplicates", drop_near_copies),
    ("source_mix", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each stored before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
