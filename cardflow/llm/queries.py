"""The operators applied to the tables below a folder, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.classifier import quality_scores
from cardflow.llm.decontamination import benchmark_hits
from cardflow.llm.language_model import language_scores
from cardflow.llm.quality_rules import judged
from cardflow.llm.repeats import without_repeats
from cardflow.llm.secret_scan import find_secrets
from cardflow.llm.sharding import into_shards, shard_of
from cardflow.llm.subwords import encoded
from cardflow.llm.templates import without_boilerplate
from cardflow.llm.toxicity import toxicity_scores
from cardflow.llm.whitening import fixed_point, whitened

SHARDS = 16


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without passages of 20 words that occur earlier, as digests."""
    return without_repeats(_documents(spark, tables_dir), digest=True)


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without lines of recurring templates."""
    return without_boilerplate(_documents(spark, tables_dir))


def decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with the benchmark items whose passages they hold."""
    return benchmark_hits(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"), digest=True)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents' measures and whether the rules keep them."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged(_documents(spark, tables_dir).select("doc_id", "text")).select(columns)


def subword_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, by the SentencePiece model in the folder TOKENIZER_DIR."""
    return encoded(_documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability and perplexity of every document."""
    return language_scores(_documents(spark, tables_dir))


def sharding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in 16 shards, with the shard each would have among 17."""
    docs = _documents(spark, tables_dir)
    sharded = into_shards(docs, [1.0] * SHARDS)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", shard_of("doc_id", [1.0] * (SHARDS + 1)).alias("grown_shard")
    )


def quality_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that a document is of good quality, learnt from the labels."""
    return quality_scores(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold secrets."""
    return find_secrets(_documents(spark, tables_dir), digest=True)


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that a document is toxic, by a grammar of insults and threats."""
    return toxicity_scores(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))


def embedding_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 leading whitened components of every embedding, taken in steps of 1/64 and kept positive."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return whitened(vectors.select("vec_id", fixed_point(F.col("embedding"), 64, 1_000_000).alias("vector")))
