"""Turns a raw document table into token ids for training, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns a table that is written before
the next one reads it. All but the last return the columns of `docs`.

Documents with null or empty texts pass through like others, each stage seeing them as
texts without words; the near-duplicate stage leaves them alone. Rows that are repeated
whole stay until that stage keeps one of them. Columns besides doc_id and text are
carried along, whatever their names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.classifier import quality_scores
from cardflow.llm.decontamination import benchmark_hits
from cardflow.llm.jaccard import near_duplicates
from cardflow.llm.subwords import encoded
from cardflow.llm.templates import without_boilerplate
from cardflow.session import run_dir
from cardflow.sinks.files import write_table


def _keep(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of `docs` whose doc_id is in `ids`; a null id is an id."""
    ids = ids.select(F.col("doc_id").alias("_kept_id")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(F.col("_kept_id")), "left_semi")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier finds more likely good than bad."""
    scores = quality_scores(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _keep(docs, scores.where("predicted = 1"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines of recurring templates out of the texts; n_chars follows the new text."""
    cleaned = without_boilerplate(docs)
    if "n_chars" in docs.columns:
        size = F.when(F.col("n_lines_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones: the one with the smallest id.

    Of rows with one id and one text, one stays; with different texts, each is judged by its own.
    """
    folder = run_dir(spark, "near-duplicates")
    groups = write_table(near_duplicates(docs), f"{folder}/groups")
    kept = _keep(docs, groups.where("doc_id <=> component_id"))
    repeated = groups.groupBy(F.col("doc_id").alias("_repeated_id")).agg(F.count("*").alias("_n")).where("_n > 1")
    repeated = write_table(repeated.select("_repeated_id"), f"{folder}/repeated")
    same = docs["doc_id"].eqNullSafe(F.col("_repeated_id"))
    once = kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, same, "left_anti").unionByName(once)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    hits = benchmark_hits(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _keep(docs, hits.where("not contaminated"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, by the SentencePiece model in the folder TOKENIZER_DIR."""
    return encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_boilerplate),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
