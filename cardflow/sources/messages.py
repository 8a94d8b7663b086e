"""Message topic sources, batch and streaming.

A message table has the columns Spark's Kafka source delivers: topic,
partition, offset, timestamp and value (text). Offline, captured topics are
Parquet files with those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.schemas import MESSAGE_SCHEMA


def parse_topic_list(topics: str) -> list[str]:
    """Split a comma-separated topic list: names trimmed, empty names and repeats dropped."""
    seen: list[str] = []
    for name in topics.split(","):
        name = name.strip()
        if name and name not in seen:
            seen.append(name)
    return seen


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read a captured message table (Parquet) with the message columns only."""
    return spark.read.parquet(path).select(*MESSAGE_SCHEMA.fieldNames())


def stream_messages(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    topics: list[str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the captured message files of a folder (those matching file_glob), oldest
    first, optionally keeping only some topics; new files are picked up as they land."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(folder)
    if topics is not None:
        stream = stream.where(F.col("topic").isin(topics))
    return stream


def subscribe(
    spark: SparkSession,
    topics: str,
    bootstrap_servers: str,
    starting_offsets: str = "earliest",
    **options: str,
) -> DataFrame:
    """Subscribe to a Kafka topic list and deliver the message columns with text values.

    Needs the Spark Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(parse_topic_list(topics)))
        .option("startingOffsets", starting_offsets)
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("value").cast("string").alias("value"),
    )
