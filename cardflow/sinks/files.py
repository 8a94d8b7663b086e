"""File sinks: Parquet tables, the text archive and offline topic publishing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions.payload import encode_payload


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Write Parquet and return the table read back from the written folder."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def wire_messages(txns: DataFrame, topic: str) -> DataFrame:
    """Transactions as keyless wire messages (topic, value) for the given topic."""
    value = encode_payload(
        F.col("transaction_id"),
        F.col("merchant"),
        F.col("card_number"),
        F.col("card_type"),
        F.col("status_code"),
        F.col("country"),
        F.col("transaction_date"),
        F.col("amount"),
    )
    return txns.select(F.lit(topic).alias("topic"), value.alias("value"))


def publish_messages(
    txns: DataFrame,
    topic: str,
    path: str | None = None,
    bootstrap_servers: str | None = None,
) -> DataFrame | None:
    """Publish transactions to a topic as wire JSON.

    With bootstrap_servers, writes to Kafka through Spark's Kafka sink (needs the
    connector). With path, writes message files with the topic's columns and
    returns them read back.
    """
    out = wire_messages(txns, topic)
    if bootstrap_servers:
        out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option(
            "topic", topic
        ).save()
        return None
    if path is None:
        raise ValueError("give a path for message files or Kafka bootstrap servers")
    return write_table(out, path)
