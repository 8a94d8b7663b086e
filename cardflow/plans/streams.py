"""Speed-layer jobs run over the captured message table as a stream.

Each function streams tx_messages of a data folder through the Structured
Streaming job, runs it over all available input (the bounded form of the
5-second micro-batch trigger), and returns the table the job keeps, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardflow.schemas import DIMENSIONS
from cardflow.session import run_dir, use_utc
from cardflow.sources.messages import parse_topic_list, stream_messages
from cardflow.streaming.jobs import (
    Trigger,
    read_archive_stream_output,
    read_details,
    read_rollups,
    read_topic_capture,
    start_archive_stream,
    start_detail_stream,
    start_fan_out,
    start_rollup_stream,
    start_topic_capture,
)
from cardflow.streaming.velocity import read_alerts, start_velocity_stream

MESSAGE_FILES = "tx_messages.parquet"
BOUNDED = Trigger(available_now=True)
# Files of a message table that one micro-batch takes.
FILES_PER_BATCH = 200

STACKED_ROLLUP_COLUMNS = ["dimension", "dim_value", "window_start", "window_end", "total_count", "total_sum"]


def message_stream(spark: SparkSession, tables_dir: str, topics: list[str] | None = None) -> DataFrame:
    """The message table as a stream; it may be one file or a folder of files."""
    use_utc(spark)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/{MESSAGE_FILES}")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return stream_messages(spark, path.toString(), topics=topics, max_files_per_trigger=FILES_PER_BATCH)
    return stream_messages(spark, tables_dir, file_glob=MESSAGE_FILES, topics=topics)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a bounded run to finish and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")


def speed_detail_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail table as the detail stream leaves it after all messages."""
    base = run_dir(spark, "detail-stream")
    run_to_end(start_detail_stream(message_stream(spark, tables_dir), f"{base}/store", f"{base}/checkpoint", BOUNDED))
    return read_details(spark, f"{base}/store")


def _rollups(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    length: str = "1 minute",
    slide: str | None = None,
    time_col: str = "event_time",
    dims: list[str] = DIMENSIONS,
    stacked: bool = True,
) -> DataFrame:
    base = run_dir(spark, name)
    run_to_end(
        start_rollup_stream(
            message_stream(spark, tables_dir),
            f"{base}/store",
            f"{base}/checkpoint",
            BOUNDED,
            length=length,
            slide=slide,
            time_col=time_col,
            dims=dims,
            stacked=stacked,
        )
    )
    if stacked:
        key, cols = ["dimension", "dim_value", "window_start"], STACKED_ROLLUP_COLUMNS
    else:
        key = [*dims, "window_start"]
        cols = ["window_start", "window_end", *dims, "total_count", "total_sum"]
    return read_rollups(spark, f"{base}/store", key, cols)


def speed_rollup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute totals per card type, merchant and country, kept by the rollup stream."""
    return _rollups(spark, tables_dir, "rollup-stream")


def speed_rollup_card_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute totals per card type from the stream."""
    return _rollups(spark, tables_dir, "rollup-card-type", dims=["card_type"], stacked=False)


def speed_rollup_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute totals per merchant from the stream."""
    return _rollups(spark, tables_dir, "rollup-merchant", dims=["merchant"], stacked=False)


def speed_rollup_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute totals per country from the stream."""
    return _rollups(spark, tables_dir, "rollup-country", dims=["country"], stacked=False)


def hour_window_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hour tumbling event-time totals per card type, merchant and country."""
    return _rollups(spark, tables_dir, "rollup-hour", length="1 hour")


def sliding_window_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per card type over one-hour event-time windows sliding every 15 minutes."""
    return _rollups(
        spark, tables_dir, "rollup-sliding", length="1 hour", slide="15 minutes", dims=["card_type"], stacked=False
    )


def arrival_time_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-merchant totals in one-minute windows of arrival time, the legacy grouping."""
    return _rollups(
        spark, tables_dir, "rollup-arrival", time_col="timestamp", dims=["merchant"], stacked=False
    )


def arrival_rollup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute arrival-time totals for card type, merchant and country in one keyed table:
    the legacy speed layer's grouping, by when messages arrived rather than when they happened."""
    return _rollups(spark, tables_dir, "rollup-arrival-all", time_col="timestamp")


def raw_archive_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payload archived unchanged as a text line in its topic / arrival-day folder."""
    base = run_dir(spark, "archive-stream")
    run_to_end(start_archive_stream(message_stream(spark, tables_dir), f"{base}/archive", f"{base}/checkpoint", BOUNDED))
    return read_archive_stream_output(spark, f"{base}/archive")


def topic_stream_read(
    spark: SparkSession, tables_dir: str, topics: str = " card-auth,card-auth-retry , card-auth"
) -> DataFrame:
    """The messages of a subscribed topic list, delivered from the earliest one."""
    base = run_dir(spark, "topic-read")
    stream = message_stream(spark, tables_dir, topics=parse_topic_list(topics))
    run_to_end(start_topic_capture(stream, f"{base}/messages", f"{base}/checkpoint", BOUNDED))
    return read_topic_capture(spark, f"{base}/messages")


def stream_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Details, minute rollups and the raw archive fed from one subscription.

    One query reads the topic once and writes all three outputs from each
    micro-batch. Returns the row count each output holds afterwards.
    """
    base = run_dir(spark, "fan-out")
    run_to_end(start_fan_out(message_stream(spark, tables_dir), f"{base}/store", f"{base}/checkpoint", BOUNDED))
    counts = [
        read_details(spark, f"{base}/store").select(F.lit("details").alias("output")),
        read_rollups(spark, f"{base}/store", ["dimension", "dim_value", "window_start"], STACKED_ROLLUP_COLUMNS).select(F.lit("minute_rollups").alias("output")),
        read_archive_stream_output(spark, f"{base}/store").select(F.lit("archive").alias("output")),
    ]
    out = counts[0].unionByName(counts[1]).unionByName(counts[2])
    return out.groupBy("output").agg(F.count(F.lit(1)).alias("rows"))


def card_velocity_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose card was used three times or more in the ten minutes up to them."""
    base = run_dir(spark, "card-velocity")
    run_to_end(start_velocity_stream(message_stream(spark, tables_dir), f"{base}/store", f"{base}/checkpoint", BOUNDED))
    return read_alerts(spark, f"{base}/store")
