"""Speed layer: Structured Streaming jobs over a message topic.

Every job takes a streaming DataFrame of messages (topic, partition, offset,
timestamp, value) — from Kafka via `cardflow.sources.messages.subscribe`, or
from captured message files via `stream_messages` — and writes through a
checkpoint, so a stopped job resumes at the first unprocessed message, and a
replayed micro-batch rewrites only its own output.

Jobs that count or list messages drop repeated captures (same topic, partition
and offset). Each micro-batch leaves out what earlier ones held, by a log of
their message positions, and adds its own. Copies carry the same arrival time, so
only positions from the batch's own times of arrival are read, however many
micro-batches came before. However late a message arrives, it counts once; no state
is kept in the stream itself.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardflow.functions.payload import reject_reason
from cardflow.operators.rollups import windowed_rollup
from cardflow.operators.transactions import (
    LATEST_ORDER,
    decode_messages,
    enrich_decoded,
    latest_per_key,
    transactions,
)
from cardflow.schemas import DETAIL_COLUMNS, DIMENSIONS, MESSAGE_KEY, MESSAGE_SCHEMA
from cardflow.sinks.archive import LINE_SEPARATOR, one_line, original_payload
from cardflow.sinks.arrivals import ArrivalLog, slots_in
from cardflow.sinks.keyed import KeyedTable

# The speed layer's micro-batch interval.
MICRO_BATCH_INTERVAL = "5 seconds"


@dataclass
class Trigger:
    """When micro-batches run: every `interval` until stopped, or once over all
    available input (`available_now`), then stop."""

    available_now: bool = False
    interval: str = MICRO_BATCH_INTERVAL

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


def _each_nonempty_batch(handle: Callable[[DataFrame, int], None]):
    """foreachBatch body that skips empty batches."""

    def run(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            handle(batch, batch_id)

    return run


def each_new_message(
    store_root: str,
    handle: Callable[[DataFrame, int], None],
    prepare: Callable[[DataFrame], DataFrame] = lambda messages: messages,
):
    """foreachBatch body that hands on the messages no earlier batch held, each once.

    A replayed batch ignores its own positions, so it hands on the same messages.
    The batch is kept while it is handled, as `prepare` returns it: with every row, its
    position and timestamp, and otherwise only what `handle` needs. Empty batches are skipped.
    """
    positions = ArrivalLog(f"{store_root}/positions")

    def run(batch: DataFrame, batch_id: int) -> None:
        new = captured = prepare(batch.dropDuplicates(MESSAGE_KEY)).persist()
        try:
            slots = slots_in(captured)
            if not slots:
                return
            known = positions.read(batch.sparkSession, slots, before=batch_id)
            if known is not None:
                new = captured.join(known, [*MESSAGE_KEY, "timestamp"], "left_anti").persist()
            handle(new, batch_id)
            positions.write(new.select(*MESSAGE_KEY, "timestamp"), batch_id, slots)
        finally:
            new.unpersist()
            captured.unpersist()

    return run


def _no_transactions(spark: SparkSession) -> DataFrame:
    """Typed transactions of no messages: what an output looks like before its first row."""
    return transactions(spark.createDataFrame([], MESSAGE_SCHEMA))


def detail_table(store_root: str) -> KeyedTable:
    """The keyed detail table: one row per id, the latest message winning whatever
    the order its micro-batches were written in."""
    return KeyedTable(f"{store_root}/details", key=["id"], rank=LATEST_ORDER)


def rejects_table(store_root: str) -> KeyedTable:
    return KeyedTable(f"{store_root}/rejects", key=MESSAGE_KEY)


def read_details(spark: SparkSession, store_root: str) -> DataFrame:
    details = detail_table(store_root).read(spark, DETAIL_COLUMNS)
    return _no_transactions(spark).select(*DETAIL_COLUMNS) if details is None else details


def maybe_compact(table: KeyedTable, batch: DataFrame, batch_id: int, every: int | None) -> None:
    if every and (batch_id + 1) % every == 0:
        table.compact(batch.sparkSession)


def start_detail_stream(
    messages: DataFrame,
    store_root: str,
    checkpoint: str,
    trigger: Trigger = Trigger(),
    compact_every: int | None = None,
) -> StreamingQuery:
    """Keep the detail table current: decode, parse, classify and upsert by id.

    Undecodable messages go to a rejects table keyed by message position. The
    stream keeps no state: the upsert ranks versions of an id by message time
    and position, so copies and replays collapse by themselves. With
    compact_every, the detail table is folded into a snapshot every that many
    micro-batches.
    """
    details, rejects = detail_table(store_root), rejects_table(store_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A large message file is read by one task; what follows is spread over all.
        decoded = decode_messages(batch.repartition(*MESSAGE_KEY))
        # Only rejects need their payload again, so no other is kept.
        decoded = decoded.withColumn("value", F.when(~F.col("decodable"), F.col("value"))).persist()
        try:
            bad = decoded.where(~F.col("decodable")).select(
                *MESSAGE_KEY, "timestamp", "value", reject_reason(F.col("value")).alias("reason")
            )
            rejects.write(bad.dropDuplicates(MESSAGE_KEY), batch_id)
            txns = enrich_decoded(decoded)
            latest = latest_per_key(txns, ["id"], LATEST_ORDER, DETAIL_COLUMNS + LATEST_ORDER)
            details.write(latest, batch_id)
            maybe_compact(details, batch, batch_id, compact_every)
        finally:
            decoded.unpersist()

    writer = messages.writeStream.foreachBatch(_each_nonempty_batch(handle)).option(
        "checkpointLocation", checkpoint
    )
    return trigger.apply(writer).start()


def rollup_table(store_root: str, key: Sequence[str]) -> KeyedTable:
    """Each micro-batch's own totals per key; the rollup is their sum."""
    return KeyedTable(f"{store_root}/rollups", key=key, totals=["total_count", "total_sum"])


def start_rollup_stream(
    messages: DataFrame,
    store_root: str,
    checkpoint: str,
    trigger: Trigger = Trigger(),
    length: str = "1 minute",
    slide: str | None = None,
    time_col: str = "event_time",
    dims: Sequence[str] = DIMENSIONS,
    stacked: bool = True,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Keep windowed totals per dimension value current in a rollup table.

    Windows are on event time by default; time_col='timestamp' windows by arrival
    instead. Each micro-batch writes the totals of its new messages, which readers
    add to the others', so late messages count in their windows. With compact_every,
    the totals are folded into a snapshot every that many micro-batches.
    """
    key = ["dimension", "dim_value", "window_start"] if stacked else [*dims, "window_start"]
    table = rollup_table(store_root, key)

    def handle(new: DataFrame, batch_id: int) -> None:
        table.write(windowed_rollup(transactions(new), time_col, length, slide, dims, stacked), batch_id)
        maybe_compact(table, new, batch_id, compact_every)

    writer = messages.writeStream.foreachBatch(each_new_message(store_root, handle)).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


def read_rollups(spark: SparkSession, store_root: str, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Totals per key: the sum of every micro-batch's. A replayed batch has replaced its own."""
    totals = rollup_table(store_root, key).read(spark)
    if totals is None:
        stacked = "dimension" in key
        dims = DIMENSIONS if stacked else [c for c in key if c != "window_start"]
        totals = windowed_rollup(_no_transactions(spark), "event_time", "1 minute", None, dims, stacked)
    return totals.select(*columns)


def _write_lines(messages: DataFrame, archive_root: str, batch_id: int) -> None:
    """Every payload as a text line, in folders by topic and arrival day."""
    lines = messages.select(
        one_line(F.coalesce(F.col("value"), F.lit(""))).alias("value"), "topic", F.date_format("timestamp", "yy-MM-dd").alias("ingest_day")
    )
    path = KeyedTable(archive_root, key=[]).version_path(batch_id)
    lines.write.mode("overwrite").option("lineSep", LINE_SEPARATOR).partitionBy("topic", "ingest_day").text(path)


def start_archive_stream(messages: DataFrame, archive_root: str, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Archive every payload, one per line, in topic/ingest_day folders of each micro-batch.

    Line breaks in a payload are marked (see `cardflow.sinks.archive.one_line`), so that it reads back unchanged.
    """

    def handle(new: DataFrame, batch_id: int) -> None:
        _write_lines(new, f"{archive_root}/lines", batch_id)

    writer = messages.writeStream.foreachBatch(each_new_message(archive_root, handle)).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


def read_archive_stream_output(spark: SparkSession, archive_root: str) -> DataFrame:
    """Lines of a streamed archive with their folder parts, of committed micro-batches only."""
    table = KeyedTable(f"{archive_root}/lines", key=[])
    paths = [table.version_path(v) for v in table.committed_versions(spark)]
    if not paths:
        return spark.createDataFrame([], "topic string, ingest_day string, line string")
    rows = spark.read.schema("value string, version long, topic string, ingest_day string")
    rows = rows.option("lineSep", LINE_SEPARATOR).option("basePath", table.path).text(paths)
    return rows.select("topic", "ingest_day", original_payload(F.col("value")).alias("line"))


def start_topic_capture(messages: DataFrame, out_path: str, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Deliver each distinct message (topic, position, arrival time, payload) to a Parquet table."""
    table = KeyedTable(f"{out_path}/messages", key=MESSAGE_KEY)

    def handle(new: DataFrame, batch_id: int) -> None:
        table.write(new.select(*MESSAGE_KEY, "timestamp", "value"), batch_id)

    writer = messages.writeStream.foreachBatch(each_new_message(out_path, handle)).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


def read_topic_capture(spark: SparkSession, out_path: str) -> DataFrame:
    """The captured messages of committed micro-batches."""
    table = KeyedTable(f"{out_path}/messages", key=MESSAGE_KEY)
    paths = [table.version_path(v) for v in table.committed_versions(spark)]
    rows = spark.read.parquet(*paths) if paths else spark.createDataFrame([], MESSAGE_SCHEMA)
    return rows.select(*MESSAGE_KEY, "timestamp", "value")


def start_fan_out(
    messages: DataFrame, store_root: str, checkpoint: str, trigger: Trigger = Trigger(), length: str = "1 minute"
) -> StreamingQuery:
    """Feed the detail table, minute rollups and the raw archive from one subscription.

    One query reads the topic once; the new messages of each micro-batch are decoded
    once and written three ways, each write keyed by the batch id so that a replayed
    batch rewrites only its own output: details and rejects as `start_detail_stream`
    does, totals as `start_rollup_stream` and lines as `start_archive_stream` do.
    Read them with `read_details`, `read_rollups` and `read_archive_stream_output`.
    """
    details, rejects = detail_table(store_root), rejects_table(store_root)
    rollups = rollup_table(store_root, ["dimension", "dim_value", "window_start"])

    def handle(new: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(new).persist()
        try:
            bad = decoded.where(~F.col("decodable")).select(
                *MESSAGE_KEY, "timestamp", "value", reject_reason(F.col("value")).alias("reason")
            )
            rejects.write(bad, batch_id)
            txns = enrich_decoded(decoded)
            details.write(latest_per_key(txns, ["id"], LATEST_ORDER, DETAIL_COLUMNS + LATEST_ORDER), batch_id)
            rollups.write(windowed_rollup(txns, "event_time", length), batch_id)
            _write_lines(decoded, f"{store_root}/lines", batch_id)
        finally:
            decoded.unpersist()

    writer = messages.writeStream.foreachBatch(each_new_message(store_root, handle)).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()
