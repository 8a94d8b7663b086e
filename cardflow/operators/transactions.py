"""From captured messages to typed transactions and keyed detail rows.

Each function maps a DataFrame to a DataFrame and works the same on a batch
table and on a stream (apart from `latest_per_key` and `distinct_messages`,
which need a keyed aggregation and are therefore batch-side or foreachBatch
steps).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.functions.keys import record_id
from cardflow.functions.payload import is_decodable, is_object_text, parse_payload, payload_fields
from cardflow.functions.status import classify_status
from cardflow.functions.timeparts import event_time_parts, parse_event_time
from cardflow.schemas import DETAIL_COLUMNS, MESSAGE_KEY

# Among messages for one id the greatest (timestamp, topic, partition, offset) wins.
LATEST_ORDER = ["timestamp", "topic", "partition", "offset"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Rows sharing a message position are identical captures of one message, so
    dropping repeated rows keeps exactly one per position. That is a hash
    aggregation on the whole row (no sort), one shuffle by the row's hash; no
    key can be hot, since only copies of one message share it.
    """
    return messages.distinct()


def with_computed(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add costly columns, each computed once per row, before any filter on them.

    Catalyst pushes a filter below the projection that defines the columns it
    tests and repeats their expressions there, which would compute them twice
    and, below a repartition, in the wrong stage. Columns produced by a
    generator stay above it: the filter can only run after them.
    """
    row = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(row)))


def decode_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add `decodable` and the eight decoded wire fields to every message.

    Each payload is parsed once, into columns named by the wire keys, and the
    typed fields are read from those columns.
    """
    value = F.col(value_col)
    parsed = with_computed(
        messages, {"_parsed": parse_payload(value), "_object_text": is_object_text(value)}
    )
    decodable = is_decodable(value, F.col("_parsed"), F.col("_object_text"))
    flagged = parsed.select("*", decodable.alias("decodable"))
    return flagged.select(
        *messages.columns,
        "decodable",
        *payload_fields(F.col("_parsed").getField, F.col("decodable")),
    )


def with_event_time(df: DataFrame, text_col: str = "transaction_date") -> DataFrame:
    """Add event_time parsed from the wire date text (once per row, whatever filters follow).

    A projection shares the repeated parts of the expression, which a generator
    would compute again for each field; only the finished column passes through one.
    """
    parsed = df.withColumn("_event_time", parse_event_time(F.col(text_col)))
    return with_computed(parsed, {"event_time": F.col("_event_time")}).drop("_event_time")


def with_event_parts(df: DataFrame, ts_col: str = "event_time") -> DataFrame:
    """Add year, month, day, hour (0-23) and minute of the event time."""
    return df.withColumns(event_time_parts(F.col(ts_col)))


def with_status(df: DataFrame, code_col: str = "status_code") -> DataFrame:
    """Add the APPROVED / REJECTED label."""
    return df.withColumn("status", classify_status(F.col(code_col)))


def with_record_id(df: DataFrame) -> DataFrame:
    """Add the detail key: transaction id, else topic:partition:offset."""
    return df.withColumn(
        "id", record_id(F.col("transaction_id"), F.col("topic"), F.col("partition"), F.col("offset"))
    )


def enrich_decoded(decoded: DataFrame) -> DataFrame:
    """Typed transactions from already decoded messages: the decodable ones, with key,
    event time, calendar parts and status."""
    kept = decoded.where(F.col("decodable"))
    enriched = with_status(with_event_parts(with_event_time(kept)))
    return with_record_id(enriched).drop("decodable")


def transactions(messages: DataFrame) -> DataFrame:
    """Decodable messages as typed transactions with key, event time, parts and status.

    Keeps the message columns, so callers can order, deduplicate or window by them.
    """
    return enrich_decoded(decode_messages(messages))


def distinct_transactions(messages: DataFrame, columns: list[str | Column]) -> DataFrame:
    """Typed transactions of the distinct decodable messages, with the message key and `columns`
    (names, or expressions over the transaction columns).

    Repeated captures decode to identical rows, so the rows are narrowed to
    the columns the caller needs before the dedup shuffle: the payload text
    never crosses the network, only the key and the chosen fields.
    """
    keep = [*MESSAGE_KEY, *[c for c in columns if not isinstance(c, str) or c not in MESSAGE_KEY]]
    return transactions(messages).select(*keep).distinct()


def latest_per_key(df: DataFrame, key: list[str], order: list[str], keep: list[str]) -> DataFrame:
    """One row per key: the row with the greatest `order` tuple, with the `keep` columns.

    A keyed aggregation with map-side partial aggregation, so a hot key with
    many versions is reduced before the shuffle rather than sorted in one task.
    """
    value_cols = [c for c in keep if c not in key]
    winner = F.max_by(
        F.struct(*[F.col(c) for c in value_cols]), F.struct(*[F.col(c) for c in order])
    )
    return df.groupBy(*key).agg(winner.alias("_w")).select(
        *key, *[F.col(f"_w.{c}").alias(c) for c in value_cols]
    )


def transaction_details(messages: DataFrame) -> DataFrame:
    """One detail row per id; the latest message for the id wins.

    Repeated captures of a message share its id and values, so this needs no
    separate deduplication: one keyed aggregation does both.
    """
    txns = transactions(messages)
    latest = latest_per_key(txns, ["id"], LATEST_ORDER, DETAIL_COLUMNS)
    return latest.select(*DETAIL_COLUMNS)


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when two values differ, treating two nulls as equal."""
    return ~a.eqNullSafe(b)
