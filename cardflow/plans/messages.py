"""Jobs over the captured message table: decoding, row semantics, reports.

Each public function takes (spark, tables_dir) and returns a DataFrame; the
ones that must persist a result (rejects, published messages) write below the
session's shared folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.keys import record_id
from cardflow.functions.payload import reject_reason
from cardflow.functions.timeparts import (
    BUCKET_GRAINS,
    bucket_column,
    clock_parts_12h,
    event_time_parts,
)
from cardflow.operators import reports
from cardflow.operators.merchants import with_known_merchant
from cardflow.operators.transactions import (
    decode_messages,
    distinct_messages,
    distinct_transactions,
    transaction_details as build_details,
)
from cardflow.operators.volume import USUAL_DAYS, beside_usual, hourly_counts
from cardflow.plans.tables import messages, weights
from cardflow.schemas import DIMENSIONS, TRANSACTION_FIELDS
from cardflow.session import run_dir
from cardflow.sinks.files import publish_messages, write_table


def _decodable(spark: SparkSession, tables_dir: str, columns: list) -> DataFrame:
    """Typed transactions of the distinct decodable messages, narrowed to `columns`."""
    return distinct_transactions(messages(spark, tables_dir), columns)


def message_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (topic, partition, offset); repeated captures collapse to one."""
    return distinct_messages(messages(spark, tables_dir))


def json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight typed wire fields of every distinct message, with a decodable flag."""
    decoded = decode_messages(distinct_messages(messages(spark, tables_dir)))
    return decoded.select("topic", "partition", "offset", "decodable", *TRANSACTION_FIELDS)


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time parsed from the date text of every decodable message."""
    return _decodable(spark, tables_dir, ["transaction_date", "event_time"])


def classify_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """APPROVED / REJECTED label of every decodable message."""
    return _decodable(spark, tables_dir, ["status_code", "status"])


def event_time_parts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month, day, hour (0-23) and minute of every decodable message's event time."""
    txns = _decodable(spark, tables_dir, ["event_time"])
    parts = event_time_parts(F.col("event_time"))
    return txns.select(
        "topic", "partition", "offset", "event_time", *[c.alias(n) for n, c in parts.items()]
    )


def clock_parts_12h_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy stamp form of every event time: 12-hour clock hour and whole seconds."""
    txns = _decodable(spark, tables_dir, ["event_time"])
    parts = clock_parts_12h(F.col("event_time"))
    return txns.select(
        "topic", "partition", "offset", "event_time", *[c.alias(n) for n, c in parts.items()]
    )


def arrival_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The arrival day of every distinct message and the archive folder it picks."""
    msgs = messages(spark, tables_dir).select("topic", "partition", "offset", "timestamp").distinct()
    return msgs.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.to_date("timestamp").alias("ingest_date"),
        F.concat(F.col("topic"), F.lit("/"), F.date_format("timestamp", "yy-MM-dd")).alias(
            "archive_folder"
        ),
    )


def record_id_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail key of every decodable message."""
    txns = _decodable(spark, tables_dir, ["transaction_id"])
    return txns.select(
        "topic",
        "partition",
        "offset",
        "transaction_id",
        record_id(F.col("transaction_id"), F.col("topic"), F.col("partition"), F.col("offset")).alias("id"),
    )


def transaction_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15-column detail row per id, the latest message winning."""
    return build_details(messages(spark, tables_dir))


def time_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute, hour, day, month and year bucket of every event time."""
    txns = _decodable(spark, tables_dir, ["event_time"]).where(F.col("event_time").isNotNull())
    buckets = F.array(*[bucket_column(F.col("event_time"), g) for g in BUCKET_GRAINS])
    return txns.select("topic", "partition", "offset", "event_time", F.inline(buckets)).select(
        "topic", "partition", "offset", "grain", "event_time", "bucket_start", "bucket_end"
    )


def payload_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages whose payload does not decode, with the reason; kept in their own table."""
    decoded = decode_messages(messages(spark, tables_dir))
    rejects = (
        decoded.where(~F.col("decodable"))
        .select("topic", "partition", "offset", "timestamp", "value")
        .distinct()
        .withColumn("reason", reject_reason(F.col("value")))
    )
    return write_table(rejects, f"{run_dir(spark, 'payload-rejects')}/rejects")


def transaction_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable messages re-published as wire JSON to the mirror topic (offline: message files)."""
    txns = _decodable(spark, tables_dir, list(TRANSACTION_FIELDS))
    out = f"{run_dir(spark, 'publish')}/card-auth-mirror"
    return publish_messages(txns, "card-auth-mirror", path=out)


def transaction_id_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages sharing a transaction id, resolved to the latest one, with copy counts."""
    # A SHA-256 digest stands in for the payload, so the shuffle carries 32 bytes per message.
    digest = F.unhex(F.sha2(F.col("value"), 256)).alias("payload_digest")
    txns = _decodable(spark, tables_dir, ["transaction_id", "timestamp", digest])
    return reports.transaction_id_copies(txns, payload_col="payload_digest")


def daily_status_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and total per event day and approval status."""
    return reports.daily_status_totals(_decodable(spark, tables_dir, ["event_time", "status", "amount"]))


def approval_rate_by_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approval counts, approved amount and approval rate per merchant."""
    return reports.approval_rate_by_merchant(_decodable(spark, tables_dir, ["merchant", "status", "amount"]))


def field_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload problems per topic and arrival day."""
    return reports.field_validation(messages(spark, tables_dir))


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages arriving behind a ten-minute event-time watermark."""
    txns = _decodable(spark, tables_dir, ["timestamp", "event_time"]).where(F.col("event_time").isNotNull())
    return reports.late_events(txns, delay_seconds=600)


def hourly_volume_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions per arrival hour and card type, merchant and country, beside the mean of the week before.

    Starts a week after the first message, when every hour has a full week behind it.
    """
    counts = hourly_counts(_decodable(spark, tables_dir, ["timestamp", *DIMENSIONS]))
    counts = write_table(counts, f"{run_dir(spark, 'hourly-volume')}/counts")
    hours = counts.agg(F.min("hour_start").alias("first"), F.max("hour_start").alias("last")).first()
    first = hours["first"] or dt.datetime(1970, 1, 1)
    return beside_usual(counts, first + dt.timedelta(days=USUAL_DAYS), hours["last"] or first)


def merchant_name_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every merchant text with the known merchant it stands for, its messages and their total."""
    txns = _decodable(spark, tables_dir, ["merchant", "amount"]).where("merchant is not null")
    texts = txns.groupBy("merchant").agg(F.count(F.lit(1)).alias("total_count"), F.sum("amount").alias("total_sum"))
    return with_known_merchant(texts, weights(spark, tables_dir, "merchant_weights")).select("merchant", "label", "total_count", "total_sum")
