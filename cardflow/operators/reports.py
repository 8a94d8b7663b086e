"""Summaries and audits over transactions and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.operators.transactions import LATEST_ORDER, decode_messages, with_event_time, with_status


def daily_status_totals(txns: DataFrame) -> DataFrame:
    """Count and exact amount total per (event date, status); nulls are their own groups."""
    return txns.groupBy(F.to_date("event_time").alias("event_date"), "status").agg(
        F.count(F.lit(1)).alias("tx_count"), F.sum("amount").alias("total_amount")
    )


def approval_rate_by_merchant(txns: DataFrame) -> DataFrame:
    """Approved, rejected and unknown counts, approved amount and approval rate per merchant."""
    approved = F.col("status") == F.lit("APPROVED")
    grouped = txns.groupBy("merchant").agg(
        F.count_if(approved).alias("approved"),
        F.count_if(F.col("status") == F.lit("REJECTED")).alias("rejected"),
        F.count_if(F.col("status").isNull()).alias("unknown"),
        F.sum(F.when(approved, F.col("amount"))).alias("approved_amount"),
    )
    decided = F.col("approved") + F.col("rejected")
    return grouped.withColumn(
        "approval_rate",
        F.when(decided > 0, F.col("approved").cast("double") / decided.cast("double")),
    )


def field_validation(messages: DataFrame) -> DataFrame:
    """Payload problem counts per topic and arrival date over distinct messages.

    Each message is reduced to its key and one flag per problem before
    repeated captures are dropped, so the dedup shuffle carries flags, not
    payloads.
    """
    rows = with_status(with_event_time(decode_messages(messages)))
    ok = F.col("decodable")
    checks = {
        "no_event_time": F.col("event_time").isNull(),
        "bad_status": F.col("status").isNull(),
        "no_amount": F.col("amount").isNull(),
        "no_card_type": F.col("card_type").isNull(),
        "no_merchant": F.col("merchant").isNull(),
        "no_country": F.col("country").isNull(),
        "no_transaction_id": F.col("transaction_id").isNull() | (F.col("transaction_id") == ""),
    }
    flags = rows.select(
        "topic",
        "partition",
        "offset",
        F.to_date("timestamp").alias("arrival_date"),
        ok.alias("decodable"),
        *[(ok & cond).alias(name) for name, cond in checks.items()],
    ).distinct()
    return flags.groupBy("topic", "arrival_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~F.col("decodable")).alias("undecodable"),
        *[F.count_if(F.col(name)).alias(name) for name in checks],
    )


def transaction_id_copies(txns: DataFrame, payload_col: str = "value") -> DataFrame:
    """Per non-empty transaction id: how many messages carry it, the latest one, and
    whether all of them carry the same payload text.

    One keyed aggregation; min/max of the payload (or of a digest of it, given
    as payload_col) decide sameness without collecting the texts of an id.
    """
    with_id = txns.where(F.col("transaction_id").isNotNull() & (F.col("transaction_id") != ""))
    kept = F.max_by(
        F.struct("topic", "partition", "offset", "timestamp"), F.struct(*LATEST_ORDER)
    )
    grouped = with_id.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("copies"),
        kept.alias("k"),
        (F.min(payload_col) == F.max(payload_col)).alias("same_payload"),
    )
    return grouped.select(
        "transaction_id", "copies", "k.topic", "k.partition", "k.offset", "k.timestamp", "same_payload"
    )


_SCAN_SCHEMA = "k long, before long, range_start long, range_max long"


def _scan_range(batches):
    """Exclusive running maximum of v over one key range, in key order.

    Emits, for every row, the greatest v of the rows before it in the range,
    labelled with the range's first key, and one closing row per range (k
    null) with the range's greatest v, so later ranges can be given what came
    before them.
    """
    import numpy as np
    import pandas as pd

    running = None
    start = None
    for pdf in batches:
        if pdf.empty:
            continue
        k = pdf["k"].to_numpy(dtype="int64")
        v = pdf["v"].to_numpy(dtype="int64")
        if start is None:
            start = int(k[0])
        cum = np.maximum.accumulate(v)
        if running is not None:
            cum = np.maximum(cum, running)
        before = pd.array(np.concatenate(([0 if running is None else running], cum[:-1])), dtype="Int64")
        if running is None:
            before[0] = pd.NA
        running = int(cum[-1])
        yield pd.DataFrame(
            {"k": k, "before": before, "range_start": start, "range_max": pd.array([pd.NA] * len(k), dtype="Int64")}
        )
    if running is not None:
        yield pd.DataFrame(
            {
                "k": pd.array([pd.NA], dtype="Int64"),
                "before": pd.array([pd.NA], dtype="Int64"),
                "range_start": [start],
                "range_max": [running],
            }
        )


def max_before(keyed: DataFrame, partitions: int) -> DataFrame:
    """For each distinct key k: the greatest v over the rows with a smaller k.

    A distributed prefix scan: the keys are range-partitioned (balanced by
    sampling; keys are distinct, so no range can be hot), each range is
    scanned in key order in a vectorised task, and each range then takes the
    greatest v of all ranges before it from a table with one row per range.
    The scan is checkpointed to the shared checkpoint folder, so its two uses
    read one result instead of running it twice.
    """
    per_key = keyed.groupBy("k").agg(F.max("v").alias("v"))
    ranged = per_key.repartitionByRange(partitions, "k").sortWithinPartitions("k")
    scanned = ranged.mapInPandas(_scan_range, _SCAN_SCHEMA).checkpoint()
    ends = scanned.where(F.col("k").isNull()).select("range_start", "range_max")
    carried = ends.select(
        "range_start",
        F.max("range_max")
        .over(Window.orderBy("range_start").rowsBetween(Window.unboundedPreceding, -1))
        .alias("carry"),
    )
    rows = scanned.where(F.col("k").isNotNull()).join(F.broadcast(carried), "range_start", "left")
    return rows.select("k", F.greatest("before", "carry").alias("before"))


def late_events(txns: DataFrame, delay_seconds: int = 600, partitions: int | None = None) -> DataFrame:
    """Messages whose event time is behind the watermark at their arrival.

    The watermark for a message is the greatest event time among messages that
    arrived strictly earlier, minus the delay: a prefix maximum over arrival
    time, computed as a distributed scan (`max_before`) over the distinct
    arrival times and joined back to the messages by arrival time. One
    partition per range of arrival times; the one-row-per-range carry table is
    what the ranges share, and it is broadcast because its size is the
    partition count. The narrow rows are checkpointed, as both steps read them.
    """
    spark = txns.sparkSession
    n = partitions or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = txns.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "event_time",
        F.unix_micros("timestamp").alias("k"),
        F.unix_micros("event_time").alias("v"),
    ).checkpoint()
    before = max_before(rows.select("k", "v"), n)
    joined = rows.join(before, "k")
    watermark = F.timestamp_micros(F.col("before") - F.lit(delay_seconds * 1_000_000))
    out = joined.withColumn("watermark", watermark).where(F.col("event_time") < F.col("watermark"))
    return out.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "event_time",
        "watermark",
        ((F.unix_micros("watermark") - F.unix_micros("event_time")) / F.lit(1e6)).alias(
            "lateness_seconds"
        ),
    )
