"""Every version of a transaction, with the time in which it was current."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.operators.transactions import LATEST_ORDER

VERSIONED_COLUMNS = ["transaction_date", "event_time", "merchant", "card_number", "card_type", "country", "status", "amount"]


def versions(txns: DataFrame, values: Sequence[str] = VERSIONED_COLUMNS, key: str = "id") -> DataFrame:
    """One row per version of a key: its number from 1, valid_from, valid_to (null for the last) and values.

    A version begins with each message whose values differ from those of the message
    just before it. Repeated captures follow their message with equal values, so they
    begin none.

    The messages of a key are compared hour by hour, and the hours with each other
    through one row per hour, so that a key with very many messages is spread over many
    tasks.
    """
    value, order = F.struct(*values), F.struct(*LATEST_ORDER)
    differs = lambda a, b: ~a.eqNullSafe(b)
    in_hour = Window.partitionBy(key, "_hour").orderBy(*LATEST_ORDER)
    rows = txns.select(key, *LATEST_ORDER, *values, F.date_trunc("hour", "timestamp").alias("_hour"))
    before = F.lag(value).over(in_hour)
    rows = rows.withColumns({"_leads": before.isNull(), "_differs": before.isNotNull() & differs(before, value)})

    hours = rows.groupBy(key, "_hour").agg(
        F.min_by(value, order).alias("first"),
        F.max_by(value, order).alias("last"),
        F.min("timestamp").alias("begins"),
        F.count_if("_differs").alias("later"),
        F.min(F.when(F.col("_differs"), F.col("timestamp"))).alias("next_begins"),
    )
    of_key = Window.partitionBy(key).orderBy("_hour")
    hours = hours.withColumn("_fresh", differs(F.col("first"), F.lag("last").over(of_key)))
    hours = hours.select(
        key,
        "_hour",
        "_fresh",
        F.coalesce(F.sum(F.col("later") + F.col("_fresh").cast("int")).over(of_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_earlier"),
        F.min(F.when(F.col("_fresh"), F.col("begins")).otherwise(F.col("next_begins"))).over(of_key.rowsBetween(1, Window.unboundedFollowing)).alias("_ends"),
    )
    starts = rows.join(hours, [key, "_hour"]).where(F.col("_differs") | (F.col("_leads") & F.col("_fresh")))
    return starts.select(
        key,
        (F.col("_earlier") + F.row_number().over(in_hour)).cast("int").alias("version"),
        F.col("timestamp").alias("valid_from"),
        F.coalesce(F.lead("timestamp").over(in_hour), F.col("_ends")).alias("valid_to"),
        *values,
    )
