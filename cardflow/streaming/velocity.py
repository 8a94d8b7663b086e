"""Alerts for cards that are used unusually often, kept current from the message stream.

Each micro-batch files its messages by time of arrival and counts again those that
its new messages can change: their own, and those of the same cards up to ten minutes
later that came with earlier micro-batches. So a message that arrives late raises the
counts of alerts already written, or brings about new ones.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardflow.functions.keys import card_digits
from cardflow.operators.transactions import decode_messages
from cardflow.operators.velocity import trailing
from cardflow.schemas import MESSAGE_KEY
from cardflow.sinks.arrivals import SLOT, ArrivalLog, slots_in, slots_near
from cardflow.sinks.keyed import KeyedTable
from cardflow.streaming.jobs import Trigger, each_new_message, maybe_compact

ALERT_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, card string, attempts bigint, attempted_amount decimal(28,2)"
ALERT_COLUMNS = ["topic", "partition", "offset", "timestamp", "card", "attempts", "attempted_amount"]


def alert_table(store_root: str) -> KeyedTable:
    return KeyedTable(f"{store_root}/alerts", key=MESSAGE_KEY)


def card_attempts(messages: DataFrame) -> DataFrame:
    """Position, arrival time, card and amount of every message; the card is null without digits or if undecodable."""
    return decode_messages(messages).select(*MESSAGE_KEY, "timestamp", card_digits(F.col("card_number")).alias("card"), "amount")


def start_velocity_stream(
    messages: DataFrame,
    store_root: str,
    checkpoint: str,
    trigger: Trigger = Trigger(),
    span_seconds: int = 600,
    least_attempts: int = 3,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Keep one alert per message whose card made `least_attempts` attempts or more in the `span_seconds` up to it."""
    log, alerts = ArrivalLog(f"{store_root}/attempts"), alert_table(store_root)
    around = math.ceil(span_seconds / SLOT.total_seconds())

    def handle(new: DataFrame, batch_id: int) -> None:
        attempts = new.where("card is not null")
        slots = slots_in(attempts)
        earlier = log.read(new.sparkSession, slots_near(slots, around), before=batch_id)
        rows = attempts.withColumn("is_new", F.lit(1))
        if earlier is not None:
            same_cards = earlier.join(attempts.select("card").distinct(), "card", "left_semi")
            rows = rows.unionByName(same_cards.withColumn("is_new", F.lit(0)))
        measures = {"attempts": F.count(F.lit(1)), "attempted_amount": F.sum("amount"), "changed": F.max("is_new")}
        counted = trailing(rows, measures, span_seconds).where(F.col("changed") == 1)
        alerts.write(counted.where(F.col("attempts") >= least_attempts).select(*ALERT_COLUMNS), batch_id)
        log.write(attempts, batch_id, slots)
        maybe_compact(alerts, new, batch_id, compact_every)

    # Messages are decoded as they are kept, so payloads are neither kept nor read again.
    each = each_new_message(store_root, handle, prepare=card_attempts)
    writer = messages.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


def read_alerts(spark: SparkSession, store_root: str) -> DataFrame:
    """The current alerts, one per message."""
    alerts = alert_table(store_root).read(spark, ALERT_COLUMNS)
    return spark.createDataFrame([], ALERT_SCHEMA) if alerts is None else alerts
