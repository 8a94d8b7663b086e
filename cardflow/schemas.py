"""Schemas and column lists shared by the batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a captured message topic (the layout Spark's Kafka source delivers).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)
MESSAGE_KEY = ["topic", "partition", "offset"]

# Payload keys of a wire transaction and the column each one becomes.
WIRE_FIELDS = [
    ("transactionId", "transaction_id"),
    ("merchant", "merchant"),
    ("cardNumber", "card_number"),
    ("cardType", "card_type"),
    ("status", "status_code"),
    ("country", "country"),
    ("transactionDate", "transaction_date"),
    ("amount", "amount"),
]

# Decoded transaction fields, in output order.
TRANSACTION_FIELDS = [
    "transaction_id",
    "merchant",
    "card_number",
    "card_type",
    "status_code",
    "country",
    "transaction_date",
    "amount",
]

AMOUNT_TYPE = T.DecimalType(18, 2)

# The 15 columns of a detail row, keyed by id.
DETAIL_COLUMNS = [
    "id",
    "transaction_id",
    "transaction_date",
    "event_time",
    "merchant",
    "card_number",
    "card_type",
    "country",
    "status",
    "amount",
    "year",
    "month",
    "day",
    "hour",
    "minute",
]

# Columns of a staged archive line.
STAGING_COLUMNS = [
    "file_path",
    "line_no",
    "topic",
    "archive_day",
    "transaction_id",
    "transaction_date",
    "event_time",
    "merchant",
    "card_number",
    "card_type",
    "country",
    "status_code",
    "amount",
    "year",
    "month",
    "day",
    "hour",
    "minute",
]

STAGING_SCHEMA = (
    "file_path STRING, line_no INT, topic STRING, archive_day STRING, transaction_id STRING, "
    "transaction_date STRING, event_time TIMESTAMP, merchant STRING, card_number STRING, "
    "card_type STRING, country STRING, status_code STRING, amount DECIMAL(18,2), "
    "year INT, month INT, day INT, hour INT, minute INT"
)

# The three dimensions every rollup is computed for.
DIMENSIONS = ["card_type", "merchant", "country"]

# Stamp columns that identify one batch-view run.
RUN_COLUMNS = ["run_id", "run_time", "run_year", "run_month", "run_day", "run_hour", "run_minute"]
VIEW_SCHEMA = (
    "dimension STRING, dim_value STRING, hour INT, total_count BIGINT, total_sum DECIMAL(28,2), "
    "run_id BIGINT, run_time TIMESTAMP, run_year INT, run_month INT, run_day INT, run_hour INT, run_minute INT"
)
