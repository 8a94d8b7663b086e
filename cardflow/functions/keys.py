"""Row keys: detail ids, message positions and the uniform draw taken from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def message_position(topic: Column, partition: Column, offset: Column) -> Column:
    """'topic:partition:offset', numbers in plain decimal (e.g. 'card-auth:3:5012')."""
    return F.concat_ws(":", topic, partition.cast("string"), offset.cast("string"))


def record_id(transaction_id: Column, topic: Column, partition: Column, offset: Column) -> Column:
    """Detail key: the transaction id when it is non-empty, else the message position."""
    has_id = transaction_id.isNotNull() & (transaction_id != F.lit(""))
    return F.when(has_id, transaction_id).otherwise(message_position(topic, partition, offset))


def card_digits(card_number: Column) -> Column:
    """The card a number stands for: its ASCII digits, without blanks and dashes; null without any."""
    return F.nullif(F.regexp_replace(card_number, "[^0-9]", ""), F.lit(""))


def card_token(card_number: Column, secret: str) -> Column:
    """A stand-in for a card number that tells nothing of it without the secret; null without digits."""
    return F.sha2(F.concat(F.lit(f"{secret}:"), card_digits(card_number)).cast("binary"), 256)


def uniform_draw(key: Column) -> Column:
    """A stable draw in [0, 1): the first 8 hex digits of MD5(key) over 2^32."""
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long") / F.lit(4294967296.0)
