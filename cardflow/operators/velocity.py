"""How often a card is used within a short time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A busy card's messages are counted in slices of this length, each with what came just before it.
SLICE_SECONDS = 3600


def trailing(rows: DataFrame, values: dict[str, Column], span_seconds: int, key: str = "card", time_col: str = "timestamp") -> DataFrame:
    """Add aggregates over the rows of the same key that are up to `span_seconds` older, the row itself
    and simultaneous ones included; a row exactly that much older is not.

    Rows of one key are dealt out by time, and those at the end of a slice also reach the
    next slices, so that a key with very many rows is spread over many tasks.
    """
    span, length = span_seconds * 1_000_000, max(SLICE_SECONDS, span_seconds) * 1_000_000
    at = F.unix_micros(F.col(time_col))
    slices = F.sequence(F.floor(at / length), F.floor((at + span - 1) / length))
    dealt = rows.withColumns({"_at": at, "_slice": F.explode(slices)})
    recent = Window.partitionBy(key, "_slice").orderBy("_at").rangeBetween(-(span - 1), 0)
    counted = dealt.withColumns({name: value.over(recent) for name, value in values.items()})
    return counted.where(F.col("_slice") == F.floor(F.col("_at") / length)).drop("_at", "_slice")
