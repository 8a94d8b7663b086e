"""Matches merchant names as they were sent to the names of known merchants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparable_name(name: Column) -> Column:
    """A name in upper case by the full Unicode mapping, white space reduced to single spaces between words."""
    return F.upper(F.trim(F.regexp_replace(name, "[ \t\n\r]+", " ")))


def with_known_merchant(named: DataFrame, known: DataFrame, name_col: str = "merchant") -> DataFrame:
    """Add the known merchant (`label` of `known`) whose comparable name is equal, or null.

    Of several, the one equal to the text as sent wins, else the first in byte order.
    """
    exact = known.select(F.col("label").alias(name_col), F.col("label").alias("_exact")).distinct()
    similar = known.groupBy(comparable_name(F.col("label")).alias("_name")).agg(F.min("label").alias("_similar"))
    found = named.withColumn("_name", comparable_name(F.col(name_col))).join(exact, name_col, "left").join(similar, "_name", "left")
    return found.withColumn("label", F.coalesce("_exact", "_similar")).drop("_name", "_exact", "_similar")
