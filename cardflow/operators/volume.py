"""Each hour's number of transactions beside its usual level."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.operators.rollups import stack_dimensions

# The usual level is the mean of the same hour on this many days before.
USUAL_DAYS = 7


def hourly_counts(txns: DataFrame) -> DataFrame:
    """Messages per dimension value and hour of arrival; null values have their own counts."""
    stacked = stack_dimensions(txns, [F.date_trunc("hour", "timestamp").alias("hour_start")])
    return stacked.groupBy("dimension", "dim_value", "hour_start").agg(F.count(F.lit(1)).alias("total_count"))


def beside_usual(counts: DataFrame, first: dt.datetime, last: dt.datetime) -> DataFrame:
    """Add to hourly counts the usual count and the ratio to it, for hours from `first` to `last`.

    Each count is added to the usual level of the same hour on the days after it, so hours
    without messages count as 0 without being listed, and a value that falls silent still
    has rows.
    """
    reaches = F.explode(F.sequence(F.lit(0), F.lit(USUAL_DAYS))).alias("days")
    spread = counts.where("dim_value is not null").select("dimension", "dim_value", "hour_start", "total_count", reaches)
    own, count = F.col("days") == 0, F.col("total_count")
    added = spread.select(
        "dimension",
        "dim_value",
        (F.col("hour_start") + F.make_dt_interval(F.col("days"))).alias("hour_start"),
        F.when(own, count).otherwise(0).alias("now"),
        F.when(~own, count).otherwise(0).alias("before"),
    ).where(F.col("hour_start").between(first, last))
    summed = added.groupBy("dimension", "dim_value", "hour_start").agg(F.sum("now").alias("total_count"), (F.sum("before") / USUAL_DAYS).alias("usual_count"))
    return summed.withColumn("ratio", F.try_divide(F.col("total_count").cast("double"), F.col("usual_count")))
