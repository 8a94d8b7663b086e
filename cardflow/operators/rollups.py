"""Count and total of transaction amounts by card type, merchant and country.

Every rollup counts rows whose dimension value is not null (so a null group has
count 0) and sums non-null amounts exactly in DECIMAL(28,2). Hot values, such
as one merchant holding a large share of all rows, are absorbed by Spark's
partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.functions.timeparts import bucket_end, bucket_start
from cardflow.schemas import DIMENSIONS


def _totals(dim: Column) -> list[Column]:
    return [F.count(dim).alias("total_count"), F.sum("amount").alias("total_sum")]


def dimension_rollup(df: DataFrame, dimension: str, keys: Sequence[str | Column]) -> DataFrame:
    """Totals per (dimension value, keys)."""
    return df.groupBy(F.col(dimension), *keys).agg(*_totals(F.col(dimension)))


def stack_dimensions(df: DataFrame, keep: Sequence[str | Column], dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """One row per (input row, dimension) with columns dimension and dim_value.

    Lets one aggregation (one scan, one shuffle) produce the rollups of all
    dimensions together instead of one pass per dimension.
    """
    pairs = F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("dim_value")) for d in dims]
    )
    return df.select(*keep, F.inline(pairs))


def multi_dimension_rollup(
    df: DataFrame, keys: Sequence[str], dims: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Totals per (dimension, dim_value, keys) for every dimension in one aggregation."""
    stacked = stack_dimensions(df, [*keys, "amount"], dims)
    return stacked.groupBy("dimension", "dim_value", *keys).agg(*_totals(F.col("dim_value")))


def hour_of_day_rollup(staged: DataFrame, dimension: str) -> DataFrame:
    """Totals per dimension value and hour of day (0-23), pooling all dates."""
    return dimension_rollup(staged, dimension, [F.hour("event_time").alias("hour")])


def bucketed_rollup(staged: DataFrame, grain: str, dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Totals per calendar bucket (grain code m, H, D, M or Y) and dimension value."""
    timed = staged.where(F.col("event_time").isNotNull()).withColumn(
        "bucket_start", bucket_start(F.col("event_time"), grain)
    )
    out = multi_dimension_rollup(timed, ["bucket_start"], dims)
    return out.select(
        "dimension",
        "dim_value",
        "bucket_start",
        bucket_end(F.col("bucket_start"), grain).alias("bucket_end"),
        "total_count",
        "total_sum",
    )


def windowed_rollup(
    df: DataFrame,
    time_col: str,
    length: str,
    slide: str | None = None,
    dims: Sequence[str] = DIMENSIONS,
    stacked: bool = True,
) -> DataFrame:
    """Totals per time window and dimension value; works on a batch table or a stream.

    Rows with no time count in no window. With stacked=False and one dimension,
    the dimension keeps its own column name instead of dimension / dim_value.
    """
    timed = df.where(F.col(time_col).isNotNull())
    window = F.window(time_col, length, slide) if slide else F.window(time_col, length)
    if stacked:
        rows = stack_dimensions(timed, [window.alias("window"), "amount"], dims)
        grouped = rows.groupBy("window", "dimension", "dim_value").agg(*_totals(F.col("dim_value")))
        key_cols = ["dimension", "dim_value"]
    else:
        (dim,) = dims
        grouped = timed.groupBy(window.alias("window"), F.col(dim)).agg(*_totals(F.col(dim)))
        key_cols = [dim]
    return grouped.select(
        *key_cols,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "total_count",
        "total_sum",
    )
