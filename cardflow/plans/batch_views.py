"""Batch layer: rollups recomputed from the whole archive, and their publication.

The batch view counts every staged archive line (repeated lines count each
time) and groups by hour of day, pooling all dates; calendar rollups keep each
minute, hour, day or month apart. A run publishes its rollups as one stamped
snapshot into keyed tables, next to the snapshots of earlier runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.operators.rollups import bucketed_rollup, hour_of_day_rollup, multi_dimension_rollup
from cardflow.operators.staging import staged_transactions
from cardflow.operators.transactions import distinct_messages, distinct_transactions
from cardflow.plans.archive import read_staging, stage_archive, stage_archive_folder
from cardflow.plans.tables import archive_lines, messages
from cardflow.schemas import DIMENSIONS, RUN_COLUMNS, VIEW_SCHEMA
from cardflow.session import run_dir
from cardflow.sinks.archive import write_archive
from cardflow.sources.archive import select_archive_files

# Run time of a published batch view when the caller names none.
DEFAULT_RUN_TIME = "2026-03-29 06:00:00"


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged_transactions(archive_lines(spark, tables_dir))


def batch_rollup_card_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and total per card type and hour of day over the whole archive."""
    return hour_of_day_rollup(_staged(spark, tables_dir), "card_type")


def batch_rollup_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and total per merchant and hour of day over the whole archive."""
    return hour_of_day_rollup(_staged(spark, tables_dir), "merchant")


def batch_rollup_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and total per country and hour of day over the whole archive."""
    return hour_of_day_rollup(_staged(spark, tables_dir), "country")


def hourly_calendar_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per calendar hour and dimension value, each date kept apart."""
    return bucketed_rollup(_staged(spark, tables_dir), "H")


def minute_rollup_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per minute and dimension value: the batch recomputation of the stream's minute rollups."""
    return bucketed_rollup(_staged(spark, tables_dir), "m")


def daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per calendar day and dimension value."""
    return bucketed_rollup(_staged(spark, tables_dir), "D")


def monthly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per calendar month and dimension value."""
    return bucketed_rollup(_staged(spark, tables_dir), "M")


def yearly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per calendar year and dimension value, the coarsest bucket grain."""
    return bucketed_rollup(_staged(spark, tables_dir), "Y")


def _run_stamp(run_time: str) -> dict[str, F.Column]:
    t = dt.datetime.strptime(run_time, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
    return {
        "run_id": F.lit(int(t.timestamp() * 1000)).cast("long"),
        "run_time": F.to_timestamp(F.lit(run_time)),
        "run_year": F.lit(t.year),
        "run_month": F.lit(t.month),
        "run_day": F.lit(t.day),
        "run_hour": F.lit(t.hour),
        "run_minute": F.lit(t.minute),
    }


def hour_of_day_view(staged: DataFrame, run_time: str) -> DataFrame:
    """The three hour-of-day rollups in one aggregation, stamped with the run."""
    staged = staged.withColumn("hour", F.hour("event_time"))
    rolled = multi_dimension_rollup(staged, ["hour"])
    return rolled.withColumns(_run_stamp(run_time)).select(
        "dimension", "dim_value", "hour", "total_count", "total_sum", *RUN_COLUMNS
    )


def publish_view(view: DataFrame, store_root: str) -> None:
    """Write a run's rollups as keyed tables, one per dimension (`dimension=<d>` below
    the store), key (run_id, hour, dim_value).

    Each run is its own run_id partition; rewriting a run replaces only that
    partition, so earlier snapshots stay readable and a rerun with the same run
    time leaves the store as it was. One write covers all three tables.
    """
    view.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "dimension", "run_id"
    ).parquet(store_root)


def read_view_store(spark: SparkSession, store_root: str, run_id: int | None = None) -> DataFrame:
    """All snapshots in the store (or one run's), as one table with a dimension column."""
    table = spark.read.schema(VIEW_SCHEMA).parquet(store_root)
    if run_id is not None:
        table = table.where(F.col("run_id") == F.lit(run_id))
    return table.select("dimension", "dim_value", "hour", "total_count", "total_sum", *RUN_COLUMNS)


def refresh_view(
    spark: SparkSession, lines: DataFrame, work_root: str, store_root: str, run_time: str
) -> int:
    """Stage an archive, compute the hour-of-day view and publish it; returns the run id."""
    stage_archive(lines, work_root)
    view = hour_of_day_view(read_staging(spark, work_root), run_time)
    publish_view(view, store_root)
    return int(dt.datetime.strptime(run_time, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def batch_view_refresh(
    spark: SparkSession, tables_dir: str, run_time: str = DEFAULT_RUN_TIME
) -> DataFrame:
    """Recompute the three hour-of-day rollups from the whole archive and publish them as one run."""
    base = run_dir(spark, "batch-view")
    run_id = refresh_view(spark, archive_lines(spark, tables_dir), f"{base}/work", f"{base}/store", run_time)
    return read_view_store(spark, f"{base}/store", run_id)


def batch_view_history(
    spark: SparkSession,
    tables_dir: str,
    first_run: str = "2026-03-15 06:00:00",
    second_run: str = "2026-03-29 06:00:00",
    first_before_day: str = "26-03-15",
) -> DataFrame:
    """Two runs published into one store: an early run over the archive before a day, then
    a run over the whole archive; both snapshots stay side by side."""
    base = run_dir(spark, "batch-view-history")
    lines = archive_lines(spark, tables_dir)
    store = f"{base}/store"
    refresh_view(spark, select_archive_files(lines, before_day=first_before_day), f"{base}/work1", store, first_run)
    refresh_view(spark, lines, f"{base}/work2", store, second_run)
    return read_view_store(spark, store)


def serving_view_merge(
    spark: SparkSession, tables_dir: str, cutoff: str = "2026-03-27 00:00:00"
) -> DataFrame:
    """Hourly totals served from the batch view before the cutoff and the stream after it."""
    cut = F.to_timestamp(F.lit(cutoff))
    cols = ["event_time", *DIMENSIONS, "amount"]
    batch = _staged(spark, tables_dir).where(F.col("event_time") < cut).select(*cols)
    speed = (
        distinct_transactions(messages(spark, tables_dir), cols)
        .where(F.col("event_time") >= cut)
        .select(*cols)
    )
    pooled = batch.unionByName(speed).withColumn("hour_start", F.date_trunc("hour", "event_time"))
    return multi_dimension_rollup(pooled, ["hour_start"]).select(
        "dimension", "dim_value", "hour_start", "total_count", "total_sum"
    )


def batch_speed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts and totals of the batch layer against the stream, side by side.

    Both sides are tagged and grouped together: one shuffle and no join, and
    the null date is a group like any other.
    """
    batch = _staged(spark, tables_dir).select("event_time", "amount", F.lit(True).alias("is_batch"))
    speed = distinct_transactions(messages(spark, tables_dir), ["event_time", "amount"]).select(
        "event_time", "amount", F.lit(False).alias("is_batch")
    )
    both = batch.unionByName(speed)
    is_batch = F.col("is_batch")
    grouped = both.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count_if(is_batch).alias("batch_count"),
        F.count_if(~is_batch).alias("speed_count"),
        F.sum(F.when(is_batch, F.col("amount"))).alias("batch_sum"),
        F.sum(F.when(~is_batch, F.col("amount"))).alias("speed_sum"),
    )
    zero = F.lit(0).cast("decimal(28,2)")
    return grouped.select(
        "event_date",
        "batch_count",
        "speed_count",
        "batch_sum",
        "speed_sum",
        (F.col("batch_count") - F.col("speed_count")).alias("count_diff"),
        (F.coalesce("batch_sum", zero) - F.coalesce("speed_sum", zero)).cast("decimal(29,2)").alias("sum_diff"),
    )


def ingest_to_batch_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch layer from end to end: archive the topic as text files, stage these, and total them by hour of day.

    Only the files are staged, so the totals also show that the archive holds every
    message, payloads with line breaks included.
    """
    work = run_dir(spark, "ingest")
    payload, day = F.coalesce("value", F.lit("")).alias("line"), F.date_format("timestamp", "yy-MM-dd").alias("day")
    write_archive(distinct_messages(messages(spark, tables_dir)).select("topic", day, payload), f"{work}/archive", mode="overwrite")
    stage_archive_folder(spark, f"{work}/archive", f"{work}/staged", marked=True)
    return multi_dimension_rollup(read_staging(spark, f"{work}/staged"), ["hour"])
