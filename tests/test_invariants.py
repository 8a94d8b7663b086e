"""Properties every rollup must keep, on the whole small table and the odd rows."""

import pytest
from pyspark.sql import functions as F

from cardflow.plans import batch_views, messages, streams


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dimensions_agree_within_each_bucket(spark, data_dir, folder):
    rolled = batch_views.hourly_calendar_rollup(spark, f"{data_dir}/{folder}")
    per_dim = rolled.groupBy("bucket_start", "dimension").agg(
        F.coalesce(F.sum("total_sum"), F.lit(0)).alias("s")
    )
    spread = per_dim.groupBy("bucket_start").agg(F.countDistinct("s").alias("n"), F.count("*").alias("dims"))
    assert spread.where((F.col("n") != 1) | (F.col("dims") != 3)).count() == 0


def test_buckets_hold_their_event_time(spark, data_dir):
    buckets = messages.time_bucket(spark, f"{data_dir}/odd")
    outside = buckets.where(~((F.col("bucket_start") <= F.col("event_time")) & (F.col("event_time") < F.col("bucket_end"))))
    assert outside.count() == 0
    assert buckets.select("grain").distinct().count() == 5


def test_stream_and_batch_minute_totals_agree(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    stream = streams.speed_rollup_stream(spark, tables)
    total = stream.where(F.col("dimension") == "merchant").agg(F.sum("total_sum")).first()[0]
    daily = messages.daily_status_totals(spark, tables).where(F.col("event_date").isNotNull())
    assert total == daily.agg(F.sum("total_amount")).first()[0]
