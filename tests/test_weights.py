"""Weighted labelling by a uniform draw, against a direct scan of the ranges."""

import hashlib

from pyspark.sql import functions as F

from cardflow.functions.keys import message_position, uniform_draw
from cardflow.operators.weights import assign_labels


def test_range_edges(spark):
    weights = spark.createDataFrame([("b", 0.75), ("a", 0.5)], "label string, cum_weight double")
    draws = spark.createDataFrame([(0.0,), (0.49,), (0.5,), (0.749999,), (0.75,), (0.99,)], "u double")
    got = {r.u: r.label for r in assign_labels(draws, "u", weights).collect()}
    assert got == {0.0: "a", 0.49: "a", 0.5: "b", 0.749999: "b", 0.75: "All Other", 0.99: "All Other"}


def test_draw_is_md5_prefix(spark):
    df = spark.createDataFrame([("card-auth", 3, 5012)], "topic string, partition int, offset long")
    u = df.select(uniform_draw(message_position(F.col("topic"), F.col("partition"), F.col("offset")))).first()[0]
    assert u == int(hashlib.md5(b"card-auth:3:5012").hexdigest()[:8], 16) / 2**32


def test_many_ranges_match_a_scan(spark, data_dir):
    weights = spark.read.parquet(f"{data_dir}/sf0.001/merchant_weights.parquet")
    table = sorted((w.cum_weight, w.label) for w in weights.collect())
    draws = spark.range(2000).select((F.col("id") / 2000.0).alias("u"))
    got = {r.u: r.label for r in assign_labels(draws, "u", weights).collect()}
    for u, label in got.items():
        expected = next((lab for hi, lab in table if u < hi), "All Other")
        assert label == expected, u
