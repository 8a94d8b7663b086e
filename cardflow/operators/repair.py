"""Reconciles the text archive with the log of messages it was written from."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_rows(rows: DataFrame, key: Sequence[str], order: Sequence[Column], part: str, parts_order: Column, most: str) -> DataFrame:
    """The first rows of each key in an order, as many as its column `most` says.

    The order goes by `part` first (as `parts_order` says), so rows are numbered within
    each part and continue from the rows of the parts before: a key with very many rows
    is spread over its parts.
    """
    sizes = rows.groupBy(*key, part).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*key).orderBy(parts_order).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*key, part, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*key, part).orderBy(*order))
    numbered = rows.withColumn("_place", place).join(sizes, [*key, part])
    return numbered.where(F.col("_before") + F.col("_place") <= F.col(most)).drop("_place", "_before")


def count_differences(lines: DataFrame, messages: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Texts per topic whose lines are more than their messages (`keep` says how many stay) or fewer
    than those before `cutoff` (`add` says how many are missing)."""
    held = lines.where("line <> ''").groupBy("topic", "line").agg(F.count(F.lit(1)).alias("held"))
    sent = messages.where("value <> ''").groupBy("topic", F.col("value").alias("line"))
    sent = sent.agg(F.count(F.lit(1)).alias("sent"), F.count_if(F.col("timestamp") < F.lit(cutoff)).alias("due"))
    both = sent.join(held, ["topic", "line"], "left").withColumn("held", F.coalesce("held", F.lit(0)))
    return both.select(
        "topic",
        "line",
        F.when(F.col("held") > F.col("sent"), F.col("sent")).alias("keep"),
        F.when(F.col("held") < F.col("due"), F.col("due") - F.col("held")).alias("add"),
    ).where("keep is not null or add is not null")


def repaired_lines(lines: DataFrame, messages: DataFrame, differences: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """The lines an archive should have: topic, day, line and whether it was added.

    `lines` has topic, day, file_path, line_no and line of the finished files, `messages`
    the distinct messages, `differences` what `count_differences` found. Of surplus lines
    the first stay, by file and line number; for missing ones the latest messages before
    `cutoff` are added, under their arrival day. All other lines stay as they are.
    """
    key, result = ["topic", "line"], ["topic", "day", "line"]
    surplus = differences.where("keep is not null").select(*key, "keep")
    missing = differences.where("add is not null").select(*key, "add")
    untouched = lines.join(surplus, key, "left_anti")
    kept = first_rows(lines.join(surplus, key), key, [F.col("line_no")], "file_path", F.asc("file_path"), "keep")
    due = messages.where(F.col("timestamp") < F.lit(cutoff)).withColumnRenamed("value", "line").withColumn("day", F.date_format("timestamp", "yy-MM-dd"))
    latest = [F.desc("timestamp"), F.desc("partition"), F.desc("offset")]
    # Days are named by two-digit years, so their order is taken from the date itself.
    due = due.withColumn("_date", F.to_date("timestamp"))
    added = first_rows(due.join(missing, key), key, latest, "_date", F.desc("_date"), "add")
    old = untouched.select(*result).unionByName(kept.select(*result)).withColumn("added", F.lit(False))
    return old.unionByName(added.select(*result, F.lit(True).alias("added")))
