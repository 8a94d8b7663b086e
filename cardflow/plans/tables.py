"""Locating the input tables of a data folder.

A data folder holds one Parquet table per name: tx_messages (the captured
topic), tx_archive_lines (the raw archive), detail_store (the keyed detail
table of earlier runs) and the merchant_weights and country_weights tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardflow.session import use_utc
from cardflow.sources.archive import read_archive_lines
from cardflow.sources.messages import read_messages


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_messages(spark, table_path(tables_dir, "tx_messages"))


def archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_archive_lines(spark, table_path(tables_dir, "tx_archive_lines"))


def detail_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, "detail_store"))


def weights(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name)).select("label", "cum_weight")
