"""Keyed stores outside Spark's own tables, brought up to date by upserts.

A store tells its current rows and takes rows that replace those of the same key.
`ExternalStore` reaches one through any Spark data source; `OverlaidStore` stands in
for one where none can be reached.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.operators.details import detail_changes, merge_details
from cardflow.schemas import DETAIL_COLUMNS
from cardflow.sinks.files import write_table
from cardflow.sinks.keyed import KeyedTable


class KeyedStore(Protocol):
    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows, one per key."""

    def upsert(self, rows: DataFrame, run: int) -> None:
        """Put rows in place of those with the same key; doing so again changes nothing."""


class ExternalStore:
    """A store behind a Spark data source whose appended rows replace those of the same key.

    `source` is the data source's name and `options` its connection (hosts, table,
    credentials), both from the caller; `write_options` are added for writing.
    """

    def __init__(self, source: str, options: Mapping[str, str], write_options: Mapping[str, str] | None = None):
        self.source, self.options = source, dict(options)
        self.write_options = self.options | dict(write_options or {})

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format(self.source).options(**self.options).load()

    def upsert(self, rows: DataFrame, run: int) -> None:
        rows.write.format(self.source).options(**self.write_options).mode("append").save()


class OverlaidStore:
    """A store made of a table that is never written and the upserts sent since, one version per run."""

    def __init__(self, base: DataFrame, path: str):
        self.base, self.sent = base, KeyedTable(path, key=["id"])

    def read(self, spark: SparkSession) -> DataFrame:
        sent = self.sent.read(spark, DETAIL_COLUMNS)
        return self.base.select(*DETAIL_COLUMNS) if sent is None else merge_details(self.base, sent)

    def upsert(self, rows: DataFrame, run: int) -> None:
        self.sent.write(rows, run)


def sync_details(store: KeyedStore, details: DataFrame, run: int, work_root: str) -> DataFrame:
    """Send a store the detail rows that it lacks or holds otherwise; returns them with `change`.

    What is to be sent is written down first: reading the store while rows arrive in it
    could miss some, and a send that failed can be repeated from there.
    """
    changes = write_table(detail_changes(store.read(details.sparkSession), details), f"{work_root}/changes-{run}")
    store.upsert(changes.select(*DETAIL_COLUMNS), run)
    return changes.select(*DETAIL_COLUMNS, F.col("change"))
