"""Rows of micro-batches, filed by when their messages arrived.

A stream that has to look back (for copies of a message, or for a card's last ten
minutes) needs only rows from about the same time. They are kept in folders of ten
minutes of arrival, so a micro-batch opens the folders of its own time and no others,
however many came before it. One that catches up with many hours at once files its
rows by day instead, which keeps the number of files low.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLOT = dt.timedelta(minutes=10)
# A micro-batch that spans more slots than this files its rows by day.
MOST_SLOTS = 60

_SLOT_LENGTH, _DAY_LENGTH = len("2026-03-05 13:2"), len("2026-03-05")


def slot_of(timestamp: Column) -> Column:
    """The ten minutes of a timestamp, as its text without the last digit ('2026-03-05 13:2')."""
    return F.substring(F.date_format(timestamp, "yyyy-MM-dd HH:mm"), 1, _SLOT_LENGTH)


def slots_in(rows: DataFrame) -> list[str]:
    """The slots of the rows' timestamps."""
    return sorted(r.slot for r in rows.select(slot_of(F.col("timestamp")).alias("slot")).distinct().collect())


def slots_near(slots: Iterable[str], around: int) -> list[str]:
    """These slots, with `around` more on both sides of each."""
    found = [dt.datetime.strptime(f"{slot}0", "%Y-%m-%d %H:%M") for slot in slots]
    near = {t + i * SLOT for t in found for i in range(-around, around + 1)}
    return sorted(t.strftime("%Y-%m-%d %H:%M")[:_SLOT_LENGTH] for t in near)


class ArrivalLog:
    """Rows with a timestamp below `path`, kept per micro-batch and time of arrival."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, rows: DataFrame, batch_id: int, slots: Iterable[str]) -> None:
        """Add the rows of one micro-batch, whose slots are given; a replay replaces its own rows."""
        slot = slot_of(F.col("timestamp"))
        if len(set(slots)) > MOST_SLOTS:
            slot = F.substring(slot, 1, _DAY_LENGTH)
        # Colons and blanks are spelt differently by file systems.
        named = rows.withColumns({"slot": F.translate(slot, " :", "T-"), "batch": F.lit(batch_id)})
        named.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slot", "batch").parquet(self.path)

    def folders(self, spark: SparkSession, slots: Iterable[str]) -> list[str]:
        """Existing folders that can hold rows of these slots."""
        wanted = {s[:length].replace(" ", "T").replace(":", "-") for s in slots for length in (_SLOT_LENGTH, _DAY_LENGTH)}
        jvm = spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        if len(wanted) > 2 * MOST_SLOTS:
            names = {s.getPath().getName() for s in fs.listStatus(root)}
            return [f"{self.path}/slot={w}" for w in sorted(wanted) if f"slot={w}" in names]
        return [f"{self.path}/slot={w}" for w in sorted(wanted) if fs.exists(jvm.org.apache.hadoop.fs.Path(root, f"slot={w}"))]

    def read(self, spark: SparkSession, slots: Iterable[str], before: int) -> DataFrame | None:
        """Rows that micro-batches before `before` filed for these slots, or None if there are none.

        Rows of other slots can be among them.
        """
        folders = self.folders(spark, slots)
        if not folders:
            return None
        rows = spark.read.option("basePath", self.path).parquet(*folders)
        return rows.where(F.col("batch") < before).drop("slot", "batch")
