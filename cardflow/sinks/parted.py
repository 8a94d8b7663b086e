"""Tables from which single rows can be erased for good, without rewriting the rest.

Rows are filed in parts by a hash of one column, a folder each. Erasing rewrites the
parts that hold erased rows and leaves the others alone. Spark puts a new part in place
of the old one when all new ones are written, and no copy of the old one stays.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PART, _IS_ROW = "part", "is_row"


class PartedTable:
    """A table below `path`, in `parts` folders by the hash of `by`; choose so many that each is one good-sized file."""

    def __init__(self, path: str, by: str, parts: int):
        self.path, self.by, self.parts = path.rstrip("/"), by, parts

    def write(self, rows: DataFrame) -> None:
        """Write the whole table."""
        part = F.pmod(F.xxhash64(self.by), F.lit(self.parts)).cast("int")
        self._write(rows.withColumns({PART: part, _IS_ROW: F.lit(True)}), "static")

    def _write(self, rows: DataFrame, replace: str) -> None:
        rows.repartition(PART).write.mode("overwrite").option("partitionOverwriteMode", replace).partitionBy(PART).parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._rows(spark).drop(PART)

    def _rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path).where(_IS_ROW).drop(_IS_ROW)

    def erase(
        self,
        spark: SparkSession,
        find: Callable[[DataFrame], DataFrame],
        key: Sequence[str],
        finish: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Take out the rows that `find` returns; rows are told apart by `key`.

        `finish` goes over the remaining rows of the parts concerned.
        """
        rows = self._rows(spark)
        # Kept by the executors while this runs, and never written to the shared folder.
        erased = find(rows).select(*[F.col(c).alias(f"_erased_{c}") for c in (PART, *key)]).distinct().persist()
        try:
            if erased.isEmpty():
                return
            concerned = erased.select(F.col(f"_erased_{PART}").alias(PART)).distinct()
            same = [F.col(c).eqNullSafe(F.col(f"_erased_{c}")) for c in (PART, *key)]
            left = finish(rows.join(concerned, PART, "left_semi").join(erased, same, "left_anti"))
            # A part without rows would not be written, and the old one would stay; this row stands for none.
            none = concerned.withColumn(_IS_ROW, F.lit(False))
            self._write(left.withColumn(_IS_ROW, F.lit(True)).unionByName(none, allowMissingColumns=True), "dynamic")
        finally:
            erased.unpersist()
