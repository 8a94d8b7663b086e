"""A keyed table on plain Parquet, written in versions and read as upserted.

Each write goes to its own `version=<n>` folder, replacing only that folder,
so replaying the same write (a micro-batch after a failure, a rerun of a batch
job) rewrites exactly its own output. Reading resolves every key to one row:
the row with the greatest ranking tuple, which by default is the version
itself (last write wins); a table can rank by data columns instead, so the
result does not depend on the order writes arrive in.

Reading groups the versions by key in one shuffle; a table that is all folded needs none.
`compact` folds everything up to a version into a `snapshot=<n>` folder; reads
then start from the newest snapshot and add only the versions after it, so the
read cost follows the data written since the last compaction, not the whole
history. A snapshot counts once it is complete, so readers switch to it at once.
The folders it replaces go one compaction later, when readers that began before
the switch have ended; of these, only folders that the same table object wrote are
removed, and those of earlier runs are left for their owner to expire.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_COLUMN = "version"
SNAPSHOT_COLUMN = "snapshot"


class KeyedTable:
    """Versioned upsert table below `path`, keyed by `key`.

    rank: columns whose greatest value wins among rows of one key; the version
    breaks ties. Leave empty for last-write-wins.
    totals: columns that are added up over the rows of a key instead; the other
    columns must follow from the key.
    """

    def __init__(self, path: str, key: Sequence[str], rank: Sequence[str] = (), totals: Sequence[str] = ()):
        self.path = path.rstrip("/")
        self.key = list(key)
        self.rank = list(rank)
        self.totals = list(totals)
        self._made: dict[str, set[int]] = {VERSION_COLUMN: set(), SNAPSHOT_COLUMN: set()}

    def version_path(self, version: int) -> str:
        return f"{self.path}/{VERSION_COLUMN}={version}"

    def write(self, rows: DataFrame, version: int) -> None:
        """Write one version; rows must hold at most one row per key."""
        rows.write.mode("overwrite").parquet(self.version_path(version))
        self._made[VERSION_COLUMN].add(version)

    def _listing(self, spark: SparkSession) -> tuple[list[int], list[int]] | None:
        """Version and snapshot numbers present below the table path."""
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            return None
        versions, snapshots = [], []
        # A folder counts once its write has committed (Spark leaves _SUCCESS);
        # one still being written, or left by a failed write to be replayed, is
        # skipped. One glob finds every committed folder.
        markers = fs.globStatus(jvm.org.apache.hadoop.fs.Path(hpath, "*/_SUCCESS")) or []
        for status in markers:
            name = status.getPath().getParent().getName()
            if name.startswith(f"{VERSION_COLUMN}="):
                versions.append(int(name.split("=", 1)[1]))
            elif name.startswith(f"{SNAPSHOT_COLUMN}="):
                snapshots.append(int(name.split("=", 1)[1]))
        return versions, snapshots

    def committed_versions(self, spark: SparkSession) -> list[int]:
        """Numbers of the versions whose write has committed, oldest first."""
        listing = self._listing(spark)
        return sorted(listing[0]) if listing else []

    def _current_rows(self, spark: SparkSession) -> tuple[DataFrame | None, bool]:
        """Rows of the newest snapshot and the versions after it, and whether they are one per key already."""
        listing = self._listing(spark)
        if listing is None:
            return None, False
        versions, snapshots = listing
        base = max(snapshots) if snapshots else None
        parts = []
        if base is not None:
            parts.append(
                spark.read.parquet(f"{self.path}/{SNAPSHOT_COLUMN}={base}").withColumn(
                    VERSION_COLUMN, F.lit(base)
                )
            )
        newer = [v for v in versions if base is None or v > base]
        if newer:
            parts.append(
                spark.read.option("basePath", self.path)
                .parquet(*[self.version_path(v) for v in sorted(newer)])
            )
        if not parts:
            return None, False
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part.select(*rows.columns))
        return rows, not newer

    def read(self, spark: SparkSession, columns: Sequence[str] | None = None) -> DataFrame | None:
        """The current table: one row per key, the winning version of each."""
        rows, folded = self._current_rows(spark)
        if rows is None:
            return None
        cols = [c for c in (columns or rows.columns) if c != VERSION_COLUMN]
        return rows.select(*cols) if folded else self._resolve(rows, cols).select(*cols)

    def _resolve(self, rows: DataFrame, cols: Sequence[str]) -> DataFrame:
        values = [c for c in cols if c not in self.key]
        if self.totals:
            sums = [F.sum(c).cast(rows.schema[c].dataType).alias(c) if c in self.totals else F.max(c).alias(c) for c in values]
            return rows.groupBy(*self.key).agg(*sums)
        order = F.struct(*[F.col(c) for c in [*self.rank, VERSION_COLUMN]])
        winner = F.max_by(F.struct(*[F.col(c) for c in values]), order)
        # A version has a key once, so grouping before the shuffle would only sort the rows once more.
        out = rows.repartition(*self.key).groupBy(*self.key).agg(winner.alias("_w"))
        return out.select(*self.key, *[F.col(f"_w.{c}").alias(c) for c in values])

    def compact(self, spark: SparkSession) -> int | None:
        """Fold the current table into a snapshot at the newest version; returns that version.

        Rank columns are kept, so rows written later still compete with the
        snapshot on the same terms. Rewriting the same snapshot replaces it.
        """
        listing = self._listing(spark)
        rows, _ = self._current_rows(spark)
        if listing is None or rows is None:
            return None
        versions, snapshots = listing
        top = max(versions + snapshots)
        if snapshots and max(snapshots) == top:
            return top
        cols = [c for c in rows.columns if c != VERSION_COLUMN]
        self._resolve(rows, cols).select(*cols).write.mode("overwrite").parquet(
            f"{self.path}/{SNAPSHOT_COLUMN}={top}"
        )
        self._made[SNAPSHOT_COLUMN].add(top)
        if snapshots:
            self.remove_folded(spark, max(snapshots))
        return top

    def remove_folded(self, spark: SparkSession, snapshot: int) -> None:
        """Remove what this object wrote up to a snapshot that a newer one has replaced."""
        jvm = spark.sparkContext._jvm
        fs = jvm.org.apache.hadoop.fs.Path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for kind, last in ((VERSION_COLUMN, snapshot), (SNAPSHOT_COLUMN, snapshot - 1)):
            for number in [n for n in self._made[kind] if n <= last]:
                fs.delete(jvm.org.apache.hadoop.fs.Path(f"{self.path}/{kind}={number}"), True)
                self._made[kind].remove(number)
