"""Batch and speed layer under one view: hourly totals that count every message once.

The stream archives its messages and keeps hourly totals of each micro-batch. A batch
run totals the archive anew and takes over what those micro-batches had counted. It
covers whole micro-batches, so no message is in both layers, whatever the order in
which messages arrive and however long the run takes. Readers change over when the
run's table is complete; a run that fails leaves none, and a repeated one adds another
that takes the place of the last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardflow.operators.rollups import stack_dimensions
from cardflow.operators.transactions import transactions
from cardflow.schemas import MESSAGE_KEY, MESSAGE_SCHEMA
from cardflow.sinks.keyed import VERSION_COLUMN, KeyedTable
from cardflow.streaming.jobs import Trigger, each_new_message

VIEW_KEY = ["dimension", "dim_value", "hour_start"]
VIEW_TOTALS = {"total_count": "long", "total_sum": "decimal(28,2)", "batch_count": "long"}


def hourly_totals(messages: DataFrame, run_time: dt.datetime | None = None) -> DataFrame:
    """Totals per dimension value and hour of event time.

    batch_count counts what arrived before the run; without a run it is 0.
    """
    timed = transactions(messages).where(F.col("event_time").isNotNull())
    in_run = F.lit(False) if run_time is None else F.col("timestamp") < F.lit(run_time)
    rows = stack_dimensions(timed, [F.date_trunc("hour", "event_time").alias("hour_start"), "amount", in_run.alias("in_run")])
    return rows.groupBy(*VIEW_KEY).agg(
        F.count("dim_value").alias("total_count"),
        F.sum("amount").cast("decimal(28,2)").alias("total_sum"),
        F.count(F.when(F.col("in_run"), F.col("dim_value"))).alias("batch_count"),
    )


class ServingView:
    """Hourly totals below `root`, fed by a stream and taken over by batch runs.

    Readers add up the totals of the micro-batches since the last run, so run often
    enough to keep these few.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.archive = KeyedTable(f"{self.root}/archive", key=MESSAGE_KEY)
        self.stream = KeyedTable(f"{self.root}/stream", key=VIEW_KEY, totals=list(VIEW_TOTALS))
        self.runs = KeyedTable(f"{self.root}/runs", key=VIEW_KEY)

    def start(self, messages: DataFrame, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
        """Archive every new message and total it. A replayed micro-batch rewrites its own output."""

        def handle(new: DataFrame, batch_id: int) -> None:
            # In this order: totals that are complete have their messages in the archive.
            self.archive.write(new.select(*MESSAGE_SCHEMA.fieldNames()), batch_id)
            self.stream.write(hourly_totals(new), batch_id)

        writer = messages.writeStream.foreachBatch(each_new_message(self.root, handle)).option("checkpointLocation", checkpoint)
        return trigger.apply(writer).start()

    def _last_run(self, spark: SparkSession) -> tuple[DataFrame | None, int]:
        """The newest complete run's totals, and the last micro-batch that it covers."""
        runs = self.runs.committed_versions(spark)
        if not runs:
            return None, -1
        totals = spark.read.parquet(self.runs.version_path(runs[-1]))
        covered = totals.select("covered").first()
        return totals.drop("covered"), covered[0] if covered else -1

    def take_over(self, spark: SparkSession, run_time: dt.datetime) -> None:
        """A batch run: total the archived messages and put the result in place of the stream's totals.

        The run's own are those that arrived before `run_time`; later ones in the same
        micro-batches are totalled beside them. Totals that the run before this one had
        covered are removed, as readers may still be reading those covered now.
        """
        written = self.stream.committed_versions(spark)
        _, covered_before = self._last_run(spark)
        last = max([covered_before, *written])
        if last < 0:
            return
        archived = spark.read.schema(f"{MESSAGE_SCHEMA.toDDL()}, {VERSION_COLUMN} LONG").parquet(self.archive.path)
        totals = hourly_totals(archived.where(F.col(VERSION_COLUMN) <= last), run_time)
        number = max(self.runs.committed_versions(spark), default=0) + 1
        self.runs.write(totals.withColumn("covered", F.lit(last)), number)
        self.stream.remove_folded(spark, covered_before)

    def read(self, spark: SparkSession) -> DataFrame:
        """The served totals: the last run's, and the stream's since."""
        totals, covered = self._last_run(spark)
        since = [self.stream.version_path(v) for v in self.stream.committed_versions(spark) if v > covered]
        parts = ([totals] if totals is not None else []) + ([spark.read.parquet(*since)] if since else [])
        if not parts:
            return hourly_totals(spark.createDataFrame([], MESSAGE_SCHEMA))
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return rows.groupBy(*VIEW_KEY).agg(*[F.sum(c).cast(kind).alias(c) for c, kind in VIEW_TOTALS.items()])
