"""Jobs over the raw archive: scanning, staging, partitioned and appended
staging, compaction and archive audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.operators.repair import count_differences, repaired_lines
from cardflow.operators.staging import archive_rows, staged_transactions, staging_and_rejects
from cardflow.operators.transactions import distinct_messages
from cardflow.plans.tables import archive_lines, messages
from cardflow.schemas import STAGING_COLUMNS, STAGING_SCHEMA, TRANSACTION_FIELDS
from cardflow.session import run_dir
from cardflow.sinks.files import write_table
from cardflow.sinks.archive import (
    compact_archive,
    data_files,
    original_payload,
    read_archive,
    read_replaced_archive,
    replace_archive,
    swap_in_compacted,
    write_archive,
)
from cardflow.sources.archive import (
    day_range,
    folder_of,
    is_blank,
    is_finished,
    path_segment,
    read_archive_tree,
    select_archive_files,
)


def archive_json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-blank archive line decoded with the wire schema; undecodable lines
    are kept, marked by corrupt_line. Unfinished files are included."""
    rows = archive_rows(archive_lines(spark, tables_dir), finished_only=False)
    return rows.select(
        "file_path",
        "line_no",
        *TRANSACTION_FIELDS,
        F.when(~F.col("decodable"), F.col("line")).alias("corrupt_line"),
    )


def archive_file_select(
    spark: SparkSession,
    tables_dir: str,
    topic: str = "card-auth",
    first_day: str = "26-03-09",
    last_day: str = "26-03-15",
) -> DataFrame:
    """Lines of the finished files of one topic within a range of day folders."""
    chosen = select_archive_files(
        archive_lines(spark, tables_dir), topic=topic, days=day_range(first_day, last_day)
    )
    return chosen.select("file_path", "line_no", "line")


def stage_archive(lines: DataFrame, out_root: str, mode: str = "overwrite") -> None:
    """Stage an archive slice: typed transactions to `<out_root>/output=staging`,
    undecodable lines with their reason to `<out_root>/output=rejects`.

    One pass decodes each line once and writes both outputs. With mode
    'overwrite' a rerun replaces staging, so it never double-counts; with
    'append' a later slice is added as new files next to the old ones.
    """
    rows = staging_and_rejects(lines)
    rows.write.mode(mode).partitionBy("output").parquet(out_root)


def stage_archive_folder(spark: SparkSession, archive_root: str, out_root: str, mode: str = "overwrite", marked: bool = False) -> None:
    """Stage every finished text file below a folder, at any depth; see `stage_archive`.

    With `marked`, line breaks within payloads are marked as `write_archive` does, and restored.
    """
    lines = read_archive_tree(spark, archive_root)
    if marked:
        lines = lines.withColumn("line", original_payload(F.col("line")))
    stage_archive(lines, out_root, mode)


def _read_output(spark: SparkSession, out_root: str, output: str) -> DataFrame:
    """One of the staged outputs; the schema is given, so an output without rows is an empty table."""
    rows = spark.read.schema(f"{STAGING_SCHEMA}, line STRING, reason STRING, output STRING").parquet(out_root)
    return rows.where(F.col("output") == F.lit(output))


def read_staging(spark: SparkSession, out_root: str) -> DataFrame:
    return _read_output(spark, out_root, "staging").select(*STAGING_COLUMNS)


def read_rejects(spark: SparkSession, out_root: str) -> DataFrame:
    return _read_output(spark, out_root, "rejects").select("file_path", "line_no", "line", "reason")


def archive_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the finished archive and return the lines it quarantined, with the reason."""
    out = run_dir(spark, "staging-rejects")
    stage_archive(archive_lines(spark, tables_dir), out)
    return read_rejects(spark, out)


def archive_to_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert the finished archive into the staging table; undecodable lines go to rejects."""
    out = run_dir(spark, "staging")
    stage_archive(archive_lines(spark, tables_dir), out)
    return read_staging(spark, out)


def staging_append(spark: SparkSession, tables_dir: str, split_day: str = "26-03-15") -> DataFrame:
    """Stage the archive in two runs, the second appending new files to the first; read it back."""
    out = run_dir(spark, "staging-append")
    lines = archive_lines(spark, tables_dir)
    stage_archive(select_archive_files(lines, before_day=split_day), out, mode="overwrite")
    stage_archive(select_archive_files(lines, from_day=split_day), out, mode="append")
    return read_staging(spark, out)


def staging_partitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write staging with one folder per card type and read it back unchanged.

    Folders are named by the card type after an 'is:', since Spark has one folder for
    null and empty names; the card type itself stays in the files.
    """
    out = f"{run_dir(spark, 'staging-by-card-type')}/staging"
    staged = staged_transactions(archive_lines(spark, tables_dir))
    staged = staged.withColumn("card_type_folder", F.concat(F.lit("is:"), F.col("card_type")))
    staged.write.mode("overwrite").partitionBy("card_type_folder").parquet(out)
    return spark.read.schema(staged.schema).parquet(out).select(*STAGING_COLUMNS)


def archive_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the finished archive as small files per folder, compact each folder into one
    file, then remove the small files; returns (folder, line) read back.

    A folder's first part is its topic, and all that follows its day.
    """
    base = run_dir(spark, "compaction")
    root, side = f"{base}/archive", f"{base}/compacted"
    lines = archive_lines(spark, tables_dir).where(is_finished(F.col("file_path")))
    folder = folder_of(F.col("file_path"))
    landed = lines.select(
        path_segment(folder, 1).alias("topic"),
        F.regexp_extract(folder, "^[^/]*/(.*)$", 1).alias("day"),
        "line",
    )
    write_archive(landed, root, mode="overwrite")
    small_files = data_files(spark, root)
    compact_archive(spark, root, side)
    swap_in_compacted(spark, root, side, small_files)
    back = read_archive(spark, root)
    return back.select(F.concat_ws("/", "topic", "day").alias("folder"), "line")


def archive_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank lines written more than once within one folder of finished files."""
    lines = archive_lines(spark, tables_dir)
    kept = lines.where(is_finished(F.col("file_path")) & ~is_blank(F.col("line")))
    grouped = kept.groupBy(folder_of(F.col("file_path")).alias("folder"), "line").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("file_path").alias("files")
    )
    return grouped.where(F.col("copies") >= 2)


def archive_gap_audit(
    spark: SparkSession, tables_dir: str, cutoff: str = "2026-03-28 00:00:00"
) -> DataFrame:
    """Payload texts that reached the topic before the cutoff more often than the finished archive holds them."""
    msgs = distinct_messages(messages(spark, tables_dir))
    log = (
        msgs.where(
            F.col("value").isNotNull()
            & (F.col("value") != F.lit(""))
            & (F.col("timestamp") < F.to_timestamp(F.lit(cutoff)))
        )
        .groupBy("topic", "value")
        .agg(F.count(F.lit(1)).alias("log_copies"))
    )
    lines = archive_lines(spark, tables_dir).where(is_finished(F.col("file_path")))
    archived = lines.groupBy(
        path_segment(F.col("file_path"), 1).alias("topic"), F.col("line").alias("value")
    ).agg(F.count(F.lit(1)).alias("archive_copies"))
    joined = log.join(archived, ["topic", "value"], "left").withColumn(
        "archive_copies", F.coalesce("archive_copies", F.lit(0).cast("long"))
    )
    return joined.where(F.col("archive_copies") < F.col("log_copies")).select(
        "topic",
        "value",
        "log_copies",
        "archive_copies",
        (F.col("log_copies") - F.col("archive_copies")).alias("missing"),
    )


def archive_repair(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = dt.datetime(2026, 3, 28, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The finished archive with each logged message exactly once: repeated lines taken out, lost ones added.

    Messages that arrived at the cutoff or later may not have been archived yet, so they
    are not added. The repaired archive is written whole and then takes the old one's
    place; unfinished files are left alone.
    """
    work = run_dir(spark, "archive-repair")
    lines = archive_lines(spark, tables_dir).where(is_finished(F.col("file_path")))
    lines = lines.withColumns({"topic": path_segment(F.col("file_path"), 1), "day": path_segment(F.col("file_path"), 2)})
    log = distinct_messages(messages(spark, tables_dir))
    differences = write_table(count_differences(lines, log, cutoff), f"{work}/differences")
    replace_archive(repaired_lines(lines, log, differences, cutoff), f"{work}/archive", version=1)
    return read_replaced_archive(spark, f"{work}/archive").select("topic", F.col("day").alias("archive_day"), "line", "added")
