"""From raw archive lines to staged transactions and rejected lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions.payload import reject_reason
from cardflow.operators.transactions import decode_messages, with_event_parts, with_event_time
from cardflow.schemas import STAGING_COLUMNS
from cardflow.sources.archive import folder_value, is_blank, is_finished, path_segment


def archive_rows(lines: DataFrame, finished_only: bool = True) -> DataFrame:
    """Non-blank lines, decoded, with their topic and archive day; repeated lines stay."""
    kept = lines.where(~is_blank(F.col("line")))
    if finished_only:
        kept = kept.where(is_finished(F.col("file_path")))
    decoded = decode_messages(kept, value_col="line")
    return decoded.withColumns(
        {
            "topic": folder_value(path_segment(F.col("file_path"), 1)),
            "archive_day": folder_value(path_segment(F.col("file_path"), 2)),
        }
    )


def staged_transactions(lines: DataFrame, finished_only: bool = True) -> DataFrame:
    """Typed transactions with calendar columns, one per decodable line; status stays the raw code."""
    decoded = archive_rows(lines, finished_only).where(F.col("decodable"))
    return with_event_parts(with_event_time(decoded)).select(*STAGING_COLUMNS)


def rejected_lines(lines: DataFrame, finished_only: bool = True) -> DataFrame:
    """Lines that do not decode as one JSON object, with the reason."""
    rows = archive_rows(lines, finished_only).where(~F.col("decodable"))
    return rows.select("file_path", "line_no", "line", reject_reason(F.col("line")).alias("reason"))


def staging_and_rejects(lines: DataFrame, finished_only: bool = True) -> DataFrame:
    """Staged transactions and rejected lines in one frame, told apart by `output`
    ('staging' or 'rejects'), so one pass can write both."""
    rows = with_event_parts(with_event_time(archive_rows(lines, finished_only)))
    ok = F.col("decodable")
    return rows.select(
        *STAGING_COLUMNS,
        F.when(~ok, F.col("line")).alias("line"),
        F.when(~ok, reject_reason(F.col("line"))).alias("reason"),
        F.when(ok, F.lit("staging")).otherwise(F.lit("rejects")).alias("output"),
    )
