"""Jobs over the keyed detail store and the weight tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.keys import card_digits, card_token, message_position, uniform_draw
from cardflow.functions.timeparts import format_wire_date_12h, format_wire_date_24h
from cardflow.operators.details import merge_details, replay_conflicts
from cardflow.operators.erasure import details_of_cards, lines_of_cards, renumbered
from cardflow.operators.history import versions
from cardflow.operators.transactions import transaction_details, transactions
from cardflow.operators.weights import assign_labels
from cardflow.plans.tables import archive_lines, detail_store, messages, weights
from cardflow.schemas import DETAIL_COLUMNS
from cardflow.session import run_dir
from cardflow.sinks.external import OverlaidStore, sync_details
from cardflow.sinks.files import write_table
from cardflow.sinks.parted import PartedTable


def format_wire_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored event times rendered as wire date text, legacy 12-hour and 24-hour."""
    stored = detail_store(spark, tables_dir)
    return stored.select(
        "id",
        "event_time",
        format_wire_date_12h(F.col("event_time")).alias("wire_date_12h"),
        format_wire_date_24h(F.col("event_time")).alias("wire_date_24h"),
    )


def write_detail_version(merged: DataFrame, store_root: str, version: int) -> str:
    """Write a merged detail table as a store version, range-partitioned and sorted by id.

    Sorted files carry tight id ranges in their Parquet statistics, so a lookup
    by id reads only the row groups that can hold it.
    """
    path = f"{store_root}/version={version}"
    merged.repartitionByRange("id").sortWithinPartitions("id").write.mode("overwrite").parquet(path)
    return path


def detail_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge freshly built detail rows into the stored detail table, new rows winning."""
    new = transaction_details(messages(spark, tables_dir))
    merged = merge_details(detail_store(spark, tables_dir), new)
    path = write_detail_version(merged, f"{run_dir(spark, 'detail-store')}/details", 1)
    return spark.read.parquet(path).select(*DETAIL_COLUMNS)


def detail_replay_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored detail rows that replaying the message table would change, and which columns."""
    new = transaction_details(messages(spark, tables_dir))
    return replay_conflicts(detail_store(spark, tables_dir), new)


def detail_store_sync(spark: SparkSession, tables_dir: str, first_run_before: str = "2026-03-15 00:00:00") -> DataFrame:
    """What the second of two runs sends to a keyed detail store: only rows that are new or have changed.

    The first run covers the messages up to a time, the second all of them. The store
    starts with the stored details; upserts are laid over them.
    """
    work = run_dir(spark, "detail-sync")
    store, msgs = OverlaidStore(detail_store(spark, tables_dir), f"{work}/store"), messages(spark, tables_dir)
    sync_details(store, transaction_details(msgs.where(F.col("timestamp") < F.to_timestamp(F.lit(first_run_before)))), 1, work)
    return sync_details(store, transaction_details(msgs), 2, work)


def detail_card_tokens(spark: SparkSession, tables_dir: str, secret: str = "example-secret") -> DataFrame:
    """The merged detail table with a token in place of each card number, written for analysts.

    One card has one token in all its rows; the secret is not stored with the table.
    """
    merged = merge_details(detail_store(spark, tables_dir), transaction_details(messages(spark, tables_dir)))
    columns = [card_token(F.col(c), secret).alias("card_token") if c == "card_number" else F.col(c) for c in DETAIL_COLUMNS]
    return write_table(merged.select(*columns), f"{run_dir(spark, 'card-tokens')}/details")


def erase_cards(spark: SparkSession, archive: PartedTable, details: PartedTable, cards: DataFrame) -> None:
    """Erase the transactions of some cards (column `card`, digits only) from an archive and a detail store.

    Doing it again changes nothing, so a run that failed half-way is simply repeated.
    """
    archive.erase(spark, lambda lines: lines_of_cards(lines, cards), ["file_path", "line_no", "line"], renumbered)
    details.erase(spark, lambda rows: details_of_cards(rows, cards), ["id", "card_number"])


def card_erasure(spark: SparkSession, tables_dir: str, cards: DataFrame | None = None, parts: int = 64) -> DataFrame:
    """The text archive after the transactions of some cards were erased from it and from the detail store.

    Without `cards`, those of the detail store that end in 7 are erased.
    """
    base, stored = run_dir(spark, "card-erasure"), detail_store(spark, tables_dir)
    if cards is None:
        cards = stored.select(card_digits(F.col("card_number")).alias("card")).where(F.col("card").endswith("7")).distinct()
    archive, details = PartedTable(f"{base}/archive", "file_path", parts), PartedTable(f"{base}/details", "id", parts)
    archive.write(archive_lines(spark, tables_dir))
    details.write(stored)
    erase_cards(spark, archive, details, cards)
    return archive.read(spark).select("file_path", "line_no", "line")


def transaction_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each transaction with the time span in which it was current."""
    return versions(transactions(messages(spark, tables_dir)))


def _weighted_assign(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    msgs = messages(spark, tables_dir).select("topic", "partition", "offset").distinct()
    drawn = msgs.withColumn(
        "u", uniform_draw(message_position(F.col("topic"), F.col("partition"), F.col("offset")))
    )
    return assign_labels(drawn, "u", weights(spark, tables_dir, table))


def weighted_assign_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stand-in merchant per message, drawn from the merchant weights by a hash of its position."""
    return _weighted_assign(spark, tables_dir, "merchant_weights")


def weighted_assign_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stand-in country per message, drawn from the country weights by a hash of its position."""
    return _weighted_assign(spark, tables_dir, "country_weights")
