"""The keyed detail table: merging new detail rows, and auditing a replay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.operators.transactions import latest_per_key, null_safe_differs
from cardflow.schemas import DETAIL_COLUMNS

# Non-key detail columns, in the order a change report lists them.
COMPARED_COLUMNS = [c for c in DETAIL_COLUMNS if c != "id"]


def merge_details(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Every new row, plus every stored row whose id has no new row.

    A new row replaces the stored row entirely, nulls included. Both sides are
    grouped by id together, so the new rows are computed once.
    """
    both = stored.select(*DETAIL_COLUMNS, F.lit(0).alias("is_new")).unionByName(
        new.select(*DETAIL_COLUMNS, F.lit(1).alias("is_new"))
    )
    return latest_per_key(both, ["id"], ["is_new"], DETAIL_COLUMNS).select(*DETAIL_COLUMNS)


def replay_conflicts(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Ids present on both sides whose non-key values differ, with the changed columns listed."""
    s = stored.select("id", *[F.col(c).alias(f"s_{c}") for c in COMPARED_COLUMNS])
    n = new.select("id", *[F.col(c).alias(f"n_{c}") for c in COMPARED_COLUMNS])
    both = s.join(n, "id")
    changed = F.concat_ws(
        ",",
        *[
            F.when(null_safe_differs(F.col(f"s_{c}"), F.col(f"n_{c}")), F.lit(c))
            for c in COMPARED_COLUMNS
        ],
    )
    return both.select("id", changed.alias("changed")).where(F.col("changed") != F.lit(""))


def detail_changes(stored: DataFrame, new: DataFrame) -> DataFrame:
    """New rows that the store lacks (change 'insert') or holds with other values ('update').

    Two nulls are equal, a null and a value differ, and text compares exactly.
    """
    values = F.struct(*COMPARED_COLUMNS)
    kept = stored.select("id", values.alias("_stored"))
    both = new.select(*DETAIL_COLUMNS).join(kept, "id", "left")
    change = F.when(F.col("_stored").isNull(), F.lit("insert")).when(null_safe_differs(F.col("_stored"), values), F.lit("update"))
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(*DETAIL_COLUMNS, "change")
