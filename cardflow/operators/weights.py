"""Label rows from a cumulative weight table by a uniform draw.

A weight table (label, cum_weight) sorted by cum_weight gives each label the
range [previous cum_weight, its cum_weight), the first starting at 0; a draw
at or above the largest cum_weight falls outside every range.

The lookup is a range join expressed as an equi-join: [0, 1) is cut into a
grid of equal cells, each range is listed under every cell it overlaps, and a
row joins only the few ranges of its own cell before the exact bound check.
Spark broadcasts the expanded table if it is small, and shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FALLBACK_LABEL = "All Other"
# Cells in the lookup grid over [0, 1).
GRID_CELLS = 1 << 16


def weight_ranges(weights: DataFrame) -> DataFrame:
    """(label, lo, hi) per distinct cum_weight, lo being the previous cum_weight or 0."""
    distinct = weights.dropDuplicates(["cum_weight"])
    ordered = Window.orderBy("cum_weight")
    return distinct.select(
        "label",
        F.coalesce(F.lag("cum_weight").over(ordered), F.lit(0.0)).alias("lo"),
        F.col("cum_weight").alias("hi"),
    )


def _cell(u):
    return F.least(F.floor(u * F.lit(GRID_CELLS)).cast("int"), F.lit(GRID_CELLS - 1))


def assign_labels(rows: DataFrame, draw_col: str, weights: DataFrame, label_col: str = "label") -> DataFrame:
    """Add the label whose range holds each row's draw, or 'All Other' outside all ranges."""
    ranges = weight_ranges(weights)
    lookup = ranges.select(
        "label",
        "lo",
        "hi",
        F.explode(F.sequence(_cell(F.col("lo")), _cell(F.col("hi")))).alias("_cell"),
    )
    u = F.col(draw_col)
    keyed = rows.withColumn("_cell", _cell(u))
    joined = keyed.join(
        lookup.withColumnRenamed("label", "_label"),
        (keyed["_cell"] == lookup["_cell"]) & (u >= lookup["lo"]) & (u < lookup["hi"]),
        "left",
    )
    return joined.select(
        *[keyed[c] for c in rows.columns],
        F.coalesce(F.col("_label"), F.lit(FALLBACK_LABEL)).alias(label_col),
    )
