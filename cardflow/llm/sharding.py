"""Stable assignment of records to weighted shards by rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Rows that are numbered in one group, about.
SLOTS_PER_GROUP = 50_000


def shard_of(key: str, weights: Sequence[float]) -> Column:
    """The shard with the highest score for a key.

    Each shard scores -weight / ln(u), u being a hash of key and shard between 0
    and 1. A shard's scores don't depend on the others, so a new shard only takes
    records, in proportion to its weight, and one that goes only gives its own away.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights must be at least 0, and one above")
    scores = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0**53)
            scores.append(F.struct((-weight / F.log(u)).alias("score"), F.lit(shard).alias("shard")))
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def into_shards(docs: DataFrame, weights: Sequence[float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of `docs`: id, size, text_crc32, shard, and slot, which counts from 0 within the shard without gaps.

    Rows that share an id, and those without one, share a shard. `size` is the
    UTF-8 length of the text plus 1; a null text counts as empty. Rows are numbered
    in groups by a hash of their id, and groups by the sizes of those before them,
    so no task sees a whole shard.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    groups = max(1, docs.count() // (SLOTS_PER_GROUP * len(weights)) + 1)
    # Rows with one id would fall into one group; their texts deal them out.
    part = F.pmod(F.xxhash64(id_col, text_col, F.lit("slot")), F.lit(groups)).cast("int")
    rows = docs.select(
        F.col(id_col), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(id_col, weights).alias("shard"), part.alias("_part"),
    )
    sizes = rows.groupBy("shard", "_part").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("shard").orderBy("_part")) - F.col("_n")
    sizes = sizes.select("shard", "_part", before.alias("_before"))
    number = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(id_col, "text_crc32")) - 1
    numbered = rows.withColumn("_number", number).join(sizes, ["shard", "_part"])
    return numbered.select(id_col, "size", "text_crc32", "shard", (F.col("_before") + F.col("_number")).cast("long").alias("slot"))
