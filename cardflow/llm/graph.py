"""Connected components of a link table, computed by Spark tasks and joins."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.session import run_dir
from cardflow.sinks.files import write_table

#: So many links go to one task at most.
TASK_LINKS = 500_000


def components(links: DataFrame, left: str, right: str, task_links: int = TASK_LINKS) -> DataFrame:
    """(node, component) for every linked node; component is the smallest node reachable.

    Each task joins the links it has and hangs their nodes on the smallest one, which
    leaves a link per node, however many a large group had. While there are too many
    links for one task, every node's neighbours are then hung on the smallest of them,
    first those above the node and then those below it, so that links of one group
    gather. Steps are written to the shared folder, so a lost executor repeats one
    step only.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).where("u <> v")
    folder, step, state = run_dir(spark, "components"), 0, None
    while True:
        tasks = max(1, -(-edges.count() // task_links))
        edges = write_table(edges.repartition(tasks).mapInArrow(_stars, "u long, v long"), f"{folder}/{step}-stars")
        if tasks == 1:
            break
        summary = edges.distinct().agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if summary == state:
            break
        state, step = summary, step + 1
        both = edges.union(edges.select("v", "u")).distinct()
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        above = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = above.groupBy("u").agg(F.min("v").alias("m"))
        below = above.join(smallest, "u")
        hung = below.select(F.col("v").alias("u"), F.col("m").alias("v")).union(smallest.select("u", F.col("m").alias("v")))
        edges = write_table(hung.where("u <> v").distinct(), f"{folder}/{step}")
    members = edges.distinct().select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.union(edges.select("v", "v").distinct())


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node of the links, with the smallest node that they lead to; that one is left out."""
    links = [np.stack([b.column(0).to_numpy(), b.column(1).to_numpy()]) for b in batches if b.num_rows]
    if not links:
        return
    nodes, places = np.unique(np.concatenate(links, axis=1), return_inverse=True)
    above = list(range(len(nodes)))

    def top(node: int) -> int:
        while above[node] != node:
            above[node] = node = above[above[node]]
        return node

    for a, b in places.reshape(2, -1).T.tolist():
        a, b = top(a), top(b)
        above[max(a, b)] = min(a, b)
    smallest = nodes[[top(i) for i in range(len(nodes))]]
    hung = smallest != nodes
    yield pa.RecordBatch.from_arrays([pa.array(nodes[hung]), pa.array(smallest[hung])], ["u", "v"])
