"""Connected components of a link table, by alternating star contraction.

Each round hangs every node under the smallest node it can see, first from
above (large star), then from below (small star).  The number of rounds grows
with the logarithm of the longest chain, not with its length.  Minima are
aggregated before they are joined back, so a hub with millions of links costs
one row per task in the aggregation and a join that adaptive execution can
split.  Every round is written to the shared folder and read back, which keeps
plans short and lets a lost executor be recovered from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.plans.storage import fresh_folder


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _state(links: DataFrame) -> tuple:
    """A fingerprint of the link table: equal when a round changed nothing."""
    row = links.agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("high", "low")).alias("x"),
        F.bit_xor(F.xxhash64("low", "high", F.lit(1))).alias("y"),
    ).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (columns ``src``, ``dst``).

    ``component`` is the smallest node reachable from ``node``.  Links count in
    both directions; links with a null end and links of a node to itself are
    ignored, so a node without any other link has no row.
    """
    folder = fresh_folder(links.sparkSession, "components")
    edges = _written(
        links.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
        .distinct(),
        f"{folder}/0",
    )
    state, number = _state(edges), 0
    while state[0]:
        number += 1
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy(F.col("high").alias("node")).agg(
            F.least(F.min("low"), F.min("high")).alias("top")
        )
        # Large star: larger neighbours move under the smallest one seen.
        raised = (
            edges.join(smallest, F.col("low") == F.col("node"))
            .select(F.col("high"), F.col("top").alias("low"))
            .distinct()
        )
        # Small star: the node and its smaller neighbours do the same.
        lowest = raised.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("top"))
        edges = _written(
            raised.join(lowest, F.col("high") == F.col("node"))
            .select(F.col("low").alias("high"), F.col("top").alias("low"))
            .where(F.col("high") != F.col("low"))
            .unionByName(lowest.select(F.col("node").alias("high"), F.col("top").alias("low")))
            .distinct(),
            f"{folder}/{number}",
        )
        before, state = state, _state(edges)
        if state == before:
            break
    hung = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return hung.unionByName(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
