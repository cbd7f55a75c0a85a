"""Company spelling clusters: connected groups of related spellings.

Two spellings are linked when their folded keys are equal (and not empty) or
when one's trimmed lower-case text, at least ``min_len`` characters long,
occurs inside the other's.  Clusters are connected components, labelled by
their smallest spelling.  Links come from equi-joins (folded key) and from
the n-gram blocked containment join, between one spelling of each text, so that
two groups of spellings are joined by a single link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.text import exact_key, fold_key
from cohortlens.operators.components import connected_components
from cohortlens.operators.matching import contained_keys


def spelling_links(nodes: DataFrame, min_len: int) -> DataFrame:
    """Links (src, dst) that connect all related spellings in ``nodes.name``."""
    keyed = nodes.select(
        "name",
        fold_key(F.col("name")).alias("folded"),
        exact_key(F.col("name")).alias("low"),
    )
    # Folded-key groups become stars around their smallest spelling.
    hubs = (
        keyed.where(F.col("folded") != F.lit(""))
        .groupBy("folded")
        .agg(F.min("name").alias("hub"))
    )
    star = keyed.join(hubs, "folded").where(F.col("name") != F.col("hub")).select(
        F.col("name").alias("src"), F.col("hub").alias("dst")
    )
    texts = keyed.select(F.col("low").alias("folded")).distinct()
    needles = keyed.where(F.length("low") >= min_len).select(F.col("low").alias("key")).distinct()
    inside = contained_keys(texts, needles, min_len).where(F.col("folded") != F.col("key"))
    # Spellings sharing one long enough lower-case text contain each other.
    by_low = keyed.where(F.length("low") >= min_len).select("name", "low")
    hubs = by_low.groupBy("low").agg(F.min("name").alias("hub"))
    same_low = by_low.join(hubs, "low").where(F.col("name") != F.col("hub")).select(
        F.col("name").alias("src"), F.col("hub").alias("dst")
    )
    contain = (
        inside.join(hubs.select(F.col("low").alias("folded"), F.col("hub").alias("src")), "folded")
        .join(hubs.select(F.col("low").alias("key"), F.col("hub").alias("dst")), "key")
        .select("src", "dst")
    )
    return star.unionByName(contain).unionByName(same_low)


def spelling_clusters(nodes: DataFrame, min_len: int) -> DataFrame:
    """(name, cluster, size) for each distinct spelling in ``nodes.name``."""
    distinct = nodes.where(F.col("name").isNotNull()).select("name").distinct()
    found = connected_components(spelling_links(distinct, min_len)).withColumnRenamed("node", "name")
    labels = distinct.join(found, "name", "left").select("name", F.coalesce("component", "name").alias("cluster"))
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "cluster").select("name", "cluster", "size")
