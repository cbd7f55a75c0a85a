"""Search for benchmark items inside documents.

A document is read through windows as long as an item.  A window that shares no
five-word shingle with any item can't be similar to one, so only windows that
line up an item's shingle with the same shingle in the text are looked at.
Windows and items get 64-bit SimHash fingerprints.  A multi-index finds all
pairs within a radius: of four 16-bit blocks at least one differs in at most a
quarter of the radius, so items are filed under all such values of each block.
Pairs found are verified on their shingles, weighted by how often they occur.

Everything is DataFrame operations on built-in functions.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.plans.storage import fresh_folder, write_parquet

WORDS = 5
SIMILARITY = 0.8
BLOCKS, BLOCK_BITS = 4, 16
RADIUS = 15
#: Shingles of all items up to which they are sent to every executor.
BROADCAST_SHINGLES = 1_000_000


def _named(df: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and ``grams``, the names of the shingles of ``text``; null if it has too few words.

    Don't filter or plainly explode ``grams``: such conditions are pushed below
    this projection, where they split the text again for every shingle.
    """
    split = F.array_remove(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"), "")
    words = F.col("gram_words")
    names = F.when(
        F.size(words) >= WORDS,
        F.transform(F.sequence(F.lit(0), F.size(words) - WORDS), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WORDS)])),
    )
    return df.select(*keep, split.alias("gram_words")).select(*keep, names.alias("grams"))


def _weighted(grams: str) -> Column:
    """Each shingle with the number of equal ones before it, so that sets keep count."""
    return F.transform(grams, lambda x, i: F.xxhash64(x, F.size(F.filter(F.slice(grams, 1, i), lambda y: y == x))))


#: SimHash of ``grams``: each bit as most shingles have it.
FINGERPRINT = """
aggregate(sequence(0, 63), 0L, (found, b) ->
  found | if(2 * size(filter(grams, g -> getbit(g, b) = 1)) > size(grams), shiftleft(1L, b), 0L))
"""


def _blocks(value: str) -> Column:
    mask = F.lit((1 << BLOCK_BITS) - 1).cast("bigint")
    return F.array(*[F.shiftrightunsigned(value, BLOCK_BITS * b).bitwiseAND(mask).cast("int") for b in range(BLOCKS)])


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, similarity) of every item found in ``docs``.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  An item is
    found where the weighted shingles of a window are at least ``SIMILARITY``
    alike; the best window of each document and item is given.  Case and kind
    of white space don't matter.  Null texts and those of fewer than five words
    hold nothing and are never found.
    """
    name = F.xxhash64("doc_id", "text")
    items = _named(benchmark, "item_id").where(F.col("grams").isNotNull()).groupBy("grams").agg(F.collect_set("item_id").alias("item_ids")).withColumn("item", F.xxhash64("grams")).persist()
    anchors = items.select(F.posexplode("grams").alias("at_item", "gram"), F.size("grams").alias("n_grams")).distinct()
    if anchors.count() <= BROADCAST_SHINGLES:
        anchors = F.broadcast(anchors)
    windows = (
        _named(docs.withColumn("doc_name", name), "doc_name").select("doc_name", F.posexplode_outer("grams").alias("at", "gram"))
        .join(anchors, "gram")
        .select("doc_name", F.greatest(F.col("at") - F.col("at_item"), F.lit(0)).alias("first"), "n_grams").distinct()
        .groupBy("doc_name").agg(F.collect_list(F.struct("first", "n_grams")).alias("windows"))
    )
    held = (
        _named(docs.withColumn("doc_name", name).join(windows, "doc_name"), "doc_name", "doc_id", "windows")
        .select("doc_id", "grams", F.explode("windows").alias("w"))
        .select("doc_id", F.col("w.first").alias("first"), F.col("w.n_grams").alias("n_grams"), F.slice("grams", F.col("w.first") + 1, F.col("w.n_grams")).alias("grams"))
    )
    # Equal windows, of which common passages have many, are compared once.
    looked_at = write_parquet(held.withColumn("window", F.xxhash64("grams")), fresh_folder(docs.sparkSession, "benchmark_windows"))
    distinct = looked_at.groupBy("window", "n_grams").agg(F.any_value("grams").alias("grams"))
    near = [0] + [sum(1 << b for b in bits) for n in range(1, RADIUS // BLOCKS + 1) for bits in itertools.combinations(range(BLOCK_BITS), n)]
    item_prints = items.select("item", F.size("grams").alias("n_grams"), F.expr(FINGERPRINT).alias("print"))
    filed = (
        item_prints.select("item", "n_grams", F.col("print").alias("item_print"), F.posexplode(_blocks("print")).alias("block", "part"))
        .withColumn("flip", F.explode(F.array(*map(F.lit, near))))
        .select("item", "n_grams", "item_print", "block", F.col("part").bitwiseXOR(F.col("flip")).alias("part"))
    )
    pairs = (
        distinct.select("window", "n_grams", F.expr(FINGERPRINT).alias("print")).select("window", "n_grams", "print", F.posexplode(_blocks("print")).alias("block", "part"))
        .join(filed, ["n_grams", "block", "part"])
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .select("window", "n_grams", "item").distinct()
    )
    shared = F.size(F.array_intersect("mine", "theirs"))
    alike = (
        pairs.join(distinct.select("window", "n_grams", _weighted("grams").alias("mine")), ["window", "n_grams"])
        .join(items.select("item", "item_ids", _weighted("grams").alias("theirs")), "item")
        .withColumn("similarity", shared / (F.size("mine") + F.size("theirs") - shared))
        .where(F.col("similarity") >= SIMILARITY)
    )
    best = F.struct("similarity", (-F.col("first")).alias("back"), F.col("n_grams").alias("size"))
    return (
        looked_at.join(alike.select("window", "n_grams", "item_ids", "similarity"), ["window", "n_grams"])
        .withColumn("item_id", F.explode("item_ids"))
        .groupBy("doc_id", "item_id").agg(F.max(best).alias("best"))
        .select("doc_id", "item_id", (-F.col("best.back")).alias("first_word"), (F.col("best.size") + (WORDS - 1)).alias("n_words"), "best.similarity")
    )
