"""Groups of documents whose word n-grams overlap almost entirely.

Two documents link when the Jaccard similarity of their n-gram sets reaches a
threshold.  Comparing all pairs is out of the question, so the join narrows
down in steps, none of which loses a link:

1. N-grams that no other text has can't be shared.  A document where they leave
   too few to reach the threshold has no link; in most collections that is
   nearly every document, and only the others' n-gram sets move at all.
2. Of the rest, two documents can only link if they share one of the first few
   n-grams in a common order, and those that do form blocks.
3. Within a block every document is a point: its n-grams are hashed into groups
   and counted.  The summed minima of two points' counts bound the overlap, and
   an R-tree over the points extends the bound to whole boxes of documents.
4. Pairs that pass are verified on their n-gram sets.

Only connectivity is asked for, so a document leaves the search once it is
linked; a group of copies costs about one comparison each, not one for each
pair.  Large blocks are split by the size of the documents' n-gram sets, since
those of similar documents hardly differ in size, and what is still large is cut
into tiles that are compared two at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.repeats import (
    CHUNK_BYTES, NAMES_SCHEMA, REPLY_SCHEMA, SAMPLES, Chunk, again, among, compare_neighbours,
    copied_rows, deal_texts, mix, name_batch, to_chunks, told_names,
)
from cohortlens.operators.components import connected_components
from cohortlens.plans.storage import fresh_folder

WORDS = 5
PERCENT = 80
#: Groups that n-grams are hashed into, and children of an R-tree node.
GROUPS = 256
FANOUT = 16
#: N-grams and group counts of the documents that one tile holds, about.
TILE_NGRAMS = 1_000_000
#: Bytes of text for each n-gram that a sorting task holds, about.
BUCKET_BYTES = 12_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def ngrams(column: pa.ChunkedArray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram names of each text in ascending order, and the texts' bounds among them.

    Words are runs of anything but ASCII white space, with A to Z in lower
    case.  A text with fewer words than ``words`` has them all as one n-gram.
    """
    chunk = Chunk(column, _LOWER)
    data, offsets = chunk.data, chunk.offsets
    word = ~((data == 32) | ((data >= 9) & (data <= 13)))
    opens = np.zeros(len(data) + 1, bool)
    opens[offsets] = True
    before = np.concatenate([[False], word])[:-1] & ~opens[:-1] if len(data) else word
    starts = np.flatnonzero(word & ~before)
    after = np.concatenate([word[1:], [False]]) & ~opens[1:] if len(data) else word
    ends = np.flatnonzero(word & ~after) + 1
    count = np.diff(np.searchsorted(starts, offsets))
    names = chunk.names(starts, ends - starts, np.repeat(np.arange(len(count)), count))
    # Each n-gram starts at a word that has enough words behind it in its text.
    size = np.where(count < words, np.minimum(count, 1), count - words + 1)
    bounds = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(bounds[-1]) + np.repeat(np.cumsum(count) - count - bounds[:-1], size)
    grams = np.full(len(at), 1, np.uint64)
    short = np.repeat(count < words, size)
    for k in range(words):
        # In a text that is too short, the words that it lacks add nothing.
        inside = at + k < np.repeat(np.cumsum(count), size) if short.any() else slice(None)
        grams[inside] = grams[inside] * np.uint64(0x9E3779B97F4A7C15) + names[at[inside] + k]
    grams = mix(grams)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        grams[a:b].sort()
    new = np.ones(len(grams), bool)
    new[1:] = grams[1:] != grams[:-1]
    new[bounds[:-1][size > 0]] = True
    return grams[new], np.concatenate([[0], np.cumsum(new)])[bounds]


class CountTree:
    """A packed R-tree over the documents' group counts."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        points = np.zeros((len(sets), GROUPS), np.int32)
        np.add.at(points, (np.repeat(np.arange(len(sets)), self.sizes), (np.concatenate(sets) % np.uint64(GROUPS)).astype(np.int64)), 1)
        self.order = np.lexsort((*points.T[:4], self.sizes))
        self.left = np.ones(len(sets), bool)
        # Of each node the largest counts and the smallest size below it; leaves first.
        self.levels = [(points[self.order], self.sizes[self.order])]
        while len(self.levels[-1][1]) > FANOUT:
            boxes, sizes = self.levels[-1]
            cuts = np.arange(0, len(sizes), FANOUT)
            self.levels.append((np.maximum.reduceat(boxes, cuts), np.minimum.reduceat(sizes, cuts)))
        self.point = points

    def near(self, item: int, percent: int) -> np.ndarray:
        """Items still in the search whose overlap with ``item`` may reach ``percent``."""
        nodes = np.arange(len(self.levels[-1][1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            boxes, sizes = self.levels[depth]
            if depth == 0:
                nodes = nodes[self.left[self.order[nodes]]]
            bound = np.minimum(boxes[nodes], self.point[item]).sum(axis=1)
            nodes = nodes[(100 + percent) * bound >= percent * (sizes[nodes] + self.sizes[item])]
            if depth:
                below = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = below[below < len(self.levels[depth - 1][1])]
        return self.order[nodes]


def spanning_links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all documents that the similarity connects."""
    tree = CountTree(sets)
    for first in range(len(sets)):
        if not tree.left[first]:
            continue
        tree.left[first] = False
        open_items = [first]
        while open_items:
            item = open_items.pop()
            found = tree.near(item, percent)
            if not len(found):
                continue
            own, sizes = sets[item], tree.sizes[found]
            shared = np.add.reduceat(among(np.concatenate([sets[i] for i in found]), own).astype(np.int64), np.cumsum(sizes) - sizes)
            for other in found[100 * shared >= percent * (len(own) + sizes - shared)].tolist():
                tree.left[other] = False
                open_items.append(other)
                yield item, other


def link_similar(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """(doc_id, n_ngrams, component_id) for every row of ``docs`` (doc_id, text).

    Documents link when 100 * shared n-grams >= ``percent`` * n-grams of both
    together.  ``component_id`` is the smallest doc_id that links lead to, the
    row's own included.  A null or blank text has no n-grams and no links.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "jaccard_join")
    dealt, copies, size = deal_texts(docs, chunk_bytes)
    buckets = max(1, round(size / BUCKET_BYTES))

    def publish(table: pa.Table, replies: pa.Table) -> pa.Table:
        names, chunk = np.zeros(0, np.uint64), 0
        if table.num_rows:
            chunk = table.column("chunk")[0].as_py()
            names = ngrams(table.filter(pa.array(~copied_rows(table, replies)[1])).column("text"), words)[0]
        return pa.Table.from_batches([name_batch(chunk, names, buckets, SAMPLES)])

    def describe(table: pa.Table, replies: pa.Table) -> pa.Table:
        other = copied_rows(table, replies)[1]
        grams, bounds = ngrams(table.column("text"), words)
        counts = np.diff(bounds)
        mine = np.repeat(~other, counts)
        # Found elsewhere, or twice here; a chance match of short names only adds work.
        shared = mine & among(grams.astype(np.uint32), told_names(replies, SAMPLES))
        shared[mine] |= again(grams[mine])
        common = np.concatenate([[0], np.cumsum(shared)])[bounds]
        able = (counts > 0) & (100 * np.diff(common) >= percent * counts)
        running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(grams)])
        set_names = mix(running[bounds[1:]] - running[bounds[:-1]] + counts.astype(np.uint64)).view(np.int64)
        keys, sets = [], []
        for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
            own = grams[a:b]
            # Any partner shares one of these: those found nowhere else come first.
            unshared = b - a - int(common[row + 1] - common[row])
            first = (b - a) - -(-percent * (b - a) // 100) + 1 - unshared
            keys.append(own[shared[a:b]][:first].view(np.int64) if able[row] else None)
            sets.append(own.tobytes() if able[row] else None)
        return pa.table(
            {
                "doc_id": table.column("doc_id"), "n_ngrams": pa.array(counts, pa.int64()), "set_name": pa.array(set_names, mask=counts == 0),
                "keys": pa.array(keys, pa.list_(pa.int64())), "ngrams": pa.array(sets, pa.binary()),
            }
        )

    by_chunk = dealt.groupBy("chunk")
    common = by_chunk.cogroup(to_chunks(copies)).applyInArrow(publish, NAMES_SCHEMA).groupBy("bucket").applyInArrow(compare_neighbours, REPLY_SCHEMA)
    schema = "doc_id bigint, n_ngrams bigint, set_name bigint, keys array<bigint>, ngrams binary"
    by_chunk.cogroup(to_chunks(copies, common)).applyInArrow(describe, schema).write.parquet(f"{folder}/documents")
    described = spark.read.schema(schema).parquet(f"{folder}/documents")

    # Sets that share a key belong to one block.
    able = described.where(F.col("keys").isNotNull())
    keyed = able.select("set_name", F.explode("keys").alias("key")).distinct()
    hubs = keyed.groupBy("key").agg(F.min("set_name").alias("hub"), F.max("set_name").alias("last")).where("hub < last")
    blocks = connected_components(keyed.join(hubs, "key").select(F.col("set_name").alias("src"), F.col("hub").alias("dst")))
    members = able.select("set_name", "n_ngrams", "ngrams").dropDuplicates(["set_name"]).join(
        blocks.select(F.col("node").alias("set_name"), F.col("component").alias("block")), "set_name"
    )
    # Linked sets differ in size by less than the width of a band, so they lie in one
    # band or in two that adjoin: each set joins its own band and the one below.
    width = max(math.log(100 / percent) * 1.0001, 0.01)
    band = F.floor(F.log("n_ngrams") / width).cast("int")
    weight = F.sum(F.col("n_ngrams") + GROUPS)
    whole = members.groupBy("block").agg(weight.alias("n")).select("block", (F.col("n") > TILE_NGRAMS).alias("large"))
    banded = members.join(whole, "block").withColumn(
        "band", F.explode(F.when(F.col("large"), F.array(band - 1, band)).otherwise(F.array(F.lit(0))))
    )
    tiles = banded.groupBy("block", "band").agg(weight.alias("n")).select(
        "block", "band", F.ceil(F.col("n") / TILE_NGRAMS).cast("int").alias("tiles")
    )
    mine = F.pmod(F.hash("set_name"), F.col("tiles"))
    paired = banded.join(tiles, ["block", "band"]).withColumn("mine", mine).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )

    def verify(table: pa.Table) -> pa.Table:
        names = table.column("set_name").to_pylist()
        links = list(spanning_links([np.frombuffer(s, np.uint64) for s in table.column("ngrams").to_pylist()], percent))
        return pa.table({"src": pa.array([names[a] for a, _ in links], pa.int64()), "dst": pa.array([names[b] for _, b in links], pa.int64())})

    # Sets are small to move but slow to compare, so their number of tasks follows
    # the whole input, not the bytes that are left of it here.
    tile = ["block", "band", "low", "high"]
    links = (
        paired.select("block", "band", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"), "set_name", "ngrams")
        .repartition(buckets, *tile).groupBy(*tile).applyInArrow(verify, "src bigint, dst bigint")
    )
    groups = connected_components(links).select(F.col("node").alias("set_name"), "component")
    placed = described.select("doc_id", "n_ngrams", "set_name").join(groups, "set_name", "left").select(
        "doc_id", "n_ngrams", F.coalesce("component", "set_name").alias("group")
    )
    smallest = placed.where(F.col("group").isNotNull()).groupBy("group").agg(F.min("doc_id").alias("smallest"))
    return placed.join(smallest, "group", "left").select("doc_id", "n_ngrams", F.coalesce("smallest", "doc_id").alias("component_id"))
