"""Removal of long byte strings that occur more than once in a collection.

A suffix array would put equal strings side by side, but sorting every suffix
of a large collection moves many times its size.  This job follows the
difference-cover way of building one, as far as strings of a fixed length need:

1. Sample the positions whose place in the document, modulo ``PERIOD``, lies in
   a difference cover.  For any two positions some shift below ``PERIOD`` takes
   both to samples, so two equal strings always hold two equal sampled prefixes.
2. Sort the names of the sampled prefixes and find those that are not unique.
3. Only suffixes near such samples can begin a repeated string.  Sort the names
   of their full-length prefixes, and compare neighbours: equal ones repeat.

Names are fingerprints.  Sampled prefixes need few bits, since a false match
only adds work in step 3; full prefixes have 64 bits within a bucket that
other bits choose.  The text is shuffled once, in chunks of bounded size; what
moves after that is names, each once per chunk, so a passage that a third of
all documents share is as cheap as any other.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.segments import text_bytes

LENGTH = 400
CHUNK_BYTES = 4 << 20
#: Sampled prefixes that one sorting task holds, about.
BUCKET_NAMES = 2_000_000
#: What a row of names is about.
SAMPLES, SUFFIXES, KEPT_COPY, OTHER_COPY = range(4)


@functools.cache
def difference_cover(length: int) -> tuple[int, tuple[int, ...]]:
    """A period below half of ``length`` and residues whose differences cover it.

    For a prime q there are q + 1 residues modulo q * q + q + 1 that have every
    difference exactly once: the powers of a generator of the field with q ** 3
    elements that lie in a plane.
    """
    prime = next((q for q in (13, 11, 7, 5, 3, 2) if 2 * (q * q + q + 1) <= length), None)
    if prime is None:
        return 1, (0,)
    period = prime * prime + prime + 1
    for c in range(1, prime):
        for b in range(prime):
            # Powers of x modulo x ** 3 = b * x + c; those without an x ** 2 part form the plane.
            power, plane = (1, 0, 0), []
            for n in range(period):
                if power[2] == 0:
                    plane.append(n)
                low, mid, high = power
                power = (high * c % prime, (low + high * b) % prime, mid)
            if len(plane) == prime + 1 and len({(x - y) % period for x in plane for y in plane}) == period:
                return period, tuple(plane)
    raise ValueError(f"no cover modulo {period}")


@functools.cache
def _powers(count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random numbers for the bytes, and the powers of a base and of its inverse."""
    base = 0x9E3779B97F4A7C15
    up, down = np.full(count, base, np.uint64), np.full(count, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64), np.cumprod(up), np.cumprod(down)


def mix(names: np.ndarray) -> np.ndarray:
    """Spread each name's bits over the whole number."""
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (29, 0xBF58476D1CE4E5B9)):
        names = (names ^ (names >> np.uint64(shift))) * np.uint64(factor)
    return names ^ (names >> np.uint64(32))


class Chunk:
    """The texts of a chunk, with prefix sums that name any string within a text."""

    def __init__(self, column: pa.ChunkedArray, alphabet: np.ndarray | None = None):
        """``alphabet`` says what each byte counts as; by default as itself."""
        self.data, self.offsets = text_bytes(column.combine_chunks())
        if alphabet is not None:
            self.data = alphabet[self.data]
        longest = int(np.diff(self.offsets).max(initial=0))
        table, up, self.down = _powers(1 << max(16, longest.bit_length()))
        self.sums = np.zeros(len(self.data) + 1, np.uint64)
        for a, b in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist(), strict=True):
            np.multiply(table[self.data[a:b]], up[: b - a], out=self.sums[a + 1 : b + 1])
        np.cumsum(self.sums, out=self.sums)

    def names(self, at: np.ndarray, length: int | np.ndarray, document: np.ndarray | None = None) -> np.ndarray:
        """Names of the strings of ``length`` bytes at the positions ``at`` (in given documents)."""
        if document is None:
            document = np.searchsorted(self.offsets, at, side="right") - 1
        out = (self.sums[at + length] - self.sums[at]) * self.down[at - self.offsets[document]]
        return mix(out)

    def sampled(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Sampled positions whose prefix lies within their document, and the prefixes' names."""
        period, cover = difference_cover(length)
        prefix = length - period + 1
        counts = np.diff(self.offsets)
        rows = -(-np.maximum(counts - prefix + 1, 0) // period)
        starts = np.repeat(self.offsets[:-1], rows)
        first = np.concatenate([[0], np.cumsum(rows)[:-1]]) if len(rows) else rows
        starts = starts + (np.arange(len(starts)) - np.repeat(first, rows)) * period
        at = (starts[:, None] + np.array(cover)).ravel()
        at = at[at + prefix <= np.repeat(np.repeat(self.offsets[1:], rows), len(cover))]
        return at, self.names(at, prefix)

    def suffixes(self, samples: np.ndarray, length: int) -> np.ndarray:
        """Positions that reach one of ``samples`` within a period and have ``length`` bytes."""
        period, _ = difference_cover(length)
        document = np.searchsorted(self.offsets, samples, side="right") - 1
        steps = np.zeros(len(self.data) + 2, np.int32)
        np.add.at(steps, np.maximum(samples - period + 1, self.offsets[document]), 1)
        np.add.at(steps, samples + 1, -1)
        near = np.cumsum(steps[:-2], dtype=np.int32) > 0
        for start, end in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist(), strict=True):
            near[max(start, end - length + 1) : end] = False
        return np.flatnonzero(near)


def split_names(names: np.ndarray, buckets: int, level: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(bucket, names seen once, names seen again) with each distinct name once, in order.

    Samples' names are cut short.  If different names become equal by that, they
    count as seen once as soon as one of them was, as that one may be elsewhere.
    """
    found, counts = np.unique(names, return_counts=True)
    once = counts == 1
    if level == SAMPLES:
        bucket = (found >> np.uint64(32)) % np.uint64(buckets)
        # The last bit puts names seen once before equal ones seen again.
        marked = np.sort((bucket << np.uint64(33)) | ((found & np.uint64(0xFFFFFFFF)) << np.uint64(1)) | ~once)
        cut = marked >> np.uint64(1)
        first = np.ones(len(cut), bool)
        first[1:] = cut[1:] != cut[:-1]
        cut, once = cut[first], marked[first] & np.uint64(1) == 0
        bucket, short = (cut >> np.uint64(32)).astype(np.int64), cut.astype(np.uint32)
    else:
        mixed = found * np.uint64(0xFF51AFD7ED558CCD)
        bucket, short = ((mixed >> np.uint64(33)) % np.uint64(buckets)).astype(np.int64), found
    order = np.argsort(bucket, kind="stable")
    bucket, short, once = bucket[order], short[order], once[order]
    edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        yield int(bucket[a]), short[a:b][once[a:b]], short[a:b][~once[a:b]]


NAMES_SCHEMA = "bucket int, level int, chunk int, once binary, more binary"
REPLY_SCHEMA = "chunk int, level int, names binary"


def _kind(level: int) -> np.dtype:
    return np.dtype({SAMPLES: "<u4", SUFFIXES: "<u8"}.get(level, ">u8"))


def name_batch(chunk: int, names: np.ndarray, buckets: int, level: int) -> pa.RecordBatch:
    rows = list(split_names(names, buckets, level))
    return pa.RecordBatch.from_arrays(
        [
            pa.array([r[0] for r in rows], pa.int32()), pa.array([level] * len(rows), pa.int32()),
            pa.array([chunk] * len(rows), pa.int32()), pa.array([r[1].tobytes() for r in rows], pa.binary()),
            pa.array([r[2].tobytes() for r in rows], pa.binary()),
        ],
        names=["bucket", "level", "chunk", "once", "more"],
    )


def compare_neighbours(table: pa.Table) -> pa.Table:
    """Sort a bucket's names and tell each chunk what it can't know by itself.

    For samples these are the names that another chunk has too; for full
    prefixes, which mostly do repeat, the names that no other chunk has.
    """
    level = table.column("level")[0].as_py() if table.num_rows else SAMPLES
    parts = [np.frombuffer(x.as_py(), _kind(level)) for x in table.column("once")]
    more = [np.frombuffer(x.as_py(), _kind(level)) for x in table.column("more")]
    ordered = np.sort(np.concatenate([*parts, *more]))
    equal = ordered[1:] == ordered[:-1]
    # Names that one chunk alone has more than once are known to repeat there.
    shared = ordered[1:][equal & np.concatenate([[True], ~equal[:-1]])] if len(ordered) > 1 else ordered[:0]
    replies = []
    for chunk, own in zip(table.column("chunk").to_pylist(), parts, strict=True):
        if len(own):
            at = np.minimum(np.searchsorted(shared, own), max(len(shared) - 1, 0))
            again = shared[at] == own if len(shared) else np.zeros(len(own), bool)
            told = own[again] if level == SAMPLES else own[~again]
            if len(told):
                replies.append((chunk, level, told.tobytes()))
    return pa.table(
        {
            "chunk": pa.array([r[0] for r in replies], pa.int32()), "level": pa.array([r[1] for r in replies], pa.int32()),
            "names": pa.array([r[2] for r in replies], pa.binary()),
        }
    )


def told_names(replies: pa.Table, level: int) -> np.ndarray:
    blobs = [n for n, at in zip(replies.column("names").to_pylist(), replies.column("level").to_pylist(), strict=True) if at == level]
    return np.unique(np.frombuffer(b"".join(blobs), _kind(level)))


def copied_rows(table: pa.Table, replies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Which texts have copies anywhere, and which of these another chunk stands for."""
    own = table.column("copy_name").to_numpy().view(np.uint64)
    other = among(own, told_names(replies, OTHER_COPY))
    return other | among(own, told_names(replies, KEPT_COPY)), other


def among(names: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(names), bool)
    return known[np.minimum(np.searchsorted(known, names), len(known) - 1)] == names


def again(names: np.ndarray) -> np.ndarray:
    """Whether each name occurs twice or more here."""
    order = np.argsort(names, kind="stable")
    ordered = names[order]
    equal = np.concatenate([[False], ordered[1:] == ordered[:-1], [False]])[: len(names) + 1]
    out = np.zeros(len(names), bool)
    out[order] = equal[:-1] | equal[1:] if len(names) else False
    return out


def _candidates(chunk: Chunk, replies: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes near a sample that repeats, and their full-length names."""
    at, names = chunk.sampled(length)
    short = names.astype(np.uint32)
    # Short names may match by chance across buckets; that only adds candidates.
    suffixes = chunk.suffixes(at[among(short, told_names(replies, SAMPLES)) | again(names)], length)
    return suffixes, chunk.names(suffixes, length)


def deal_texts(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, DataFrame, int]:
    """Rows of ``docs`` dealt to chunks, replies that tell chunks of copied texts, and all bytes.

    Every string of a copied text repeats, so the copies in one chunk can stand
    for all others.
    """
    text = F.coalesce("text", F.lit(""))
    size = docs.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0
    dealt = docs.select(
        F.pmod(F.xxhash64("doc_id", text), F.lit(max(1, -(-size // chunk_bytes)))).cast("int").alias("chunk"),
        F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"), F.xxhash64(text, F.octet_length(text)).alias("copy_name"),
    )
    placed = dealt.groupBy("copy_name", "chunk").agg(F.count(F.lit(1)).alias("n"))
    copied = placed.groupBy("copy_name").agg(F.min("chunk").alias("keeper"), F.sum("n").alias("n")).where("n > 1")
    copies = placed.join(copied.select("copy_name", "keeper"), "copy_name").select(
        "chunk", F.when(F.col("chunk") == F.col("keeper"), KEPT_COPY).otherwise(OTHER_COPY).alias("level"),
        F.unhex(F.lpad(F.hex("copy_name"), 16, "0")).alias("names"),
    )
    return dealt, copies, size


def to_chunks(*replies: DataFrame):
    """Replies grouped by the chunk they are for."""
    rows = functools.reduce(DataFrame.unionByName, replies)
    return rows.select(F.col("chunk").alias("to_chunk"), "level", "names").groupBy("to_chunk")


def remove_repeats(docs: DataFrame, length: int = LENGTH, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) for every row of ``docs`` (doc_id, text).

    A byte goes if a string of ``length`` bytes that covers it also starts at
    another place, in the same document or any other; copies may overlap, and
    all of them go.  Strings are compared in the input, not in what is left.
    ``spans`` are the removed byte ranges (begin, end), ``kept`` the other
    bytes in order, which may cut a character in two.  A null text is empty.
    Rows that share id and text count as two documents, so both go.
    """
    dealt, copies, size = deal_texts(docs, chunk_bytes)
    period, cover = difference_cover(length)
    buckets = max(1, round(size * len(cover) / period / BUCKET_NAMES))

    def sample(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.Table.from_batches([name_batch(0, np.zeros(0, np.uint64), buckets, SAMPLES)])
        chunk = Chunk(table.filter(pa.array(~copied_rows(table, replies)[1])).column("text"))
        return pa.Table.from_batches([name_batch(table.column("chunk")[0].as_py(), chunk.sampled(length)[1], buckets, SAMPLES)])

    def merge(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.Table.from_batches([name_batch(0, np.zeros(0, np.uint64), buckets, SUFFIXES)])
        chunk = Chunk(table.filter(pa.array(~copied_rows(table, replies)[1])).column("text"))
        names = _candidates(chunk, replies, length)[1]
        return pa.Table.from_batches([name_batch(table.column("chunk")[0].as_py(), names, buckets, SUFFIXES)])

    def cut_out(table: pa.Table, replies: pa.Table) -> pa.Table:
        copied, other = copied_rows(table, replies)
        chunk = Chunk(table.filter(pa.array(~other)).column("text"))
        suffixes, names = _candidates(chunk, replies, length)
        starts = suffixes[~among(names, told_names(replies, SUFFIXES))]
        steps = np.zeros(len(chunk.data) + 1, np.int32)
        np.add.at(steps, starts, 1)
        np.add.at(steps, starts + length, -1)
        gone = np.cumsum(steps[:-1], dtype=np.int32) > 0
        sizes, spans, kept, at = [], [], [], 0
        texts = table.column("text").cast(pa.large_binary())
        for row in range(table.num_rows):
            text = np.frombuffer(texts[row].as_py(), np.uint8)
            if copied[row] and len(text) >= length:
                own = np.ones(len(text), bool)
            elif other[row]:
                own = np.zeros(len(text), bool)
            else:
                own = gone[chunk.offsets[at] : chunk.offsets[at + 1]]
            at += not other[row]
            edges = np.flatnonzero(np.diff(own, prepend=False, append=False)) if own.any() else np.zeros(0, int)
            sizes.append(len(text))
            kept.append(text[~own].tobytes())
            spans.append([{"begin": int(x), "end": int(y)} for x, y in zip(edges[::2], edges[1::2], strict=True)])
        return pa.table(
            {
                "doc_id": table.column("doc_id"), "n_bytes": pa.array(sizes, pa.int64()),
                "spans": pa.array(spans, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))),
                "kept": pa.array(kept, pa.binary()),
            }
        )

    by_chunk = dealt.groupBy("chunk")

    samples = by_chunk.cogroup(to_chunks(copies)).applyInArrow(sample, NAMES_SCHEMA).groupBy("bucket").applyInArrow(compare_neighbours, REPLY_SCHEMA)
    suffixes = by_chunk.cogroup(to_chunks(copies, samples)).applyInArrow(merge, NAMES_SCHEMA).groupBy("bucket").applyInArrow(compare_neighbours, REPLY_SCHEMA)
    return by_chunk.cogroup(to_chunks(copies, samples, suffixes)).applyInArrow(
        cut_out, "doc_id bigint, n_bytes bigint, spans array<struct<begin:bigint,end:bigint>>, kept binary"
    )
