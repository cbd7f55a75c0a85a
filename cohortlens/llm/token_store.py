"""Token ids of a document collection in a compact file format.

Documents are dealt to shards in ascending ``doc_id`` order and encoded with a
byte-level tokenizer.  A shard is a run of chunks, one Parquet row each, and a
chunk holds whole documents.  Its ids are cut into blocks of a fixed number of
ids; every block is transposed into planes (the first byte, or bit, of all
ids, then the second, and so on) and each plane is compressed with zstandard,
which finds the high planes nearly constant.  The remaining columns are the
chunk index: where the chunk's ids begin in the shard, and the id and length
of each document.  Rows are self-contained, so any chunk can be read alone,
and Spark's own writer commits them, so a retried task leaves no halves.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.segments import SegmentTable, cut, runs, spread, text_bytes, totals

BLOCK_IDS = 65_536
CHUNK_IDS = 4 * BLOCK_IDS
#: A byte plane holds 8 bits of every id of a block, a bit plane one.
PLANE_BITS = 8

CHUNK_SCHEMA = (
    "shard int, chunk int, first_id long, n_ids long, doc_ids array<bigint>, "
    "doc_tokens array<bigint>, block_ids int, plane_bits int, planes array<binary>"
)


def to_planes(ids: np.ndarray, block_ids: int = BLOCK_IDS, plane_bits: int = PLANE_BITS) -> list[bytes]:
    """Compressed planes of every block, blocks in order, lowest plane first."""
    packer, planes = zstandard.ZstdCompressor(level=3), []
    for at in range(0, len(ids), block_ids):
        rows = ids[at : at + block_ids].astype("<u4").view(np.uint8).reshape(-1, 4)
        if plane_bits == 1:
            columns = np.packbits(np.unpackbits(rows, axis=1, bitorder="little"), axis=0)
        else:
            columns = rows
        planes += [packer.compress(np.ascontiguousarray(p).tobytes()) for p in columns.T]
    return planes


def from_planes(planes: list[bytes], n_ids: int, block_ids: int, plane_bits: int) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    opener, blocks, each = zstandard.ZstdDecompressor(), [], 32 // plane_bits
    for k, at in enumerate(range(0, n_ids, block_ids)):
        size = min(block_ids, n_ids - at)
        columns = np.stack([np.frombuffer(opener.decompress(p), np.uint8) for p in planes[k * each : (k + 1) * each]], axis=1)
        if plane_bits == 1:
            columns = np.packbits(np.unpackbits(columns, axis=0, count=size), axis=1, bitorder="little")
        blocks.append(np.ascontiguousarray(columns).view("<u4").ravel())
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


def word_breaks(data: np.ndarray) -> np.ndarray:
    """Where white space follows a letter, digit or sign: tokens never span these.

    Only ASCII signs and two-byte letters count as the end of a word; behind
    other characters, some of which are white space, the segment goes on.
    """
    if len(data) < 2:
        return np.zeros(0, np.int64)
    white = (data == 32) | ((data >= 9) & (data <= 13))
    word = (data > 32) & (data < 127)
    word[1:] |= (data[1:] >= 128) & (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    return np.flatnonzero(white[1:] & word[:-1]) + 1


class ByteTokenizer:
    """Encodes distinct segments in long joined texts and cuts the ids apart again."""

    JOINED = 1_000

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        # Every character of a byte-level piece stands for one byte.
        self.piece_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.piece_bytes[list(vocabulary.values())] = [len(piece) for piece in vocabulary]

    def __call__(self, segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # A segment can be joined to others if white space opens it and a word ends it.
        alone = [i for i, s in enumerate(segments) if not s or s[0] > 32 or not (32 < s[-1] < 127 or len(s) > 1 and s[-1] >= 128 and 0xC3 <= s[-2] <= 0xDF)]
        apart = set(alone)
        joined = [i for i in range(len(segments)) if i not in apart]
        groups = [joined[at : at + self.JOINED] for at in range(0, len(joined), self.JOINED)]
        texts = [b"".join(segments[i] for i in g) for g in groups] + [segments[i] for i in alone]
        encoded = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, np.uint32), *(np.array(e.ids, np.uint32) for e in encoded)])
        order = joined + alone
        ends = np.cumsum([len(segments[i]) for i in order])
        upto = np.searchsorted(np.cumsum(self.piece_bytes[ids]), ends, side="right")
        lengths = np.diff(upto, prepend=0)
        back = np.argsort(order)
        return spread(ids, (upto - lengths)[back], lengths[back]), lengths[back]


@functools.lru_cache(maxsize=2)
def _segment_table(path: str) -> SegmentTable:
    return SegmentTable(ByteTokenizer(path))


def encode_batch(column: pa.Array, table: SegmentTable, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of consecutive documents, each closed by ``end_id``, and each one's count."""
    data, offsets = text_bytes(column)
    for first, last in runs(offsets):
        own = data[offsets[first] : offsets[last]]
        bounds, index = cut(offsets[first : last + 1] - offsets[first], word_breaks(own))
        starts, lengths = table.find(own, bounds)
        counts = totals(lengths, index)
        yield np.insert(spread(table.flat, starts, lengths), np.cumsum(counts), end_id), counts + 1


def write_tokens(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0,
    block_ids: int = BLOCK_IDS, plane_bits: int = PLANE_BITS,
) -> None:
    """Encode ``docs`` (doc_id, text) and write them to ``folder``.

    A null text counts as empty and has only the end id.  Rows with a null
    ``doc_id`` come first; rows that share a ``doc_id`` are ordered by a hash of
    their text.  An empty table writes an empty store.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, shard = _segment_table(tokenizer_file), TaskContext.get().partitionId()
        chunk, first_id, ids, names, counts = 0, 0, [], [], []

        def row() -> pa.RecordBatch:
            flat = np.concatenate(ids)
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "chunk": chunk, "first_id": first_id, "n_ids": len(flat), "doc_ids": names,
                "doc_tokens": np.concatenate(counts).tolist(), "block_ids": block_ids, "plane_bits": plane_bits,
                "planes": to_planes(flat, block_ids, plane_bits),
            }], schema=schema)

        schema = pa.schema([
            ("shard", pa.int32()), ("chunk", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()),
            ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())), ("block_ids", pa.int32()),
            ("plane_bits", pa.int32()), ("planes", pa.list_(pa.binary())),
        ])
        for batch in batches:
            numbers, at = batch.column("doc_id").to_pylist(), 0
            for run_ids, run_counts in encode_batch(batch.column("text"), table, end_id):
                ids.append(run_ids)
                counts.append(run_counts)
                names += numbers[at : at + len(run_counts)]
                at += len(run_counts)
                if sum(map(len, ids)) >= CHUNK_IDS:
                    out = row()
                    yield out
                    chunk, first_id, ids, names, counts = chunk + 1, first_id + sum(map(len, ids)), [], [], []
        if ids:
            yield row()

    (
        docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange(F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
        .mapInArrow(encode, CHUNK_SCHEMA)
        .write.option("compression", "none").parquet(folder)
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, ids) of every stored document.

    ``start`` is the number of ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    chunks = spark.read.parquet(folder)
    # One row per shard, that is per writing task: small enough to broadcast.
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    before = F.coalesce(
        F.expr("sum(size) over (order by shard rows between unbounded preceding and 1 preceding)"), F.lit(0)
    )
    placed = chunks.join(F.broadcast(shards.select("shard", before.alias("base"))), "shard")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                r = {k: batch.column(k)[row].as_py() for k in ("start", "n_ids", "doc_ids", "doc_tokens", "planes", "block_ids", "plane_bits")}
                ids = from_planes(r["planes"], r["n_ids"], r["block_ids"], r["plane_bits"])
                ends = np.cumsum(r["doc_tokens"])
                starts = ends - np.array(r["doc_tokens"])
                column = pa.Array.from_buffers(
                    pa.binary(), len(ends),
                    [None, pa.py_buffer((np.concatenate([[0], ends]) * 4).astype(np.int32)), pa.py_buffer(ids.tobytes())],
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array(r["doc_ids"], pa.int64()), pa.array(r["start"] + starts, pa.int64()), column],
                    names=["doc_id", "start", "ids"],
                )

    return placed.select(
        (F.col("base") + F.col("first_id")).alias("start"), "n_ids", "doc_ids", "doc_tokens", "planes", "block_ids", "plane_bits"
    ).mapInArrow(decode, "doc_id bigint, start bigint, ids binary")
