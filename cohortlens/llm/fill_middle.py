"""Fill-in-the-middle training texts, arranged as piece tables.

A document is a list of pieces, each a range of an unchanging buffer: the text
itself or the sentinels.  Cutting splits pieces, an arrangement puts them in
another order, and the opposite arrangement restores the text.  Text is only
copied when the result is written out; digests read the pieces as they stand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

PREFIX, SUFFIX, MIDDLE = SENTINELS = ("<P>", "<S>", "<M>")
#: The order of prefix, middle and suffix in each form, each part behind its
#: sentinel unless that stands elsewhere.
PSM, SPM, PLAIN = "psm", "spm", "plain"
PARTS = {PSM: ((PREFIX, 0), (SUFFIX, 2), (MIDDLE, 1)), SPM: ((SUFFIX, 2), (PREFIX, 0), (MIDDLE, 1))}
#: Characters that a digest reads, and that a task hands on, at once.
RUN_CHARS = 1 << 20


class Piece(NamedTuple):
    buffer: str
    begin: int
    end: int


class PieceTable:
    """A text as pieces of immutable buffers."""

    def __init__(self, pieces: Sequence[Piece]):
        self.pieces = list(pieces)

    @classmethod
    def of(cls, text: str) -> PieceTable:
        return cls([Piece(text, 0, len(text))])

    def cut(self, at: int) -> None:
        """Split the piece that holds character ``at`` just before it; a border gives an empty piece."""
        for n, (buffer, begin, end) in enumerate(self.pieces):
            if at <= end - begin:
                self.pieces[n : n + 1] = [Piece(buffer, begin, begin + at), Piece(buffer, begin + at, end)]
                return
            at -= end - begin
        raise IndexError("the text ends before this character")

    def text(self) -> str:
        return "".join(buffer[begin:end] for buffer, begin, end in self.pieces)

    def sha256(self) -> str:
        """Digest of the text in UTF-8, read piece by piece."""
        digest = hashlib.sha256()
        for buffer, begin, end in self.pieces:
            for at in range(begin, end, RUN_CHARS):
                digest.update(buffer[at : min(at + RUN_CHARS, end)].encode())
        return digest.hexdigest()


def arrange(text: str, first: int, second: int, form: str) -> PieceTable:
    """Cut before characters ``first`` <= ``second`` and put the parts in a form's order."""
    table = PieceTable.of(text)
    if form == PLAIN:
        return table
    table.cut(first)
    table.cut(second)
    if len(table.pieces) != 3:
        raise ValueError("the cuts must come in order")
    return PieceTable([p for mark, part in PARTS[form] for p in (Piece(mark, 0, len(mark)), table.pieces[part])])


def restore(output: str, form: str) -> PieceTable:
    """The original text of an arranged one, whose own text held no sentinel."""
    table = PieceTable.of(output)
    if form == PLAIN:
        return table
    parts: dict[int, Piece] = {}
    places = [output.index(mark) for mark, _ in PARTS[form]] + [len(output)]
    for (mark, part), begin, end in zip(PARTS[form], places, places[1:]):
        parts[part] = Piece(output, begin + len(mark), end)
    return PieceTable([parts[n] for n in range(3)])


def draws(doc_id: int | None, seed: int) -> tuple[int, int, int, int]:
    """Four evenly spread 32-bit numbers that a document always gets again."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[at : at + 4]) for at in range(0, 16, 4))


def _batches(rows: Iterator[tuple], schema: pa.Schema, text: int) -> Iterator[pa.RecordBatch]:
    """Rows as batches of about ``RUN_CHARS`` characters in column ``text``."""
    kept, size = [], 0
    for row in rows:
        kept.append(row)
        size += len(row[text])
        if size >= RUN_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*kept), schema.types)], schema=schema)
            kept, size = [], 0
    if kept:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*kept), schema.types)], schema=schema)


def fill_in_middle(docs: DataFrame, seed: int = 1, arranged_percent: int = 90, spm_percent: int = 20) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output, output_sha256) for every row of ``docs``.

    ``n`` counts the text's characters.  Both cuts are drawn evenly from the
    places between characters, both ends included.  ``arranged_percent`` of the
    texts are arranged, ``spm_percent`` of these with the suffix first; texts
    that are empty or hold a sentinel stay plain.  The draws depend on ``seed``
    and ``doc_id`` alone, so a rerun gives the same texts, and rows that share a
    ``doc_id`` share their draws.  A null text counts as empty.
    """
    schema = pa.schema([
        ("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
        ("middle_chars", pa.int64()), ("output", pa.string()), ("output_sha256", pa.string()),
    ])

    def row(doc_id: int | None, text: str) -> tuple:
        one, two, chance, order = draws(doc_id, seed)
        size = len(text)
        if not text or chance % 100 >= arranged_percent or any(mark in text for mark in SENTINELS):
            return doc_id, size, PLAIN, None, None, text, PieceTable.of(text).sha256()
        first, second = sorted((one % (size + 1), two % (size + 1)))
        form = SPM if order % 100 < spm_percent else PSM
        table = arrange(text, first, second, form)
        return doc_id, size, form, first, second - first, table.text(), table.sha256()

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row(i.as_py(), t.as_py()) for b in batches for i, t in zip(b.column("doc_id"), b.column("text")))
        return _batches(rows, schema, 5)

    return docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        transform, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string, output_sha256 string"
    )


def restore_texts(arranged: DataFrame) -> DataFrame:
    """Adds ``text``, the original, and ``restored_sha256`` to rows with ``output`` and ``form``."""
    added = ("text", "restored_sha256")

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables = [restore(o.as_py(), f.as_py()) for o, f in zip(batch.column("output"), batch.column("form"))]
            new = [pa.array([t.text() for t in tables], pa.string()), pa.array([t.sha256() for t in tables], pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, *added])

    kept = arranged.drop(*added)
    return kept.mapInArrow(transform, StructType(kept.schema.fields + [StructField(name, StringType()) for name in added]))
