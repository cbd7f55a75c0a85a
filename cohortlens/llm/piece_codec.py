"""SentencePiece encoding and decoding with a prefix table.

Byte-pair encoding has a property that replaces the usual merge loop: every
prefix of a text has one encoding, so it has one last piece.  An automaton
over the vocabulary reports the pieces that end at each position; a candidate
is the last piece of the prefix if the piece before it would not merge across
the border between them.  The ids are then read backwards from the end.
Results equal those of the sentencepiece library for BPE models with byte
fallback and no text normalisation.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.segments import SegmentTable, cut, runs, spread, text_bytes, totals

SPACE = "▁"
NORMAL, CONTROL, BYTE = 1, 3, 6
START, FALLBACK = -1, -2
#: Segments whose ids a worker remembers.  Workers outlive their stage, and this
#: memory then counts against later ones.
KEPT_SEGMENTS = 250_000


class PieceCodec:
    """Encodes segments of text (leading spaces and what follows) and knows each id's bytes."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        if model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback:
            raise ValueError("only BPE models with byte fallback are supported")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("only models that leave the text as it is are supported")
        self.text = [p.piece for p in model.pieces]
        self.begin, self.end = self.text.index("<s>"), self.text.index("</s>")
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        # Merges with a higher score come first; equal scores count as one merge.
        order = {score: n for n, score in enumerate(sorted({p.score for p in model.pieces}, reverse=True))}
        self.rank = [order[p.score] for p in model.pieces]
        self.byte_ids = np.zeros(256, np.int64)
        spelled = []
        for i, p in enumerate(model.pieces):
            if p.type == BYTE:
                self.byte_ids[int(p.piece[3:5], 16)] = i
                spelled.append(bytes([int(p.piece[3:5], 16)]))
            else:
                spelled.append(p.piece.replace(SPACE, " ").encode() if p.type == NORMAL else b"")
        self.spelled = pa.array(spelled, pa.large_binary())
        self.halves: dict[int, tuple[int, int]] = {}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if len(piece) > 1:
                if not piece.strip(SPACE):
                    continue  # runs of spaces merge last of all and are merged directly
                found, halves = self.merge(piece)
                if found != [i]:
                    continue  # no text is ever encoded with this piece
                self.halves[i] = halves
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.fits = functools.lru_cache(maxsize=1 << 17)(self._fits)

    def merge(self, text: str) -> tuple[list[int], tuple[int, int]]:
        """Ids of ``text`` by merging its best pair again and again, and the last pair merged."""
        symbols: list[str | None] = list(text)
        after = [*range(1, len(text)), -1]
        before = list(range(-1, len(text) - 1))
        queue: list[tuple[int, int, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right >= 0 and (joined := symbols[left] + symbols[right]) in self.ids:
                heapq.heappush(queue, (self.rank[self.ids[joined]], left, right, joined))

        for left in range(len(text) - 1):
            offer(left, left + 1)
        last = (-1, -1)
        while queue:
            _, left, right, joined = heapq.heappop(queue)
            if symbols[left] is None or symbols[right] is None or after[left] != right or symbols[left] + symbols[right] != joined:
                continue
            last = (self.ids.get(symbols[left], -1), self.ids.get(symbols[right], -1))
            symbols[left], symbols[right] = joined, None
            after[left] = after[right]
            if after[right] >= 0:
                before[after[right]] = left
            offer(before[left], left)
            offer(left, after[left])
        ids: list[int] = []
        for s in symbols:
            if s is not None:
                ids += [self.ids[s]] if s in self.ids else self.byte_ids[list(s.encode())].tolist()
        return ids, last

    def _fits(self, left: int, right: int) -> bool:
        """Whether ``left`` and ``right`` stay apart when they stand next to each other.

        The merges that made the two pieces are undone from the latest to the
        earliest.  At each step the pieces at the border stood side by side until
        the merge undone last; they would have merged if their pair came sooner.
        Equal merges go from left to right, so a tie is lost by the pair if the
        merge undone lies to its left, and won if it lies to its right.
        """
        sooner_than = 1 << 62
        while True:
            pair = self.ids.get(self.text[left] + self.text[right])
            if pair is not None and 2 * self.rank[pair] < sooner_than:
                return False
            a = self.rank[left] if left in self.halves else -1
            b = self.rank[right] if right in self.halves else -1
            if a < 0 and b < 0:
                return True
            if a > b:
                sooner_than, left = 2 * a, self.halves[left][1]
            else:
                sooner_than, right = 2 * b + 1, self.halves[right][0]

    def encode(self, segment: str) -> list[int]:
        if segment.startswith(SPACE * 2) or segment == SPACE:
            return self.merge(segment)[0]
        size = len(segment)
        last: list[int | None] = [None] * (size + 1)
        last[0] = START
        for at, char in enumerate(segment):
            if char not in self.ids:
                last[at + 1] = FALLBACK
        fits = self.fits
        for at, (piece, length) in self.automaton.iter(segment):
            if last[at + 1] is None:
                before = last[at + 1 - length]
                if before is not None and (before < 0 or fits(before, piece)):
                    last[at + 1] = piece
        ids: list[int] = []
        while size:
            piece = last[size]
            if piece == FALLBACK:
                ids += self.byte_ids[list(segment[size - 1].encode())].tolist()[::-1]
                size -= 1
            else:
                ids.append(piece)
                size -= len(self.text[piece])
        return ids[::-1]

    def __call__(self, segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [self.encode(s.decode().replace(" ", SPACE)) for s in segments]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum()))
        return flat, lengths

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text bytes of consecutive documents and their offsets.

        The space that encoding puts before a document is taken away again.
        """
        taken = self.spelled.take(pa.array(ids))
        data, ends = text_bytes(taken)
        offsets = ends[np.concatenate([[0], np.cumsum(counts)])]
        opened = offsets[:-1][(np.diff(offsets) > 0)]
        opened = opened[data[opened] == 32]
        return np.delete(data, opened), offsets - np.searchsorted(opened, offsets)


@functools.lru_cache(maxsize=2)
def _codec(path: str) -> tuple[PieceCodec, SegmentTable]:
    codec = PieceCodec(path)
    return codec, SegmentTable(codec, KEPT_SEGMENTS)


def _column(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.Array.from_buffers(
        kind, len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    )


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids, decoded) for every row of ``docs`` (doc_id, text).

    ``ids`` are little-endian unsigned 32-bit integers with the begin and end
    ids; ``decoded`` is the text that these ids stand for.  A null text counts
    as empty.  Every row is encoded by itself, repeated rows included.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, table = _codec(model_file)
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for first, last in runs(offsets):
                own = data[offsets[first] : offsets[last]]
                # A piece never holds a space behind another character.
                breaks = np.flatnonzero((own[1:] == 32) & (own[:-1] != 32)) + 1
                bounds, index = cut(offsets[first : last + 1] - offsets[first], breaks)
                starts, lengths = table.find(own, bounds)
                inner = totals(lengths, index)
                ends = np.cumsum(inner)
                ids = np.insert(
                    spread(table.flat, starts, lengths),
                    np.stack([ends - inner, ends], axis=1).ravel(), np.tile([codec.begin, codec.end], len(inner)),
                )
                text, places = codec.decode(ids, inner + 2)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, last - first),
                        _column(ids.astype("<u4").view(np.uint8), np.concatenate([[0], np.cumsum(inner + 2)]) * 4, pa.binary()),
                        _column(text, places, pa.string()),
                    ],
                    names=["doc_id", "ids", "decoded"],
                )

    # The library puts a space before every text that isn't empty, and reads the
    # space mark itself as a space.
    text = F.coalesce(F.replace("text", F.lit(SPACE), F.lit(" ")), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("bigint"), F.when(text == "", text).otherwise(F.concat(F.lit(" "), text)).alias("text")
    ).mapInArrow(encode, "doc_id bigint, ids binary, decoded string")
