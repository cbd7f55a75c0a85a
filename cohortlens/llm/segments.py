"""Texts of an Arrow batch as one byte buffer, cut into segments.

Natural text repeats its words, so per-word work is done once for every
distinct segment and spread over the text with array lookups.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer document is handled alone.
RUN_BYTES = 4 << 20


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string or binary column and the len + 1 offsets; null is empty."""
    column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    column = column.cast(pa.large_binary())
    _, bounds, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(offsets: np.ndarray, limit: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive documents of at most ``limit`` bytes, or one document."""
    first, count = 0, len(offsets) - 1
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), count)
        yield first, last
        first = last


def cut(offsets: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Segment bounds and each document's first segment (with one past the end).

    ``breaks`` are ascending positions where a segment begins; every document
    begins one too, so an empty document has one empty segment.
    """
    starts = offsets[:-1]
    inside = np.ones(int(offsets[-1]) + 1, bool)
    inside[offsets] = False
    breaks = breaks[inside[breaks]]
    bounds = np.sort(np.concatenate([starts, breaks, offsets[-1:]]), kind="stable")
    first = np.arange(len(offsets)) + np.searchsorted(breaks, offsets)
    return bounds, first


def spread(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The pieces flat[start : start + length], one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    kind = np.int32 if max(total, len(flat)) < 1 << 31 else np.int64
    places = np.repeat((starts - (ends - lengths)).astype(kind), lengths)
    places += np.arange(total, dtype=kind)
    return flat[places]


def totals(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each document's segments."""
    running = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return running[first[1:]] - running[first[:-1]]


class SegmentTable:
    """Remembers what ``encode`` returned for each distinct segment.

    ``encode`` takes a list of byte strings and returns their ids in one flat
    array and the number of ids of each.  Above ``limit`` distinct segments only
    those that most runs of text had are kept, which bounds the memory and
    changes no result.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], limit: int = 650_000):
        self.encode, self.limit = encode, limit
        self.slots: dict[bytes, int] = {}
        self.flat = np.zeros(0, np.uint32)
        self.lengths = np.zeros(0, np.int64)
        self.starts = np.zeros(0, np.int64)
        self.uses = np.zeros(0, np.int32)

    def _forget(self) -> None:
        keep = np.sort(np.argpartition(-self.uses, self.limit // 2)[: self.limit // 2])
        keep = keep[self.uses[keep] > 1]
        place = np.full(len(self.uses), -1, np.int64)
        place[keep] = np.arange(len(keep))
        self.slots = {w: n for w, n in zip(self.slots, place.tolist(), strict=True) if n >= 0}
        self.flat = spread(self.flat, self.starts[keep], self.lengths[keep])
        self.lengths = self.lengths[keep]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.uses = np.ones(len(keep), np.int32)

    def find(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each segment's ids start in ``flat``, and how many there are."""
        if len(self.slots) > self.limit:
            self._forget()
        column = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(bounds) - 1,
            [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(np.ascontiguousarray(data))],
        ).dictionary_encode()
        words = column.dictionary.to_pylist()
        slots = np.fromiter(map(self.slots.get, words, itertools.repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(slots < 0)
        if len(missing):
            new = [words[i] for i in missing]
            flat, lengths = self.encode(new)
            slots[missing] = np.arange(len(self.slots), len(self.slots) + len(new))
            self.slots.update(zip(new, slots[missing].tolist(), strict=True))
            ends = np.cumsum(lengths)
            self.starts = np.concatenate([self.starts, len(self.flat) + ends - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.flat = np.concatenate([self.flat, flat.astype(np.uint32)])
            self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int32)])
        self.uses[slots] += 1
        slots = slots[column.indices.to_numpy(zero_copy_only=False)]
        return self.starts[slots], self.lengths[slots]
