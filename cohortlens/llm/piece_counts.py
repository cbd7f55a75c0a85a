"""Word-piece counts by greedy longest match, in one pass over each word.

The vocabulary becomes a trie.  Each node also stores where matching goes on
when no longer piece fits (its failure link) and how many pieces are finished
by taking that link.  Reading a word then only adds up these numbers: no piece
is built, and no character is read twice.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.segments import SegmentTable, cut, runs, text_bytes, totals

#: Stands for the end of a word; no UTF-8 text has this byte.
WORD_END = 0xFF


class LongestMatch:
    """Counts the longest-match pieces of a word.  A word that they can't cover counts as one."""

    def __init__(self, pieces: Iterable[bytes]):
        self.children: list[dict[int, int]] = [{}]
        whole = [False]
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(whole)
                    self.children.append({})
                    whole.append(False)
                node = self.children[node][byte]
            whole[node] = node > 0
        self.link = [-1] * len(whole)
        self.done = [0] * len(whole)
        level = [0]
        while level:
            below = []
            for parent in level:
                for byte, node in self.children[parent].items():
                    below.append(node)
                    if whole[node]:
                        self.link[node], self.done[node] = 0, 1
                    elif parent:
                        self.link[node], self.done[node] = self._step(self.link[parent], byte, self.done[parent])
            level = below

    def _step(self, node: int, byte: int, done: int) -> tuple[int, int]:
        """From ``node`` over ``byte``, along failure links if need be; -1 if none leads on."""
        while node >= 0:
            after = self.children[node].get(byte)
            if after is not None:
                return after, done
            done += self.done[node]
            node = self.link[node]
        return -1, 0

    def count(self, word: bytes) -> int:
        children, link, finished = self.children, self.link, self.done
        node = done = 0
        for byte in word:
            after = children[node].get(byte)
            while after is None:
                done += finished[node]
                node = link[node]
                if node < 0:
                    return 1
                after = children[node].get(byte)
            node = after
        while node > 0:
            done += finished[node]
            node = link[node]
        return 1 if node < 0 else done

    def __call__(self, segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """One number per segment, its count, in place of ids."""
        end = bytes([WORD_END])
        counts = [self.count(word + end) if (word := s.strip(b"\t\n\x0b\x0c\r ")) else 0 for s in segments]
        return np.array(counts, np.uint32), np.ones(len(counts), np.int64)


def word_pieces(tokenizer_file: str) -> list[bytes]:
    """Pieces of a tokenizer file whose vocabulary marks word ends with ``</w>``.

    The vocabulary writes each byte as one printable character: printable
    Latin-1 characters stand for themselves, the other bytes for the characters
    from U+0100 on, in order.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = json.load(file)["model"]
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}
    suffix = model["end_of_word_suffix"]
    pieces = []
    for piece in model["vocab"]:
        body = piece.removesuffix(suffix)
        if all(c in byte_of for c in body):
            pieces.append(bytes(byte_of[c] for c in body) + bytes([WORD_END]) * (body != piece))
    return pieces


@functools.lru_cache(maxsize=2)
def _table(tokenizer_file: str) -> SegmentTable:
    return SegmentTable(LongestMatch(word_pieces(tokenizer_file)))


def count_pieces(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, n_words, n_pieces) for every row of ``docs`` (doc_id, text).

    Text is lower-cased.  Words are runs without white space; each ASCII
    punctuation mark is a word by itself.  A null or blank text has none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(tokenizer_file)
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for first, last in runs(offsets):
                own = data[offsets[first] : offsets[last]]
                white = (own == 32) | ((own >= 9) & (own <= 13))
                mark = (own > 32) & (own < 127) & ~((own >= 48) & (own <= 57)) & ~((own >= 97) & (own <= 122)) & ~((own >= 65) & (own <= 90))
                breaks = np.flatnonzero(~white[:-1] & (white[1:] | mark[1:] | mark[:-1])) + 1
                bounds, index = cut(offsets[first : last + 1] - offsets[first], breaks)
                # White space before a mark belongs to the mark's segment.
                places, _ = table.find(own, bounds)
                counts = table.flat[places]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, last - first),
                        pa.array(totals(counts > 0, index)), pa.array(totals(counts, index)),
                    ],
                    names=["doc_id", "n_words", "n_pieces"],
                )

    return docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce(F.lower("text"), F.lit("")).alias("text")
    ).mapInArrow(count, "doc_id bigint, n_words bigint, n_pieces bigint")
