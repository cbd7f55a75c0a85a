"""Byte-pair encoding of words through a lexicon of the frequent ones.

The collection's most frequent words are encoded once and compiled into a
minimal acyclic transducer: words share their beginnings and their endings, and
the numbers along a word's path add up to its place in the list of ids.  The
transducer is one file of flat arrays, which every task maps into memory.
Words that it lacks are merged pair by pair, so the ids equal those of the
tokenizers library whatever the lexicon holds.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import json
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.segments import spread, text_bytes
from cohortlens.plans.storage import fresh_folder

#: Most words that the lexicon holds.  More would save time, never change a result.
LEXICON_WORDS = 200_000
#: Characters of text encoded at once; a longer document is handled alone.
RUN_CHARS = 2 << 20
#: Closes every word in the transducer; no UTF-8 text has this byte.
END = 0xFF

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Texts whose characters every Unicode version since 5.1 classes alike.
SETTLED = re.compile(r"[\0-ԓ‐-‧‰-⁞€]*")


class WordMerges:
    """The merge rules of a tokenizer file whose pieces mark word ends, and its way to cut words."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(path)
        self.normalize, self.cut_words = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings["model"]
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.special_text = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.rules = {
            (vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b])
            for rank, (a, b) in enumerate(model["merges"])
        }
        # The vocabulary writes each byte as a character: printable Latin-1 ones as
        # themselves, the others as the characters from U+0100 on, in order.
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        others = [b for b in range(256) if b not in plain]
        letters = {b: chr(b) for b in plain} | {b: chr(256 + n) for n, b in enumerate(others)}
        self.inner = [vocabulary[letters[b]] for b in range(256)]
        self.last = [vocabulary[letters[b] + suffix] for b in range(256)]
        spelled = {i: piece for piece, i in (vocabulary | self.special).items()}
        self.spelled = pa.array([spelled.get(i, "").encode() + b" " for i in range(max(spelled) + 1)], pa.large_binary())
        self.merged = functools.lru_cache(maxsize=1 << 18)(self.merge)

    def words(self, text: str) -> list[str]:
        """The words of a text in order; a special token's text is one word."""
        if "<" not in text:
            return self._plain_words(text)
        parts = self.special_text.split(text)
        return [w for p in parts for w in ([p] if p in self.special else self._plain_words(p))]

    def _plain_words(self, text: str) -> list[str]:
        text = text.lower() if text.isascii() else self.normalize(text)
        if SETTLED.fullmatch(text):
            return WORD.findall(text)
        return [text[a:b] for _, (a, b) in self.cut_words(text)]

    def merge(self, word: str) -> list[int]:
        """Ids of a word: its bytes, with the best pair merged again and again."""
        if word in self.special:
            return [self.special[word]]
        data, rules = word.encode(), self.rules
        ids = [self.inner[b] for b in data[:-1]] + [self.last[data[-1]]]
        size = len(ids)
        after, before = [*range(1, size + 1)], [*range(-1, size - 1)]
        queue = [(rules[pair][0], at) for at, pair in enumerate(itertools.pairwise(ids)) if pair in rules]
        heapq.heapify(queue)
        while queue:
            rank, left = heapq.heappop(queue)
            right = after[left]
            if ids[left] < 0 or right == size or (rule := rules.get((ids[left], ids[right]))) is None or rule[0] != rank:
                continue
            ids[left], ids[right] = rule[1], -1
            after[left] = end = after[right]
            if end < size:
                before[end] = left
                if (rule := rules.get((ids[left], ids[end]))) is not None:
                    heapq.heappush(queue, (rule[0], left))
            start = before[left]
            if start >= 0 and (rule := rules.get((ids[start], ids[left]))) is not None:
                heapq.heappush(queue, (rule[0], start))
        return [i for i in ids if i >= 0]


def compile_words(entries: Iterable[tuple[bytes, Sequence[int]]]) -> bytes:
    """The transducer of distinct, non-empty (word, ids) entries as an Arrow file.

    States are frozen from the end of each word backwards; one whose arcs equal
    those of an earlier state is that state.  An arc's number is how many words
    leave its state by smaller bytes.
    """
    entries = sorted((word + bytes([END]), ids) for word, ids in entries)
    known: dict[tuple[tuple[int, int], ...], int] = {(): 0}
    below = [1]
    keys, targets, skipped = [], [], []

    def freeze(arcs: list[tuple[int, int]]) -> int:
        state = known.setdefault(tuple(arcs), len(known))
        if state == len(below):
            smaller = 0
            for byte, target in arcs:
                keys.append(state << 8 | byte)
                targets.append(target)
                skipped.append(smaller)
                smaller += below[target]
            below.append(smaller)
        return state

    path: list[list[tuple[int, int]]] = [[]]
    previous = b""
    for word in [*(w for w, _ in entries), b""]:
        shared = next((n for n, (a, b) in enumerate(zip(previous, word)) if a != b), min(len(previous), len(word)))
        for at in range(len(previous), shared, -1):
            path[at - 1].append((previous[at - 1], freeze(path.pop())))
        path += [[] for _ in range(shared, len(word))]
        previous = word
    root = freeze(path[0])
    lengths = [len(ids) for _, ids in entries]
    columns = {
        "keys": keys, "targets": targets, "skipped": skipped, "root": [root],
        "starts": np.cumsum([0, *lengths]), "ids": [i for _, ids in entries for i in ids],
    }
    table = pa.table({name: pa.array([np.asarray(values, np.int64)], pa.list_(pa.int64())) for name, values in columns.items()})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as file:
        file.write_table(table)
    return sink.getvalue().to_pybytes()


class Lexicon:
    """A compiled transducer, mapped into memory."""

    def __init__(self, path: str):
        table = pa.ipc.open_file(pa.memory_map(path)).read_all()
        for name in table.column_names:
            setattr(self, name, table.column(name).chunk(0).flatten().to_numpy())

    def find(self, words: pa.Array) -> np.ndarray:
        """Each word's place in the lexicon, or -1; all words take one step at a time."""
        data, offsets = text_bytes(words)
        place = np.zeros(len(words), np.int64)
        if not len(self.keys):
            return place - 1
        state = np.full(len(words), self.root[0])
        at, ends, going = offsets[:-1].copy(), offsets[1:], np.arange(len(words))
        while len(going):
            here = at[going]
            closed = here == ends[going]
            byte = np.where(closed, END, data[np.minimum(here, len(data) - 1)])
            key = state[going] << 8 | byte
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[arc] == key
            place[going[~hit]] = -1
            place[going[hit]] += self.skipped[arc[hit]]
            state[going[hit]] = self.targets[arc[hit]]
            at[going] += 1
            going = going[hit & ~closed]
        return place


def frequent_words(docs: DataFrame, limit: int = LEXICON_WORDS) -> DataFrame:
    """(word, n): the words that occur most often in all of ``docs``, ties by word."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+|[^\s\p{L}\p{N}]+"), 0)
    counts = docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where("n > 1").orderBy(F.desc("n"), "word").limit(limit)


@functools.lru_cache(maxsize=2)
def _merges(tokenizer_file: str) -> WordMerges:
    return WordMerges(tokenizer_file)


@functools.lru_cache(maxsize=2)
def _lexicon(name: str) -> Lexicon:
    return Lexicon(SparkFiles.get(name))


def share_lexicon(words: DataFrame, tokenizer_file: str) -> str:
    """Compile a bounded table of distinct words and have Spark copy the file to all executors.

    Returns the file's name there.  The original lies in the session's shared folder.
    """
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = _merges(tokenizer_file)
        for batch in batches:
            ids = [rules.merge(w) for w in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(ids, pa.list_(pa.int64()))], names=["word", "ids"])

    entries = words.select("word").mapInArrow(merge, "word string, ids array<bigint>").toArrow()
    ids = entries.column("ids").to_pylist()
    data = compile_words(zip((w.encode() for w in entries.column("word").to_pylist()), ids, strict=True))
    name = f"lexicon-{uuid.uuid4().hex}.arrow"
    spark = words.sparkSession
    path = f"{fresh_folder(spark, 'lexicon')}/{name}"
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, False)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
    spark.sparkContext.addFile(path)
    return name


def _joined(spelled: pa.Array, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of each document's pieces with a space between them."""
    data, ends = text_bytes(spelled.take(pa.array(ids)))
    offsets = ends[np.concatenate([[0], np.cumsum(counts)])]
    closing = offsets[1:][np.diff(offsets) > 0] - 1
    return np.delete(data, closing), offsets - np.searchsorted(closing, offsets)


def _column(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def _text_runs(batch: pa.RecordBatch) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive rows with at most ``RUN_CHARS`` bytes of text, or one row."""
    offsets = text_bytes(batch.column("text"))[1]
    first = 0
    while first < batch.num_rows:
        last = max(int(np.searchsorted(offsets, offsets[first] + RUN_CHARS, side="right")) - 1, first + 1)
        yield first, last
        first = last


def encode_words(docs: DataFrame, tokenizer_file: str, lexicon: str) -> DataFrame:
    """(doc_id, ids, decoded) for every row of ``docs`` (doc_id, text).

    ``lexicon`` comes from :func:`share_lexicon`.  ``ids`` are little-endian
    unsigned 32-bit integers, without begin and end ids; ``decoded`` has the
    pieces with a space between them, as the library decodes a file that names
    no decoder.  A null text counts as empty and has no ids.  Every row is
    encoded by itself, repeated rows included.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules, known = _merges(tokenizer_file), _lexicon(lexicon)
        for batch in batches:
            for first, last in _text_runs(batch):
                found = [rules.words(t) for t in batch.column("text").slice(first, last - first).to_pylist()]
                words = pa.array(itertools.chain.from_iterable(found), pa.large_string()).dictionary_encode()
                place = known.find(words.dictionary)
                new = [rules.merged(words.dictionary[i].as_py()) for i in np.flatnonzero(place < 0)]
                starts, lengths = known.starts[place], known.starts[place + 1] - known.starts[place]
                lengths[place < 0] = sizes = np.fromiter(map(len, new), np.int64, len(new))
                starts[place < 0] = len(known.ids) + np.cumsum(sizes) - sizes
                flat = np.concatenate([known.ids, np.fromiter(itertools.chain.from_iterable(new), np.int64, int(sizes.sum()))])
                index = words.indices.to_numpy()
                ids = spread(flat.astype("<u4"), starts[index], lengths[index])
                upto = np.concatenate([[0], np.cumsum(lengths[index])])[np.cumsum([0, *map(len, found)])]
                text, places = _joined(rules.spelled, ids, np.diff(upto))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, last - first),
                        _column(ids.view(np.uint8), upto * 4, pa.binary()), _column(text, places, pa.string()),
                    ],
                    names=["doc_id", "ids", "decoded"],
                )

    return docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        encode, "doc_id bigint, ids binary, decoded string"
    )
