"""Token ids and piece counts against the tokenizer libraries and a plain longest match."""

import itertools
import json
import os
import random

import numpy as np
import pytest

from cohortlens.llm import piece_codec, token_store
from cohortlens.llm.piece_counts import LongestMatch, count_pieces

needs_files = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def odd_texts():
    rnd = random.Random(1)
    parts = [*"abthe  \n\t.,'s1!#éüß中　😀▁\x00\r", "  ", "the", "<s>", "<0x41>", " " * 20, "\u0085"]
    return ["".join(rnd.choice(parts) for _ in range(rnd.randrange(40))) for _ in range(400)] + ["", " ", "▁", "a\n", None]


@needs_files
def test_stored_ids_equal_the_library(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = odd_texts()
    token_store.write_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), f"file://{tmp_path}/store", path)
    tokenizer, start = token_store.ByteTokenizer(path).tokenizer, 0
    rows = token_store.read_tokens(spark, f"file://{tmp_path}/store").orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, want)
        start += len(want)


@needs_files
def test_pieces_equal_the_library(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, texts = sentencepiece.SentencePieceProcessor(model_file=path), odd_texts()
    rows = piece_codec.encode_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    for row in rows:
        want = library.encode(texts[row["doc_id"]] or "", add_bos=True, add_eos=True)
        assert (np.frombuffer(row["ids"], "<u4").tolist(), row["decoded"]) == (want, library.decode(want))
    assert len(rows) == len(texts)


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_planes_give_the_ids_back(plane_bits):
    for size in (0, 1, 99, 100, 257):
        ids = np.random.default_rng(size).integers(0, 1 << 32, size, np.uint32)
        assert (token_store.from_planes(token_store.to_planes(ids, 100, plane_bits), size, 100, plane_bits) == ids).all()


def test_counts_equal_a_plain_longest_match():
    pieces = [b"a", b"ab", b"abcd", b"bc", b"cd", b"d", b"dab"]
    match = LongestMatch(pieces)
    for word in (bytes(w) for n in range(1, 7) for w in itertools.product(b"abcd", repeat=n)):
        at = count = 0
        while at < len(word):
            size = max((len(p) for p in pieces if word.startswith(p, at)), default=0)
            at, count = (at + size, count + 1) if size else (len(word), 1)
        assert match.count(word) == count


def test_counts_of_more_words_than_are_remembered(spark, tmp_path):
    vocab = {f"{digit}{end}": 0 for digit in range(10) for end in ("", "</w>")}
    (tmp_path / "digits.json").write_text(json.dumps({"model": {"end_of_word_suffix": "</w>", "vocab": vocab}}))
    each = 200_000  # half of them also in the next text
    texts = spark.range(12, numPartitions=1).selectExpr(
        "id doc_id", f"array_join(transform(sequence(1, {each}), n -> string(1000000 + id * {each // 2} + n)), ' ') text"
    )
    rows = count_pieces(texts, str(tmp_path / "digits.json")).collect()
    assert sorted(tuple(r) for r in rows) == [(n, each, 7 * each) for n in range(12)]
