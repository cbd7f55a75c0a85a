"""Word ids against the tokenizers library, and the transducer against a dictionary."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from cohortlens.llm import word_lexicon as lexicon


def test_transducer_finds_exactly_its_words_and_shares_endings(tmp_path):
    rnd = random.Random(3)
    words = sorted({bytes(rnd.choice(b"abc") for _ in range(rnd.randrange(1, 9))) for _ in range(2_000)})
    kept = {w: [n, n % 7] for n, w in enumerate(words) if n % 3}
    for entries in (kept, {b"walking": [1], b"talking": [2, 3]}, {}):
        (tmp_path / "words").write_bytes(lexicon.compile_words(entries.items()))
        found = lexicon.Lexicon(str(tmp_path / "words"))
        asked = [*words, b"", b"walking", b"talking", b"alking", "é".encode()]
        for word, place in zip(asked, found.find(pa.array(asked, pa.large_binary())), strict=True):
            ids = found.ids[found.starts[place] : found.starts[place + 1]].tolist() if place >= 0 else None
            assert ids == entries.get(word)
        if len(entries) == 2:
            assert len(found.keys) == 9  # two first letters, then one path


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
@pytest.mark.parametrize("limit", [0, 300])
def test_ids_and_text_equal_the_library(spark, limit):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, rnd = Tokenizer.from_file(path), random.Random(1)
    parts = [*"abthe  \n\t.,'s1!#éüßİΣ中　😀\x00\r\u0085​²Ⅷ", "'ll", "''s", "the", "World's", "<|endoftext|>", "<|", "՘", "é", "Ᲊ"]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randrange(40))) for _ in range(600)]
    texts += ["", " ", None, "-" * 5_000, "ab" * 3_000, "the cat " * 2_000, "the cat"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    shared = lexicon.share_lexicon(lexicon.frequent_words(docs, limit), path)
    rows = lexicon.encode_words(docs, path, shared).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == want
        assert row["decoded"] == library.decode(want, skip_special_tokens=False)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert lexicon.encode_words(docs, path, lexicon.share_lexicon(lexicon.frequent_words(docs), path)).count() == 0
