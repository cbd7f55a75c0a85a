"""Removal of repeated byte strings against a plain search over all positions."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pytest

from cohortlens.llm.repeats import SAMPLES, compare_neighbours, difference_cover, name_batch, remove_repeats, told_names


def plain_removal(texts, length):
    found = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    kept = []
    for t in texts:
        gone = set()
        for i in range(len(t) - length + 1):
            if found[t[i : i + length]] > 1:
                gone.update(range(i, i + length))
        kept.append(bytes(c for i, c in enumerate(t) if i not in gone))
    return kept


@pytest.mark.parametrize("length", [1, 13, 14, 26, 100, 400, 1000])
def test_the_cover_has_every_difference(length):
    period, cover = difference_cover(length)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert period <= max(1, length // 2)


@pytest.mark.parametrize("length,chunk_bytes", [(20, 300), (40, 1 << 20), (3, 200)])
def test_equals_a_plain_search(spark, length, chunk_bytes):
    rnd = random.Random(length)
    words = ["ab", "é", "cde", " ", "\n", "xyz", "q", "0123"]
    make = lambda n: "".join(rnd.choice(words) for _ in range(n))
    shared = [make(30) for _ in range(4)]
    texts = [make(rnd.randrange(40)) + rnd.choice(shared)[rnd.randrange(20) :] + make(rnd.randrange(40)) for _ in range(60)]
    # Runs of one letter, exact copies, one-byte, empty and null texts.
    texts += ["a" * 90, "b" * (length + 1), "b" * length, texts[0], texts[0], texts[1], "z", "", "", None]
    rows = [(i, t, "other") for i, t in enumerate(texts)] + [(None, texts[5], "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, chunk string")
    found = {r["doc_id"]: r for r in remove_repeats(docs, length, chunk_bytes).collect()}
    plain = [(r[1] or "").encode() for r in rows]
    for (doc_id, _, _), text, kept in zip(rows, plain, plain_removal(plain, length), strict=True):
        got = found[doc_id]
        assert (bytes(got["kept"]), got["n_bytes"]) == (kept, len(text)), doc_id
        assert b"".join(text[a:b] for a, b in zip([0] + [s["end"] for s in got["spans"]], [s["begin"] for s in got["spans"]] + [len(text)], strict=True)) == kept
    assert len(found) == len(rows)


def test_an_empty_table_gives_no_rows(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_names_that_only_look_equal_when_cut_short_are_answered():
    one, two, twice = 5, (1 << 32) + 5, (2 << 32) + 5
    for own in ([one, two], [one, twice, twice], [one, two, twice, twice]):
        batches = [name_batch(chunk, np.array(names, np.uint64), 1, SAMPLES) for chunk, names in enumerate([own, [one, 9]])]
        replies = compare_neighbours(pa.Table.from_batches(batches))
        assert told_names(replies.filter(pa.compute.equal(replies["chunk"], 0)), SAMPLES).tolist() == [5]
