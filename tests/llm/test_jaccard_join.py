"""The similarity join against a comparison of all pairs."""

import random
import re

import pytest

from cohortlens.llm import jaccard_join


def ngram_set(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(found) < words:
        return {tuple(found)} if found else set()
    return {tuple(found[i : i + words]) for i in range(len(found) - words + 1)}


def all_pairs(rows, words, percent):
    sets = [ngram_set(text, words) for _, text in rows]
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                group[max(top(i), top(j))] = min(top(i), top(j))
    members = {}
    for i, (doc_id, _) in enumerate(rows):
        members.setdefault(top(i), []).append(doc_id)
    return [(doc_id, len(sets[i]), min(members[top(i)])) for i, (doc_id, _) in enumerate(rows)]


@pytest.mark.parametrize("words,percent,chunk_bytes,tile", [(3, 90, 2000, 1_000_000), (5, 80, 1 << 20, 2000), (1, 60, 5000, 500)])
def test_equals_all_pairs(spark, monkeypatch, words, percent, chunk_bytes, tile):
    monkeypatch.setattr(jaccard_join, "TILE_NGRAMS", tile)
    rnd = random.Random(words)
    word = lambda: "".join(rnd.choice("abcdeé") for _ in range(rnd.randrange(1, 4)))
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rnd.choice([2, 12, 40, 120]))]
        for _ in range(rnd.randrange(1, 14)):
            changed = list(base)
            for _ in range(rnd.randrange(4)):
                changed[rnd.randrange(len(changed))] = word()
            texts.append(rnd.choice([" ", "\n", " \t"]).join(changed))
    texts += [texts[0], texts[0].upper(), texts[3] + " ", "", "  \n", None, "one", "ONE", "one two", "É", "é", "x y"]
    rows = list(enumerate(texts, start=5))
    rnd.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, keys int")
    found = sorted(tuple(r) for r in jaccard_join.link_similar(docs, words, percent, chunk_bytes).collect())
    assert found == sorted(all_pairs(rows, words, percent))


def test_an_empty_table_gives_no_rows(spark):
    assert jaccard_join.link_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0
