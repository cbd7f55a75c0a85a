"""Arranged texts against plain slicing, and back again."""

import hashlib

import pytest

from cohortlens.llm import fill_middle as fim


def test_pieces_split_and_keep_the_text():
    table = fim.PieceTable.of("añ😀d")
    for at in (2, 0, 4, 3, 3):
        table.cut(at)
    assert table.text() == "añ😀d" and len(table.pieces) == 6
    assert table.sha256() == hashlib.sha256("añ😀d".encode()).hexdigest()
    with pytest.raises(IndexError):
        table.cut(5)


@pytest.mark.parametrize("form", [fim.PSM, fim.SPM])
def test_every_pair_of_cuts_is_undone(form):
    text = "<añ😀>"
    for first in range(len(text) + 1):
        for second in range(first, len(text) + 1):
            prefix, middle, suffix = text[:first], text[first:second], text[second:]
            output = fim.arrange(text, first, second, form).text()
            assert output == (f"<P>{prefix}<S>{suffix}<M>{middle}" if form == fim.PSM else f"<S>{suffix}<P>{prefix}<M>{middle}")
            assert fim.restore(output, form).text() == text


def test_documents(spark):
    texts = {i: "中é a" * (i % 9) for i in range(400)} | {400: None, 401: "a <S> b", 402: "<M>", 403: "x" * 3_000_000}
    rows = [(i, t, "clash") for i, t in texts.items()] + [(None, "no id", "clash"), (7, texts[7], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    found = fim.restore_texts(fim.fill_in_middle(docs)).collect()
    assert len(found) == len(rows)
    assert {r["form"] for r in found} == {"psm", "spm", "plain"}
    for r in found:
        text = "no id" if r["doc_id"] is None else texts[r["doc_id"]] or ""
        assert r["text"] == text and r["n"] == len(text)
        assert r["restored_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert r["output_sha256"] == hashlib.sha256(r["output"].encode()).hexdigest()
        if r["form"] == "plain":
            assert r["output"] == text and r["prefix_chars"] is None
        else:
            assert text and not any(mark in text for mark in fim.SENTINELS)
    assert fim.restore_texts(fim.fill_in_middle(docs.limit(0))).count() == 0
