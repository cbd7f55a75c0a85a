"""Quality votes, line removal, site classifier and benchmark search on small made-up texts."""

import re
from collections import Counter

from cohortlens.llm import decontaminate, line_dedup, quality_rules, site_quality


def figures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def test_quality_figures_equal_a_plain_count(spark):
    texts = [None, "", " \n\x0b", "é ü x", "a b c d e a b c d e", "x " * 30, "one\ntwo\none\n\n \ntwo", "#* $5 | <b>", " ".join(map(str, range(40))) + "\x0c1 2 3 4 5"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "a", 1)], "doc_id long, text string, n_words int")
    rows = {r["doc_id"]: r for r in quality_rules.judge_quality(docs).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == figures(text), text
        assert r["base_failed"] == (r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])
    assert len(rows) == len(texts) + 1


def test_later_runs_of_lines_go(spark):
    run = "first\nsecond\nthird\nfourth"
    rows = [(1, f"intro\n{run}\nend"), (2, f"{run}\nother"), (3, "second\nthird"), (4, None), (5, "\n\n\n\n"), (6, "\n\n\n\n"), (7, f"{run}\n{run}"), (8, "")]
    found = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {
        1: (rows[0][1], 0), 2: ("other", 4), 3: ("second\nthird", 0), 4: (None, 0), 5: ("\n" * 4, 0), 6: ("\n" * 4, 0),
        # The seam of the doubled run is new and stays, but lines in repeated windows go.
        7: ("", 8), 8: ("", 0),
    }


def test_long_passages_of_one_or_two_lines_go(spark):
    # Made-up texts of numbered words.
    def words(start, n):
        return " ".join(f"w{i}" for i in range(start, start + n))

    long, half, rest, short = words(0, 51), words(100, 30), words(200, 21), words(300, 50)
    rows = [
        (1, f"a\n{long}\nb\n{half}\n{rest}\nc\n{short}\nd"), (2, f"e\n{long}\nf"), (3, f"{long}\ng"), (4, f"h\n{long}"), (5, long),
        (6, f"i\n{half}\n{rest}\nj"), (7, f"{half}\n{rest}"), (8, f"k\n{half}\nl"), (9, f"m\n{short}\nn"), (10, short), (11, f"o\n{long}\np\n{long}"),
    ]
    found = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {
        1: (rows[0][1], 0), 2: ("e\nf", 1), 3: ("g", 1), 4: ("h", 1), 5: ("", 1), 6: ("i\nj", 2), 7: ("", 2),
        8: (rows[7][1], 0), 9: (rows[8][1], 0), 10: (short, 0), 11: ("o\np", 2),
    }


def test_words_and_sites_tell_bad_documents(spark):
    good, bad = "plain words about the weather today", "buy cheap pills now today"
    docs = spark.createDataFrame([(i, bad if i % 4 == 0 else good, "a" if i % 2 else None, "en") for i in range(80)] + [(90, None, "a", None)], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0), 0) for i in range(0, 80)] + [(None, 1, None)], "doc_id long, quality int, toxic int")
    words = site_quality.learn_words(docs, labels)
    assert words["pills"] > 0 > words["weather"] and "today" not in words
    kept = {r["doc_id"]: r["kept"] for r in site_quality.classify_quality(docs, words).collect()}
    assert kept == {i: i % 4 != 0 for i in range(80)} | {90: True}
    assert site_quality.classify_quality(docs.limit(0), {}).count() == 0


def test_items_are_found_where_they_are(spark):
    item = "The quick brown fox jumps over the lazy dog near the old river bank at noon"
    other = "Seven wise owls read long books in a quiet tower while rain falls on green hills"
    benchmark = spark.createDataFrame([(1, item), (2, other), (3, item), (4, None), (5, "too short")], "item_id long, text string")
    docs = spark.createDataFrame(
        [(10, f"some words\n{item.upper()} and more"), (11, other), (12, "nothing of the kind is to be found in here"), (13, None), (14, "too short"),
         (15, "the quick brown fox jumps high above all the other animals of the dark forest")], "doc_id long, text string",
    )
    found = sorted((r["doc_id"], r["item_id"], r["first_word"], r["n_words"]) for r in decontaminate.find_items(docs, benchmark).collect())
    assert found == [(10, 1, 2, 16), (10, 3, 2, 16), (11, 2, 0, 16)]
