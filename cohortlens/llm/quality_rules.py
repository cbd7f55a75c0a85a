"""Quality rules that vote, weighed by how reliable they turn out to be.

Filters that want every rule passed drop good texts for one odd figure.  Here a
rule votes for a text, against it, or not at all.  Nobody labels anything: the
accuracy of each rule is estimated from how the rules agree with each other
over the whole collection, by expectation-maximisation, and a text is kept if
it is probably good given all votes.  Two base checks come first.

Everything that reads text is a Spark SQL expression.  The estimate needs only
the number of texts with each combination of votes, at most 3 to the power of
the number of rules whatever the size of the collection.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.plans.storage import fresh_folder, write_parquet

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
ROUNDS = 50
WHITE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Each rule's figure, and up to where it speaks for a text and from where against it.
RULES: dict[str, tuple[str, float, float]] = {
    "symbols": ("n_symbols / n_words", 0.05, 0.25),
    "repeated_lines": ("n_dup_lines / n_lines", 0.15, 0.4),
    "repeated_words": ("n_repeat_words / n_words", 0.05, 0.15),
    "long_words": ("word_chars / n_words", 9, 14),
    "capitals": ("n_capitals / word_chars", 0.12, 0.35),
    "same_words": ("1 - n_distinct / n_words", 0.7, 0.9),
}


def _count(text: Column, characters: str) -> Column:
    """How many of the characters of a pattern's class a text has."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("bigint")


def measure(docs: DataFrame) -> DataFrame:
    """Figures of every row of ``docs`` (doc_id, text); null texts have no words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.array_remove(F.split(text, WHITE), "").alias("words"), lines.alias("lines"),
        _count(text, SYMBOLS).alias("n_symbols"), _count(text, "A-Z").alias("n_capitals"),
    )
    words = F.col("words")
    windows = F.when(
        F.size(words) >= WINDOW,
        F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])),
    )
    counted = split.select(
        "doc_id", F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"), "n_symbols", "n_capitals", F.size("words").cast("bigint").alias("n_words"), F.size("lines").cast("bigint").alias("n_lines"),
        F.size(F.array_distinct("words")).cast("bigint").alias("n_distinct"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"), windows.alias("windows"),
    )
    # Only texts that repeat a window need to know where: equal ones end up side by side.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = counted.withColumn(
        "windows", F.when(repeats, F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    )
    near = lambda i: F.get(F.col("windows"), i)["h"]
    again = F.filter("windows", lambda w, i: F.coalesce(near(i - 1) == w["h"], F.lit(False)) | F.coalesce(near(i + 1) == w["h"], F.lit(False)))
    at = placed.withColumn("windows", F.array_sort(F.transform(again, lambda w: w["i"])))
    covered = F.aggregate(
        "windows", F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")),
        lambda a: a["n"],
    )
    return at.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint")).drop("windows")


def votes() -> dict[str, Column]:
    """1 for a text, -1 against it, 0 for no vote (also where the figure can't be had)."""
    found = {}
    for name, (figure, good, bad) in RULES.items():
        safe = F.expr(figure.replace("/ n_words", "/ nullif(n_words, 0)").replace("/ n_lines", "/ nullif(n_lines, 0)").replace("/ word_chars", "/ nullif(word_chars, 0)"))
        found[name] = F.when(safe <= good, 1).when(safe >= bad, -1).otherwise(0)
    return found


def estimate(counts: Sequence[tuple[tuple[int, ...], int]], rules: int) -> tuple[float, list[tuple[float, float]]]:
    """Share of good texts, and each rule's chance to vote for a good and for a bad text.

    ``counts`` has the number of texts with each combination of votes.  The
    estimate starts from the belief that a vote against a text is right.  A rule
    is never taken to prefer bad texts, which keeps the two classes apart.
    """
    belief = [0.05 if -1 in vote else 0.95 for vote, _ in counts]
    share, chances = 0.5, [(0.9, 0.1)] * rules
    for _ in range(ROUNDS):
        total = sum(n for _, n in counts)
        good = sum(b * n for b, (_, n) in zip(belief, counts, strict=True))
        share = (good + 1) / (total + 2)
        chances = []
        for j in range(rules):
            sums = [[1.0, 2.0], [1.0, 2.0]]
            for b, (vote, n) in zip(belief, counts, strict=True):
                if vote[j]:
                    for side, part in ((0, b), (1, 1 - b)):
                        sums[side][0] += part * n * (vote[j] > 0)
                        sums[side][1] += part * n
            chances.append(tuple(sorted((sums[0][0] / sums[0][1], sums[1][0] / sums[1][1]), reverse=True)))
        belief = [1 / (1 + math.exp(-log_odds(share, chances, vote))) for vote, _ in counts]
    return share, chances


def log_odds(share: float, chances: list[tuple[float, float]], vote: Sequence[int]) -> float:
    out = math.log(share / (1 - share))
    for v, (good, bad) in zip(vote, chances, strict=True):
        if v:
            out += math.log(good / bad) if v > 0 else math.log((1 - good) / (1 - bad))
    return max(-500.0, min(500.0, out))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Figures, base_failed, probability and kept for every row of ``docs`` (doc_id, text).

    A text fails the base checks with fewer than ``MIN_WORDS`` words or more
    than ``MAX_REPEAT_PERCENT`` percent of them in repeated five-word windows;
    null and blank texts do.  Repeated rows are judged alike.
    """
    spark = docs.sparkSession
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    measured = write_parquet(
        measure(docs).withColumn("base_failed", failed).withColumns({f"vote_{k}": v for k, v in votes().items()}),
        fresh_folder(spark, "quality_rules"),
    )
    names = [f"vote_{k}" for k in RULES]
    rows = measured.where(~F.col("base_failed")).groupBy(*names).agg(F.count(F.lit(1)).alias("n")).collect()
    share, chances = estimate([(tuple(r[k] for k in names), r["n"]) for r in rows], len(names))
    odds = F.lit(math.log(share / (1 - share)))
    for name, (good, bad) in zip(names, chances, strict=True):
        odds = odds + F.when(F.col(name) > 0, math.log(good / bad)).when(F.col(name) < 0, math.log((1 - good) / (1 - bad))).otherwise(0.0)
    judged = measured.withColumn("probability", 1 / (1 + F.exp(-odds)))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= 0.5))
