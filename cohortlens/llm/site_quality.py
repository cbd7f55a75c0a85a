"""A quality classifier that knows the company a document keeps.

Words tell most about a document, but short or odd ones leave doubt, and then
it matters how good the rest of its site is.  Evidence from the text is
combined with the share of bad documents in the same section of the same site.
These shares are estimated from the evidence itself, and sparse sections are
drawn to their site's share, sparse sites to the share of the collection.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

#: Bounds of what is learned: labelled documents read, and words kept.
TRAINING_ROWS = 20_000
TRAINING_WORDS = 20_000
#: A word counts if so many labelled documents have it and it tells so much.
MIN_DOCUMENTS = 10
MIN_EVIDENCE = 2.0
#: Documents that the share one level up is worth.
SHRINKAGE = 50.0


def traits(text: str | None) -> set[str]:
    """The distinct words of a text, and marks for its make-up."""
    words = (text or "").split()
    found = set(words)
    if words:
        found.add(f"\0distinct {10 * len(found) // len(words)}" if len(words) >= 20 else "\0short")
        found.add(f"\0capitals {10 * sum(map(str.isupper, words)) // len(words)}")
        found.add(f"\0letters {10 * sum(map(str.isalpha, words)) // len(words)}")
    return found


def learn_words(docs: DataFrame, labels: DataFrame, bad: str = "quality = 0 or toxic = 1") -> dict[str, float]:
    """Log-odds for bad documents of each telling word.

    Fitted on at most about ``TRAINING_ROWS`` labelled documents, chosen by a
    hash of their id.  Labels for which ``bad`` is null don't count.
    """
    marked = labels.select("doc_id", F.expr(f"cast({bad} as int)").alias("bad")).where("doc_id is not null and bad is not null").dropDuplicates(["doc_id"])
    share = TRAINING_ROWS / max(1, marked.count())
    sample = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(min(1, share) * 1_000_000))
    known = docs.select("doc_id", "text").join(sample, "doc_id")

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"word": [list(traits(t)) for t in frame["text"]], "bad": frame["bad"]})

    words = known.select("text", "bad").mapInPandas(split, "word array<string>, bad int")
    size = known.agg(F.sum("bad").alias("bad"), F.count(F.lit(1)).alias("n")).first()
    if not size["n"] or size["bad"] in (0, size["n"]):
        return {}
    # Half a document is added to each count, so that no word is proof.
    odds = F.log((F.col("b") + 0.5) / (size["bad"] + 1)) - F.log((F.col("n") - F.col("b") + 0.5) / (size["n"] - size["bad"] + 1))
    top = (
        words.select(F.explode("word").alias("word"), "bad").groupBy("word").agg(F.sum("bad").alias("b"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= MIN_DOCUMENTS).withColumn("odds", odds).where(F.abs("odds") >= MIN_EVIDENCE)
        .orderBy(F.abs("odds").desc(), "word").limit(TRAINING_WORDS)
    )
    return {r["word"]: r["odds"] for r in top.collect()}


def classify_quality(docs: DataFrame, words: dict[str, float], host: str = "source", path: str = "lang") -> DataFrame:
    """``docs`` with evidence, site_share, bad_probability and kept; all rows stay.

    ``host`` and ``path`` name the columns of a document's site and section;
    null is a site or section of its own.  A text without telling words, null
    and empty ones too, has no evidence and goes by its site.
    """
    known = frozenset(words)

    @F.pandas_udf(DoubleType())
    def evidence(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: float(sum(words[w] for w in traits(t) & known)), na_action=None)

    def chance(log_odds):
        return 1 / (1 + F.exp(-log_odds))

    def drawn(bad, n, to):
        return (bad + SHRINKAGE * to) / (n + SHRINKAGE)

    scored = docs.withColumn("evidence", F.greatest(F.lit(-30.0), F.least(F.lit(30.0), evidence("text"))))
    sections = scored.groupBy(F.col(host).alias("site_host"), F.col(path).alias("site_path")).agg(
        F.sum(chance(F.col("evidence") - math.log(4))).alias("bad"), F.count(F.lit(1)).alias("n")
    )
    hosts = sections.groupBy("site_host").agg(F.sum("bad").alias("host_bad"), F.sum("n").alias("host_n"))
    everything = hosts.agg(F.sum("host_bad").alias("bad"), F.sum("host_n").alias("n")).first()
    overall = (everything["bad"] or 0.0) / max(1, everything["n"] or 0)
    named = hosts.select(F.col("site_host").alias("host_name"), drawn(F.col("host_bad"), F.col("host_n"), F.lit(overall)).alias("host_share"))
    shares = sections.join(named, F.col("site_host").eqNullSafe(F.col("host_name"))).select(
        "site_host", "site_path", drawn(F.col("bad"), F.col("n"), F.col("host_share")).alias("site_share")
    )
    joined = scored.join(shares, F.col(host).eqNullSafe(F.col("site_host")) & F.col(path).eqNullSafe(F.col("site_path")), "left")
    probability = chance(F.col("evidence") + F.log(F.col("site_share") / (1 - F.col("site_share"))))
    return joined.withColumn("bad_probability", probability).withColumn("kept", F.col("bad_probability") < 0.5).drop("site_host", "site_path")
