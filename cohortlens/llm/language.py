"""Language identification with one Bloom filter for all languages.

A slot of the filter is a mask with one bit per language.  The masks at an
n-gram's slots, and-ed, name every language that has the n-gram, at the price
of a single lookup for any number of languages.  A text's language is the one
with most hits after taking off those that chance alone would give.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.segments import runs, text_bytes

UNKNOWN = "und"
SIZES = (3, 4)
SLOT_BITS = 19
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: Bounds of what is learned: rows per language, and n-grams kept of each.
ROWS_PER_LANGUAGE = 3_000
GRAMS_PER_LANGUAGE = 15_000


def grams(data: np.ndarray, size: int) -> np.ndarray:
    """Each run of ``size`` bytes as one number; all but letters count as spaces."""
    letter = (data >= 97) & (data <= 122) | (data >= 128)
    clean = np.where(letter, data, 32).astype(np.uint32)
    if len(clean) < size:
        return np.zeros(0, np.uint32)
    count = len(clean) - size + 1
    out = clean[:count].copy()
    for k in range(1, size):
        out = (out << np.uint32(8)) | clean[k : k + count]
    return out


def slots(found: np.ndarray, size: int) -> list[np.ndarray]:
    wide = found.astype(np.uint64) * np.uint64(8) + np.uint64(size)
    return [(wide * np.uint64(f)) >> np.uint64(64 - SLOT_BITS) for f in FACTORS]


@dataclass(frozen=True)
class LanguageFilter:
    """The masks, the languages in bit order and each one's false-positive rate."""

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray

    @classmethod
    def build(cls, learned: dict[str, dict[int, list[int]]]) -> LanguageFilter:
        """From the n-grams of each language, by size."""
        languages = sorted(learned)
        if len(languages) > 64:
            raise ValueError("at most 64 languages fit in a mask")
        width = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if np.iinfo(t).bits >= len(languages))
        masks = np.zeros(1 << SLOT_BITS, width)
        for bit, language in enumerate(languages):
            for size, found in learned[language].items():
                for at in slots(np.array(found, np.uint32), size):
                    masks[at] |= width(1 << bit)
        full = np.array([np.mean(masks >> width(bit) & width(1)) for bit in range(len(languages))])
        return cls(languages, masks, full ** len(FACTORS))

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the best language of each text and its share of n-grams (0 to 1)."""
        hits, total = np.zeros((len(self.languages), len(offsets) - 1)), np.zeros(len(offsets) - 1)
        for size in SIZES:
            found = grams(data, size)
            first, second = slots(found, size)
            mask = self.masks[first] & self.masks[second]
            lows, highs = np.minimum(offsets[:-1], len(found)), np.clip(offsets[1:] - size + 1, offsets[:-1], len(found))
            highs = np.maximum(highs, lows)
            total += highs - lows
            for bit in range(len(self.languages)):
                running = np.concatenate([[0], np.cumsum(mask >> mask.dtype.type(bit) & mask.dtype.type(1), dtype=np.int64)])
                hits[bit] += running[highs] - running[lows]
        share = hits / np.maximum(total, 1)
        share = np.clip((share - self.chance[:, None]) / (1 - self.chance[:, None]), 0, 1)
        best = share.argmax(axis=0)
        return best, share[best, np.arange(len(best))]


def _padded(text) -> F.Column:
    return F.concat(F.lit(" "), F.lower(text), F.lit(" "))


def learn_languages(
    examples: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE, grams_per_language: int = GRAMS_PER_LANGUAGE
) -> LanguageFilter:
    """A filter from ``examples`` (text, lang); rows with a null in either don't count.

    It is fitted on a sample: about ``rows_per_language`` texts of each language,
    chosen by a hash of the text, and the ``grams_per_language`` n-grams that
    most of those texts' positions have, for each n-gram size.
    """
    known = examples.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    rows = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not rows:
        return LanguageFilter([], np.zeros(1 << SLOT_BITS, np.uint8), np.zeros(0))
    share = F.create_map(*[F.lit(x) for lang, n in rows.items() for x in (lang, int(min(1, rows_per_language / n) * 1_000_000))])
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            languages = np.array(batch.column("lang").to_pylist(), object)
            for first, last in runs(offsets):
                for language in set(languages[first:last]):
                    own = [data[offsets[i] : offsets[i + 1]] for i in range(first, last) if languages[i] == language]
                    for size in SIZES:
                        found, n = np.unique(grams(np.concatenate(own), size), return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([language] * len(found), pa.string()), pa.array([size] * len(found), pa.int32()), pa.array(found.astype(np.int64)), pa.array(n)],
                            names=["lang", "size", "gram", "n"],
                        )

    counted = (
        sample.select(_padded("text").alias("text"), "lang")
        .mapInArrow(count, "lang string, size int, gram bigint, n bigint")
        .groupBy("lang", "size", "gram").agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("lang", "size").orderBy(F.desc("n"), "gram")
    top = counted.where("n > 1").withColumn("place", F.row_number().over(order)).where(F.col("place") <= grams_per_language)
    learned: dict[str, dict[int, list[int]]] = {language: {size: [] for size in SIZES} for language in rows}
    for r in top.groupBy("lang", "size").agg(F.collect_list("gram").alias("grams")).collect():
        learned[r["lang"]][r["size"]] = r["grams"]
    return LanguageFilter.build(learned)


def predict_language(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``docs`` (doc_id, text) with lang_pred and score, one row for each.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if no language was learned.  Ties go to the first language in
    alphabetical order.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            letters = np.array(batch.column("letters").to_pylist(), bool)
            for first, last in runs(offsets):
                known = letters[first:last]
                if model.languages:
                    best, share = model.predict(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
                    names = np.array(model.languages, object)[best]
                else:
                    known, share = np.zeros(last - first, bool), np.zeros(last - first)
                    names = np.full(last - first, UNKNOWN, object)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, last - first),
                        pa.array(np.where(known, names, UNKNOWN), pa.string()), pa.array(np.where(known, share, 0.0), pa.float64()),
                    ],
                    names=["doc_id", "lang_pred", "score"],
                )

    return docs.select(
        "doc_id", F.coalesce(_padded("text"), F.lit("")).alias("text"),
        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"),
    ).mapInArrow(predict, "doc_id bigint, lang_pred string, score double")
