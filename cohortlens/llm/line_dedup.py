"""Removal of passages that occurred before, anywhere in the collection.

Three consecutive lines make a window, and so do one or two lines of more than
50 words; windows overlap.  The first place of a window, by doc_id and line,
stays; its lines go at every later place.  Overlapping windows that repeat cover
a longer run, which goes as a whole, while a short line that many texts share
stays where it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINES = 3
WORDS = 50
#: More than ``WORDS`` words.  Nothing is tried twice, so long lines take no longer than their first words.
LONG = rf"^\s*+(?:\S++\s++){{{WORDS}}}\S"


def _windows(size: int) -> Column:
    """The windows of ``size`` lines of ``lines``, and null where a run of lines makes none."""

    def window(i: Column) -> Column:
        run = [F.get("lines", i + k) for k in range(size)]
        counts = F.concat_ws("\n", *run).rlike(r"\S" if size == LINES else LONG)
        names = F.struct(*[F.xxhash64(*run, F.lit(seed)).alias(f"h{seed}") for seed in (0, 1)])
        return F.when((i + size <= F.size("lines")) & counts, F.struct(i.alias("line"), F.lit(size).alias("size"), names.alias("window")))

    return F.transform(F.sequence(F.lit(0), F.size("lines") - 1), window)


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (with doc_id and text) with repeated passages cut out of ``text``.

    All columns stay, and ``n_removed`` counts the lines taken out.  Windows of
    blank lines don't count.  Words are what white space separates.  Null texts
    are left as they are, and so are all rows.  Rows that share doc_id and text
    count as one document.  Null doc_ids come first.
    """
    lines = F.split("text", "\n")
    name = F.xxhash64("doc_id", "text")
    windows = (
        docs.where(F.col("text").isNotNull())
        .select(F.col("doc_id").cast("bigint").alias("doc_id"), name.alias("name"), lines.alias("lines"))
        # The outer form keeps conditions on the windows from being checked line by line.
        .select("doc_id", "name", F.explode_outer(F.array_compact(F.flatten(F.array(*[_windows(n) for n in range(1, LINES + 1)])))).alias("at"))
        .where(F.col("at").isNotNull())
        .select("doc_id", "name", "at.*")
    )
    place = F.struct(F.col("doc_id"), F.col("name"), F.col("line"))
    first = windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last")).where(~F.col("first").eqNullSafe(F.col("last")))
    later = (
        windows.join(first.select("window", "first"), "window")
        .where(~place.eqNullSafe(F.col("first")))
        .groupBy(F.col("name").alias("cut_name")).agg(F.collect_set(F.struct("line", "size")).alias("cut_lines"))
    )
    covered = F.flatten(F.transform("cut_lines", lambda w: F.sequence(w["line"], w["line"] + w["size"] - 1)))
    kept = F.array_except(F.sequence(F.lit(0), F.size("cut_all") - 1), F.col("cut_at"))
    joined = (
        docs.withColumn("cut_key", name).join(later, F.col("cut_key") == F.col("cut_name"), "left")
        .withColumn("cut_all", F.when(F.col("cut_lines").isNotNull(), lines))
        .withColumn("cut_at", F.array_distinct(covered))
        .withColumn("cut_kept", kept)
    )
    text = F.when(F.col("cut_lines").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform("cut_kept", lambda i: F.get("cut_all", i)), "\n")
    )
    return joined.select(
        *[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns],
        F.coalesce(F.size("cut_all") - F.size("cut_kept"), F.lit(0)).cast("bigint").alias("n_removed"),
    )
