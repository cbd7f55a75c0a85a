"""Lesson suggestions from members who take similar lessons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.plans.report import BROADCAST_ROW_LIMIT, broadcast_if_small

SUGGESTIONS = 5
# Lessons whose scores are added up side by side in one row.
BLOCK = 16


def lesson_likeness(taken: DataFrame) -> DataFrame:
    """(content, other, likeness) of lessons that some member has both of, in both orders.

    ``taken`` has distinct (email_key, content) rows.  Likeness is the number of
    members with both, over the root of the product of the numbers with each;
    that of a lesson to itself is 1.
    """
    takers = taken.groupBy("content").agg(F.count(F.lit(1)).alias("takers"))
    other = taken.select("email_key", F.col("content").alias("other"))
    # A member has at most one row per lesson of the catalogue, and pairs are
    # added up where they arise.
    both = taken.join(other, "email_key").where(F.col("content") <= F.col("other")).groupBy("content", "other").agg(
        F.count(F.lit(1)).alias("both")
    )
    sized = both.join(takers, "content").join(
        takers.select(F.col("content").alias("other"), F.col("takers").alias("other_takers")), "other"
    )
    likeness = F.col("both") / F.sqrt(F.col("takers") * F.col("other_takers"))
    orders = F.array_distinct(F.array(F.struct("content", "other"), F.struct(F.col("other").alias("content"), F.col("content").alias("other"))))
    return sized.select(F.inline(orders), likeness.alias("likeness"))


def _likeness_blocks(likeness: DataFrame, numbers: DataFrame) -> DataFrame:
    """(content, block, s0, s1, …): per lesson its likeness to the others, BLOCK of them in a row.

    A lesson's likeness to itself becomes minus infinity, which no sum makes up for.
    """
    value = F.when(F.col("content") == F.col("other"), float("-inf")).otherwise(F.col("likeness"))
    cells = likeness.join(numbers.withColumnRenamed("content", "other"), "other").select(
        "content", F.floor(F.col("number") / BLOCK).alias("block"), (F.col("number") % BLOCK).alias("place"), value.alias("value")
    )
    return cells.groupBy("content", "block").agg(
        *[F.coalesce(F.sum(F.when(F.col("place") == n, F.col("value"))), F.lit(0.0)).alias(f"s{n}") for n in range(BLOCK)]
    )


def lesson_recommendations(taken: DataFrame, likeness: DataFrame, count: int = SUGGESTIONS) -> DataFrame:
    """(email_key, rank, content, score): each member's best lessons that they lack.

    A lesson scores the sum of its likeness to the member's lessons, to six
    decimals; ties go to the smaller title, and lessons that score 0 are left out.
    ``likeness`` is read twice.
    """
    # The window has one row per lesson of the catalogue.
    numbers = broadcast_if_small(likeness.select(F.col("other").alias("content")).distinct().withColumn(
        "number", F.row_number().over(Window.orderBy("content")) - 1
    ))
    blocks = broadcast_if_small(_likeness_blocks(likeness, numbers), BROADCAST_ROW_LIMIT // BLOCK)
    # All steps work on one member at a time, so their rows are shuffled once.  The
    # number of partitions is given, since each row grows to many before the sums.
    own = taken.repartition(int(taken.sparkSession.conf.get("spark.sql.shuffle.partitions")), "email_key")
    totals = own.join(blocks, "content").groupBy("email_key", "block").agg(
        *[F.round(F.sum(f"s{n}"), 6).alias(f"s{n}") for n in range(BLOCK)]
    )
    # Only the best of a block can be among the best of all; larger is better, so numbers are negated.
    scores = [
        F.when(F.col(f"s{n}") > 0, F.struct(F.col(f"s{n}").alias("score"), (-F.col("block") * BLOCK - n).alias("place")))
        for n in range(BLOCK)
    ]
    best = totals.select("email_key", F.explode(F.slice(F.sort_array(F.array(*scores), asc=False), 1, count)).alias("best"))
    order = Window.partitionBy("email_key").orderBy(F.desc("best"))
    ranked = best.where(F.col("best").isNotNull()).withColumn("rank", F.row_number().over(order).cast("bigint"))
    return ranked.where(F.col("rank") <= count).select("email_key", "rank", "best.score", (-F.col("best.place")).alias("number")).join(
        numbers, "number"
    ).select("email_key", "rank", "content", "score")
