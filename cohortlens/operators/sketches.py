"""Fast estimates for the dashboard between full runs.

Distinct users per company come from theta sketches, which are exact while a
group holds fewer distinct values than the sketch's nominal size and have a
relative standard error of about ``1/sqrt(2**lg_nom_entries)`` beyond it.
Progress quantiles use Spark's Greenwald-Khanna ``percentile_approx``.  Both
aggregate partially on the map side, so hot groups never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.numbers import progress_value

# 2**14 nominal entries: exact below 16,384 distinct values, about 0.8%
# relative standard error above.
THETA_LG_NOM_ENTRIES = 14
# Rank error of percentile_approx is at most n / accuracy.
QUANTILE_ACCURACY = 1000
HEAVY_HITTER_SHARE = 0.01


def approx_users_by_company(in_scope: DataFrame) -> DataFrame:
    """Per company: exact rows and a theta-sketch estimate of distinct users."""
    sketch = F.theta_sketch_agg(F.col("email_key"), THETA_LG_NOM_ENTRIES)
    return (
        in_scope.where(F.col("company") != F.lit(""))
        .groupBy("company")
        .agg(
            F.count(F.lit(1)).alias("total"), sketch.alias("sketch"),
            # Sketches leave empty texts out.
            F.coalesce(F.max((F.col("email_key") == "").cast("int")), F.lit(0)).alias("blank"),
        )
        .select(
            "company",
            "total",
            (F.theta_sketch_estimate("sketch") + F.col("blank")).cast("double").alias("users"),
        )
    )


def progress_quantiles(in_scope: DataFrame) -> DataFrame:
    """Per content: parsed progress count, approximate median and 90th percentile."""
    value = progress_value(F.col("progress"))
    parsed = in_scope.where(F.col("content").isNotNull()).select(
        "content", value.alias("value")
    ).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        parsed.groupBy("content")
        .agg(F.count(F.lit(1)).alias("parsed"), q.alias("q"))
        .select(
            "content",
            "parsed",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
        )
    )


def frequent_contents(in_scope: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Contents taking at least ``share`` of in-scope lessons with non-null content.

    Counting is a hash aggregate with map-side combining, which already
    reduces each task to one counter per content it saw; the counts it
    reports are exact, which meets any under-estimate bound.
    """
    rows = in_scope.where(F.col("content").isNotNull())
    counts = rows.groupBy("content").agg(F.count(F.lit(1)).alias("lessons"))
    total = rows.agg(F.count(F.lit(1)).alias("n"))
    return (
        counts.join(F.broadcast(total), how="inner")
        .where(F.col("lessons") >= F.lit(share) * F.col("n"))
        .select(
            "content",
            "lessons",
            (F.col("lessons") / F.col("n")).alias("share"),
        )
    )
