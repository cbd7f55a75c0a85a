"""Figures for planning follow-up: owners' workload, trends, reach and stale members.

Each takes the enriched tables of the report and aggregates before it shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.cohorts import cohort_pieces
from cohortlens.functions.dates import access_day
from cohortlens.functions.numbers import adoption_pct
from cohortlens.operators.members import adoption_by_owner

STALE_DAYS = 90


def _summed(parts: list[DataFrame], key: str, columns: list[str]) -> DataFrame:
    """Counts of several tables under one key; what a table lacks counts as 0."""
    zero = F.lit(0).cast("bigint")
    rows = [p.select(key, *[F.col(c) if c in p.columns else zero.alias(c) for c in columns]) for p in parts]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.where(F.col(key) != "").groupBy(key).agg(*[F.sum(c).alias(c) for c in columns])


def owner_workload(owners: DataFrame, adoption_base: DataFrame, in_scope: DataFrame) -> DataFrame:
    """Per owner: companies owned, members, those who never signed in, and lessons."""
    count = F.count(F.lit(1))
    return _summed(
        [
            owners.where(F.col("exact_key") != "").groupBy("owner").agg(count.alias("companies")),
            adoption_base.groupBy("owner").agg(count.alias("members"), F.count_if(~F.col("accessed")).alias("never_signed_in")),
            in_scope.groupBy("owner").agg(count.alias("lessons")),
        ],
        "owner", ["companies", "members", "never_signed_in", "lessons"],
    )


def company_trend(in_scope: DataFrame) -> DataFrame:
    """Lessons and members per company and month, and the change from the month before.

    A company that stops shows one month of zeros, unless that month lies after
    the latest of all.  The change is null in a company's first month.
    """
    months = (
        in_scope.where((F.col("company") != "") & (F.col("month") != ""))
        .groupBy("company", F.to_date(F.concat("month", F.lit("-01"))).alias("day"))
        .agg(F.count(F.lit(1)).alias("lessons"), F.count_distinct("email_key").alias("members"))
    )
    figures = ["lessons", "members"]
    # Each month also counts as "the month before" of the next one.
    sides = F.array(
        F.struct("day", *figures, *[F.lit(0).cast("bigint").alias(f"{c}_before") for c in figures]),
        F.struct(F.add_months("day", 1).alias("day"), *[F.lit(0).cast("bigint").alias(c) for c in figures], *[F.col(c).alias(f"{c}_before") for c in figures]),
    )
    both = months.select("company", F.inline(sides)).groupBy("company", "day").agg(
        *[F.sum(c).alias(c) for c in figures], *[F.sum(f"{c}_before").alias(f"{c}_before") for c in figures]
    )
    first = F.min("day").over(Window.partitionBy("company"))
    latest = months.agg(F.max("day")).scalar()
    return both.withColumn("first", first).where(F.col("day") <= latest).select(
        "company", F.date_format("day", "yyyy-MM").alias("month"), *figures,
        *[F.when(F.col("day") > F.col("first"), F.col(c) - F.col(f"{c}_before")).alias(f"{c}_change") for c in figures],
    )


def content_reach(in_scope: DataFrame) -> DataFrame:
    """Per content: lessons, companies and members reached, and the company with most lessons."""
    rows = (
        in_scope.where(F.col("content").isNotNull())
        .groupBy("content", F.nullif("company", F.lit("")).alias("company"), "email_key").agg(F.count(F.lit(1)).alias("n"))
    )
    figures = rows.groupBy("content").agg(
        F.sum("n").alias("lessons"), F.count_distinct("company").alias("companies"), F.count_distinct("email_key").alias("members")
    )
    top = (
        rows.where(F.col("company").isNotNull()).groupBy("content", "company").agg(F.sum("n").alias("n"))
        .groupBy("content").agg(F.min(F.struct((-F.col("n")).alias("less"), "company")).alias("top"))
    )
    return figures.join(top, "content", "left").select(
        "content", "lessons", "companies", "members", F.col("top.company").alias("top_company"),
        F.coalesce(-F.col("top.less") / F.col("lessons"), F.lit(0.0)).alias("top_share"),
    )


def cohort_numbers(members: DataFrame) -> DataFrame:
    """(row_no, labels, cohorts): each member row's distinct cohort labels and their number."""
    labels = F.array_distinct(F.filter(cohort_pieces(F.col("cohorts")), lambda p: p != ""))
    return members.select("row_no", labels.alias("labels")).withColumn("cohorts", F.size("labels").cast("bigint"))


def cohort_size_distribution(numbers: DataFrame) -> DataFrame:
    """Members per cohort label, and per number of cohorts that a member is in."""
    by_label = numbers.select(F.explode("labels").alias("label")).groupBy("label").agg(F.count(F.lit(1)).alias("members"))
    by_number = numbers.groupBy("cohorts").agg(F.count(F.lit(1)).alias("members"))
    none = F.lit(None)
    # One row per number of cohorts, so that one task can add them up.
    more = F.sum("members").over(Window.orderBy(F.desc("cohorts")))
    return by_label.select(
        F.lit("label").alias("grouping"), "label", none.cast("bigint").alias("cohorts"), "members", none.cast("bigint").alias("at_least")
    ).unionByName(by_number.select(F.lit("number").alias("grouping"), none.cast("string").alias("label"), "cohorts", "members", more.alias("at_least")))


def stale_members(adoption_base: DataFrame, run_date: dt.date, days: int = STALE_DAYS) -> DataFrame:
    """Members who signed in once, but not within ``days`` days before the run date.

    The last access is a date, or a date with hours and minutes; members whose
    last access is anything else aren't listed.
    """
    last_day = access_day(F.col("last_access"))
    ago = F.date_diff(F.lit(run_date), F.col("last_day")).cast("bigint")
    return (
        adoption_base.withColumn("last_day", last_day).withColumn("days", ago).where(F.col("days") > days)
        .select("row_no", "email_key", "company", "owner", "last_day", "days")
    )


def override_effect(before: tuple[DataFrame, DataFrame], after: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Owner figures after manual overrides next to the counts without them.

    Both sides are (enriched members, in-scope consumption).
    """
    figures = ["companies", "total", "accessed", "pending", "lessons"]

    def counted(side: tuple[DataFrame, DataFrame], suffix: str) -> list[DataFrame]:
        parts = [adoption_by_owner(side[0]), side[1].groupBy("owner").agg(F.count(F.lit(1)).alias("lessons"))]
        return [p.withColumnsRenamed({c: c + suffix for c in figures}) for p in parts]

    earlier = [f"{c}_before" for c in ("total", "pending", "lessons")]
    summed = _summed(counted(after, "") + counted(before, "_before"), "owner", figures + earlier)
    return summed.select(
        "owner", "companies", "total", "accessed", (F.col("total") - F.col("accessed")).alias("not_accessed"),
        adoption_pct(F.col("accessed"), F.col("total")).alias("pct"), "pending", "lessons", *earlier,
    )
