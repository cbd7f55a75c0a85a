"""Partial aggregates that fold into per-company and per-period figures.

A batch of in-scope consumption rows is reduced to small partial tables:
row counts per (group, owner) and the distinct (group, email key) and
(group, content) pairs.  Merging partials of any number of batches and
re-aggregating gives exactly the figures of the whole table, because counts
add up and distinct pairs deduplicate across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPANY_TABLES = {
    "owner_counts": "company string, owner string, n bigint",
    "user_pairs": "company string, email_key string",
    "content_pairs": "company string, content string",
}

MONTH_TABLES = {
    "month_counts": "month string, n bigint",
    "month_users": "month string, email_key string",
}


def company_partials(in_scope: DataFrame) -> dict[str, DataFrame]:
    rows = in_scope.where(F.col("company") != F.lit(""))
    return {
        "owner_counts": rows.groupBy("company", "owner").agg(F.count(F.lit(1)).alias("n")),
        "user_pairs": rows.where(F.col("email_key").isNotNull())
        .select("company", "email_key")
        .distinct(),
        "content_pairs": rows.where(F.col("content").isNotNull())
        .select("company", "content")
        .distinct(),
    }


def merge_company(owner_counts: DataFrame, user_pairs: DataFrame, content_pairs: DataFrame) -> DataFrame:
    """(company, owner, total, users, contents) from merged partials.

    The owner is the modal one: most rows, ties to the smallest string.
    """
    per_owner = owner_counts.groupBy("company", "owner").agg(F.sum("n").alias("n"))
    figures = per_owner.groupBy("company").agg(
        F.sum("n").cast("bigint").alias("total"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("owner"))).alias("pick"),
    )
    users = user_pairs.distinct().groupBy("company").agg(F.count(F.lit(1)).alias("users"))
    contents = content_pairs.distinct().groupBy("company").agg(
        F.count(F.lit(1)).alias("contents")
    )
    return (
        figures.join(users, "company", "left")
        .join(contents, "company", "left")
        .select(
            "company",
            F.col("pick.owner").alias("owner"),
            "total",
            F.coalesce("users", F.lit(0).cast("bigint")).alias("users"),
            F.coalesce("contents", F.lit(0).cast("bigint")).alias("contents"),
        )
    )


def month_partials(in_scope: DataFrame) -> dict[str, DataFrame]:
    rows = in_scope.where(F.col("month") != F.lit(""))
    return {
        "month_counts": rows.groupBy("month").agg(F.count(F.lit(1)).alias("n")),
        "month_users": rows.where(F.col("email_key").isNotNull())
        .select("month", "email_key")
        .distinct(),
    }


def merge_months(month_counts: DataFrame, month_users: DataFrame) -> DataFrame:
    lessons = month_counts.groupBy("month").agg(F.sum("n").cast("bigint").alias("lessons"))
    users = month_users.distinct().groupBy("month").agg(F.count(F.lit(1)).alias("users"))
    return lessons.join(users, "month", "left").select(
        "month", "lessons", F.coalesce("users", F.lit(0).cast("bigint")).alias("users")
    )
