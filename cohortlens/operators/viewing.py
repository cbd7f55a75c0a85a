"""Lesson use from the platform's viewing log.

Each line of the log names an enrollment and when its lesson was watched.  The
log is long and a few enrollments have very many lines, so views are first
added up per enrollment and month; only these sums meet the enrollments, which
give them a member and a company.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.numbers import adoption_pct
from cohortlens.functions.text import is_blank, strip_ws


def utc_day(time: Column) -> Column:
    """The day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))


def latest_enrollments(activity: DataFrame, columns: list[str]) -> DataFrame:
    """(enrollment, *columns) of each enrollment's latest consumption row.

    Enrollments are equal without outer white space; rows with a null or blank
    one are left out.  The latest row has the greatest load time, then row number.
    """
    latest = F.max(F.struct("loaded_at", "row_no", *columns)).alias("row")
    keyed = activity.withColumn("enrollment", strip_ws(F.col("enrollment"))).where(F.col("enrollment") != "")
    return keyed.groupBy("enrollment").agg(latest).select("enrollment", *[F.col(f"row.{c}") for c in columns])


def monthly_views(log: DataFrame) -> DataFrame:
    """(enrollment, month, views, minutes, first_view): distinct views added up.

    Lines alike in enrollment, time and minutes are one view.  ``month`` is its
    first day; a view without minutes counts as 0 minutes.
    """
    views = log.select(strip_ws(F.col("enrollment")).alias("enrollment"), "viewed_at", "minutes").where(
        (F.col("enrollment") != "") & F.col("viewed_at").isNotNull()
    )
    return (
        views.distinct()
        .groupBy("enrollment", F.trunc(utc_day(F.col("viewed_at")), "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("views"), F.coalesce(F.sum("minutes"), F.lit(0)).cast("bigint").alias("minutes"),
            F.min("viewed_at").alias("first_view"),
        )
    )


def unusable_views(log: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Whole log lines that belong to no enrollment, with the reason: null, blank or unknown."""
    key = strip_ws(F.col("enrollment"))
    known = enrollments.select(F.col("enrollment").alias("_known"))
    reason = F.when(F.col("enrollment").isNull(), "null").when(is_blank(F.col("enrollment")), "blank").otherwise("unknown")
    return log.join(known, key == F.col("_known"), "left_anti").withColumn("reason", reason)


def viewing_by_month(monthly: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Views, members, lessons and minutes per company and month, over enrollments in scope."""
    bought = enrollments.where(F.col("in_scope") & (F.col("company") != ""))
    return (
        monthly.join(bought, "enrollment")
        .groupBy("company", F.date_format("month", "yyyy-MM").alias("month"))
        .agg(
            F.sum("views").alias("views"), F.count_distinct("email_key").alias("members"),
            F.count(F.lit(1)).alias("lessons"), F.sum("minutes").alias("minutes"),
        )
    )


def viewing_retention(monthly: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Share of members who watch again, per month of their first view and months since.

    A member's months are few, so each member is one row before they are counted.
    """
    in_scope = enrollments.where(F.col("in_scope") & F.col("email_key").isNotNull())
    members = monthly.join(in_scope, "enrollment").groupBy("email_key").agg(
        F.min("month").alias("first"), F.collect_set("month").alias("months")
    )
    after = F.months_between("month", "first").cast("bigint")
    counts = (
        members.select("first", F.explode("months").alias("month"))
        .groupBy("first", after.alias("months_after")).agg(F.count(F.lit(1)).alias("members"))
    )
    # Everyone has a view in the first month, the one that most members share.
    started = F.max("members").over(Window.partitionBy("first"))
    return counts.select(
        F.date_format("first", "yyyy-MM").alias("first_month"), "months_after", started.alias("started"), "members",
        (F.col("members") / started).alias("share"),
    )


def unwatched_lessons(monthly: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Per company: lessons bought, how many were watched, and how long these waited.

    ``unwatched_since`` is the earliest purchase never watched; ``median_days``
    the median of days from purchase to first view, which may be negative.
    """
    first = monthly.groupBy("enrollment").agg(utc_day(F.min("first_view")).alias("first_day"))
    bought = enrollments.where(F.col("in_scope") & (F.col("company") != "")).join(first, "enrollment", "left")
    figures = bought.groupBy("company").agg(
        F.count(F.lit(1)).alias("enrollments"), F.count("first_day").alias("watched"),
        F.min(F.when(F.col("first_day").isNull(), F.col("purchase_day"))).alias("unwatched_since"),
        F.median(F.date_diff("first_day", "purchase_day")).alias("median_days"),
    )
    return figures.select(
        "company", "enrollments", "watched", adoption_pct(F.col("watched"), F.col("enrollments")).alias("watched_pct"),
        "unwatched_since", "median_days",
    )


def sign_in_evidence(adoption_base: DataFrame, monthly: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Adoption per company by the export's text, and as the viewing log proves it.

    A member row has evidence when its address has a view from before the row
    was exported.  ``missed`` rows never signed in by the text but have evidence;
    ``unproven`` ones count as signed in for want of a text and have none.
    """
    watched = (
        monthly.join(enrollments.where(F.col("email_key").isNotNull()), "enrollment")
        .groupBy("email_key").agg(F.min("first_view").alias("first_view"))
    )
    evidence = F.coalesce(F.col("first_view") < F.col("loaded_at"), F.lit(False))
    no_text = F.col("last_access").isNull() | is_blank(F.col("last_access"))
    rows = adoption_base.join(watched, "email_key", "left").select(
        F.explode(F.array_distinct("companies")).alias("company"), "accessed", evidence.alias("evidence"), no_text.alias("no_text")
    )
    counts = rows.groupBy("company").agg(
        F.count(F.lit(1)).alias("total"), F.count_if("accessed").alias("accessed"),
        F.count_if(~F.col("accessed") & F.col("evidence")).alias("missed"),
        F.count_if(F.col("no_text") & ~F.col("evidence")).alias("unproven"),
    ).withColumn("accessed_proven", F.col("accessed") + F.col("missed") - F.col("unproven"))
    return counts.select(
        "company", "total", "accessed", adoption_pct(F.col("accessed"), F.col("total")).alias("pct"), "missed", "unproven",
        "accessed_proven", adoption_pct(F.col("accessed_proven"), F.col("total")).alias("pct_proven"),
    )
