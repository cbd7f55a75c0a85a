"""How a company's lesson use is spread over its members, and who only seems absent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import access_day, purchase_day
from cohortlens.functions.numbers import adoption_pct
from cohortlens.functions.text import fold_key
from cohortlens.operators.viewing import utc_day

# Members who watch a lesson within so many days of joining started promptly.
PROMPT_DAYS = 30


def usage_concentration(in_scope: DataFrame) -> DataFrame:
    """Per company: lessons, members, the busiest address and its share, and how few members make half.

    A company whose lessons rest on one shared mailbox or one keen member looks
    well used in plain totals.  Rows without an address are left out.  Members
    with equally many lessons are put together before they are ranked, so that
    no task has to sort all members of a large company.
    """
    used = in_scope.where((F.col("company") != "") & F.col("email_key").isNotNull())
    by_member = used.groupBy("company", "email_key").agg(F.count(F.lit(1)).alias("n"))
    levels = by_member.groupBy("company", "n").agg(F.count(F.lit(1)).alias("members"), F.min("email_key").alias("email_key"))
    company = Window.partitionBy("company")
    busier = company.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    ranked = levels.select(
        "*", F.sum(F.col("n") * F.col("members")).over(company).alias("lessons"),
        F.coalesce(F.sum(F.col("n") * F.col("members")).over(busier), F.lit(0)).alias("lessons_before"),
        F.coalesce(F.sum("members").over(busier), F.lit(0)).alias("members_before"),
    )
    # Of the level in which half is reached, only as many members count as it takes.
    missing = F.col("lessons") / 2 - F.col("lessons_before")
    half = F.when(missing > 0, F.col("members_before") + F.least(F.ceil(missing / F.col("n")), F.col("members")))
    figures = ranked.groupBy("company").agg(
        F.max("lessons").alias("lessons"), F.sum("members").alias("members"),
        F.max_by("email_key", "n").alias("busiest"), F.max("n").alias("most"), F.max(half).alias("members_for_half"),
    )
    return figures.select(
        "company", "lessons", "members", "busiest", adoption_pct(F.col("most"), F.col("lessons")).alias("busiest_pct"), "members_for_half"
    )


def time_to_first_lesson(adoption_base: DataFrame, monthly: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Per company: members, how many have watched a lesson, how many promptly, and the median days it took.

    Days run from the member's creation on the platform to their first view; members
    created on an unknown day have none, and a view from before that day counts as 0.
    """
    first = (
        monthly.join(enrollments.where(F.col("email_key").isNotNull()), "enrollment")
        .groupBy("email_key").agg(F.min("first_view").alias("first_view"))
    )
    members = adoption_base.where(F.col("email_key").isNotNull()).groupBy("company", "email_key").agg(
        F.min(purchase_day(F.col("created"))).alias("since")
    )
    days = F.date_diff(utc_day(F.col("first_view")), F.col("since"))
    rows = members.join(first, "email_key", "left").withColumn("days", F.when(days < 0, 0).otherwise(days))
    return rows.groupBy("company").agg(
        F.count(F.lit(1)).alias("members"), F.count("first_view").alias("started"),
        F.count_if(F.col("days") <= PROMPT_DAYS).alias("prompt"), F.median("days").alias("median_days"),
    )


def second_addresses(adoption_base: DataFrame) -> DataFrame:
    """Members who never signed in, but whose namesake in the same company did under another address.

    ``namesakes`` is the number of such addresses: with one, the two are most
    likely the same person, and nobody needs to be called.  ``other_email`` is the
    one that signed in last.  Case, accents and punctuation of names and companies
    don't matter.
    """
    rows = adoption_base.where(F.col("email_key").isNotNull()).select(
        "*", fold_key(F.col("name")).alias("_name"), fold_key(F.col("company")).alias("_company")
    ).where(F.col("_name") != "")
    signed = rows.where("accessed")
    known = signed.groupBy("_company", "_name").agg(
        F.count_distinct("email_key").alias("namesakes"),
        F.max(F.struct(access_day(F.col("last_access")).alias("day"), "email_key")).alias("other"),
    )
    absent = rows.where(~F.col("accessed")).join(signed.select("email_key").distinct(), "email_key", "left_anti")
    return absent.join(known, ["_company", "_name"]).select(
        "row_no", "email_key", "name", "company", "owner", F.col("other.email_key").alias("other_email"),
        F.col("other.day").alias("other_last_day"), "namesakes",
    )
