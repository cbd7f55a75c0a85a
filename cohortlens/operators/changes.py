"""What changed between two successive exports of the member report.

The exports share nothing but the members' email addresses: row numbers start
anew in each, so rows are never linked by them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.dates import access_day
from cohortlens.functions.numbers import adoption_pct
from cohortlens.rules import Rules

AWAY_DAYS = 90


def _listed_companies(adoption_base: DataFrame, other: DataFrame) -> DataFrame:
    """Each adoption-base row once per company it lists, with what the other export says of its address."""
    rows = adoption_base.select("email_key", F.explode(F.array_distinct("companies")).alias("company"), "accessed")
    keys = other.where(F.col("email_key").isNotNull()).groupBy("email_key").agg(F.bool_or("accessed").alias("other_accessed"))
    return rows.join(keys, "email_key", "left")


def _counts(rows: DataFrame, suffix: str, keys: dict[str, Column]) -> DataFrame:
    """Per company: rows, rows signed in, and distinct addresses for which each condition holds."""
    return rows.groupBy("company").agg(
        F.count(F.lit(1)).alias(f"members_{suffix}"), F.count_if("accessed").alias(f"accessed_{suffix}"),
        *[F.count_distinct(F.when(condition, F.col("email_key"))).alias(name) for name, condition in keys.items()],
    )


def adoption_change(
    before_base: DataFrame, before_all: DataFrame, after_base: DataFrame, after_all: DataFrame
) -> DataFrame:
    """Adoption per company in two exports, with first sign-ins, new members and leavers.

    The bases are the adoption bases; the others hold every member row with
    ``email_key`` and ``accessed``.  The last three columns count addresses:
    those that signed in now and on no earlier row, those that the earlier
    export lacks, and those that the later one lacks.
    """
    seen = F.col("other_accessed")
    after = _counts(_listed_companies(after_base, before_all), "after", {
        "first_sign_ins": F.col("accessed") & ~seen, "joined": seen.isNull(),
    })
    before = _counts(_listed_companies(before_base, after_all), "before", {"departed": seen.isNull()})
    both = before.join(after, "company", "full_outer").na.fill(0)
    figures = [
        column for side in ("before", "after")
        for column in (
            F.col(f"members_{side}"), F.col(f"accessed_{side}"),
            adoption_pct(F.col(f"accessed_{side}"), F.col(f"members_{side}")).alias(f"pct_{side}"),
        )
    ]
    return both.select("company", *figures, "first_sign_ins", "joined", "departed")


def reactivated_members(
    before: DataFrame, after: DataFrame, since: dt.date, rules: Rules, away_days: int = AWAY_DAYS
) -> DataFrame:
    """Members who signed in since ``since``, for the first time or after more than ``away_days`` days.

    ``before`` holds the earlier export's rows, ``after`` the later one's with
    company and owner, which come from each address's last row there.
    """
    never = F.col("last_access").eqNullSafe(rules.never_accessed)
    day = F.max(access_day(F.col("last_access")))
    earlier = before.where(F.col("email_key").isNotNull()).groupBy("email_key").agg(
        day.alias("previous_day"), F.bool_and(never).alias("never")
    )
    later = after.where(F.col("email_key").isNotNull()).groupBy("email_key").agg(
        day.alias("last_day"), F.max_by(F.struct("company", "owner"), "row_no").alias("at")
    )
    away = F.date_diff(F.lit(since), F.col("previous_day")) > away_days
    kind = F.when(F.col("never"), "first").when(away, "returned")
    return (
        later.where(F.col("last_day") >= F.lit(since)).join(earlier, "email_key").withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .select(
            "email_key", "kind", "previous_day", "last_day",
            F.date_diff("last_day", "previous_day").cast("bigint").alias("gap_days"), "at.company", "at.owner",
        )
    )
