"""Lesson consumption: enrichment, scope filter and rollups.

Each consumption row is attributed to a company (cohort, then directory,
then an email hint, then the staff company), aliased to a canonical
spelling, given the owner and status of that company, and marked in scope
when its company is not excluded or the row is staff.  The rollups read the
in-scope rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.cohorts import cohort_companies, first_company
from cohortlens.functions.dates import invalid_date_reason, month_label, purchase_day
from cohortlens.functions.numbers import progress_value
from cohortlens.functions.text import (
    display_text,
    email_domain,
    email_key,
    sql_whitespace_literal,
    strip_ws,
)
from cohortlens.operators.directory import join_directory
from cohortlens.rules import Rules

ACTIVITY_TEXT = [
    "name", "email", "cohorts", "content", "progress", "enrollment", "purchase_date", "status",
]


def staff_flag(key: Column, domains: Sequence[str]) -> Column:
    """True when the text after the last '@' of the key is a staff domain."""
    if not domains:
        return F.lit(False)
    return F.coalesce(email_domain(key).isin(*domains), F.lit(False))


def email_hint(key: Column, hints: Sequence[tuple[str, str]]) -> Column:
    """Company of the first hint (in rank order) whose needle occurs in the key."""
    result: Column = F.lit("")
    for needle, company in reversed(list(hints)):
        result = F.when(F.instr(key, F.lit(needle)) > 0, F.lit(company)).otherwise(result)
    return F.when(key.isNull(), F.lit("")).otherwise(result)


def alias_rewrite(company: Column, aliases: Sequence[tuple[str, str]]) -> Column:
    """Apply each (pattern, company) alias in order when the whole text matches."""
    for pattern, canonical in aliases:
        whole = f"^(?:{pattern})$"
        company = F.when(company.rlike(whole), F.lit(canonical)).otherwise(company)
    return company


def _nonempty(col: Column) -> Column:
    return F.when(col != F.lit(""), col)


def activity_base(
    activity: DataFrame,
    generic: list[str],
    domains: Sequence[str],
    hints: Sequence[tuple[str, str]],
    rules: Rules,
) -> DataFrame:
    """Consumption rows with key, staff flag, cohort company, hint and dates."""
    cols = [F.col(c) for c in ACTIVITY_TEXT]
    extra = [F.col("loaded_at")] if "loaded_at" in activity.columns else []
    keyed = activity.select("row_no", *cols, *extra).withColumn(
        "email_key", email_key(F.col("email"))
    )
    return (
        keyed.withColumn("staff", staff_flag(F.col("email_key"), domains))
        .withColumn(
            "cohort_company",
            first_company(cohort_companies(F.col("cohorts"), generic)),
        )
        .withColumn("hint", email_hint(F.col("email_key"), hints))
        .withColumn("purchase_day", purchase_day(F.col("purchase_date")))
        .withColumn("month", month_label(F.col("purchase_day")))
    )


def resolve_company(
    base: DataFrame, first: DataFrame, hints: Sequence[tuple[str, str]], aliases: Sequence[tuple[str, str]], rules: Rules
) -> DataFrame:
    """Adds directory company, the company before aliasing and the final company.

    Hints are looked up only for rows that neither cohort nor directory settles.
    """
    with_dir = join_directory(base, first)
    staff_company = (
        F.when(F.col("staff"), F.lit(rules.staff_company))
        if rules.staff_company
        else F.lit(None).cast("string")
    )
    before = F.coalesce(
        _nonempty(display_text(F.col("cohort_company"))),
        _nonempty(display_text(F.col("directory_company"))),
        _nonempty(email_hint(F.col("email_key"), hints)),
        staff_company,
        F.lit(""),
    )
    return with_dir.withColumn("company_before", before).withColumn(
        "company", alias_rewrite(F.col("company_before"), aliases)
    )


def activity_names(resolved: DataFrame) -> DataFrame:
    """Distinct final company spellings of the consumption rows, as ``name``."""
    return resolved.select(F.col("company").alias("name")).distinct()


def possible_names(
    activity: DataFrame, directory: DataFrame, generic: list[str],
    hints: Sequence[tuple[str, str]], aliases: Sequence[tuple[str, str]], rules: Rules,
) -> DataFrame:
    """Every company spelling that consumption rows can resolve to, as ``name``.

    Built from the distinct cohort texts, the directory and the rules, so the
    rows needn't be resolved before their companies are matched.  Some names may
    belong to no row.
    """
    cohort = activity.select("cohorts").distinct().select(
        first_company(cohort_companies(F.col("cohorts"), generic)).alias("name")
    )
    fixed = sorted({company for _, company in hints} | {rules.staff_company, ""})
    rest = activity.sparkSession.createDataFrame([(name,) for name in fixed], "name string")
    listed = cohort.unionByName(directory.select(F.col("company").alias("name")).distinct())
    shown = listed.select(display_text(F.col("name")).alias("name")).unionByName(rest)
    return shown.select(alias_rewrite(F.col("name"), aliases).alias("name")).distinct()


def enrich_activity(resolved: DataFrame, match: DataFrame, rules: Rules) -> DataFrame:
    """Join resolved rows to the (name, active, owner) dimension; add scope."""
    dim = match.select(
        F.col("name").alias("_match_name"),
        F.col("active").alias("_match_active"),
        F.col("owner").alias("_match_owner"),
    )
    joined = resolved.join(dim, resolved["company"] == dim["_match_name"], "left")
    matched_owner = F.coalesce(F.col("_match_owner"), F.lit(""))
    owner = (
        F.when((matched_owner == F.lit("")) & F.col("staff"), F.lit(rules.staff_owner))
        .otherwise(matched_owner)
    )
    active = F.coalesce(F.col("_match_active"), F.lit(True))
    return (
        joined.withColumn("owner", owner)
        .withColumn("active", active)
        .withColumn("in_scope", F.col("active") | F.col("staff"))
        .drop("_match_name", "_match_active", "_match_owner")
    )


ENRICHED_COLUMNS = [
    "row_no", "email_key", "staff", "company", "owner", "active", "in_scope", "month",
]


def activity_enrichment(enriched: DataFrame) -> DataFrame:
    return enriched.select(*ENRICHED_COLUMNS)


def activity_in_scope(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("in_scope"))


def activity_rows(in_scope: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Published detail rows of in-scope consumption, and columns to keep as they are."""
    shown = [display_text(F.col(c)).alias(c) for c in ("name", "email")]
    return in_scope.select(
        "row_no",
        *keep,
        *shown,
        display_text(F.col("company")).alias("company"),
        display_text(F.col("owner")).alias("owner"),
        display_text(F.col("content")).alias("content"),
        display_text(F.col("cohorts")).alias("cohorts"),
        display_text(F.col("progress")).alias("progress"),
        display_text(F.col("enrollment")).alias("enrollment"),
        display_text(F.col("purchase_date")).alias("purchase_date"),
        F.col("month"),
        display_text(F.col("status")).alias("status"),
    )


def activity_by_company(in_scope: DataFrame) -> DataFrame:
    """Per company: modal owner, rows, distinct users and distinct contents.

    Every row counts once for its owner, its user and its content, so one pass
    and one shuffle of these counts serve all figures.
    """
    counted = [("owner", "owner"), ("user", "email_key"), ("content", "content")]
    sides = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("value")) for kind, c in counted])
    counts = (
        in_scope.where(F.col("company") != F.lit("")).select("company", F.inline(sides))
        .groupBy("company", "kind", "value").agg(F.count(F.lit(1)).alias("n"))
    )
    owner = F.when(F.col("kind") == "owner", F.struct((-F.col("n")).alias("less"), F.col("value").alias("owner")))
    figures = counts.groupBy("company").agg(
        F.min(owner).alias("top"),
        F.sum(F.when(F.col("kind") == "owner", F.col("n"))).alias("total"),
        *[F.count_if((F.col("kind") == kind) & F.col("value").isNotNull()).alias(f"{kind}s") for kind in ("user", "content")],
    )
    return figures.select("company", F.col("top.owner").alias("owner"), "total", "users", "contents")


def company_ranking(by_company: DataFrame) -> DataFrame:
    return by_company.orderBy(F.col("total").desc(), F.col("company").asc())


def activity_summary(in_scope: DataFrame) -> DataFrame:
    """Rows, distinct users, distinct non-empty companies, distinct contents."""
    return in_scope.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_distinct("email_key").alias("users"),
        F.count_distinct(_nonempty(F.col("company"))).alias("companies"),
        F.count_distinct("content").alias("contents"),
    )


def content_ranking(in_scope: DataFrame) -> DataFrame:
    """Every non-null content by rows, most consumed first, ties by name."""
    return (
        in_scope.where(F.col("content").isNotNull())
        .groupBy("content")
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy(F.col("total").desc(), F.col("content").asc())
    )


def activity_months(in_scope: DataFrame) -> DataFrame:
    return (
        in_scope.where(F.col("month") != F.lit(""))
        .select("month")
        .distinct()
        .orderBy("month")
    )


def monthly_activity_by_company(in_scope: DataFrame) -> DataFrame:
    return (
        in_scope.where((F.col("company") != F.lit("")) & (F.col("month") != F.lit("")))
        .groupBy("company", "month")
        .agg(
            F.count(F.lit(1)).alias("lessons"),
            F.count_distinct("email_key").alias("users"),
            F.count_distinct("content").alias("contents"),
        )
    )


def content_by_company(in_scope: DataFrame) -> DataFrame:
    """Lessons and users per (company, content), ranked within the company."""
    pairs = (
        in_scope.where((F.col("company") != F.lit("")) & F.col("content").isNotNull())
        .groupBy("company", "content")
        .agg(
            F.count(F.lit(1)).alias("lessons"),
            F.count_distinct("email_key").alias("users"),
        )
    )
    order = Window.partitionBy("company").orderBy(F.col("lessons").desc(), F.col("content"))
    return pairs.withColumn("rank", F.row_number().over(order).cast("bigint"))


def content_completion(in_scope: DataFrame) -> DataFrame:
    """Per content: rows, completed (exactly '100%'), parsed progress and its mean."""
    value = progress_value(F.col("progress"))
    return (
        in_scope.where(F.col("content").isNotNull())
        .groupBy("content")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(strip_ws(F.col("progress")) == F.lit("100%")).alias("completed"),
            F.count(value).alias("parsed"),
            F.avg(value).alias("avg_progress"),
        )
    )


def invalid_purchase_dates(base: DataFrame) -> DataFrame:
    """Rows whose purchase date is present but unusable, with the reason."""
    reason = invalid_date_reason(F.col("purchase_date"))
    return base.select("row_no", "purchase_date", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def scorecard(adoption: DataFrame, activity: DataFrame) -> DataFrame:
    """Adoption figures next to consumption figures per company."""
    a = adoption.select(
        "company", F.col("total").alias("members"), "accessed", "pct"
    )
    b = activity.select("company", F.col("total").alias("lessons"), "users")
    joined = a.join(b, "company", "full_outer")
    members = F.coalesce("members", F.lit(0).cast("bigint"))
    lessons = F.coalesce("lessons", F.lit(0).cast("bigint"))
    return joined.select(
        "company",
        members.alias("members"),
        F.coalesce("accessed", F.lit(0).cast("bigint")).alias("accessed"),
        F.coalesce("pct", F.lit(0.0)).alias("pct"),
        lessons.alias("lessons"),
        F.coalesce("users", F.lit(0).cast("bigint")).alias("users"),
        F.when(members > 0, lessons.cast("double") / members.cast("double")).alias(
            "lessons_per_member"
        ),
    )


# Reference SQL (DuckDB) over lesson_consumption and the rule tables.
STAFF_FLAG_SQL = f"""
SELECT row_no,
       coalesce(regexp_extract(trim(lower(email), {sql_whitespace_literal()}), '([^@]*)$', 1)
                IN (SELECT domain FROM staff_domain), false) AS staff
FROM lesson_consumption
"""

COMPANY_FROM_EMAIL_SQL = f"""
SELECT row_no,
       coalesce((SELECT h.company FROM email_hint h
                 WHERE contains(trim(lower(c.email), {sql_whitespace_literal()}), h.needle)
                 ORDER BY h.hint_rank LIMIT 1), '') AS hint
FROM lesson_consumption c
"""

PURCHASE_MONTH_SQL = """
SELECT row_no, purchase_day, coalesce(strftime(purchase_day, '%Y-%m'), '') AS month
FROM (
  SELECT row_no,
         CASE WHEN regexp_full_match(purchase_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(purchase_date, '%d/%m/%Y') AS DATE) END AS purchase_day
  FROM lesson_consumption
)
"""

INVALID_PURCHASE_DATES_SQL = """
SELECT row_no, purchase_date,
       CASE WHEN regexp_full_match(purchase_date, '\\s*') THEN 'empty'
            WHEN regexp_full_match(purchase_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN 'calendar'
            ELSE 'format' END AS reason
FROM lesson_consumption
WHERE purchase_date IS NOT NULL
  AND NOT coalesce(regexp_full_match(purchase_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                   AND try_strptime(purchase_date, '%d/%m/%Y') IS NOT NULL, false)
"""
