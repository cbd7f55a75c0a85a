"""Member adoption: enrichment, segments and rollups.

``enrich_members`` widens the member export with everything the adoption
figures need; every other function here is a projection, filter or
aggregation of that enriched table.  The enriched table is one row per
export line (repeated lines stay repeated), keyed by ``row_no``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.cohorts import cohort_companies, first_company
from cohortlens.functions.numbers import adoption_pct
from cohortlens.functions.text import display_text, email_domain, email_key
from cohortlens.operators.directory import join_directory
from cohortlens.rules import Rules

# Turns a cohort text and the generic labels into the companies it names.
CohortReader = Callable[[Column, Sequence[str]], Column]

MEMBER_TEXT = ["name", "email", "cohorts", "last_access", "status", "created"]


def member_base(
    members: DataFrame, generic: list[str], rules: Rules, read_cohorts: CohortReader = cohort_companies
) -> DataFrame:
    """Member rows with email key, cohort companies and the per-row flags."""
    cols = [
        F.col(c) if c in members.columns else F.lit(None).cast("string").alias(c)
        for c in MEMBER_TEXT
    ]
    extra = [F.col("loaded_at")] if "loaded_at" in members.columns else []
    companies = read_cohorts(F.col("cohorts"), generic)
    return (
        members.select("row_no", *cols, *extra)
        .withColumn("email_key", email_key(F.col("email")))
        .withColumn("companies", companies)
        .withColumn("primary_company", first_company(F.col("companies")))
        .withColumn("migrated", F.size("companies") > 0)
        .withColumn(
            "accessed", ~F.col("last_access").eqNullSafe(F.lit(rules.never_accessed))
        )
    )


def member_names(base: DataFrame) -> DataFrame:
    """Distinct company spellings named by member cohorts, as ``name``."""
    return base.select(F.explode("companies").alias("name")).distinct()


def enrich_members(base: DataFrame, first: DataFrame, match: DataFrame) -> DataFrame:
    """Join members to the directory and to the company match dimension.

    ``first`` is ``directory_first``; ``match`` is a (name, active, owner)
    dimension covering every primary and directory company.  The company
    resolved here is the primary cohort company, else the directory company.
    """
    company = F.coalesce(F.col("primary_company"), F.col("directory_company"))
    return _match_company(join_directory(base, first).withColumn("company", company), match)


def enrich_migrated(base: DataFrame, match: DataFrame) -> DataFrame:
    """Migrated members only: their cohorts name the company, so no directory is needed."""
    migrated = base.where("migrated").withColumn("company", F.col("primary_company"))
    return _match_company(migrated, match)


def _match_company(resolved: DataFrame, match: DataFrame) -> DataFrame:
    dim = match.select(
        F.col("name").alias("_match_name"),
        F.col("active").alias("_match_active"),
        F.col("owner").alias("_match_owner"),
    )
    joined = resolved.join(dim, resolved["company"] == dim["_match_name"], "left")
    return joined.select(
        *[c for c in resolved.columns],
        F.coalesce(F.col("_match_owner"), F.lit("")).alias("owner"),
        F.coalesce(F.col("_match_active"), F.lit(True)).alias("active"),
    )


ENRICHED_COLUMNS = [
    "row_no", "email_key", "companies", "primary_company", "migrated", "accessed",
    "in_directory", "directory_company", "company", "owner", "active",
]


def member_enrichment(enriched: DataFrame) -> DataFrame:
    return enriched.select(*ENRICHED_COLUMNS)


def migrated_active_members(enriched: DataFrame) -> DataFrame:
    """Migrated members of non-excluded companies: the adoption base."""
    return enriched.where(F.col("migrated") & F.col("active"))


def pending_members(enriched: DataFrame) -> DataFrame:
    """Members whose cohorts name no company, whatever their account status."""
    return enriched.where(~F.col("migrated"))


def unmatched_members(enriched: DataFrame) -> DataFrame:
    """Members whose email key has no directory line (null matches a null group)."""
    return enriched.where(~F.col("in_directory"))


def member_rows(enriched: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Published detail projection of member rows, and columns to keep as they are."""
    return enriched.select(
        "row_no",
        *keep,
        display_text(F.col("name")).alias("name"),
        display_text(F.col("email")).alias("email"),
        display_text(F.col("company")).alias("company"),
        display_text(F.col("owner")).alias("owner"),
        display_text(F.col("last_access")).alias("last_access"),
        display_text(F.col("status")).alias("status"),
        display_text(F.col("cohorts")).alias("cohorts"),
        display_text(F.col("created")).alias("created"),
    )


def company_membership(base: DataFrame) -> DataFrame:
    """One row per adoption-base member and distinct company it lists."""
    return base.select(
        "row_no",
        F.explode(F.array_distinct("companies")).alias("company"),
        "owner",
        "accessed",
    )


def top_owner(counts: DataFrame, key: str = "company") -> DataFrame:
    """The owner with most of ``n`` per key; ties go to the smallest string."""
    return counts.groupBy(key).agg(F.min(F.struct((-F.col("n")).alias("less"), "owner")).alias("top")).select(
        key, F.col("top.owner").alias("owner")
    )


def modal_owner(membership: DataFrame) -> DataFrame:
    """Most frequent owner per company; ties go to the smallest string."""
    return top_owner(membership.groupBy("company", "owner").agg(F.count(F.lit(1)).alias("n")))


def adoption_by_company(membership: DataFrame) -> DataFrame:
    """Per listed company: modal owner, members, signed in, not signed in, pct.

    Members are counted per company and owner first; only these counts are
    compared to pick the owner.
    """
    counts = membership.groupBy("company", "owner").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("accessed").alias("accessed")
    )
    agg = counts.groupBy("company").agg(
        F.min(F.struct((-F.col("n")).alias("less"), "owner")).alias("top"),
        F.sum("n").alias("total"),
        F.sum("accessed").alias("accessed"),
    )
    return agg.select(
        "company",
        F.col("top.owner").alias("owner"),
        "total",
        "accessed",
        (F.col("total") - F.col("accessed")).alias("not_accessed"),
        adoption_pct(F.col("accessed"), F.col("total")).alias("pct"),
    )


def adoption_pct_by_company(membership: DataFrame) -> DataFrame:
    agg = membership.groupBy("company").agg(
        F.count_if("accessed").alias("accessed"), F.count(F.lit(1)).alias("total")
    )
    return agg.select(
        "company", "accessed", "total",
        adoption_pct(F.col("accessed"), F.col("total")).alias("pct"),
    )


def adoption_summary(enriched: DataFrame, as_of: str) -> DataFrame:
    """One row of headline adoption figures over all members, in one pass."""
    rows = _with_base_companies(enriched)
    first = F.col("_first")
    base_flag = F.col("migrated") & F.col("active")
    counts = rows.agg(
        F.count_distinct("_company").alias("companies"),
        F.count_if(first & base_flag).alias("total"),
        F.count_if(first & base_flag & F.col("accessed")).alias("accessed"),
        F.count_if(first & ~F.col("in_directory")).alias("unmatched"),
        F.count_if(first & ~F.col("migrated")).alias("pending"),
    )
    return counts.select(
        "companies",
        "total",
        "accessed",
        (F.col("total") - F.col("accessed")).alias("not_accessed"),
        adoption_pct(F.col("accessed"), F.col("total")).alias("pct"),
        "unmatched",
        "pending",
        F.lit(as_of).alias("as_of"),
    )


def _with_base_companies(enriched: DataFrame) -> DataFrame:
    """Member rows, each adoption-base row once per distinct company it lists.

    Adds ``_company`` (null outside the adoption base) and ``_first``, true on
    exactly one output row per member row, so counts over ``_first`` count
    members while distinct counts over ``_company`` count listed companies.
    One pass over the members serves both.
    """
    base_flag = F.col("migrated") & F.col("active")
    listed = F.when(base_flag, F.array_distinct("companies")).otherwise(
        F.array().cast("array<string>")
    )
    exploded = enriched.select("*", F.posexplode_outer(listed).alias("_pos", "_company"))
    return exploded.withColumn("_first", F.coalesce(F.col("_pos") == 0, F.lit(True)))


def adoption_by_owner(enriched: DataFrame) -> DataFrame:
    """Per owner of adoption-base or pending members: companies, figures, pending.

    One grouping over the members: adoption-base rows give the figures and
    the distinct companies, pending rows the pending count.  Owners with only
    pending members show zero figures; the '' owner is left out.
    """
    rows = _with_base_companies(enriched)
    first = F.col("_first")
    base_flag = F.col("migrated") & F.col("active")
    grouped = rows.groupBy("owner").agg(
        F.count_if(first & base_flag).alias("total"),
        F.count_if(first & base_flag & F.col("accessed")).alias("accessed"),
        F.count_distinct("_company").alias("companies"),
        F.count_if(first & ~F.col("migrated")).alias("pending"),
    )
    kept = grouped.where(
        (F.col("owner") != F.lit("")) & ((F.col("total") > 0) | (F.col("pending") > 0))
    )
    return kept.select(
        "owner",
        "companies",
        "total",
        "accessed",
        (F.col("total") - F.col("accessed")).alias("not_accessed"),
        adoption_pct(F.col("accessed"), F.col("total")).alias("pct"),
        "pending",
    )


def status_funnel(enriched: DataFrame) -> DataFrame:
    """Migrated members before and after the account-status filter."""
    counts = enriched.agg(
        F.count_if("migrated").alias("migrated"),
        F.count_if(F.col("migrated") & F.col("active")).alias("active"),
    )
    return counts.select(
        "migrated", "active", (F.col("migrated") - F.col("active")).alias("excluded")
    )


def migrated_companies(enriched: DataFrame) -> DataFrame:
    """Sorted distinct company spellings of the adoption base."""
    return (
        migrated_active_members(enriched)
        .select(F.explode("companies").alias("company"))
        .distinct()
        .orderBy("company")
    )


def owner_list(enriched: DataFrame) -> DataFrame:
    """Sorted owners of adoption-base and pending members, without ''."""
    segment = (F.col("migrated") & F.col("active")) | ~F.col("migrated")
    return (
        enriched.where(segment & (F.col("owner") != F.lit("")))
        .select("owner")
        .distinct()
        .orderBy("owner")
    )


def owner_followup(enriched: DataFrame) -> DataFrame:
    """Per (owner, primary company), adoption-base members who never signed in."""
    never = migrated_active_members(enriched).where(~F.col("accessed"))
    return never.groupBy("owner", F.col("primary_company").alias("company")).agg(
        F.count(F.lit(1)).alias("members"),
        F.array_sort(F.collect_set("email_key")).alias("emails"),
    )


def unmatched_by_domain(enriched: DataFrame) -> DataFrame:
    """Members missing from the directory, grouped by email domain."""
    domain = F.coalesce(email_domain(F.col("email_key")), F.lit(""))
    return (
        unmatched_members(enriched)
        .groupBy(domain.alias("domain"))
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.count_if("migrated").alias("migrated"),
            F.count_distinct("email_key").alias("distinct_emails"),
        )
    )


def pending_by_company(enriched: DataFrame, match: DataFrame) -> DataFrame:
    """Members not yet migrated, grouped by their directory company."""
    company = F.coalesce(F.col("directory_company"), F.lit(""))
    grouped = (
        pending_members(enriched)
        .groupBy(company.alias("company"))
        .agg(F.count(F.lit(1)).alias("pending"), F.count_if("accessed").alias("accessed"))
    )
    owners = match.select(F.col("name").alias("company"), F.col("owner").alias("_owner"))
    return grouped.join(owners, "company", "left").select(
        "company", "pending", "accessed", F.coalesce("_owner", F.lit("")).alias("owner")
    )


# Reference SQL (DuckDB) over member_report.
ACCESSED_FLAG_SQL = """
SELECT row_no, last_access IS DISTINCT FROM 'Nunca acessou' AS accessed
FROM member_report
"""

DISPLAY_TEXT_SQL = """
SELECT row_no,
       replace(coalesce(name, ''), '"', '&quot;') AS name,
       replace(coalesce(email, ''), '"', '&quot;') AS email,
       replace(coalesce(cohorts, ''), '"', '&quot;') AS cohorts,
       replace(coalesce(last_access, ''), '"', '&quot;') AS last_access,
       replace(coalesce(status, ''), '"', '&quot;') AS status,
       replace(coalesce(created, ''), '"', '&quot;') AS created
FROM member_report
"""
