"""Named report queries over a folder of exports and rule tables.

Every function takes ``(spark, folder)`` and returns a DataFrame; the folder
holds ``member_report``, ``user_directory``, ``account_roster``,
``lesson_consumption`` and the rule tables as Parquet.  The team's report
settings are the module defaults below; pass other ``Rules`` to the
operators directly for another deployment.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.text import (
    display_text,
    email_key as email_key_col,
    is_blank,
    sql_whitespace_literal,
)
from cohortlens.operators import accounts as acc
from cohortlens.operators import activity as act
from cohortlens.operators import members as mem
from cohortlens.operators import changes, churn, engagement, insights, quality, recommend, repairs, sketches, viewing
from cohortlens.operators.clusters import spelling_clusters
from cohortlens.operators.directory import directory_conflicts, directory_first
from cohortlens.operators.matching import (
    ambiguous_owner_matches as ambiguous_matches,
    apply_overrides,
    match_dimension,
    owner_accounts,
    owner_match,
    status_accounts,
    status_match,
    unknown_names,
)
from cohortlens.plans import history, public
from cohortlens.plans.ledger import Ledger
from cohortlens.plans.report import AdoptionReport
from cohortlens.plans.snapshot import published_records, snapshot_refresh as refresh_snapshot
from cohortlens.plans.storage import fresh_folder, shared_folder, write_parquet
from cohortlens.sources.publish import json_publish as publish_json, read_published
from cohortlens.rules import Rules
from cohortlens.sources.exports import import_exports
from cohortlens.sources.tables import load_exports, load_rules, read_table

# The team's settings: staff rows without a customer company are attributed
# to the platform's own team and its internal owner.
REPORT_RULES = Rules(staff_company="Núcleo Interno", staff_owner="Equipe Interna")
REPORT_DATE = dt.date(2025, 1, 2)
# The member report's exports in order, with the day each was taken.
MEMBER_EXPORTS = {"member_report": dt.date(2025, 1, 1), "member_report_later": dt.date(2025, 1, 31)}


def report(spark: SparkSession, folder: str) -> AdoptionReport:
    return AdoptionReport.from_folder(spark, folder, REPORT_RULES, REPORT_DATE)


# Keys and per-row flags.
EMAIL_KEY_SQL = f"""
SELECT 'member_report' AS "table", row_no, trim(lower(email), {sql_whitespace_literal()}) AS email_key
FROM member_report
UNION ALL
SELECT 'user_directory', row_no, trim(lower(email), {sql_whitespace_literal()}) FROM user_directory
UNION ALL
SELECT 'lesson_consumption', row_no, trim(lower(email), {sql_whitespace_literal()})
FROM lesson_consumption
"""


def email_key(spark: SparkSession, folder: str) -> DataFrame:
    ex = load_exports(spark, folder, validate=False)
    parts = [
        df.select(F.lit(name).alias("table"), "row_no", email_key_col(F.col("email")).alias("email_key"))
        for name, df in (
            ("member_report", ex.members),
            ("user_directory", ex.directory),
            ("lesson_consumption", ex.activity),
        )
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def name_keys(spark: SparkSession, folder: str) -> DataFrame:
    return acc.name_keys(read_table(spark, folder, "account_roster"))


def cohort_companies(spark: SparkSession, folder: str) -> DataFrame:
    return report(spark, folder).member_base.select("row_no", "companies")


def primary_company(spark: SparkSession, folder: str) -> DataFrame:
    return report(spark, folder).member_base.select("row_no", "primary_company")


def migrated_flag(spark: SparkSession, folder: str) -> DataFrame:
    return report(spark, folder).member_base.select("row_no", "migrated")


def accessed_flag(spark: SparkSession, folder: str) -> DataFrame:
    return report(spark, folder).member_base.select("row_no", "accessed")


def staff_flag(spark: SparkSession, folder: str) -> DataFrame:
    return report(spark, folder).activity_base.select("row_no", "staff")


def company_from_email(spark: SparkSession, folder: str) -> DataFrame:
    return report(spark, folder).activity_base.select("row_no", "hint")


def display_text_query(spark: SparkSession, folder: str) -> DataFrame:
    members = read_table(spark, folder, "member_report")
    return members.select(
        "row_no", *[display_text(F.col(c)).alias(c) for c in mem.MEMBER_TEXT]
    )


def purchase_month(spark: SparkSession, folder: str) -> DataFrame:
    return report(spark, folder).activity_base.select("row_no", "purchase_day", "month")


# Account dimensions.
def active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return acc.active_accounts(read_table(spark, folder, "account_roster"), REPORT_RULES)


def company_status_sets(spark: SparkSession, folder: str) -> DataFrame:
    return acc.company_status_sets(read_table(spark, folder, "account_roster"), REPORT_RULES)


def folded_status_sets(spark: SparkSession, folder: str) -> DataFrame:
    return report(spark, folder).account_dims.folded_status


def owner_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return report(spark, folder).account_dims.owners


def owner_by_folded_name(spark: SparkSession, folder: str) -> DataFrame:
    return report(spark, folder).account_dims.folded_owners


def account_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return acc.account_conflicts(read_table(spark, folder, "account_roster"), REPORT_RULES)


# Matching.
def company_status_match(spark: SparkSession, folder: str) -> DataFrame:
    r = report(spark, folder)
    return status_match(r.member_name_set, r.account_dims, r.rules)


def company_owner_match(spark: SparkSession, folder: str) -> DataFrame:
    r = report(spark, folder)
    return owner_match(r.member_name_set, r.account_dims, r.rules)


def owner_overrides(spark: SparkSession, folder: str) -> DataFrame:
    r = report(spark, folder)
    owners = owner_match(r.member_name_set, r.account_dims, r.rules)
    return apply_overrides(owners, r.rule_tables.owner_override)


def ambiguous_owner_matches(spark: SparkSession, folder: str) -> DataFrame:
    r = report(spark, folder)
    return ambiguous_matches(r.member_name_set, r.account_dims, r.rules)


def company_match_dimension(spark: SparkSession, folder: str) -> DataFrame:
    r = report(spark, folder)
    return match_dimension(r.all_name_set, r.account_dims, r.rules)


# Directory.
def directory_first_query(spark: SparkSession, folder: str) -> DataFrame:
    return directory_first(read_table(spark, folder, "user_directory"))


def directory_conflicts_query(spark: SparkSession, folder: str) -> DataFrame:
    return directory_conflicts(read_table(spark, folder, "user_directory"))


# Members.
def members_with_directory(spark: SparkSession, folder: str) -> DataFrame:
    return report(spark, folder).members.select("row_no", "email_key", "directory_company")


def member_company(spark: SparkSession, folder: str) -> DataFrame:
    return report(spark, folder).members.select("row_no", "company")


def member_owner(spark: SparkSession, folder: str) -> DataFrame:
    return report(spark, folder).members.select("row_no", "owner")


def member_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    return mem.member_enrichment(report(spark, folder).members)


def migrated_active_members(spark: SparkSession, folder: str) -> DataFrame:
    return report(spark, folder).adoption_base.select(
        "row_no", "email_key", "companies", "company", "owner", "accessed"
    )


def pending_members(spark: SparkSession, folder: str) -> DataFrame:
    return report(spark, folder).pending_members()


def accessed_members(spark: SparkSession, folder: str) -> DataFrame:
    return report(spark, folder).accessed_members()


def not_accessed_members(spark: SparkSession, folder: str) -> DataFrame:
    return report(spark, folder).not_accessed_members()


def unmatched_members(spark: SparkSession, folder: str) -> DataFrame:
    return report(spark, folder).unmatched_members()


def member_rows(spark: SparkSession, folder: str) -> DataFrame:
    return mem.member_rows(report(spark, folder).members)


def company_membership(spark: SparkSession, folder: str) -> DataFrame:
    return report(spark, folder).membership


def modal_owner(spark: SparkSession, folder: str) -> DataFrame:
    return mem.modal_owner(report(spark, folder).membership)


def adoption_summary(spark: SparkSession, folder: str) -> DataFrame:
    return report(spark, folder).adoption_summary()


def adoption_by_company(spark: SparkSession, folder: str) -> DataFrame:
    return report(spark, folder).adoption_by_company()


def adoption_by_owner(spark: SparkSession, folder: str) -> DataFrame:
    return report(spark, folder).adoption_by_owner()


def status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return mem.status_funnel(report(spark, folder).members)


def migrated_companies(spark: SparkSession, folder: str) -> DataFrame:
    return mem.migrated_companies(report(spark, folder).members)


def owner_list(spark: SparkSession, folder: str) -> DataFrame:
    return mem.owner_list(report(spark, folder).members)


def adoption_pct(spark: SparkSession, folder: str) -> DataFrame:
    return mem.adoption_pct_by_company(report(spark, folder).membership)


def owner_followup(spark: SparkSession, folder: str) -> DataFrame:
    return mem.owner_followup(report(spark, folder).members)


def unmatched_by_domain(spark: SparkSession, folder: str) -> DataFrame:
    return mem.unmatched_by_domain(report(spark, folder).members)


def pending_by_company(spark: SparkSession, folder: str) -> DataFrame:
    r = report(spark, folder)
    return mem.pending_by_company(r.members, r.member_match)


# Consumption.
def activity_with_directory(spark: SparkSession, folder: str) -> DataFrame:
    return report(spark, folder).activity_resolved.select(
        "row_no", "email_key", "directory_company"
    )


def activity_company(spark: SparkSession, folder: str) -> DataFrame:
    return report(spark, folder).activity_resolved.select("row_no", "company")


def company_alias_rewrite(spark: SparkSession, folder: str) -> DataFrame:
    return report(spark, folder).activity_resolved.select(
        "row_no", F.col("company_before").alias("before"), "company"
    )


def activity_owner(spark: SparkSession, folder: str) -> DataFrame:
    return report(spark, folder).activity.select("row_no", "owner")


def activity_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    return act.activity_enrichment(report(spark, folder).activity)


def activity_in_scope(spark: SparkSession, folder: str) -> DataFrame:
    return act.activity_enrichment(report(spark, folder).in_scope)


def activity_rows(spark: SparkSession, folder: str) -> DataFrame:
    return report(spark, folder).activity_rows()


def activity_by_company(spark: SparkSession, folder: str) -> DataFrame:
    return act.activity_by_company(report(spark, folder).in_scope)


def activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return report(spark, folder).activity_summary()


def content_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return report(spark, folder).content_ranking()


def company_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return report(spark, folder).company_ranking()


def activity_months(spark: SparkSession, folder: str) -> DataFrame:
    return report(spark, folder).activity_months()


def monthly_activity_by_company(spark: SparkSession, folder: str) -> DataFrame:
    return act.monthly_activity_by_company(report(spark, folder).in_scope)


def content_by_company(spark: SparkSession, folder: str) -> DataFrame:
    return act.content_by_company(report(spark, folder).in_scope)


def content_completion(spark: SparkSession, folder: str) -> DataFrame:
    return act.content_completion(report(spark, folder).in_scope)


def company_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    r = report(spark, folder)
    return act.scorecard(
        mem.adoption_by_company(r.membership), act.activity_by_company(r.in_scope)
    )


def members_without_activity(spark: SparkSession, folder: str) -> DataFrame:
    r = report(spark, folder)
    return quality.members_without_activity(r.adoption_base, r.exports.activity)


def invalid_purchase_dates(spark: SparkSession, folder: str) -> DataFrame:
    return act.invalid_purchase_dates(read_table(spark, folder, "lesson_consumption"))


def unrecognized_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    members = read_table(spark, folder, "member_report")
    return quality.unrecognized_cohorts(members)


def member_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_rows(read_table(spark, folder, "member_report"), mem.MEMBER_TEXT)


def activity_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_rows(
        read_table(spark, folder, "lesson_consumption"), act.ACTIVITY_TEXT
    )


def activity_summary_dedup(spark: SparkSession, folder: str) -> DataFrame:
    r = report(spark, folder)
    return quality.summary_without_copies(r.in_scope, r.exports.activity)


def input_validation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.input_validation(load_exports(spark, folder, validate=False))


# Written tables and quarantines.  Each run writes into a fresh folder under
# the session's shared checkpoint folder and returns the table read back.
def member_enrichment_written(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_folder(spark, "member_enrichment")
    return write_parquet(mem.member_enrichment(report(spark, folder).members), out)


def activity_enrichment_written(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_folder(spark, "activity_enrichment")
    return write_parquet(act.activity_enrichment(report(spark, folder).activity), out)


def company_match_dimension_written(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_folder(spark, "company_match_dimension")
    return write_parquet(company_match_dimension(spark, folder), out)


def _quarantine(spark: SparkSession, table: DataFrame, flagged: DataFrame, purpose: str) -> DataFrame:
    """Write flagged rows, whole and with their flags, apart from the clean rows; return the flags."""
    out = fresh_folder(spark, purpose)
    flags = flagged.select("row_no", *[c for c in flagged.columns if c not in table.columns])
    removed = write_parquet(table.join(flags, "row_no"), f"{out}/flagged")
    write_parquet(table.join(removed.select("row_no"), "row_no", "left_anti"), f"{out}/clean")
    return removed.select(flagged.columns)


def activity_duplicates_written(spark: SparkSession, folder: str) -> DataFrame:
    table = read_table(spark, folder, "lesson_consumption")
    return _quarantine(spark, table, quality.duplicate_rows(table, act.ACTIVITY_TEXT), "activity_duplicates")


def member_duplicates_written(spark: SparkSession, folder: str) -> DataFrame:
    table = read_table(spark, folder, "member_report")
    return _quarantine(spark, table, quality.duplicate_rows(table, mem.MEMBER_TEXT), "member_duplicates")


def invalid_purchase_dates_written(spark: SparkSession, folder: str) -> DataFrame:
    table = read_table(spark, folder, "lesson_consumption")
    return _quarantine(spark, table, act.invalid_purchase_dates(table), "invalid_purchase_dates")


# Publishing.
def json_publish(spark: SparkSession, folder: str) -> DataFrame:
    rows = report(spark, folder).activity_rows()
    out = fresh_folder(spark, "activity_rows_json")
    publish_json(rows, out)
    return read_published(spark, out, rows.schema)


def snapshot_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return refresh_snapshot(spark, folder, fresh_folder(spark, "snapshot"), REPORT_RULES, REPORT_DATE)


def public_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the detail lists without personal data; members keep their pseudonyms from run to run."""
    secret = public.kept_secret(spark, f"{shared_folder(spark)}/cohortlens-secrets/members")
    return public.publish_report(report(spark, folder), secret, fresh_folder(spark, "public_report"))


def report_from_csv(
    spark: SparkSession, folder: str, paths: Mapping[str, Sequence[str]], delimiters: Mapping[str, str] | None = None
) -> DataFrame:
    """Every record of the report, read from CSV exports and the rule tables in ``folder``."""
    exports = import_exports(spark, paths, delimiters)
    return published_records(AdoptionReport(spark, exports, load_rules(spark, folder), REPORT_RULES, REPORT_DATE))


# Follow-up planning.
def owner_workload(spark: SparkSession, folder: str) -> DataFrame:
    r = report(spark, folder)
    return insights.owner_workload(r.account_dims.owners, r.adoption_base, r.in_scope)


def company_trend(spark: SparkSession, folder: str) -> DataFrame:
    return insights.company_trend(report(spark, folder).in_scope)


def content_reach(spark: SparkSession, folder: str) -> DataFrame:
    return insights.content_reach(report(spark, folder).in_scope)


def cohort_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Members per cohort and per number of cohorts; each member row's number is written too."""
    numbers = insights.cohort_numbers(read_table(spark, folder, "member_report"))
    return insights.cohort_size_distribution(write_parquet(numbers, fresh_folder(spark, "cohort_numbers")))


def stale_members(spark: SparkSession, folder: str) -> DataFrame:
    return insights.stale_members(report(spark, folder).adoption_base, REPORT_DATE)


def owner_override_report(spark: SparkSession, folder: str) -> DataFrame:
    before = report(spark, folder)
    after = before.with_owner_overrides()
    return insights.override_effect((before.members, before.in_scope), (after.members, after.in_scope))


def churn_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Every active account with its risk of leaving, what speaks for it, and who owns it."""
    r = report(spark, folder)
    names = r.member_match.select("name").unionByName(r.activity_match.select("name")).distinct()
    accounts = write_parquet(status_accounts(names, r.account_dims, r.rules), fresh_folder(spark, "account_names"))
    figures = write_parquet(churn.account_figures(r.members, r.activity, accounts, REPORT_DATE), fresh_folder(spark, "account_figures"))
    owners = r.account_dims.folded_owners.select(F.col("folded_key").alias("account"), "owner")
    return churn.churn_risk(figures, r.account_dims.folded_status).join(owners, "account", "left").orderBy(F.desc("risk"), "account")


# Successive exports of the member report.
def later_report(spark: SparkSession, folder: str, earlier: AdoptionReport) -> AdoptionReport:
    """The earlier report with the newest member export in place of its own."""
    return earlier.with_members(read_table(spark, folder, "member_report_later"))


def member_history(spark: SparkSession, folder: str) -> DataFrame:
    """Apply both member exports to a new history table and return every state with its dates."""
    ledger = Ledger(spark, fresh_folder(spark, "member_history"))
    for name, day in MEMBER_EXPORTS.items():
        history.apply_export(ledger, day, read_table(spark, folder, name))
    return history.member_history(ledger)


def adoption_change(spark: SparkSession, folder: str) -> DataFrame:
    before = report(spark, folder)
    after = later_report(spark, folder, before)
    return changes.adoption_change(before.adoption_base, before.member_base, after.adoption_base, after.member_base)


def reactivated_members(spark: SparkSession, folder: str) -> DataFrame:
    before = report(spark, folder)
    after = later_report(spark, folder, before)
    return changes.reactivated_members(before.member_base, after.members, MEMBER_EXPORTS["member_report"], REPORT_RULES)


# Gaps in the directory, the roster and the cohort labels.
def directory_completion(spark: SparkSession, folder: str) -> DataFrame:
    r = report(spark, folder)
    return repairs.directory_completion(r.member_base, r.directory_first, r.member_match)


def missing_accounts(spark: SparkSession, folder: str) -> DataFrame:
    r = later_report(spark, folder, report(spark, folder))
    return repairs.missing_accounts(r.members, unknown_names(r.member_name_set, r.account_dims, r.rules), r.account_dims)


def account_migration(spark: SparkSession, folder: str) -> DataFrame:
    r = report(spark, folder)
    given_by = owner_accounts(r.member_name_set, r.account_dims, r.rules)
    return repairs.account_migration(r.members, r.exports.accounts, r.account_dims, given_by, r.rules)


def cohort_repair(spark: SparkSession, folder: str) -> DataFrame:
    r = report(spark, folder)
    return repairs.repair_effect(r.adoption_by_company(), r.with_repaired_cohorts().adoption_by_company())


# Lesson use by the viewing log.
def _views(spark: SparkSession, folder: str, activity: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Monthly views and the enrollments they belong to; log lines that belong to none are written apart."""
    log = read_table(spark, folder, "lesson_view")
    out = fresh_folder(spark, "viewing")
    enrollments = write_parquet(viewing.latest_enrollments(activity, columns), f"{out}/enrollments")
    write_parquet(viewing.unusable_views(log, enrollments), f"{out}/unusable_views")
    return viewing.monthly_views(log), enrollments


def viewing_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return viewing.viewing_by_month(*_views(spark, folder, report(spark, folder).activity, ["email_key", "company", "in_scope"]))


def viewing_retention(spark: SparkSession, folder: str) -> DataFrame:
    return viewing.viewing_retention(*_views(spark, folder, report(spark, folder).activity, ["email_key", "in_scope"]))


def unwatched_lessons(spark: SparkSession, folder: str) -> DataFrame:
    activity = report(spark, folder).activity
    return viewing.unwatched_lessons(*_views(spark, folder, activity, ["company", "in_scope", "purchase_day"]))


def sign_in_evidence(spark: SparkSession, folder: str) -> DataFrame:
    r = report(spark, folder)
    return viewing.sign_in_evidence(r.adoption_base, *_views(spark, folder, r.activity_base, ["email_key"]))


def time_to_first_lesson(spark: SparkSession, folder: str) -> DataFrame:
    r = report(spark, folder)
    return engagement.time_to_first_lesson(r.adoption_base, *_views(spark, folder, r.activity_base, ["email_key"]))


def usage_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.usage_concentration(report(spark, folder).in_scope)


def second_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.second_addresses(report(spark, folder).adoption_base)


def lesson_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's five best new lessons; what several steps read is written once."""
    rows = report(spark, folder).in_scope.select("email_key", "content").dropna().distinct()
    taken = write_parquet(rows, fresh_folder(spark, "lessons_taken"))
    likeness = write_parquet(recommend.lesson_likeness(taken), fresh_folder(spark, "lesson_likeness"))
    return recommend.lesson_recommendations(taken, likeness)


# Graph and estimates.
def company_spelling_clusters(spark: SparkSession, folder: str) -> DataFrame:
    r = report(spark, folder)
    roster = (
        r.exports.accounts.select(F.col("company").alias("name"))
        .where(F.col("name").isNotNull() & ~is_blank(F.col("name")))
    )
    nodes = r.all_name_set.unionByName(roster).distinct()
    return spelling_clusters(nodes, r.rules.min_substring_len)


def approx_users_by_company(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_users_by_company(report(spark, folder).in_scope)


def progress_median_by_content(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.progress_quantiles(report(spark, folder).in_scope)


def frequent_contents(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.frequent_contents(report(spark, folder).in_scope)
