"""Account roster dimensions: status per name key and owner per name key.

All of these are small aggregations over the account roster.  Row order
matters for owners (the last active row names the owner, the first row
dates the name), so ``row_no`` drives ``max_by``/``min`` instead of file
order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.text import exact_key, fold_key, sql_whitespace_literal
from cohortlens.rules import Rules


def name_keys(accounts: DataFrame) -> DataFrame:
    """Exact and folded key of every account row: (row_no, exact_key, folded_key)."""
    return accounts.select(
        "row_no",
        exact_key(F.col("company")).alias("exact_key"),
        fold_key(F.col("company")).alias("folded_key"),
    )


def active_accounts(accounts: DataFrame, rules: Rules) -> DataFrame:
    """Account rows whose status is exactly the active label."""
    return accounts.select("row_no", "company", "status", "owner").where(
        F.col("status") == F.lit(rules.active_status)
    )


def company_status_sets(accounts: DataFrame, rules: Rules) -> DataFrame:
    """(exact_key, active): one active row makes the key active, else it is excluded."""
    return (
        accounts.where(F.col("company").isNotNull())
        .select(
            exact_key(F.col("company")).alias("exact_key"),
            F.col("status").eqNullSafe(F.lit(rules.active_status)).alias("is_active"),
        )
        .groupBy("exact_key")
        .agg(F.bool_or("is_active").alias("active"))
    )


def folded_status_sets(status_sets: DataFrame) -> DataFrame:
    """(folded_key, active) over the exact keys; active if any exact key is."""
    return (
        status_sets.select(fold_key(F.col("exact_key")).alias("folded_key"), "active")
        .groupBy("folded_key")
        .agg(F.bool_or("active").alias("active"))
    )


def owner_by_name(accounts: DataFrame, rules: Rules) -> DataFrame:
    """(exact_key, owner, first_row) over active rows with a company.

    The owner comes from the greatest ``row_no`` even when that owner is
    missing, in which case it reads as the missing-owner label.
    """
    return (
        active_accounts(accounts, rules)
        .where(F.col("company").isNotNull())
        .select(
            exact_key(F.col("company")).alias("exact_key"),
            F.coalesce(F.col("owner"), F.lit(rules.missing_owner_label)).alias("owner"),
            "row_no",
        )
        .groupBy("exact_key")
        .agg(
            F.max_by("owner", "row_no").alias("owner"),
            F.min("row_no").alias("first_row"),
        )
    )


def owner_by_folded_name(owners: DataFrame) -> DataFrame:
    """(folded_key, owner): among exact keys folding alike, the latest first_row wins."""
    return (
        owners.select(fold_key(F.col("exact_key")).alias("folded_key"), "owner", "first_row")
        .groupBy("folded_key")
        .agg(F.max_by("owner", "first_row").alias("owner"))
    )


def account_conflicts(accounts: DataFrame, rules: Rules) -> DataFrame:
    """Exact keys with several rows that disagree on status or owner.

    Reports the statuses and owners seen and what the report concludes: the
    key's active flag and its owner ('' when no row is active).
    """
    keyed = accounts.where(F.col("company").isNotNull()).select(
        exact_key(F.col("company")).alias("exact_key"), "status", "owner"
    )
    pair = F.struct(F.col("status"), F.col("owner"))
    grouped = keyed.groupBy("exact_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.to_json(pair)).alias("pairs"),
        F.array_sort(F.collect_set("status")).alias("statuses"),
        F.array_sort(F.collect_set("owner")).alias("owners"),
    )
    conflicts = grouped.where((F.col("rows") >= 2) & (F.col("pairs") >= 2)).drop("pairs")
    status = company_status_sets(accounts, rules)
    owners = owner_by_name(accounts, rules).select("exact_key", "owner")
    return (
        conflicts.join(status, "exact_key", "left")
        .join(owners, "exact_key", "left")
        .select(
            "exact_key", "rows", "statuses", "owners", "active",
            F.coalesce(F.col("owner"), F.lit("")).alias("owner"),
        )
    )


# Reference SQL (DuckDB) over the account_roster table.
ACTIVE_ACCOUNTS_SQL = """
SELECT row_no, company, status, owner
FROM account_roster
WHERE status = 'Ativo'
"""

COMPANY_STATUS_SETS_SQL = f"""
SELECT lower(trim(company, {sql_whitespace_literal()})) AS exact_key,
       bool_or(status IS NOT DISTINCT FROM 'Ativo') AS active
FROM account_roster
WHERE company IS NOT NULL
GROUP BY 1
"""

OWNER_BY_NAME_SQL = f"""
SELECT lower(trim(company, {sql_whitespace_literal()})) AS exact_key,
       arg_max(coalesce(owner, 'nan'), row_no) AS owner,
       min(row_no) AS first_row
FROM account_roster
WHERE status = 'Ativo' AND company IS NOT NULL
GROUP BY 1
"""
