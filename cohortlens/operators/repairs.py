"""Gaps in the directory, the roster and the cohort labels, and how to close them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.numbers import adoption_pct
from cohortlens.functions.text import email_domain, fold_key, is_blank
from cohortlens.operators.accounts import active_accounts
from cohortlens.operators.matching import AccountDimensions, nearby_keys
from cohortlens.rules import Rules


def domain_companies(first: DataFrame) -> DataFrame:
    """(domain, company) where more than half of a domain's directory addresses name the company.

    Addresses without a company don't count.  ``first`` is ``directory_first``.
    """
    named = first.where(F.col("email_key").contains("@") & ~is_blank(F.col("company")))
    counts = named.groupBy(email_domain(F.col("email_key")).alias("domain"), "company").agg(F.count(F.lit(1)).alias("n"))
    top = counts.groupBy("domain").agg(F.sum("n").alias("all"), F.max("n").alias("most"), F.max_by("company", "n").alias("company"))
    return top.where(2 * F.col("most") > F.col("all")).select("domain", "company")


def directory_completion(base: DataFrame, first: DataFrame, match: DataFrame) -> DataFrame:
    """A proposed directory line for every member address that the directory lacks.

    The company is the first that the address's latest line with one names in
    its cohorts, else that of most addresses of its domain.  ``match`` gives
    owners by company name.
    """
    missing = (
        base.where(F.col("email_key").isNotNull()).groupBy("email_key")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.max(F.when(F.col("primary_company").isNotNull(), F.struct("row_no", "primary_company"))).alias("last"),
        )
        .join(first.select("email_key"), "email_key", "left_anti")
    )
    domain = F.when(F.col("email_key").contains("@"), email_domain(F.col("email_key")))
    found = missing.withColumn("domain", domain).join(
        domain_companies(first).withColumnRenamed("company", "domain_company"), "domain", "left"
    )
    cohort = F.col("last.primary_company")
    source = F.when(cohort.isNotNull(), "cohort").when(F.col("domain_company").isNotNull(), "domain").otherwise("none")
    named = found.select("email_key", "lines", F.coalesce(cohort, "domain_company").alias("company"), source.alias("source"))
    owners = match.select(F.col("name").alias("company"), "owner")
    return named.join(owners, "company", "left").select(
        "email_key", "lines", "company", "source", F.coalesce("owner", F.lit("")).alias("owner")
    )


def missing_accounts(members: DataFrame, unknown: DataFrame, dims: AccountDimensions) -> DataFrame:
    """Companies without an account, their member rows, and the account that is spelt most alike.

    ``unknown`` comes from ``unknown_names``.  Equally close accounts go by name.
    """
    named = F.array_distinct(F.concat("companies", F.array("company")))
    counts = members.select(F.explode(named).alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("members"))
    accounts = dims.status_sets.select("exact_key", fold_key(F.col("exact_key")).alias("key"))
    spelt = accounts.groupBy("key").agg(F.min("exact_key").alias("exact_key"))
    closest = (
        nearby_keys(unknown.select("folded").distinct(), spelt.select("key")).join(spelt, "key")
        .groupBy("folded").agg(F.min(F.struct("distance", "exact_key")).alias("best"))
    )
    return unknown.join(counts, "name", "left").join(closest, "folded", "left").select(
        "name", F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
        F.col("best.exact_key").alias("closest"), F.col("best.distance").alias("distance"),
    )


def account_migration(
    members: DataFrame, accounts: DataFrame, dims: AccountDimensions, given_by: DataFrame, rules: Rules
) -> DataFrame:
    """Migrated, pending and signed-in members per active account, all its spellings joined.

    ``given_by`` comes from ``owner_accounts``.  Members are counted per company
    spelling before the spellings meet their accounts.
    """
    by_name = members.where(F.col("active") & F.col("company").isNotNull()).groupBy("company").agg(
        F.count_if("migrated").alias("migrated"), F.count_if(~F.col("migrated")).alias("pending"),
        F.count_if(F.col("migrated") & F.col("accessed")).alias("accessed"),
    )
    figures = ["migrated", "pending", "accessed"]
    counts = by_name.join(given_by, by_name["company"] == given_by["name"]).groupBy("account").agg(
        F.count(F.lit(1)).alias("spellings"), *[F.sum(c).alias(c) for c in figures]
    )
    key = fold_key(F.lower("company"))
    named = active_accounts(accounts, rules).where(F.col("company").isNotNull()).groupBy(key.alias("account")).agg(
        F.min_by("company", "row_no").alias("name")
    )
    owners = dims.folded_owners.where(F.col("folded_key") != "").select(F.col("folded_key").alias("account"), "owner")
    rows = owners.join(named, "account", "left").join(counts, "account", "left").na.fill(0)
    return rows.select(
        "account", "name", "owner", "spellings", *figures,
        adoption_pct(F.col("migrated"), F.col("migrated") + F.col("pending")).alias("migrated_pct"),
        adoption_pct(F.col("accessed"), F.col("migrated")).alias("accessed_pct"),
    )


def repair_effect(before: DataFrame, after: DataFrame) -> DataFrame:
    """Adoption per company with repaired cohort labels, next to the figures without."""
    earlier = before.select("company", *[F.col(c).alias(f"{c}_before") for c in ("total", "accessed", "pct")])
    both = after.select("company", "owner", "total", "accessed", "pct").join(earlier, "company", "full_outer")
    return both.na.fill(0).na.fill("", ["owner"])
