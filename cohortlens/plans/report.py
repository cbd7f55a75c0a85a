"""The adoption report as one object of lazily built, shared DataFrames.

``AdoptionReport`` wires the operators together: it derives the account and
directory dimensions once, matches every distinct company spelling once, and
exposes the enriched member and consumption tables from which all datasets
are projections or rollups.  Dimensions whose size depends on the data are
broadcast only after their row count is checked.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.cohorts import cohort_companies, repaired_cohort_companies
from cohortlens.operators import activity as act
from cohortlens.operators import members as mem
from cohortlens.operators.directory import directory_first
from cohortlens.operators.matching import AccountDimensions, apply_overrides, match_dimension
from cohortlens.plans.storage import write_parquet
from cohortlens.rules import RuleTables, Rules
from cohortlens.sources.tables import Exports, load_exports, load_rules

# Largest dimension, in rows, that is shipped to every executor.
BROADCAST_ROW_LIMIT = 1_000_000

# Columns of the enriched tables that the published datasets are made of.
MEMBER_COLUMNS = [
    "row_no", *mem.MEMBER_TEXT, "email_key", "companies", "migrated", "accessed", "in_directory", "company", "owner", "active",
]
ACTIVITY_COLUMNS = ["row_no", *act.ACTIVITY_TEXT, "email_key", "company", "owner", "month", "in_scope"]


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Persist a derived dimension, count it, and mark it for broadcast if small.

    The count is the size check; above the limit the join stays a shuffle
    join (adaptive execution may still pick a broadcast from runtime sizes).
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    rows = kept.count()
    return F.broadcast(kept) if rows <= limit else kept


def broadcast_if_small_tracked(df: DataFrame, kept: list) -> DataFrame:
    out = broadcast_if_small(df)
    kept.append(out)
    return out


def _keep(df: DataFrame, kept: list | None = None) -> DataFrame:
    """Cache a dimension reused across many branches of one plan."""
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    if kept is not None:
        kept.append(cached)
    return cached


def as_of_text(day: dt.date) -> str:
    return day.strftime("%d/%m/%Y")


@dataclass
class AdoptionReport:
    """All report datasets over one set of exports and rules."""

    spark: SparkSession
    exports: Exports
    rule_tables: RuleTables
    rules: Rules = field(default_factory=Rules)
    run_date: dt.date = field(default_factory=dt.date.today)
    # How member cohorts are read.
    read_cohorts: mem.CohortReader = cohort_companies
    _batch_kept: list = field(default_factory=list, repr=False)

    @staticmethod
    def from_folder(
        spark: SparkSession, folder: str, rules: Rules, run_date: dt.date
    ) -> "AdoptionReport":
        return AdoptionReport(
            spark, load_exports(spark, folder), load_rules(spark, folder), rules, run_date
        )

    def prepare_for_batches(self) -> "AdoptionReport":
        """Cache the lookups that every batch of new consumption rows reuses."""
        self.__dict__["directory_first"] = _keep(self.directory_first)
        self.account_dims
        self.generic, self.staff_domains, self.hints, self.aliases
        return self

    def with_activity(self, activity: DataFrame) -> "AdoptionReport":
        """The same report over another set of consumption rows, sharing lookups."""
        other = AdoptionReport(
            self.spark, replace(self.exports, activity=activity), self.rule_tables,
            self.rules, self.run_date, self.read_cohorts, self._batch_kept,
        )
        for name in ("generic", "staff_domains", "hints", "aliases", "account_dims", "directory_first"):
            other.__dict__[name] = getattr(self, name)
        other.__dict__["_batch_scoped"] = True
        return other

    def batch_in_scope(self, activity: DataFrame, columns: list[str]) -> DataFrame:
        """In-scope rows of a batch with their company, owner and ``columns``.

        The rows are read and resolved once: matching their companies and every
        figure made of them start from a cached copy of these few columns.
        """
        batch = self.with_activity(activity)
        resolved = batch.activity_resolved.select("company", "staff", *columns)
        batch.__dict__["activity_resolved"] = _keep(resolved, self._batch_kept)
        return batch.in_scope

    def release_batches(self) -> None:
        """Drop the caches made for batches."""
        while self._batch_kept:
            self._batch_kept.pop().unpersist()

    def with_owner_overrides(self) -> "AdoptionReport":
        """The same report with the manual owner overrides applied to every company."""
        other = self._sharing_lookups()
        for name in ("member_match", "cohort_match", "activity_match"):
            match = getattr(self, name)
            owners = apply_overrides(match.select("name", "owner"), self.rule_tables.owner_override)
            other.__dict__[name] = broadcast_if_small(match.select("name", "active").join(owners, "name"))
        return other

    def _sharing_lookups(self, **changed) -> "AdoptionReport":
        """A copy with other fields that keeps the rule values and the account and directory lookups."""
        other = replace(self, _batch_kept=[], **changed)
        for name in ("generic", "staff_domains", "hints", "aliases", "account_dims", "directory_first"):
            other.__dict__[name] = getattr(self, name)
        return other

    def with_members(self, members: DataFrame) -> "AdoptionReport":
        """The same report over another export of the member report."""
        return self._sharing_lookups(exports=replace(self.exports, members=members))

    def with_repaired_cohorts(self) -> "AdoptionReport":
        """The same report with mistyped cohort labels of members read as meant."""
        return self._sharing_lookups(read_cohorts=repaired_cohort_companies)

    def write_enriched(self, out: str, **more: Column) -> None:
        """Write the enriched tables under ``out`` and take the copies for all datasets.

        They hold what the published datasets need, and the columns ``more``.  The
        writes are independent Spark jobs, submitted together.
        """
        tables = {"members": self.members.select(*MEMBER_COLUMNS), "activity": self.activity.select(*ACTIVITY_COLUMNS)}
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            copies = pool.map(lambda name: write_parquet(tables[name].withColumns(more), f"{out}/{name}"), tables)
            self.__dict__.update(zip(tables, copies, strict=True))
        self.__dict__["adoption_base"] = mem.migrated_active_members(self.members)

    @property
    def as_of(self) -> str:
        return as_of_text(self.run_date)

    # Rule values, inlined into expressions after a size check.
    @cached_property
    def generic(self) -> list[str]:
        return self.rule_tables.generic_labels()

    @cached_property
    def staff_domains(self) -> list[str]:
        return self.rule_tables.staff_domains()

    @cached_property
    def hints(self) -> list[tuple[str, str]]:
        return self.rule_tables.email_hints()

    @cached_property
    def aliases(self) -> list[tuple[str, str]]:
        return self.rule_tables.company_aliases()

    # Dimensions.
    @cached_property
    def account_dims(self) -> AccountDimensions:
        """Roster lookups, cached: each is read by several branches of the matcher."""
        dims = AccountDimensions.build(self.exports.accounts, self.rules)
        kept = AccountDimensions(
            status_sets=_keep(dims.status_sets),
            folded_status=_keep(dims.folded_status),
            owners=_keep(dims.owners),
            folded_owners=_keep(dims.folded_owners),
        )
        # Every derived table has at most one row per roster name key, so the
        # status-set count bounds them all.
        kept.small = kept.status_sets.count() <= BROADCAST_ROW_LIMIT
        return kept

    @cached_property
    def directory_first(self) -> DataFrame:
        return directory_first(self.exports.directory)

    @cached_property
    def member_base(self) -> DataFrame:
        return mem.member_base(self.exports.members, self.generic, self.rules, self.read_cohorts)

    @cached_property
    def member_name_set(self) -> DataFrame:
        """Spellings matched for members: cohort companies and directory companies."""
        directory = self.exports.directory.select(F.col("company").alias("name"))
        return _keep(mem.member_names(self.member_base).unionByName(directory).distinct())

    @cached_property
    def all_name_set(self) -> DataFrame:
        """Member spellings plus the cohort companies of the consumption export."""
        activity = self.activity_base.select(
            F.explode(cohort_companies(F.col("cohorts"), self.generic)).alias("name")
        )
        return _keep(self.member_name_set.unionByName(activity).distinct())

    def _match(self, names: DataFrame) -> DataFrame:
        return broadcast_if_small(match_dimension(names, self.account_dims, self.rules))

    @cached_property
    def member_match(self) -> DataFrame:
        return self._match(self.member_name_set)

    @cached_property
    def members(self) -> DataFrame:
        """Enriched member table, one row per export line."""
        return mem.enrich_members(self.member_base, self.directory_first, self.member_match)

    @cached_property
    def cohort_match(self) -> DataFrame:
        """Match dimension of the companies that cohorts name."""
        return self._match(_keep(mem.member_names(self.member_base)))

    @cached_property
    def adoption_base(self) -> DataFrame:
        """Migrated members of non-excluded companies."""
        return mem.migrated_active_members(mem.enrich_migrated(self.member_base, self.cohort_match))

    @cached_property
    def membership(self) -> DataFrame:
        return mem.company_membership(self.adoption_base)

    # Consumption.
    @cached_property
    def activity_base(self) -> DataFrame:
        return act.activity_base(
            self.exports.activity, self.generic, self.staff_domains, self.hints, self.rules
        )

    @cached_property
    def activity_resolved(self) -> DataFrame:
        return act.resolve_company(
            self.activity_base, self.directory_first, self.hints, self.aliases, self.rules
        )

    @cached_property
    def activity_match(self) -> DataFrame:
        if self.__dict__.get("_batch_scoped"):
            names = _keep(act.activity_names(self.activity_resolved), self._batch_kept)
            dim = match_dimension(names, self.account_dims, self.rules)
            return broadcast_if_small_tracked(dim, self._batch_kept)
        names = act.possible_names(
            self.exports.activity, self.exports.directory, self.generic, self.hints, self.aliases, self.rules
        )
        return self._match(_keep(names))

    @cached_property
    def activity(self) -> DataFrame:
        """Enriched consumption table, one row per export line."""
        return act.enrich_activity(self.activity_resolved, self.activity_match, self.rules)

    @cached_property
    def in_scope(self) -> DataFrame:
        return act.activity_in_scope(self.activity)

    # The twelve published datasets.
    def adoption_summary(self) -> DataFrame:
        return mem.adoption_summary(self.members, self.as_of)

    def adoption_by_company(self) -> DataFrame:
        return mem.adoption_by_company(self.membership).orderBy("company")

    def adoption_by_owner(self) -> DataFrame:
        return mem.adoption_by_owner(self.members).orderBy("owner")

    def accessed_members(self) -> DataFrame:
        return mem.member_rows(self.adoption_base.where(F.col("accessed")))

    def not_accessed_members(self) -> DataFrame:
        return mem.member_rows(self.adoption_base.where(~F.col("accessed")))

    def pending_members(self) -> DataFrame:
        return mem.member_rows(mem.pending_members(self.members))

    def unmatched_members(self) -> DataFrame:
        return mem.member_rows(mem.unmatched_members(self.members))

    def activity_summary(self) -> DataFrame:
        return act.activity_summary(self.in_scope)

    def activity_rows(self) -> DataFrame:
        return act.activity_rows(self.in_scope)

    def company_ranking(self) -> DataFrame:
        return act.company_ranking(act.activity_by_company(self.in_scope))

    def content_ranking(self) -> DataFrame:
        return act.content_ranking(self.in_scope)

    def activity_months(self) -> DataFrame:
        return act.activity_months(self.in_scope)

    def published(self) -> dict[str, DataFrame]:
        """The twelve datasets the report publishes, by name."""
        return {
            "adoption_summary": self.adoption_summary(),
            "adoption_by_company": self.adoption_by_company(),
            "adoption_by_owner": self.adoption_by_owner(),
            "accessed_members": self.accessed_members(),
            "not_accessed_members": self.not_accessed_members(),
            "pending_members": self.pending_members(),
            "unmatched_members": self.unmatched_members(),
            "activity_summary": self.activity_summary(),
            "activity_rows": self.activity_rows(),
            "company_ranking": self.company_ranking(),
            "content_ranking": self.content_ranking(),
            "activity_months": self.activity_months(),
        }
