"""Report settings and the rule tables that steer matching.

Scalar settings live in :class:`Rules`.  List-valued rules (generic cohort
labels, staff domains, email hints, company aliases, owner overrides) are
small tables read next to the exports; :class:`RuleTables` holds them as
DataFrames and hands out their values only after checking the table is
within a fixed size, so nothing unbounded is ever pulled to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest rule table whose values are inlined into column expressions.
MAX_INLINE_RULES = 10_000


@dataclass(frozen=True)
class Rules:
    """Scalar settings of the adoption report."""

    active_status: str = "Ativo"
    never_accessed: str = "Nunca acessou"
    min_substring_len: int = 6
    missing_owner_label: str = "nan"
    staff_company: str = ""
    staff_owner: str = ""


class RuleTooLarge(ValueError):
    """A rule table is larger than can be inlined into expressions."""


def bounded_rows(df: DataFrame, name: str, limit: int = MAX_INLINE_RULES) -> list:
    """Rows of a small rule table, refusing tables above ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise RuleTooLarge(f"rule table {name} has more than {limit} rows")
    return rows


@dataclass
class RuleTables:
    """The list-valued rules as DataFrames."""

    generic_cohort: DataFrame
    staff_domain: DataFrame
    email_hint: DataFrame
    company_alias: DataFrame
    owner_override: DataFrame

    def generic_labels(self) -> list[str]:
        rows = bounded_rows(self.generic_cohort.select("label").distinct(), "generic_cohort")
        return sorted(r[0] for r in rows if r[0] is not None)

    def staff_domains(self) -> list[str]:
        rows = bounded_rows(self.staff_domain.select("domain").distinct(), "staff_domain")
        return sorted(r[0] for r in rows if r[0] is not None)

    def email_hints(self) -> list[tuple[str, str]]:
        """(needle, company) pairs in rank order."""
        df = self.email_hint.select("hint_rank", "needle", "company").orderBy("hint_rank")
        return [(r[1], r[2]) for r in bounded_rows(df, "email_hint")]

    def company_aliases(self) -> list[tuple[str, str]]:
        """(pattern, company) pairs in rank order."""
        df = self.company_alias.select("alias_rank", "pattern", "company").orderBy("alias_rank")
        return [(r[1], r[2]) for r in bounded_rows(df, "company_alias")]

    @staticmethod
    def empty(spark) -> "RuleTables":
        def table(schema: str) -> DataFrame:
            return spark.createDataFrame([], schema)

        return RuleTables(
            generic_cohort=table("label string"),
            staff_domain=table("domain string"),
            email_hint=table("hint_rank bigint, needle string, company string"),
            company_alias=table("alias_rank bigint, pattern string, company string"),
            owner_override=table("company_key string, owner string"),
        )


def literal_or_null(value: str) -> F.Column:
    """A string literal, or a typed null for an empty setting."""
    return F.lit(value) if value else F.lit(None).cast("string")
