"""Data-quality checks on the exports: required columns, repeated lines,
unrecognised cohort labels and members who never consumed a lesson.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.cohorts import cohort_pieces, is_recognised_piece
from cohortlens.functions.text import email_key, is_blank, sql_whitespace_literal
from cohortlens.operators.activity import activity_summary
from cohortlens.sources.tables import REQUIRED_COLUMNS, Exports


def input_validation(exports: Exports) -> DataFrame:
    """(table, column, present, rows, null_rows, blank_rows) per required column.

    One aggregation pass per table.  An absent column reports every row as
    null so that it can never look clean.
    """
    parts: list[DataFrame] = []
    for table, df in exports.tables().items():
        required = REQUIRED_COLUMNS[table]
        present = [c for c in required if c in df.columns]
        aggs = [F.count(F.lit(1)).alias("rows")]
        for i, c in enumerate(present):
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
            aggs.append(F.count_if(F.col(c).isNotNull() & is_blank(F.col(c))).alias(f"b{i}"))
        counted = df.agg(*aggs)
        entries = []
        for c in required:
            if c in present:
                i = present.index(c)
                entries.append(
                    F.struct(
                        F.lit(c).alias("column"), F.lit(True).alias("present"),
                        F.col(f"n{i}").alias("null_rows"), F.col(f"b{i}").alias("blank_rows"),
                    )
                )
            else:
                entries.append(
                    F.struct(
                        F.lit(c).alias("column"), F.lit(False).alias("present"),
                        F.col("rows").alias("null_rows"), F.lit(0).cast("bigint").alias("blank_rows"),
                    )
                )
        parts.append(
            counted.select(F.lit(table).alias("table"), "rows", F.explode(F.array(*entries)).alias("e"))
            .select("table", "e.column", "e.present", "rows", "e.null_rows", "e.blank_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(row_no, first_row_no) for every row repeating an earlier row's ``columns``.

    The earliest row of each content is found with a hash aggregate (partial
    aggregation absorbs hot contents), then joined back on the null-safe
    content.  No group is ever gathered into one task.
    """
    cols = list(columns)
    firsts = df.groupBy(*cols).agg(F.min("row_no").alias("first_row_no"))
    renamed = firsts.select(
        *[F.col(c).alias(f"_f_{c}") for c in cols], "first_row_no"
    )
    cond = [df[c].eqNullSafe(renamed[f"_f_{c}"]) for c in cols]
    joined = df.select("row_no", *cols).join(renamed, cond)
    return joined.where(F.col("row_no") > F.col("first_row_no")).select(
        "row_no", "first_row_no"
    )


def summary_without_copies(in_scope: DataFrame, activity: DataFrame) -> DataFrame:
    """activity_summary over in-scope rows without repeated export lines."""
    from cohortlens.operators.activity import ACTIVITY_TEXT

    copies = duplicate_rows(activity, ACTIVITY_TEXT).select("row_no")
    kept = in_scope.join(copies, "row_no", "left_anti")
    clean = activity_summary(kept)
    raw = in_scope.agg(F.count(F.lit(1)).alias("raw_total"))
    return clean.crossJoin(raw).select("total", "raw_total", "users", "companies", "contents")


def unrecognized_cohorts(members: DataFrame) -> DataFrame:
    """Distinct cohort pieces that fit no company-label form, with member rows."""
    pieces = members.where(F.col("cohorts").isNotNull()).select(
        "row_no", F.explode(F.array_distinct(cohort_pieces(F.col("cohorts")))).alias("piece")
    )
    odd = pieces.where((F.col("piece") != F.lit("")) & ~is_recognised_piece(F.col("piece")))
    return odd.groupBy("piece").agg(F.count(F.lit(1)).alias("rows"))


def members_without_activity(adoption_base: DataFrame, activity: DataFrame) -> DataFrame:
    """Adoption-base members whose email key appears on no consumption row."""
    seen = (
        activity.select(email_key(F.col("email")).alias("email_key"))
        .where(F.col("email_key").isNotNull())
        .distinct()
    )
    return (
        adoption_base.where(F.col("email_key").isNotNull())
        .join(seen, "email_key", "left_anti")
        .select("row_no", "email_key", "company", "owner", "accessed")
    )


# Reference SQL (DuckDB): window partitions treat nulls as equal, as the
# copy rule requires.
MEMBER_DUPLICATES_SQL = """
SELECT row_no, first_row_no
FROM (
  SELECT row_no,
         min(row_no) OVER (PARTITION BY name, email, cohorts, last_access, status, created)
           AS first_row_no
  FROM member_report
)
WHERE row_no > first_row_no
"""

ACTIVITY_DUPLICATES_SQL = """
SELECT row_no, first_row_no
FROM (
  SELECT row_no,
         min(row_no) OVER (PARTITION BY name, email, cohorts, content, progress, enrollment,
                                        purchase_date, status) AS first_row_no
  FROM lesson_consumption
)
WHERE row_no > first_row_no
"""

UNRECOGNIZED_COHORTS_SQL = f"""
SELECT piece, count(DISTINCT row_no) AS rows
FROM (
  SELECT row_no, trim(p, {sql_whitespace_literal()}) AS piece
  FROM (SELECT row_no, unnest(string_split(cohorts, ',')) AS p
        FROM member_report WHERE cohorts IS NOT NULL)
)
WHERE piece <> '' AND NOT regexp_full_match(piece, '[0-9]+ - .+')
GROUP BY piece
"""
