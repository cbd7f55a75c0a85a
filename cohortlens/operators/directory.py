"""User directory: one company per normalised email key.

The directory may list an address several times.  The report keeps the
earliest line per key (by ``row_no``), even when that line has no company;
all lines without an email form one group with a null key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.text import email_key, sql_whitespace_literal


def keyed_directory(directory: DataFrame) -> DataFrame:
    return directory.select(
        "row_no", email_key(F.col("email")).alias("email_key"), "company"
    )


def directory_first(directory: DataFrame) -> DataFrame:
    """(email_key, company, first_row): the smallest-row_no line per key.

    ``min`` over a (row_no, company) struct is a plain hash aggregate with a
    map-side partial step, so a key repeated on many lines never gathers its
    lines into one task.
    """
    return (
        keyed_directory(directory)
        .groupBy("email_key")
        .agg(F.min(F.struct("row_no", "company")).alias("first"))
        .select(
            "email_key",
            F.col("first.company").alias("company"),
            F.col("first.row_no").alias("first_row"),
        )
    )


def directory_conflicts(directory: DataFrame) -> DataFrame:
    """Email keys whose lines disagree on the company, with the company kept."""
    keyed = keyed_directory(directory)
    grouped = keyed.groupBy("email_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("company")).alias("companies"),
        F.count_if(F.col("company").isNull()).alias("null_rows"),
        F.min(F.struct("row_no", "company")).alias("first"),
    )
    distinct = F.size("companies")
    conflict = (distinct >= 2) | ((distinct >= 1) & (F.col("null_rows") > 0))
    return grouped.where(conflict).select(
        "email_key", "rows", "companies", F.col("first.company").alias("kept")
    )


def join_directory(facts: DataFrame, first: DataFrame) -> DataFrame:
    """Left-join facts to ``directory_first`` on ``email_key``, null keys matching.

    Adds ``in_directory`` and ``directory_company``.  Both sides can be large,
    so this is a shuffle join; a hot email key on the fact side is split by
    adaptive skew-join handling, and the directory side holds one row per key.
    """
    dims = first.select(
        F.col("email_key").alias("_dir_key"),
        F.col("company").alias("directory_company"),
        F.lit(True).alias("_in_dir"),
    )
    joined = facts.join(dims, facts["email_key"].eqNullSafe(dims["_dir_key"]), "left")
    return joined.withColumn(
        "in_directory", F.coalesce(F.col("_in_dir"), F.lit(False))
    ).drop("_dir_key", "_in_dir")


# Reference SQL (DuckDB): the first line per email key, null keys as one group.
DIRECTORY_FIRST_SQL = f"""
SELECT email_key, company, row_no AS first_row
FROM (
  SELECT trim(lower(email), {sql_whitespace_literal()}) AS email_key, company, row_no,
         row_number() OVER (PARTITION BY trim(lower(email), {sql_whitespace_literal()})
                            ORDER BY row_no) AS rn
  FROM user_directory
)
WHERE rn = 1
"""
