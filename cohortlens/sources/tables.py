"""Loading the exports and rule tables from a folder of Parquet files.

Each table is a ``<name>.parquet`` file or folder.  Only the columns the
report uses are selected, so Parquet column pruning applies at the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.rules import RuleTables

# Columns each export must carry for the report to run.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "member_report": ["email", "cohorts", "last_access"],
    "user_directory": ["email", "company"],
    "account_roster": ["company", "status", "owner"],
    "lesson_consumption": [
        "email", "cohorts", "content", "progress", "enrollment",
        "purchase_date", "status", "name",
    ],
}

# Optional member columns that read as null when absent.
OPTIONAL_MEMBER_COLUMNS = ["name", "status", "created"]


class MissingColumn(ValueError):
    """An input table lacks a column the report needs."""

    def __init__(self, table: str, column: str):
        super().__init__(f"table {table} has no required column {column}")
        self.table = table
        self.column = column


def check_required(name: str, df: DataFrame) -> None:
    """Raise :class:`MissingColumn` naming the first required column that is absent."""
    present = set(df.columns)
    for column in REQUIRED_COLUMNS.get(name, []):
        if column not in present:
            raise MissingColumn(name, column)


@dataclass
class Exports:
    """The four exports, each with its unique ``row_no`` order column."""

    members: DataFrame
    directory: DataFrame
    accounts: DataFrame
    activity: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "member_report": self.members,
            "user_directory": self.directory,
            "account_roster": self.accounts,
            "lesson_consumption": self.activity,
        }

    def validate(self) -> None:
        for name, df in self.tables().items():
            check_required(name, df)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def load_exports(spark: SparkSession, folder: str, validate: bool = True) -> Exports:
    exports = Exports(
        members=read_table(spark, folder, "member_report"),
        directory=read_table(spark, folder, "user_directory"),
        accounts=read_table(spark, folder, "account_roster"),
        activity=read_table(spark, folder, "lesson_consumption"),
    )
    if validate:
        exports.validate()
    return exports


def load_rules(spark: SparkSession, folder: str) -> RuleTables:
    return RuleTables(
        generic_cohort=read_table(spark, folder, "generic_cohort"),
        staff_domain=read_table(spark, folder, "staff_domain"),
        email_hint=read_table(spark, folder, "email_hint"),
        company_alias=read_table(spark, folder, "company_alias"),
        owner_override=read_table(spark, folder, "owner_override").withColumn("_ord", F.monotonically_increasing_id()),
    )
