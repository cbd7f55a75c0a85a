"""The platform's CSV exports as the tables that the report reads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.plans.report import broadcast_if_small
from cohortlens.plans.storage import fresh_folder, write_parquet
from cohortlens.sources.csv import csv_auto_scan
from cohortlens.sources.tables import OPTIONAL_MEMBER_COLUMNS, Exports

#: Per table, the headers of the exports and the columns that they fill.
HEADERS = {
    "member_report": {
        "Email": "email", "Turmas": "cohorts", "Último acesso": "last_access",
        "Nome": "name", "Situação": "status", "Data de criação": "created",
    },
    "user_directory": {"Url do E-mail do Membro": "email", "Nome da Empresa": "company"},
    "account_roster": {"Empresa": "company", "Status": "status", "CSM": "owner"},
    "lesson_consumption": {
        "Email": "email", "Turmas": "cohorts", "Data da compra": "purchase_date", "Nome": "name",
        "Conteúdo": "content", "Progresso": "progress", "Matrícula": "enrollment", "Situação do membro": "status",
    },
}


def number_rows(scanned: DataFrame, out: str) -> DataFrame:
    """Rows of a CSV scan with ``row_no``: files in name order, then lines.

    One task reads a file, or a part of a large one, from start to end, so its
    rows get running ids; only one row per part takes part in working out where
    each part's numbers start.  These rows go to the lines, which stay where they are.
    """
    place = ["_file", "_block"]
    rows = write_parquet(scanned.withColumn("_line", F.monotonically_increasing_id()), out)
    parts = rows.groupBy(*place).agg(F.min("_line").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select(*place, (before + 1 - F.col("first")).alias("_start"))
    return rows.join(broadcast_if_small(starts), place).withColumn("row_no", F.col("_line") + F.col("_start")).drop(*place, "_line", "_start")


def import_exports(
    spark: SparkSession,
    paths: Mapping[str, Sequence[str]],
    delimiters: Mapping[str, str] | None = None,
    headers: Mapping[str, Mapping[str, str]] = HEADERS,
) -> Exports:
    """The four exports from their CSV files; ``paths`` lists files or folders per table.

    Empty fields read as null.  The members' name, status and creation date may
    be missing; any other missing header is an error that names the file.
    ``delimiters`` maps file names to delimiters where detection misjudges.
    """
    tables = {}
    for table, names in headers.items():
        optional = OPTIONAL_MEMBER_COLUMNS if table == "member_report" else []
        required = [header for header, column in names.items() if column not in optional]
        scanned = csv_auto_scan(spark, paths[table], required, delimiters)
        columns = [
            (F.nullif(F.col(f"`{header}`"), F.lit("")) if header in scanned.columns else F.lit(None).cast("string")).alias(column)
            for header, column in names.items()
        ]
        tables[table] = number_rows(scanned.select(*columns, "_file", "_block"), fresh_folder(spark, f"exports/{table}"))
    return Exports(
        members=tables["member_report"], directory=tables["user_directory"],
        accounts=tables["account_roster"], activity=tables["lesson_consumption"],
    )
