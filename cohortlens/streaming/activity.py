"""Streaming figures over the consumption feed.

* per-company activity figures kept up to date as rows arrive;
* lessons and users per purchase month, late rows included;
* an arrival monitor of rows landed per hour of load time;
* the user directory kept as first-company-per-email from a directory feed.

Each micro-batch is enriched with the batch code (directory, matching,
scope) against lookups built once before the stream starts, reduced to
partial tables and committed to a ledger; the figures are the merge of all
committed partials.  Since nothing is ever dropped by a watermark, rows
arriving any time after their event time still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.dates import purchase_day
from cohortlens.functions.text import email_key
from cohortlens.operators.directory import keyed_directory
from cohortlens.plans.figures import (
    COMPANY_TABLES,
    MONTH_TABLES,
    company_partials,
    merge_company,
    merge_months,
    month_partials,
)
from cohortlens.plans.ledger import Ledger
from cohortlens.plans.report import AdoptionReport
from cohortlens.streaming.runner import file_stream, run_into_ledger

HOUR_TABLES = {
    "hour_counts": "hour_start timestamp, n bigint, late bigint",
    "hour_users": "hour_start timestamp, email_key string",
}
FIRST_TABLE = {"firsts": "email_key string, row_no bigint, company string"}


def _release(context: AdoptionReport):
    return context.release_batches


def activity_by_company_stream(
    spark: SparkSession, context: AdoptionReport, landing: str, state: str, files_per_batch: int = 1
) -> DataFrame:
    """Per-company figures over every consumption file landed so far."""
    ledger = Ledger(spark, f"{state}/ledger")
    stream = file_stream(spark, landing, context.exports.activity.schema, files_per_batch)
    run_into_ledger(
        stream, f"{state}/checkpoint", ledger,
        lambda b: company_partials(context.batch_in_scope(b, ["email_key", "content"])), _release(context),
    )
    ledger.merge(COMPANY_TABLES)
    return merge_company(*(ledger.read(n, s) for n, s in COMPANY_TABLES.items()))


def monthly_activity_stream(
    spark: SparkSession, context: AdoptionReport, landing: str, state: str, files_per_batch: int = 1
) -> DataFrame:
    """Lessons and distinct users per purchase month over every landed file."""
    ledger = Ledger(spark, f"{state}/ledger")
    stream = file_stream(spark, landing, context.exports.activity.schema, files_per_batch)
    run_into_ledger(
        stream, f"{state}/checkpoint", ledger,
        lambda b: month_partials(context.batch_in_scope(b, ["email_key", "month"])), _release(context),
    )
    ledger.merge(MONTH_TABLES)
    return merge_months(*(ledger.read(n, s) for n, s in MONTH_TABLES.items()))


def hour_partials(batch: DataFrame, late_days: int = 30) -> dict[str, DataFrame]:
    hour = F.date_trunc("hour", F.col("loaded_at"))
    day = purchase_day(F.col("purchase_date"))
    late = day.isNotNull() & (
        day.cast("timestamp") < hour - F.make_interval(days=F.lit(late_days))
    )
    rows = batch.select(hour.alias("hour_start"), email_key(F.col("email")).alias("email_key"), late.alias("late"))
    return {
        "hour_counts": rows.groupBy("hour_start").agg(
            F.count(F.lit(1)).alias("n"), F.count_if("late").alias("late")
        ),
        "hour_users": rows.where(F.col("email_key").isNotNull())
        .select("hour_start", "email_key")
        .distinct(),
    }


def hourly_load_stream(spark: SparkSession, schema, landing: str, state: str, files_per_batch: int = 1) -> DataFrame:
    """Rows, distinct users and late rows per one-hour window of ``loaded_at``."""
    ledger = Ledger(spark, f"{state}/ledger")
    run_into_ledger(file_stream(spark, landing, schema, files_per_batch), f"{state}/checkpoint", ledger, hour_partials)
    ledger.merge(HOUR_TABLES)
    counts = ledger.read("hour_counts", HOUR_TABLES["hour_counts"]).groupBy("hour_start").agg(
        F.sum("n").cast("bigint").alias("rows"), F.sum("late").cast("bigint").alias("late")
    )
    users = (
        ledger.read("hour_users", HOUR_TABLES["hour_users"])
        .distinct()
        .groupBy("hour_start")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    return counts.join(users, "hour_start", "left").select(
        "hour_start", "rows", F.coalesce("users", F.lit(0).cast("bigint")).alias("users"), "late"
    )


def _first_lines(keyed: DataFrame) -> DataFrame:
    return keyed.groupBy("email_key").agg(F.min(F.struct("row_no", "company")).alias("f")).select(
        "email_key", "f.row_no", "f.company"
    )


def first_partials(batch: DataFrame) -> dict[str, DataFrame]:
    return {"firsts": _first_lines(keyed_directory(batch))}


def directory_first_stream(spark: SparkSession, schema, landing: str, state: str, files_per_batch: int = 1) -> DataFrame:
    """(email_key, company, first_row) over every directory file landed so far."""
    ledger = Ledger(spark, f"{state}/ledger")
    run_into_ledger(file_stream(spark, landing, schema, files_per_batch), f"{state}/checkpoint", ledger, first_partials)
    ledger.merge(FIRST_TABLE, _first_lines)
    return _first_lines(ledger.read("firsts", FIRST_TABLE["firsts"])).select(
        "email_key", "company", F.col("row_no").alias("first_row")
    )
