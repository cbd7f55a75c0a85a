"""Upserting export batches into keyed tables, and incremental refreshes.

Both keep an append-only ledger: each applied batch contributes its rows
reduced to the latest per key (plus, for members, the (key, row_no) pairs
seen), and the current table is the latest-per-key reduction over all
committed batches.  Reducing by a total order (load time, then row number)
is associative and idempotent, so the result is independent of how the
export was cut into batches, and re-applying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.text import email_key, strip_ws
from cohortlens.plans.figures import COMPANY_TABLES, company_partials, merge_company
from cohortlens.plans.ledger import Ledger
from cohortlens.plans.report import AdoptionReport

ENROLLMENT_FIELDS = "enrollment string, row_no bigint, email_key string, content string, progress string, purchase_date string, loaded_at timestamp"
MEMBER_FIELDS = "email_key string, row_no bigint, name string, cohorts string, last_access string, status string, created string"
MEMBER_LINES = "email_key string, row_no bigint"


def _latest(df: DataFrame, key: str, order: list[str], fields: list[str]) -> DataFrame:
    """One row per key: the row greatest by ``order``, as ``fields``."""
    packed = F.struct(*[F.col(c) for c in order], F.struct(*fields).alias("v"))
    return df.groupBy(key).agg(F.max(packed).alias("p")).select("p.v.*")


def enrollment_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(latest rows per enrollment key, rows set aside for a null or blank key)."""
    keyed = batch.select(
        strip_ws(F.col("enrollment")).alias("enrollment"),
        "row_no",
        email_key(F.col("email")).alias("email_key"),
        "content", "progress", "purchase_date", "loaded_at",
    )
    valid = F.col("enrollment").isNotNull() & (F.col("enrollment") != F.lit(""))
    fields = ["enrollment", "row_no", "email_key", "content", "progress", "purchase_date", "loaded_at"]
    latest = _latest(keyed.where(valid), "enrollment", ["loaded_at", "row_no"], fields)
    rejected = batch.join(keyed.where(~valid | F.col("enrollment").isNull()).select("row_no"), "row_no")
    return latest, rejected


def apply_enrollment_batch(ledger: Ledger, batch_id: str, batch: DataFrame) -> bool:
    """Upsert one batch of consumption rows; False when the batch was applied before."""
    latest, rejected = enrollment_batch(batch)
    return ledger.write_batch(batch_id, {"latest": latest, "rejected": rejected})


def enrollment_table(ledger: Ledger) -> DataFrame:
    fields = ["enrollment", "row_no", "email_key", "content", "progress", "purchase_date", "loaded_at"]
    return _latest(ledger.read("latest", ENROLLMENT_FIELDS), "enrollment", ["loaded_at", "row_no"], fields)


def apply_member_batch(ledger: Ledger, batch_id: str, batch: DataFrame) -> bool:
    """Upsert one batch of member lines keyed by email key."""
    keyed = batch.select(
        email_key(F.col("email")).alias("email_key"),
        "row_no", "name", "cohorts", "last_access", "status", "created",
    )
    valid = keyed.where(F.col("email_key").isNotNull())
    fields = ["email_key", "row_no", "name", "cohorts", "last_access", "status", "created"]
    return ledger.write_batch(
        batch_id,
        {
            "latest": _latest(valid, "email_key", ["row_no"], fields),
            "lines": valid.select("email_key", "row_no").distinct(),
            "rejected": batch.where(F.col("email").isNull() | email_key(F.col("email")).isNull()),
        },
    )


def member_table(ledger: Ledger) -> DataFrame:
    fields = ["email_key", "row_no", "name", "cohorts", "last_access", "status", "created"]
    latest = _latest(ledger.read("latest", MEMBER_FIELDS), "email_key", ["row_no"], fields)
    lines = (
        ledger.read("lines", MEMBER_LINES)
        .distinct()
        .groupBy("email_key")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return latest.join(lines, "email_key").select(*fields, "lines")


def high_water_mark(ledger: Ledger) -> str | None:
    """Cut-off of the latest committed refresh run, as ISO text."""
    marks = [meta.strip() for _, _, meta in ledger.batches() if meta.strip()]
    return max(marks) if marks else None


def incremental_refresh(
    spark: SparkSession, context: AdoptionReport, ledger: Ledger, cutoff: str, figures_out: str
) -> DataFrame:
    """Fold consumption rows loaded after the last run and up to ``cutoff``.

    The run is committed together with its cut-off, which becomes the next
    run's high-water mark; a run stopped before its commit leaves nothing
    behind that a rerun would count again.  Writes the updated figures under
    ``figures_out`` and returns them.
    """
    previous = high_water_mark(ledger)
    rows = context.exports.activity.where(F.col("loaded_at") <= F.to_timestamp(F.lit(cutoff)))
    if previous is not None:
        rows = rows.where(F.col("loaded_at") > F.to_timestamp(F.lit(previous)))
    batch = context.batch_in_scope(rows, ["email_key", "content"])
    ledger.write_batch(f"run-{cutoff.replace(':', '').replace(' ', 'T')}", company_partials(batch), meta=cutoff)
    context.release_batches()
    ledger.merge(COMPANY_TABLES)
    figures = merge_company(*(ledger.read(n, s) for n, s in COMPANY_TABLES.items()))
    figures.withColumn("high_water_mark", F.lit(cutoff)).write.mode("errorifexists").parquet(figures_out)
    return spark.read.parquet(figures_out).drop("high_water_mark")
