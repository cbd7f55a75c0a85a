"""Every member's history across successive exports of the member report.

The platform's export only shows how members stand today.  Each applied export
is compared with the latest known state of every member, and only what changed
is written: a new state, or that the member is gone.  The kept table therefore
grows with changes, not with exports, and a state's end is the day of the
member's next change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.text import email_key, sql_whitespace_literal
from cohortlens.plans.ledger import Ledger

STATE = ["name", "cohorts", "last_access", "status", "created"]
CHANGES = "email_key string, day date, state struct<" + ", ".join(f"{c}: string" for c in STATE) + ">"


class ExportOutOfOrder(ValueError):
    """An export is older than one that the history already holds."""


def export_states(members: DataFrame) -> DataFrame:
    """(email_key, state): each member's texts on the last of their lines in one export."""
    keyed = members.withColumn("email_key", email_key(F.col("email"))).where(F.col("email_key").isNotNull())
    return keyed.groupBy("email_key").agg(F.max_by(F.struct(*STATE), "row_no").alias("state"))


def apply_export(ledger: Ledger, day: dt.date, members: DataFrame) -> bool:
    """Add the export of ``day`` to the history; False when it was added before.

    Lines without an email are set aside in the ledger.  A run that stops before
    its commit leaves nothing that readers or a rerun would see.
    """
    batch = f"export-{day.isoformat()}"
    if ledger.committed(batch):
        return False
    later = [name for name, _, _ in ledger.batches() if name > batch]
    if later:
        raise ExportOutOfOrder(f"{later[-1]} is already part of the history")
    changes = ledger.read("changes", CHANGES)
    known = changes.groupBy("email_key").agg(F.max_by("state", "day").alias("known")).where(F.col("known").isNotNull())
    # A missing side is null, so it differs from every state.
    changed = export_states(members).join(known, "email_key", "full_outer").where(~F.col("state").eqNullSafe(F.col("known")))
    return ledger.write_batch(batch, {
        "changes": changed.select("email_key", F.lit(day).alias("day"), "state"),
        "without_email": members.where(F.col("email").isNull()),
    })


def member_history(ledger: Ledger) -> DataFrame:
    """(email_key, valid_from, valid_to, …): one row per member and unbroken state.

    ``valid_to`` is the day of the export that changed the state or lacked the
    member, and null while the state holds.
    """
    # A member has at most one change per export.
    following = F.lead("day").over(Window.partitionBy("email_key").orderBy("day"))
    changes = ledger.read("changes", CHANGES).withColumn("valid_to", following)
    return changes.where(F.col("state").isNotNull()).select(
        "email_key", F.col("day").alias("valid_from"), "valid_to", *[F.col(f"state.{c}") for c in STATE]
    )


# Reference SQL (DuckDB) for the history of two exports, member_report of
# 2025-01-01 and member_report_later of 2025-01-31.
MEMBER_HISTORY_SQL = f"""
WITH states AS (
  SELECT DATE '2025-01-01' AS day, * FROM member_report
  UNION ALL BY NAME
  SELECT DATE '2025-01-31' AS day, * FROM member_report_later
), latest AS (
  SELECT day, trim(lower(email), {sql_whitespace_literal()}) AS email_key,
         arg_max(struct_pack({", ".join(f"{c} := {c}" for c in STATE)}), row_no) AS state
  FROM states WHERE email IS NOT NULL GROUP BY ALL
)
SELECT coalesce(a.email_key, b.email_key) AS email_key,
       CASE WHEN a.day IS NOT NULL THEN a.day ELSE b.day END AS valid_from,
       CASE WHEN a.day IS NOT NULL AND b.state IS DISTINCT FROM a.state THEN DATE '2025-01-31' END AS valid_to,
       {", ".join(f"coalesce(a.state, b.state).{c} AS {c}" for c in STATE)}
FROM (FROM latest WHERE day = '2025-01-01') a FULL JOIN (FROM latest WHERE day = '2025-01-31') b USING (email_key)
UNION ALL
SELECT email_key, b.day, NULL, {", ".join(f"b.state.{c}" for c in STATE)}
FROM (FROM latest WHERE day = '2025-01-01') a JOIN (FROM latest WHERE day = '2025-01-31') b USING (email_key)
WHERE a.state IS DISTINCT FROM b.state
"""
