"""The report's detail lists for a public page, without personal data.

Names, addresses and enrollment codes are left out.  Each member is shown as a
keyed digest of their address: the same in every list, and meaningless without
the secret, which stays in a file of its own outside the published folder.
"""

from __future__ import annotations

import functools
import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import activity as act
from cohortlens.operators import members as mem
from cohortlens.plans.report import AdoptionReport
from cohortlens.plans.storage import exists, read_text, write_text_atomically
from cohortlens.sources.publish import json_publish

PRIVATE = ("name", "email", "enrollment")


def kept_secret(spark: SparkSession, path: str) -> str:
    """The secret in a file, which is created with a new one if it doesn't exist."""
    if not exists(spark, path):
        try:
            write_text_atomically(spark, path, secrets.token_hex(32))
        except FileExistsError:
            pass  # another run was first; its secret holds
    return read_text(spark, path)


def pseudonym(key: Column, secret: str) -> Column:
    """A text per address that can't be worked out without the secret; null stays null.

    The digest is computed in Python, so that the secret shows in no query plan.
    """

    @F.pandas_udf("string")
    def digest(keys: pd.Series) -> pd.Series:
        code = secret.encode()
        return keys.map(lambda k: hmac.digest(code, k.encode(), hashlib.sha256).hex()[:32], na_action="ignore")

    return digest(key)


def detail_lists(report: AdoptionReport) -> dict[str, DataFrame]:
    """The report's detail lists with each row's ``person``."""
    keep = ["person"]
    base, members = report.adoption_base, report.members
    return {
        "accessed_members": mem.member_rows(base.where("accessed"), keep),
        "not_accessed_members": mem.member_rows(base.where(~F.col("accessed")), keep),
        "pending_members": mem.member_rows(mem.pending_members(members), keep),
        "unmatched_members": mem.member_rows(mem.unmatched_members(members), keep),
        "activity_rows": act.activity_rows(report.in_scope, keep),
    }


def shown_fields(rows: DataFrame) -> list[str]:
    return [c for c in rows.columns if c not in (*PRIVATE, "row_no", "person")]


def public_records(lists: dict[str, DataFrame]) -> DataFrame:
    """(dataset, row_no, person, record) of the detail lists, each record without personal fields."""
    parts = []
    for name, rows in lists.items():
        fields = [x for c in shown_fields(rows) for x in (F.lit(c), F.col(c))]
        parts.append(rows.select(F.lit(name).alias("dataset"), "row_no", "person", F.create_map(*fields).alias("record")))
    return functools.reduce(DataFrame.unionByName, parts)


def publish_report(report: AdoptionReport, secret: str, out: str) -> DataFrame:
    """Publish the lists under ``out``/public as JSON records; return them with their row numbers.

    Pseudonyms are worked out once per row, while the enriched tables are written
    beside the published folder.  Both the lists and the returned rows read these.
    """
    report.write_enriched(f"{out}/private", person=pseudonym(F.col("email_key"), secret))
    lists = detail_lists(report)
    for name, rows in lists.items():
        json_publish(rows.select("person", *shown_fields(rows)), f"{out}/public/{name}")
    return public_records(lists)
