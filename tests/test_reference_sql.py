"""Queries whose result plain SQL can state, compared with DuckDB over the sample tables."""

from __future__ import annotations

import duckdb
import pytest

from cohortlens import queries as q
from cohortlens.operators import accounts, activity, directory, members, quality
from cohortlens.plans import history

CASES = {
    "email_key": (q.email_key, q.EMAIL_KEY_SQL),
    "accessed_flag": (q.accessed_flag, members.ACCESSED_FLAG_SQL),
    "display_text": (q.display_text_query, members.DISPLAY_TEXT_SQL),
    "active_accounts": (q.active_accounts, accounts.ACTIVE_ACCOUNTS_SQL),
    "company_status_sets": (q.company_status_sets, accounts.COMPANY_STATUS_SETS_SQL),
    "owner_by_name": (q.owner_by_name, accounts.OWNER_BY_NAME_SQL),
    "directory_first": (q.directory_first_query, directory.DIRECTORY_FIRST_SQL),
    "staff_flag": (q.staff_flag, activity.STAFF_FLAG_SQL),
    "company_from_email": (q.company_from_email, activity.COMPANY_FROM_EMAIL_SQL),
    "purchase_month": (q.purchase_month, activity.PURCHASE_MONTH_SQL),
    "invalid_purchase_dates": (q.invalid_purchase_dates, activity.INVALID_PURCHASE_DATES_SQL),
    "member_duplicates": (q.member_duplicates, quality.MEMBER_DUPLICATES_SQL),
    "activity_duplicates": (q.activity_duplicates, quality.ACTIVITY_DUPLICATES_SQL),
    "unrecognized_cohorts": (q.unrecognized_cohorts, quality.UNRECOGNIZED_COHORTS_SQL),
    "member_history": (q.member_history, history.MEMBER_HISTORY_SQL),
}


@pytest.mark.parametrize("name", CASES)
def test_query_equals_its_reference_sql(spark, data_dir, name):
    query, sql = CASES[name]
    folder = data_dir / "sf0.001"
    found = query(spark, str(folder))
    with duckdb.connect() as con:
        for file in folder.glob("*.parquet"):
            con.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM read_parquet('{file}')")
        result = con.execute(sql)
        names = [column[0] for column in result.description]
        want = [dict(zip(names, row)) for row in result.fetchall()]
    assert sorted(names) == sorted(found.columns)
    rows = [tuple(r) for r in found.collect()]
    assert sorted(rows, key=repr) == sorted((tuple(r[c] for c in found.columns) for r in want), key=repr)
