"""Member history and changes between exports, on small made-up exports."""

import datetime as dt

import pytest
from golden import ACCOUNTS, golden_report

from cohortlens.operators import changes
from cohortlens.plans.history import ExportOutOfOrder, apply_export, member_history
from cohortlens.plans.ledger import Ledger
from cohortlens.rules import Rules

COLUMNS = "row_no bigint, name string, email string, cohorts string, last_access string, status string, created string"
DAYS = [dt.date(2025, 1, 1), dt.date(2025, 1, 31), dt.date(2025, 3, 1)]


def export(spark, rows):
    return spark.createDataFrame([(n, None, email, cohorts, seen, "Ativo", None) for n, (email, cohorts, seen) in enumerate(rows)], COLUMNS)


def test_history_keeps_unbroken_states(spark, tmp_path):
    ledger = Ledger(spark, f"file://{tmp_path}/history")
    exports = [
        [("same@x", "A", None), ("Gone@x ", "A", "1"), ("moves@x", "old", None), ("moves@x", "A", None), (None, "A", None)],
        [(" SAME@x", "A", None), ("moves@x", "B", None), ("new@x", None, None)],
        [("same@x", "A", None), ("gone@x", "A", "1"), ("moves@x", "B", None)],
    ]
    for day, rows in zip(DAYS, exports):
        assert apply_export(ledger, day, export(spark, rows))
        assert not apply_export(ledger, day, export(spark, rows))
    one, two, three = DAYS
    got = {(r["email_key"], r["valid_from"], r["valid_to"], r["cohorts"]) for r in member_history(ledger).collect()}
    assert got == {
        ("same@x", one, None, "A"), ("gone@x", one, two, "A"), ("gone@x", three, None, "A"),
        ("moves@x", one, two, "A"), ("moves@x", two, None, "B"), ("new@x", two, three, None),
    }
    assert ledger.read("without_email", COLUMNS).count() == 1
    with pytest.raises(ExportOutOfOrder):
        apply_export(ledger, dt.date(2025, 2, 1), export(spark, []))


def test_adoption_change(spark):
    before = golden_report(spark)
    later = export(spark, [
        ("A@x.example", "1 - 038 - Ação Norte", "1"), ("b@x.example", "2 - Borealis, 1 - Ação Norte", "05/03/2024"),
        ("fresh@x.example", "2 - Borealis", "Nunca acessou"),
    ])
    after = before.with_members(later)
    got = {r["company"]: tuple(r)[1:] for r in changes.adoption_change(
        before.adoption_base, before.member_base, after.adoption_base, after.member_base
    ).collect()}
    assert got["Ação Norte"] == (1, 1, 100.0, 2, 2, 100.0, 1, 0, 0)
    assert got["Borealis"] == (2, 1, 50.0, 2, 1, 50.0, 1, 1, 1)
    assert got["Everest"] == (1, 0, 0.0, 0, 0, 0.0, 0, 0, 1)
    same = changes.adoption_change(before.adoption_base, before.member_base, before.adoption_base, before.member_base).collect()
    assert all(r["members_before"] == r["members_after"] and not (r["first_sign_ins"] or r["joined"] or r["departed"]) for r in same)


def test_reactivated_members(spark):
    report = golden_report(spark, ACCOUNTS)
    never, old, recent = "Nunca acessou", "01/09/2024", "01/12/2024"
    before = report.with_members(export(spark, [
        ("first@x", None, never), ("back@x", None, old), ("back@x", None, never), ("active@x", None, recent),
        ("unknown@x", None, None), ("still@x", None, never), ("left@x", None, never), ("edge@x", None, "03/10/2024"),
    ]))
    after = report.with_members(export(spark, [
        ("FIRST@x", "3 - Fjord Ltd", "02/01/2025 10:30"), ("back@x", "3 - Nowhere", "01/01/2025"), ("back@x", None, old),
        ("active@x", None, "05/01/2025"), ("unknown@x", None, "05/01/2025"), ("still@x", None, never),
        ("new@x", None, "05/01/2025"), ("edge@x", None, "05/01/2025"),
    ]))
    rows = changes.reactivated_members(before.member_base, after.members, dt.date(2025, 1, 1), Rules()).collect()
    assert {tuple(r) for r in rows} == {
        ("first@x", "first", None, dt.date(2025, 1, 2), None, "Fjord Ltd", "Owner4"),
        ("back@x", "returned", dt.date(2024, 9, 1), dt.date(2025, 1, 1), 122, None, ""),
    }
