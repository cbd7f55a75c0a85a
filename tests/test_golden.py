"""The twelve report datasets on the hand-built scenario."""

from __future__ import annotations

import pytest

from golden import golden_report


@pytest.fixture(scope="module")
def report(spark):
    return golden_report(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def row_nos(df):
    return sorted(r["row_no"] for r in df.collect())


def test_adoption_by_company(report):
    assert rows(report.adoption_by_company()) == [
        ("ACAO-NORTE", "Owner1", 1, 1, 0, 100.0),
        ("Ação Norte", "Owner1", 1, 1, 0, 100.0),
        ("Borealis", "Owner1", 2, 1, 1, 50.0),
        ("Cinder Labs", "Owner2", 1, 0, 1, 0.0),
        ("Everest", "nan", 1, 0, 1, 0.0),
        ("Generic", "", 1, 1, 0, 100.0),
        ("Grupo Borealis SA", "Owner2", 1, 1, 0, 100.0),
    ]


def test_adoption_by_owner(report):
    assert rows(report.adoption_by_owner()) == [
        ("Owner1", 3, 2, 2, 0, 100.0, 0),
        ("Owner2", 3, 2, 1, 1, 50.0, 0),
        ("Owner3", 0, 0, 0, 0, 0.0, 1),
        ("Owner4", 0, 0, 0, 0, 0.0, 1),
        ("nan", 1, 1, 0, 1, 0.0, 0),
    ]


def test_adoption_summary(report):
    assert rows(report.adoption_summary()) == [(7, 6, 4, 2, 66.7, 4, 2, "01/06/2024")]


def test_member_segments(report):
    assert row_nos(report.accessed_members()) == [1, 3, 7, 9]
    assert row_nos(report.not_accessed_members()) == [2, 8]
    assert row_nos(report.pending_members()) == [5, 6]
    assert row_nos(report.unmatched_members()) == [3, 7, 8, 9]


def test_pending_member_rows_carry_directory_company(report):
    got = {r["row_no"]: (r["company"], r["owner"]) for r in report.pending_members().collect()}
    assert got == {5: ("Fjord Ltd", "Owner4"), 6: ("Dune", "Owner3")}


def test_status_funnel(report):
    from cohortlens.operators.members import status_funnel

    assert rows(status_funnel(report.members)) == [(7, 6, 1)]


def test_activity_datasets(report):
    assert row_nos(report.activity_rows()) == [1, 2, 4, 5, 6, 7, 8]
    assert rows(report.activity_summary()) == [(7, 6, 4, 2)]
    assert rows(report.company_ranking()) == [
        ("Ação Norte", "Owner1", 2, 1, 2),
        ("HINTCO", "", 2, 2, 2),
        ("Cinder Labs", "Staff Owner", 1, 1, 1),
        ("HomeCo", "Staff Owner", 1, 1, 0),
    ]
    assert rows(report.content_ranking()) == [("Deep", 3), ("Intro", 3)]
    assert rows(report.activity_months()) == [("2024-03",), ("2024-04",)]


def test_published_has_twelve_datasets(report):
    assert sorted(report.published()) == sorted(
        [
            "adoption_summary", "adoption_by_company", "adoption_by_owner", "accessed_members",
            "not_accessed_members", "pending_members", "unmatched_members", "activity_summary",
            "activity_rows", "company_ranking", "content_ranking", "activity_months",
        ]
    )
