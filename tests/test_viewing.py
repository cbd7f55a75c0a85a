"""Figures from the viewing log, worked out by hand for a few made-up enrollments."""

import datetime as dt

import pytest

from cohortlens.operators import viewing


def at(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def tables(spark):
    day = dt.date.fromisoformat
    activity = spark.createDataFrame(
        [
            (1, "E1", at("2024-01-01"), "a@x", "Old", True, None),
            (2, " E1 ", at("2024-01-02"), "a@x", "Acme", True, day("2024-01-30")),
            (3, "E2", at("2024-01-01"), "a@x", "Acme", True, day("2024-01-01")),
            (4, "E3", at("2024-01-01"), "b@x", "Acme", True, day("2024-02-10")),
            (5, "E4", at("2024-01-01"), "b@x", "", True, None),
            (6, "E5", at("2024-01-01"), "c@x", "Gone", False, None),
            (7, "E6", at("2024-01-01"), None, "Acme", True, None),
            (8, " ", at("2024-01-01"), "d@x", "Acme", True, None),
            (9, None, at("2024-01-01"), "d@x", "Acme", True, None),
        ],
        "row_no long, enrollment string, loaded_at timestamp, email_key string, company string, in_scope boolean, purchase_day date",
    )
    log = spark.createDataFrame(
        [
            (1, "E1", at("2024-01-31T23:59:59"), 10), (2, "E1 ", at("2024-01-31T23:59:59"), 10), (3, "E1", at("2024-02-01"), None),
            (4, "E3", at("2024-02-01"), 5), (5, "E3", at("2024-04-01"), 5), (6, "E4", at("2024-01-01"), 1), (7, "E5", at("2024-01-01"), 1),
            (8, "E6", at("2024-02-02"), 0), (9, "e1", at("2024-02-02"), 7), (10, None, at("2024-02-02"), 7), (11, " ", at("2024-02-02"), 7),
        ],
        "view_no long, enrollment string, viewed_at timestamp, minutes long",
    )
    columns = ["email_key", "company", "in_scope", "purchase_day"]
    return log, viewing.monthly_views(log), viewing.latest_enrollments(activity, columns)


def test_views_per_month(tables):
    _, monthly, enrollments = tables
    assert {tuple(r) for r in viewing.viewing_by_month(monthly, enrollments).collect()} == {
        ("Acme", "2024-01", 1, 1, 1, 10), ("Acme", "2024-02", 3, 2, 3, 5), ("Acme", "2024-04", 1, 1, 1, 5),
    }


def test_months_do_not_follow_the_session_time_zone(spark, tables):
    log, _, enrollments = tables
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        rows = viewing.viewing_by_month(viewing.monthly_views(log), enrollments).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert ("Acme", "2024-02", 3, 2, 3, 5) in {tuple(r) for r in rows}


def test_unusable_lines_are_told_apart(tables):
    log, _, enrollments = tables
    rows = viewing.unusable_views(log, enrollments).collect()
    assert {(r["view_no"], r["reason"]) for r in rows} == {(9, "unknown"), (10, "null"), (11, "blank")}


def test_retention(tables):
    _, monthly, enrollments = tables
    assert {tuple(r) for r in viewing.viewing_retention(monthly, enrollments).collect()} == {
        ("2024-01", 0, 2, 2, 1.0), ("2024-01", 1, 2, 2, 1.0), ("2024-01", 3, 2, 1, 0.5),
    }


def test_unwatched_lessons(tables):
    _, monthly, enrollments = tables
    (row,) = [r for r in viewing.unwatched_lessons(monthly, enrollments).collect() if r["company"] == "Acme"]
    # E1 waited 1 day, E3 was watched 9 days before its purchase, E6 has no purchase day.
    assert tuple(row) == ("Acme", 4, 3, 75.0, dt.date(2024, 1, 1), -4.0)


def test_sign_in_evidence(spark, tables):
    _, monthly, enrollments = tables
    loaded = at("2024-02-01")
    base = spark.createDataFrame(
        [
            ("a@x", ["Acme", "Acme", "Second"], False, "Nunca acessou", loaded),  # seen in the log
            ("b@x", ["Acme"], False, "Nunca acessou", at("2023-12-31")),  # seen only later
            ("c@x", ["Acme"], True, " ", loaded),  # no text, but seen
            ("z@x", ["Acme"], True, None, loaded),  # no text, never seen
            (None, ["Acme"], True, "05/01/2024", loaded),
        ],
        "email_key string, companies array<string>, accessed boolean, last_access string, loaded_at timestamp",
    )
    assert {tuple(r) for r in viewing.sign_in_evidence(base, monthly, enrollments).collect()} == {
        ("Acme", 5, 3, 60.0, 1, 1, 3, 60.0), ("Second", 1, 0, 0.0, 1, 0, 1, 100.0),
    }
    none = viewing.sign_in_evidence(base, monthly.limit(0), enrollments).collect()
    assert all(r["missed"] == 0 for r in none)
