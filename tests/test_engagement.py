"""Spread of lesson use, first lessons and second addresses, on made-up members."""

import datetime as dt
import random

from cohortlens.operators import engagement


def test_concentration_equals_counting_members_one_by_one(spark):
    rnd = random.Random(8)
    rows = [(rnd.choice("AB"), f"m{int(rnd.expovariate(0.2))}@x") for _ in range(400)]
    rows += [("A", "shared@x")] * 150 + [("C", "only@x"), ("A", None), ("", "m1@x")]
    got = {r["company"]: tuple(r)[1:] for r in engagement.usage_concentration(spark.createDataFrame(rows, "company string, email_key string")).collect()}
    assert set(got) == {"A", "B", "C"}
    for company, figures in got.items():
        counts = {}
        for c, member in rows:
            if c == company and member:
                counts[member] = counts.get(member, 0) + 1
        total, half, need = sum(counts.values()), 0, 0
        for n in sorted(counts.values(), reverse=True):
            if half < total / 2:
                half, need = half + n, need + 1
        busiest = min(counts, key=lambda m: (-counts[m], m))
        assert figures == (total, len(counts), busiest, round(counts[busiest] / total * 100, 1), need)


def test_time_to_first_lesson(spark):
    base = spark.createDataFrame(
        [("Acme", "a@x", "01/01/2024"), ("Acme", "a@x", "05/01/2024"), ("Acme", "b@x", "01/01/2024"), ("Acme", "c@x", None),
         ("Acme", "d@x", "01/01/2024"), ("Acme", None, "01/01/2024"), ("New", "e@x", "01/06/2024")],
        "company string, email_key string, created string",
    )
    views = [("E1", dt.datetime(2024, 1, 11)), ("E2", dt.datetime(2024, 3, 1)), ("E3", dt.datetime(2024, 1, 1)), ("E4", dt.datetime(2024, 2, 1))]
    monthly = spark.createDataFrame(views, "enrollment string, first_view timestamp")
    owners = [("E1", "a@x"), ("E2", "b@x"), ("E3", "c@x"), ("E4", None)]
    found = engagement.time_to_first_lesson(base, monthly, spark.createDataFrame(owners, "enrollment string, email_key string"))
    assert {tuple(r) for r in found.collect()} == {("Acme", 4, 3, 1, 35.0), ("New", 1, 0, 0, None)}


def test_second_addresses(spark):
    never = "Nunca acessou"
    rows = [
        (1, "ana@work", "Ana Lúcia", "Acme", False, never), (2, "ana@home", "ANA LUCIA", "ACME", True, "01/02/2024"),
        (3, "ana@old", "Ana-Lúcia", "Acme", True, "01/01/2023 10:00"), (4, "bo@work", "Bo", "Acme", False, never),
        (5, "bo@home", "Bo", "Other", True, None), (6, "cy@x", "Cy", "Acme", False, never), (7, "cy@x", "Cy", "Acme", True, None),
        (8, "no@x", None, "Acme", False, never), (9, None, "Ana Lúcia", "Acme", False, never),
    ]
    base = spark.createDataFrame(rows, "row_no long, email_key string, name string, company string, accessed boolean, last_access string")
    found = engagement.second_addresses(base.selectExpr("*", "'O' AS owner")).collect()
    assert [tuple(r) for r in found] == [(1, "ana@work", "Ana Lúcia", "Acme", "O", "ana@home", dt.date(2024, 2, 1), 2)]
