"""Proposals for gaps in the directory, the roster and the cohort labels."""

import random

import pytest
from golden import golden_report
from pyspark.sql import functions as F

from cohortlens.functions.cohorts import repaired_cohort_companies
from cohortlens.operators import repairs
from cohortlens.operators.matching import nearby_keys, owner_accounts, unknown_names


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearby_keys_equal_measuring_every_pair(spark):
    rnd = random.Random(6)
    words = {"".join(rnd.choice("ab") for _ in range(rnd.randrange(4, 11))) for _ in range(150)}
    names, keys = sorted(words)[::2], sorted(words)[1::2] + ["acmesistemas"]
    names += ["acmesistema", "acmessistemass", "cmesistema", "acmsstms"]
    got = nearby_keys(spark.createDataFrame([(n,) for n in names], "folded string"), spark.createDataFrame([(k,) for k in keys], "key string"))
    want = {(n, k, edits(n, k)) for n in names for k in keys if min(len(n), len(k)) >= 6 and edits(n, k) <= 2}
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)


def test_mistyped_cohort_labels(spark):
    cases = {
        "5-A": ["A"], "5 – 038 – A": ["A"], "7 - trilha livre": [], "Turma 5": [], "5 - 3-A": ["3-A"], "5—038": ["038"],
        "7–TRILHA  LIVRE, 7 - 1 - Trilha Livre": ["Trilha Livre"], "5 -": [], "5 - A, B, 6-C ": ["A", "C"], None: [], "": [],
    }
    rows = spark.createDataFrame([(c,) for c in cases], "cohorts string").select(
        "cohorts", repaired_cohort_companies(F.col("cohorts"), ["Trilha Livre"]).alias("companies")
    )
    assert {r["cohorts"]: r["companies"] for r in rows.collect()} == cases
    plain = rows.select(repaired_cohort_companies(F.lit("3-!"), []).alias("c")).first()["c"]
    assert plain == ["!"]


def members(spark, rows):
    columns = "row_no bigint, name string, email string, cohorts string, last_access string, status string, created string"
    return spark.createDataFrame([(n, None, email, cohorts, seen, None, None) for n, (email, cohorts, seen) in enumerate(rows)], columns)


def test_directory_completion(spark):
    report = golden_report(spark)
    report.exports.directory = spark.createDataFrame(
        [
            (1, "one@big.example", "Dune"), (2, "two@big.example", "Dune"), (3, "three@big.example", "Borealis"),
            (4, "four@big.example", " "), (5, "one@even.example", "Dune"), (6, "two@even.example", "Borealis"),
        ],
        "row_no bigint, email string, company string",
    )
    report = report.with_members(members(spark, [
        ("One@big.example", None, None), ("new@big.example", None, None), ("new@even.example", "7 - Generic", None),
        ("named@big.example", "1 - Fjord Ltd", None), ("named@big.example", "1 - Ação Norte", None), ("NAMED@big.example ", None, None),
        ("big.example", None, None), (None, "1 - Dune", None),
    ]))
    assert {tuple(r) for r in repairs.directory_completion(report.member_base, report.directory_first, report.member_match).collect()} == {
        ("new@big.example", 1, "Dune", "domain", "Owner3"), ("new@even.example", 1, None, "none", ""),
        ("named@big.example", 3, "Ação Norte", "cohort", "Owner1"), ("big.example", 1, None, "none", ""),
    }


def test_missing_accounts(spark):
    report = golden_report(spark).with_members(members(spark, [
        ("a@x", "1 - Borealsi, 2 - Borealsi, 3 - Unheard", None), ("b@x", "1 - Dune, 1 - Borealsi", None),
        ("c@x", "1 - Grupo Borealis SA", None), ("d@x", "1 - Everst", None), ("e@x", "1 - Dun", None),
    ]))
    unknown = unknown_names(report.member_name_set, report.account_dims, report.rules)
    got = {tuple(r) for r in repairs.missing_accounts(report.members, unknown, report.account_dims).collect()}
    assert got == {("Borealsi", 2, "borealis", 2), ("Unheard", 1, None, None), ("Everst", 1, "everest", 1), ("Dun", 1, None, None)}


def test_account_migration(spark):
    report = golden_report(spark)
    given_by = owner_accounts(report.member_name_set, report.account_dims, report.rules)
    rows = repairs.account_migration(report.members, report.exports.accounts, report.account_dims, given_by, report.rules).collect()
    got = {r["account"]: tuple(r)[1:] for r in rows}
    assert got["borealis"] == ("Borealis", "Owner2", 2, 2, 0, 1, 100.0, 50.0)
    assert got["acaonorte"] == ("Ação Norte", "Owner1", 2, 2, 0, 2, 100.0, 100.0)
    assert got["dune"][:2] == ("Dune", "Owner3") and "cinderlabs" not in got
    counted = report.members.where("active and owner != ''").count()
    assert sum(r["migrated"] + r["pending"] for r in rows) == counted


@pytest.mark.parametrize("label, change", [("4-Ação Norte", 1), ("4 - Ação Norte", 0)])
def test_repaired_labels_change_only_what_they_touch(spark, label, change):
    report = golden_report(spark).with_members(members(spark, [("a@x", label, None), ("b@x", "1 - Dune", "Nunca acessou")]))
    rows = repairs.repair_effect(report.adoption_by_company(), report.with_repaired_cohorts().adoption_by_company()).collect()
    got = {r["company"]: tuple(r)[1:] for r in rows}
    assert got["Dune"] == ("Owner3", 1, 0, 0.0, 1, 0, 0.0)
    assert got["Ação Norte"] == ("Owner1", 1, 1, 100.0, 1 - change, 1 - change, 100.0 * (1 - change))
