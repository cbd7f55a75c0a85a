"""Tiered company matching: worked cases and a brute-force comparison."""

from __future__ import annotations

import random

import pytest

from pyspark.sql import functions as F

from cohortlens.functions.text import fold_text
from cohortlens.operators import matching
from cohortlens.operators.matching import (
    AccountDimensions,
    ambiguous_owner_matches,
    apply_overrides,
    match_dimension,
)
from cohortlens.rules import Rules
from golden import ACCOUNTS

RULES = Rules()


def names_df(spark, names):
    return spark.createDataFrame([(n,) for n in names], "name string")


def resolve(spark, accounts, names, rules=RULES, small=False):
    roster = spark.createDataFrame(accounts, "row_no bigint, company string, status string, owner string")
    dims = AccountDimensions.build(roster, rules)
    # A roster known to be small takes the broadcast path with the shared key index.
    dims.small = small
    dim = match_dimension(names_df(spark, names), dims, rules)
    return {r["name"]: (r["active"], r["owner"]) for r in dim.collect()}


def test_worked_cases(spark):
    names = [
        "   ", "cinder-labs", "Cinder Labs Sul", "Cinder Labs Borealis", "Cinder",
        "Dune Group", "Bore", "or", "東京", "Ação Norte", "ACAO-NORTE", "Everest",
    ]
    got = resolve(spark, ACCOUNTS, names)
    assert got == {
        "   ": (True, ""),
        "cinder-labs": (False, ""),
        "Cinder Labs Sul": (False, ""),
        "Cinder Labs Borealis": (True, "Owner2"),
        "Cinder": (True, ""),
        "Dune Group": (True, ""),
        "Bore": (True, "Owner2"),
        "or": (True, "Owner1"),
        "東京": (True, "Owner1"),
        "Ação Norte": (True, "Owner1"),
        "ACAO-NORTE": (True, "Owner1"),
        "Everest": (True, "nan"),
    }


def test_last_owner_and_latest_first_row(spark):
    accounts = [(1, "A-B", "Ativo", "Owner1"), (2, "AB", "Ativo", "Owner2"), (3, "a-b", "Ativo", "Owner3")]
    got = resolve(spark, accounts, ["A-B", "A B"])
    assert got["A-B"][1] == "Owner3"
    assert got["A B"][1] == "Owner2"


def brute_force(accounts, names, rules=RULES):
    """The tier rules applied name by name, with nested loops."""
    n = rules.min_substring_len
    strip = str.strip
    status = {}
    for _, company, st, _ in accounts:
        if company is None:
            continue
        key = strip(company).lower()
        status[key] = status.get(key, False) or st == rules.active_status
    folded_status = {}
    for key, active in status.items():
        fk = fold_text(key)
        folded_status[fk] = folded_status.get(fk, False) or active
    owners = {}
    for row_no, company, st, owner in sorted(accounts):
        if company is None or st != rules.active_status:
            continue
        key = strip(company).lower()
        first = owners[key][1] if key in owners else row_no
        owners[key] = (owner if owner is not None else "nan", first)
    folded_owner = {}
    for key, (owner, first) in owners.items():
        fk = fold_text(key)
        if fk not in folded_owner or first > folded_owner[fk][1]:
            folded_owner[fk] = (owner, first)
    out = {}
    for name in names:
        if strip(name) == "":
            out[name] = (True, "")
            continue
        ek, fk = strip(name).lower(), fold_text(name)
        if ek in status:
            active = status[ek]
        elif fk in folded_status:
            active = folded_status[fk]
        elif any(a and len(k) >= n and k in fk for k, a in folded_status.items()):
            active = True
        elif any(not a and len(k) >= n and k in fk for k, a in folded_status.items()):
            active = False
        else:
            active = True
        if ek in owners:
            owner = owners[ek][0]
        elif fk in folded_owner:
            owner = folded_owner[fk][0]
        else:
            hits = [
                (first, o) for k, (o, first) in owners.items()
                if len(fold_text(k)) >= n and (fold_text(k) in fk or fk in fold_text(k))
            ]
            owner = min(hits)[1] if hits else ""
        out[name] = (active, owner)
    return out


@pytest.mark.parametrize("small, index_rows", [(False, 0), (True, 10), (True, 1_000_000)])
def test_blocked_join_agrees_with_nested_loops(spark, monkeypatch, small, index_rows):
    monkeypatch.setattr(matching, "INDEX_ROW_LIMIT", index_rows)
    rng = random.Random(11)
    stems = ["Grupo", "Acme", "Borealis", "Cinder", "Ação", "Norte", "Sul", "Labs", "Têxtil", "ab", "x"]
    statuses = ["Ativo", "Churn", "Inativo", None, "ativo"]

    def spelling():
        words = rng.sample(stems, rng.randint(1, 3))
        text = " ".join(words)
        return rng.choice([text, text.upper(), text.lower(), text.replace(" ", "-"), f" {text} "])

    accounts = [
        (i, spelling() if i % 17 else None, rng.choice(statuses), rng.choice(["O1", "O2", "O3", None]))
        for i in range(1, 60)
    ]
    names = sorted({spelling() for _ in range(300)} | {"Borea", "s", "", "  ", "東京"})
    assert resolve(spark, accounts, names, small=small) == brute_force(accounts, names)


def test_ambiguous_matches_and_overrides(spark):
    accounts = [
        (1, "Borealis North", "Ativo", "Owner1"),
        (2, "Borealis South", "Ativo", "Owner2"),
    ]
    roster = spark.createDataFrame(accounts, "row_no bigint, company string, status string, owner string")
    dims = AccountDimensions.build(roster, RULES)
    names = names_df(spark, ["Borealis", "Borealis North"])
    amb = [tuple(r) for r in ambiguous_owner_matches(names, dims, RULES).collect()]
    assert amb == [("Borealis", 2, ["Owner1", "Owner2"], "Owner1")]
    owners = match_dimension(names, dims, RULES).select("name", "owner")
    overrides = spark.createDataFrame([("borealis", "Manual")], "company_key string, owner string")
    got = {r["name"]: (r["owner"], r["overridden"]) for r in apply_overrides(owners, overrides).collect()}
    assert got == {"Borealis": ("Manual", True), "Borealis North": ("Owner1", False)}
