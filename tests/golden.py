"""A small hand-built scenario with results worked out by hand.

All names, addresses and companies are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from cohortlens.plans.report import AdoptionReport
from cohortlens.rules import RuleTables, Rules
from cohortlens.sources.tables import Exports

RULES = Rules(staff_company="HomeCo", staff_owner="Staff Owner")
RUN_DATE = dt.date(2024, 6, 1)

ACCOUNTS = [
    (1, "Ação Norte", "Ativo", "Owner1"),
    (2, "Borealis", "Inativo", "Owner9"),
    (3, "Borealis", "Ativo", "Owner2"),
    (4, "Cinder Labs", "Churn", "Owner9"),
    (5, "Dune", "Ativo", "Owner9"),
    (6, "DUNE", "Ativo", "Owner3"),
    (7, "Everest", "Ativo", None),
    (8, "Fjord Ltd", "Ativo", "Owner4"),
]

DIRECTORY = [
    (1, "a@x.example", "Ação Norte"),
    (2, "b@x.example", "Borealis"),
    (3, "e@x.example", "Fjord Ltd"),
    (4, "E@X.example", "Dune"),
    (5, None, "Dune"),
    (6, "d@x.example", "Cinder Labs"),
]

MEMBERS = [
    (1, "A@X.example", "1 - 038 - Ação Norte", "05/03/2024"),
    (2, "b@x.example", "2 - Borealis, 3 - Cinder Labs, 4 - Borealis", "Nunca acessou"),
    (3, "c@x.example", "5 - Grupo Borealis SA", None),
    (4, "d@x.example", "3 - Cinder Labs", "06/03/2024"),
    (5, "e@x.example", "7 - Generic", "Nunca acessou"),
    (6, None, None, "Nunca acessou"),
    (7, "g@x.example", "8 - ACAO-NORTE, 2 - Borealis", "07/03/2024"),
    (8, "h@x.example", "9 - Everest", "Nunca acessou"),
    (9, "i@x.example", "1 - 2 - Generic", "08/03/2024"),
]

ACTIVITY = [
    (1, "a@x.example", "1 - 038 - Ação Norte", "Intro", "05/03/2024"),
    (2, "a@x.example", None, "Deep", "5/4/2024"),
    (3, "d@x.example", None, "Intro", "01/05/2024"),
    (4, "s@staff.example", "3 - Cinder Labs", "Intro", "31/02/2024"),
    (5, "t@staff.example", None, None, "06/03/2024"),
    (6, "hintco.fan@y.example", None, "Deep", None),
    (7, "z@y.example", "9 - hintco", "Intro", "07/03/2024"),
    (8, "w@y.example", None, "Deep", "08/03/2024"),
]


def golden_report(spark, accounts=ACCOUNTS) -> AdoptionReport:
    members = spark.createDataFrame(
        [(r, None, e, c, la, None, None) for r, e, c, la in MEMBERS],
        "row_no bigint, name string, email string, cohorts string, last_access string, "
        "status string, created string",
    )
    directory = spark.createDataFrame(DIRECTORY, "row_no bigint, email string, company string")
    roster = spark.createDataFrame(accounts, "row_no bigint, company string, status string, owner string")
    activity = spark.createDataFrame(
        [(r, None, e, c, ct, None, None, d, None) for r, e, c, ct, d in ACTIVITY],
        "row_no bigint, name string, email string, cohorts string, content string, "
        "progress string, enrollment string, purchase_date string, status string",
    )
    rules = RuleTables(
        generic_cohort=spark.createDataFrame([("Generic",)], "label string"),
        staff_domain=spark.createDataFrame([("staff.example",)], "domain string"),
        email_hint=spark.createDataFrame([(1, "hintco", "HINTCO")], "hint_rank bigint, needle string, company string"),
        company_alias=spark.createDataFrame(
            [(1, "^[Hh]intco$", "HINTCO")], "alias_rank bigint, pattern string, company string"
        ),
        owner_override=spark.createDataFrame([], "company_key string, owner string"),
    )
    return AdoptionReport(spark, Exports(members, directory, roster, activity), rules, RULES, RUN_DATE)
