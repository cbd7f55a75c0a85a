"""Column functions against plain-Python statements of the same rules."""

from __future__ import annotations

import random
import unicodedata

from pyspark.sql import functions as F

from cohortlens.functions.cohorts import cohort_companies, first_company
from cohortlens.functions.dates import invalid_date_reason, month_label, purchase_day
from cohortlens.functions.numbers import adoption_pct, progress_value
from cohortlens.functions.text import (
    WHITESPACE,
    display_text,
    email_domain,
    email_key,
    fold_key,
    fold_text,
)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_fold_matches_python_on_every_folding_code_point(spark):
    chars = [chr(cp) for cp in range(0x80, 0x30000) if not 0xD800 <= cp <= 0xDFFF]
    chars = [c for c in chars if fold_text(c)] + ["ß", "ª", "ﬁ", "™", "東京"]
    got = one_column(spark, chars, fold_key)
    assert got == [fold_text(c) for c in chars]


def test_fold_matches_python_on_random_strings(spark):
    rng = random.Random(7)
    pool = "aAçÇãÃéÉôÔ ß-.&'\"ﬁ½™𝐀東京 \t 0123456789"
    values = ["".join(rng.choice(pool) for _ in range(rng.randint(0, 30))) for _ in range(400)]
    got = one_column(spark, values, fold_key)
    assert got == [fold_text(v) for v in values]


def test_fold_examples_and_idempotence(spark):
    values = ["Ação & Cia.", "1ª ﬁla™", "Straße", None, "東京"]
    assert one_column(spark, values, fold_key) == ["acaocia", "1afilatm", "strae", None, ""]
    twice = one_column(spark, values, lambda c: fold_key(fold_key(c)))
    assert twice == one_column(spark, values, fold_key)


def test_email_key_strips_unicode_whitespace(spark):
    values = ["\tA@X.example ", " Mixed@Case.Example ", None, "a b@c"]
    assert one_column(spark, values, email_key) == ["a@x.example", "mixed@case.example", None, "a b@c"]
    assert len(WHITESPACE) == sum(1 for cp in range(0x110000) if chr(cp).isspace())


def test_cohort_companies_examples(spark):
    values = [
        "7 - Generic", "7 - generic", "1 - 038", "1 - 2 - 3 - X", "5 - Acme, Inc", "5-Acme", None,
        "2 - Borealis, 3 - Cinder Labs, 4 - Borealis", "7 - Generic, 52 - Ação 00001",
        "١ - Arabic digits", "3 - A\rB",
    ]
    got = one_column(spark, values, lambda c: cohort_companies(c, ["Generic"]))
    assert got == [
        [], ["generic"], ["038"], ["3 - X"], ["Acme"], [], [],
        ["Borealis", "Cinder Labs", "Borealis"], ["Ação 00001"], ["Arabic digits"], ["A\rB"],
    ]
    firsts = one_column(spark, values[:3], lambda c: first_company(cohort_companies(c, ["Generic"])))
    assert firsts == [None, "generic", "038"]


def test_staff_domain_text(spark):
    values = ["a@b@staff.example", "staff.example", "a@sub.staff.example", None]
    assert one_column(spark, values, email_domain) == [
        "staff.example", "staff.example", "sub.staff.example", None
    ]


def test_display_text(spark):
    assert one_column(spark, ['a "b" <c> &', None], display_text) == ['a &quot;b&quot; <c> &', ""]


def test_purchase_month(spark):
    values = ["5/3/2024", "05/03/24", "2024-03-05", "05/03/2024 10:00", "31/02/2024", "", None, " 05/03/2024"]
    assert one_column(spark, values, lambda c: month_label(purchase_day(c))) == [
        "2024-03", "", "", "", "", "", "", "",
    ]
    assert one_column(spark, values, invalid_date_reason) == [
        None, "format", "format", "format", "calendar", "empty", None, "format",
    ]


def test_adoption_pct_rounding(spark):
    df = spark.createDataFrame([(1, 16), (1, 2000), (3, 2000), (0, 0), (2, 3)], "a long, t long")
    got = [r[0] for r in df.select(adoption_pct(F.col("a"), F.col("t"))).collect()]
    assert got == [6.2, 0.1, 0.1, 0.0, 66.7]


def test_adoption_pct_agrees_with_python_round(spark):
    pairs = [(a, t) for t in range(1, 120) for a in range(0, t + 1)]
    df = spark.createDataFrame(pairs, "a long, t long")
    got = [r[0] for r in df.select(adoption_pct(F.col("a"), F.col("t"))).collect()]
    assert got == [round(a / t * 100, 1) for a, t in pairs]


def test_progress_value(spark):
    values = ["75%", " 100% ", "0,5%", "100 %", "-", None, "101%", "0%"]
    assert one_column(spark, values, progress_value) == [75, 100, None, None, None, None, None, 0]


def test_unicode_normalisation_assumption():
    # Folding a string equals folding each character, which the per-character
    # translation relies on.
    text = "Ação ﬁ 𝐀 Ǆ ½"
    assert fold_text(text) == "".join(fold_text(c) for c in text)
    assert unicodedata.normalize("NFKD", "ﬁ") == "fi"
