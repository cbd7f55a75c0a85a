"""Churn risk: accounts that look like lost ones rate higher."""

import datetime as dt

from pyspark.sql import Observation
from pyspark.sql import functions as F

from cohortlens.operators import churn


def figures_of(spark, rows):
    """Made-up accounts: (account, members signed in of 10, lessons)."""
    members = [(a, f"{a}{n}@x", n < signed, True) for a, signed, _ in rows for n in range(10)]
    lessons = [(a, f"{a}{n % 10}@x", dt.date(2024, 12, 1), False) for a, _, count in rows for n in range(count)]
    lessons += [(a, f"{a}0@x", None, False) for a, _, count in rows if count > 1]  # no readable purchase day
    names = spark.createDataFrame([(a, a) for a, _, _ in rows], "name string, account string")
    return churn.account_figures(
        spark.createDataFrame(members, "company string, email_key string, accessed boolean, migrated boolean"),
        spark.createDataFrame(lessons, "company string, email_key string, purchase_day date, staff boolean"),
        names, dt.date(2025, 1, 2),
    )


def test_accounts_like_lost_ones_rate_higher(spark):
    lost = [(f"lost{n}", n % 3, n % 2) for n in range(8)]
    kept = [(f"kept{n}", 8 + n % 3, 20 + n) for n in range(12)] + [("fading", 1, 0)]
    figures = figures_of(spark, lost + kept)
    status = spark.createDataFrame([(a, a[0] != "l") for a, _, _ in lost + kept], "folded_key string, active boolean")
    rows = {r["account"]: r for r in churn.churn_risk(figures, status).collect()}
    assert set(rows) == {a for a, _, _ in kept}
    assert rows["fading"]["risk"] > 0.5 > max(r["risk"] for a, r in rows.items() if a != "fading")
    assert rows["fading"]["reason"] in churn.FIGURES and rows["fading"]["silent_days"] == churn.SILENT_DAYS
    assert rows["kept0"]["lessons"] == 21 and rows["kept0"]["silent_days"] == 32


def test_no_lost_accounts(spark):
    figures = figures_of(spark, [("one", 5, 3)])
    (row,) = churn.churn_risk(figures, spark.createDataFrame([("one", True)], "folded_key string, active boolean")).collect()
    assert row["risk"] is None and row["reason"] is None


def test_in_a_session_that_observed_a_table(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 3}
    rows = [("lost", 1, 0), ("kept", 9, 20)]
    status = spark.createDataFrame([("lost", False), ("kept", True)], "folded_key string, active boolean")
    (row,) = churn.churn_risk(figures_of(spark, rows), status).collect()
    assert row["account"] == "kept" and row["risk"] < 0.5
