"""Follow-up figures, overrides, clusters, quarantines and snapshots on small scenarios."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortlens import queries as q
from cohortlens.operators import insights
from cohortlens.operators.clusters import spelling_clusters
from cohortlens.plans import snapshot
from golden import golden_report


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def report(spark):
    return golden_report(spark)


def test_owner_workload(report):
    assert rows(insights.owner_workload(report.account_dims.owners, report.adoption_base, report.in_scope)) == [
        ("Owner1", 1, 2, 0, 2), ("Owner2", 1, 2, 1, 0), ("Owner3", 1, 0, 0, 0), ("Owner4", 1, 0, 0, 0),
        ("Staff Owner", 0, 0, 0, 2), ("nan", 1, 1, 1, 0),
    ]


def test_company_trend(spark):
    made = [("A", "2023-12", "x"), ("A", "2023-12", "x"), ("A", "2024-02", None), ("B", "2024-03", "y"), ("B", "", "y"), ("", "2024-03", "y")]
    df = spark.createDataFrame(made, "company string, month string, email_key string")
    assert rows(insights.company_trend(df)) == [
        ("A", "2023-12", 2, 1, None, None), ("A", "2024-01", 0, 0, -2, -1), ("A", "2024-02", 1, 0, 1, 0),
        ("A", "2024-03", 0, 0, -1, 0), ("B", "2024-03", 1, 1, None, None),
    ]


def test_content_reach(spark):
    made = [("c", "B", "x"), ("c", "A", "x"), ("c", "", "y"), ("c", "", None), ("d", "", None), (None, "A", "x")]
    df = spark.createDataFrame(made, "content string, company string, email_key string")
    assert rows(insights.content_reach(df)) == [("c", 4, 2, 2, "A", 0.25), ("d", 1, 0, 0, None, 0.0)]


def test_cohort_size_distribution(spark):
    df = spark.createDataFrame([(1, "1 - A, odd ,,1 - A"), (2, "odd"), (3, None)], "row_no bigint, cohorts string")
    assert rows(insights.cohort_size_distribution(insights.cohort_numbers(df))) == [
        ("label", "1 - A", None, 1, None), ("label", "odd", None, 2, None),
        ("number", None, 0, 1, 3), ("number", None, 1, 1, 2), ("number", None, 2, 1, 1),
    ]


def test_stale_members(spark):
    texts = ["01/03/2024", "02/03/2024", "1/3/2024 23:59", "1/3/2024 24:00", "Nunca acessou", None, "31/02/2024"]
    df = spark.createDataFrame([(i, "k", "c", "o", t) for i, t in enumerate(texts)], "row_no bigint, email_key string, company string, owner string, last_access string")
    day = dt.date(2024, 3, 1)
    assert rows(insights.stale_members(df, dt.date(2024, 5, 31))) == [(0, "k", "c", "o", day, 91), (2, "k", "c", "o", day, 91)]


def test_owner_overrides_are_opt_in(spark, report):
    override = spark.createDataFrame([("borealis", "New", 2), ("borealis", "Newest", 1), ("borealis", "Old", 3)], "company_key string, owner string, _ord bigint")
    changed = golden_report(spark)
    changed.rule_tables.owner_override = override
    assert rows(changed.adoption_by_owner()) == rows(report.adoption_by_owner())
    after = changed.with_owner_overrides()
    found = {r["owner"]: r for r in insights.override_effect((changed.members, changed.in_scope), (after.members, after.in_scope)).collect()}
    assert (found["Newest"]["total"], found["Newest"]["total_before"]) == (1, 0)
    assert (found["Owner2"]["total"], found["Owner2"]["total_before"]) == (1, 2)
    assert sum(r["total"] for r in found.values()) == sum(r["total_before"] for r in found.values())


def test_long_chain_of_spellings_is_one_cluster(spark):
    # Neighbours share six letters: "000000111111", "111111222222" and the parts themselves.
    parts = [f"{i:03d}xyz" for i in range(150)]
    names = parts + [a + b for a, b in zip(parts, parts[1:])]
    found = spelling_clusters(spark.createDataFrame([(n,) for n in [*names, "Alone", "ALONE", None]], "name string"), 6)
    assert {(r["cluster"], r["size"]) for r in found.collect()} == {(min(names), len(names)), ("ALONE", 2)}


def test_flagged_and_clean_rows_make_up_the_input(spark):
    table = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, None)], "row_no bigint, name string")
    flags = q._quarantine(spark, table, q.quality.duplicate_rows(table, ["name"]), "test")
    assert rows(flags) == [(2, 1), (4, 3)]
    folder = flags.inputFiles()[0].rsplit("/flagged/", 1)[0]
    flagged, clean = (spark.read.parquet(f"{folder}/{part}") for part in ("flagged", "clean"))
    assert rows(flagged.select("row_no", "name").unionByName(clean)) == rows(table)


def test_stopped_refresh_leaves_the_last_snapshot(spark, data_dir, tmp_path, monkeypatch):
    folder, out = str(data_dir / "sf0.001"), str(tmp_path)
    day = dt.date(2025, 1, 2)
    first = rows(snapshot.snapshot_refresh(spark, folder, out, q.REPORT_RULES, day))
    assert len(first) == 12
    before = snapshot.current_snapshot(spark, out)
    with monkeypatch.context() as patch:
        patch.setattr(snapshot, "write_text_atomically", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError, match="stopped"):
            snapshot.snapshot_refresh(spark, folder, out, q.REPORT_RULES, day)
    assert snapshot.current_snapshot(spark, out) == before
    later = snapshot.snapshot_refresh(spark, folder, out, q.REPORT_RULES, dt.date(2025, 1, 3))
    assert snapshot.current_snapshot(spark, out) != before
    assert [(d, n) for d, n, _ in rows(later)] == [(d, n) for d, n, _ in first]
    assert snapshot.read_dataset(spark, out, "activity_rows").count() == dict((d, n) for d, n, _ in first)["activity_rows"]


def test_figures_read_what_they_need(report):
    plan = report.adoption_by_company()._jdf.queryExecution().optimizedPlan().toString()
    assert "directory_company" not in plan
    assert "mode(" not in plan


def test_snapshot_holds_only_what_its_readers_need(spark, data_dir, tmp_path):
    out = f"file://{tmp_path}/published"
    sizes = {d: n for d, n, _ in rows(snapshot.snapshot_refresh(spark, str(data_dir / "sf0.001"), out, q.REPORT_RULES, q.REPORT_DATE))}
    current = snapshot.current_snapshot(spark, out)
    enriched = spark.read.parquet(f"{current}/_tables/activity")
    assert not {"loaded_at", "hint", "cohort_company", "directory_company", "purchase_day"} & set(enriched.columns)
    files = [p for p in tmp_path.rglob("part-*") if p.parent.name == "activity_rows"]
    assert files and all(p.name.endswith(".json.gz") for p in files)
    published = snapshot.read_dataset(spark, out, "activity_rows")
    want = q.activity_rows(spark, str(data_dir / "sf0.001")).select(*published.columns)
    assert published.count() == sizes["activity_rows"] and rows(published) == rows(want)
