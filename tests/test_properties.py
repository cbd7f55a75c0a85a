"""Laws that the figures keep on any tables, checked on the smallest sample."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens import queries as q


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def report(spark, folder):
    return q.report(spark, folder)


def test_every_member_is_in_one_segment(spark, folder, report):
    funnel = q.status_funnel(spark, folder).first()
    summary = report.adoption_summary().first()
    assert summary["total"] == funnel["active"] and summary["accessed"] + summary["not_accessed"] == summary["total"]
    assert funnel["active"] + funnel["excluded"] + summary["pending"] == report.exports.members.count()
    assert report.accessed_members().count() == summary["accessed"]
    assert report.unmatched_members().count() == summary["unmatched"]


def test_joins_keep_every_row_once(report):
    for enriched, export in ((report.members, report.exports.members), (report.activity, report.exports.activity)):
        counts = enriched.agg(F.count("*"), F.count_distinct("row_no")).first()
        assert counts[0] == counts[1] == export.count()


def test_totals_agree_across_figures(spark, folder, report):
    lessons = report.activity_summary().first()["total"]
    assert lessons == report.activity_rows().count()
    with_company = report.in_scope.where("company != ''").count()
    assert q.activity_by_company(spark, folder).agg(F.sum("total")).first()[0] == with_company
    assert q.content_ranking(spark, folder).agg(F.sum("total")).first()[0] == report.in_scope.where("content is not null").count()
    owners = q.adoption_by_owner(spark, folder).agg(F.sum("total")).first()[0]
    assert owners == report.adoption_base.where("owner != ''").count()


def test_partitioning_changes_no_figure(spark, report):
    other = report.with_members(report.exports.members.repartition(5, "email"))
    assert report.adoption_by_company().collect() == other.adoption_by_company().collect()


def test_rankings_are_in_order(spark, folder):
    for query in (q.content_ranking, q.company_ranking):
        rows = [(-r["total"], r[0]) for r in query(spark, folder).collect()]
        assert rows == sorted(rows)
    for query in (q.migrated_companies, q.owner_list, q.activity_months):
        rows = [r[0] for r in query(spark, folder).collect()]
        assert rows == sorted(set(rows))


def test_retention_starts_with_everyone(spark, folder):
    rows = q.viewing_retention(spark, folder).collect()
    assert all(r["members"] == r["started"] and r["share"] == 1.0 for r in rows if r["months_after"] == 0)
    assert all(0 < r["members"] <= r["started"] for r in rows)


def test_figures_run_without_python_or_nested_loops(report):
    """Nothing leaves the JVM row by row, and no fact table meets another row by row."""
    for name, rows in report.published().items():
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan, name
