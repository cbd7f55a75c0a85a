"""Lesson suggestions against a plain computation over sets."""

import math
import random

from cohortlens.operators.recommend import lesson_likeness, lesson_recommendations


def plain(taken, count):
    by_member, by_lesson = {}, {}
    for member, lesson in taken:
        by_member.setdefault(member, set()).add(lesson)
        by_lesson.setdefault(lesson, set()).add(member)

    def likeness(a, b):
        return len(by_lesson[a] & by_lesson[b]) / math.sqrt(len(by_lesson[a]) * len(by_lesson[b]))

    rows = set()
    for member, own in by_member.items():
        scores = {x: round(sum(likeness(x, i) for i in own), 6) for x in by_lesson if x not in own}
        best = sorted((-s, x) for x, s in scores.items() if s > 0)[:count]
        rows |= {(member, rank, x, -s) for rank, (s, x) in enumerate(best, 1)}
    return rows


def test_suggestions_equal_a_plain_computation(spark):
    rnd = random.Random(4)
    taken = {(f"m{rnd.randrange(40)}", f"Lição {rnd.randrange(12)}") for _ in range(150)}
    taken |= {("all", f"Lição {n}") for n in range(12)} | {("alone", "Outra")}
    table = spark.createDataFrame(sorted(taken), "email_key string, content string")
    got = {tuple(r) for r in lesson_recommendations(table, lesson_likeness(table), 3).collect()}
    assert got == plain(taken, 3)
    assert not {r for r in got if r[0] in ("all", "alone")}


def most_rows(plan):
    """The most rows that a step of an executed plan put out."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return most_rows(plan.executedPlan())
    metric = plan.metrics().get("numOutputRows")
    inner = [plan.plan()] if plan.nodeName().endswith("QueryStage") else []
    children = [plan.children().apply(n) for n in range(plan.children().size())]
    return max([metric.get().value() if metric.isDefined() else 0, *map(most_rows, inner + children)])


def test_scores_are_added_up_side_by_side(spark):
    rnd = random.Random(7)
    taken = sorted({(f"m{rnd.randrange(40)}", f"Lição {rnd.randrange(40)}") for _ in range(700)})
    table = spark.createDataFrame(taken, "email_key string, content string")
    likeness = lesson_likeness(table).persist()
    found = lesson_recommendations(table, likeness, 4)
    assert {tuple(r) for r in found.collect()} == plain(taken, 4)
    # One row per member's lesson and lesson of the catalogue would be 40 times as many.
    assert len(taken) <= most_rows(found._jdf.queryExecution().executedPlan()) < 10 * len(taken)
