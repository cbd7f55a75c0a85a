"""The public report names nobody, and tells members apart all the same."""

import hashlib
import json

from golden import golden_report

from cohortlens.plans import public


def test_published_lists_hold_no_personal_data(spark, tmp_path):
    out = f"file://{tmp_path}/report"
    secret = public.kept_secret(spark, f"file://{tmp_path}/secrets/members")
    assert secret == public.kept_secret(spark, f"file://{tmp_path}/secrets/members") and len(secret) == 64
    report = golden_report(spark)
    rows = public.publish_report(report, secret, out).collect()
    keys = {r["row_no"]: r["email_key"] for r in report.members.collect()}
    people = {}
    for r in rows:
        if r["dataset"] != "activity_rows":
            people.setdefault(keys[r["row_no"]], set()).add(r["person"])
    assert people.pop(None) == {None}
    assert all(len(p) == 1 for p in people.values()) and len(set.union(*people.values())) == len(people)
    texts = [f.read_text() for f in (tmp_path / "report" / "public").rglob("*.json")]
    shown = [json.loads(line) for text in texts for line in text.splitlines()]
    assert len(shown) == len(rows)
    assert all(not {"name", "email", "enrollment", "row_no", "email_key"} & set(r) for r in shown)
    everything = "".join(texts)
    assert "@" not in everything and secret not in everything
    assert not any(hashlib.sha256(k.encode()).hexdigest()[:12] in everything for k in people)


def test_another_secret_gives_other_people(spark):
    keys = spark.createDataFrame([("a@x",), ("b@x",), (None,)], "k string")
    one, two = (keys.select(public.pseudonym(keys["k"], s).alias("p")).collect() for s in ("s1", "s2"))
    assert one[2]["p"] is None and len({r["p"] for r in one + two}) == 5


def test_rows_are_written_once_beside_the_public_folder(spark, tmp_path):
    report = golden_report(spark)
    public.publish_report(report, "a secret made up for this test", f"file://{tmp_path}/report")
    assert {p.name for p in (tmp_path / "report" / "private").iterdir()} == {"members", "activity"}
    assert "person" in report.members.columns and "person" in report.activity.columns
