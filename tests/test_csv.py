"""CSV exports: dialects, long headers, odd file names and the platform's headers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens.sources.csv import MissingHeader, csv_auto_scan, read_header, source_profile
from cohortlens.sources.exports import import_exports, number_rows


def test_whole_header_is_read(spark, tmp_path):
    names = [f"a_rather_long_column_name_{i}" for i in range(3000)]
    (tmp_path / "wide.csv").write_text(",".join(names) + "\n" + ",".join(map(str, range(3000))) + "\n", encoding="utf-8")
    df = csv_auto_scan(spark, [str(tmp_path)])
    assert df.columns == [*names, "_file", "_block"]
    assert df.select(names[-1]).first()[0] == "2999"


def test_header_may_hold_line_breaks():
    assert read_header('"a\nb",c\n', True) == (",", ("a\nb", "c"))
    assert read_header('"a\nb', False) is None
    assert read_header("", True) == (",", ())


@pytest.mark.parametrize("name", ["relatório de uso.csv", "part [1] {a,b}.csv", "100%25 + x.csv"])
def test_any_file_name(spark, tmp_path, name):
    (tmp_path / name).write_text("﻿a;b\r\n1;\"x;\"\"y\"\"\nz\"\r\n\r\n2\r\n", encoding="utf-8")
    rows = csv_auto_scan(spark, [str(tmp_path)]).select("a", "b").collect()
    assert sorted(map(tuple, rows)) == [("1", 'x;"y"\nz'), ("2", None)]
    assert [tuple(r) for r in source_profile(spark, [str(tmp_path)]).collect()] == [(name, 2, ";", ["a", "b"])]


def test_large_files_are_split_unless_fields_hold_line_breaks(spark, tmp_path):
    def text(field):
        return "\ufeffn;t\r\n" + "".join(f'{n};"{field}"\r\n' for n in range(3_000))

    (tmp_path / "plain.csv").write_text(text('a ""quoted"" ; text'), encoding="utf-8", newline="")
    (tmp_path / "broken.csv").write_text(text("two\nlines"), encoding="utf-8", newline="")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10k")
    try:
        scanned = csv_auto_scan(spark, [str(tmp_path)], large_bytes=20_000)
        rows = number_rows(scanned, f"file://{tmp_path}/rows").orderBy("row_no").collect()
        blocks = {r[0].rsplit("/", 1)[-1]: r[1] for r in scanned.groupBy("_file").agg(F.count_distinct("_block")).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert blocks["broken.csv"] == 1 and blocks["plain.csv"] > 5
    assert [r["row_no"] for r in rows] == list(range(1, 6_001))
    assert [r["n"] for r in rows] == [str(n) for n in range(3_000)] * 2
    assert {r["t"] for r in rows[:3_000]} == {"two\nlines"} and {r["t"] for r in rows[3_000:]} == {'a "quoted" ; text'}


def test_lines_are_numbered_where_they_are(spark, tmp_path):
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text("n\n" + "".join(f"{name}{n}\n" for n in range(50)), encoding="utf-8")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = number_rows(csv_auto_scan(spark, [str(tmp_path)]), f"file://{tmp_path}/rows")
        found = [tuple(r) for r in rows.orderBy("row_no").select("row_no", "n").collect()]
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert found == list(enumerate([f"{name}{n}" for name in "ab" for n in range(50)], 1))
    # A sort-merge join would send all lines of a file to one task.
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_source_headers_delimiters_and_order(spark, tmp_path):
    files = {
        # Made-up exports; the first has more commas than semicolons.
        "member_report/a.csv": "Email;Turmas;Último acesso\nx@a.example;1 - A, 2 - B, 3 - C, 4 - D, 5 - E, 6 - F, 7 - G, 8 - H;\ny@a.example;;Nunca acessou\n",
        "member_report/b.csv": "Último acesso,Email,Turmas\n01/02/2024,z@a.example,1 - A\n",
        "user_directory/u.csv": "Url do E-mail do Membro,Nome da Empresa\nx@a.example,A\n",
        "account_roster/c.csv": "Empresa,Status,CSM\nA,Ativo,O\n",
        "lesson_consumption/l.csv": "Email,Turmas,Data da compra,Nome,Conteúdo,Progresso,Matrícula,Situação do membro\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text, encoding="utf-8")
    paths = {name.split("/")[0]: [str(tmp_path / name.split("/")[0])] for name in files}
    exports = import_exports(spark, paths, {"a.csv": ";"})
    assert [tuple(r) for r in exports.members.orderBy("row_no").select("row_no", "email", "cohorts", "last_access", "name").collect()] == [
        (1, "x@a.example", "1 - A, 2 - B, 3 - C, 4 - D, 5 - E, 6 - F, 7 - G, 8 - H", None, None),
        (2, "y@a.example", None, "Nunca acessou", None),
        (3, "z@a.example", "1 - A", "01/02/2024", None),
    ]
    assert exports.activity.agg(F.count("*")).first()[0] == 0
    with pytest.raises(MissingHeader, match="a.csv.*Turmas|a.csv.*Email"):
        import_exports(spark, paths)
