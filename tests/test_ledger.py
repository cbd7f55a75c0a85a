"""Merged ledgers read like the batches they cover."""

from cohortlens.plans.ledger import Ledger

TABLES = {"counts": "company string, n bigint", "pairs": "company string, email_key string"}


def batch(spark, number):
    names = ["A", "B", None][: number % 3 + 1]
    return {
        "counts": spark.createDataFrame([(c, number) for c in names], TABLES["counts"]),
        "pairs": spark.createDataFrame([(c, "same@x") for c in names], TABLES["pairs"]),
    }


def totals(ledger):
    counts = ledger.read("counts", TABLES["counts"]).groupBy("company").sum("n").collect()
    pairs = ledger.read("pairs", TABLES["pairs"]).distinct().collect()
    return {tuple(r) for r in counts}, {tuple(r) for r in pairs}


def test_merging_changes_no_total(spark, tmp_path):
    ledger = Ledger(spark, f"file://{tmp_path}/ledger")
    for number in range(4):
        ledger.write_batch(f"{number:04d}", batch(spark, number), meta=f"day {number}")
    before, known = totals(ledger), ledger.batches()
    assert not ledger.merge(TABLES, longest=4)
    assert ledger.merge(TABLES, longest=3)
    assert totals(ledger) == before and ledger.batches() == known
    assert ledger.read("counts", TABLES["counts"]).count() == 3
    assert not ledger.write_batch("0002", batch(spark, 2))
    # Later batches add to the merged tables, and are merged with them in turn.
    ledger.write_batch("0004", batch(spark, 5), meta="day 4")
    after = totals(ledger)
    assert ("A", 11) in after[0] and ledger.merge(TABLES, longest=0)
    assert totals(ledger) == after and [b for b, _, _ in ledger.batches()] == [f"{n:04d}" for n in range(5)]
    assert not ledger.merge(TABLES, longest=0)
