"""Stages of the corpus pipeline over tables whose ids repeat or are missing."""

import corpus_pipeline
from cohortlens.plans.storage import write_parquet

# Made-up texts of numbered words.
COPIED, ITEM, *OTHERS = [" ".join(f"w{i}x{k}" for k in range(30)) for i in range(6)]


def test_rows_go_by_themselves_whatever_their_ids(spark, tmp_path):
    def kept(stage, rows):
        docs = write_parquet(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), str(tmp_path / stage.__name__))
        return sorted(map(tuple, stage(spark, docs, str(tmp_path)).collect()), key=str)

    one, two, three, _ = OTHERS
    rows = [(1, COPIED), (2, COPIED), (2, one), (None, COPIED), (None, two), (1, COPIED), (4, three), (4, three)]
    assert kept(corpus_pipeline.keep_one_of_each_group, rows) == sorted([(1, COPIED), (2, one), (None, two), (4, three)], key=str)

    write_parquet(spark.createDataFrame([(1, ITEM)], "item_id long, text string"), str(tmp_path / "benchmark.parquet"))
    rows = [(1, f"a {ITEM} b"), (1, one), (None, ITEM), (None, two), (3, three)]
    assert kept(corpus_pipeline.drop_benchmark_leaks, rows) == sorted([(1, one), (None, two), (3, three)], key=str)
