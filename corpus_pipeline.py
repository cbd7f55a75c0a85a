"""From raw documents to token ids, in five stages.

Each stage reads the documents that the one before it kept.  It is written to
the session's shared folder before the next one starts, so a lost executor
costs at most one stage's work.  Stages tell rows apart by their place in these
files, so ids may be null or repeat.  ``run`` applies them all; ``STAGES`` lists them
for schedulers that run each by itself.  All stages but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import decontaminate, jaccard_join, line_dedup, piece_codec, site_quality
from cohortlens.llm.queries import documents, tokenizer_path
from cohortlens.plans.storage import fresh_folder, write_parquet


def by_row(docs: DataFrame) -> DataFrame:
    """``docs``, read from Parquet files, with ``row_key``: a name of the row's file and place in it."""
    return docs.withColumn("row_key", F.xxhash64("_metadata.file_path", "_metadata.row_index"))


def drop_bad_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labels table, doesn't reject."""
    words = site_quality.learn_words(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return site_quality.classify_quality(docs, words).where("kept").select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated runs of lines; one of which nothing is left goes."""
    cut = line_dedup.remove_repeated_lines(docs)
    left = cut.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    lengths = {"n_chars": F.when(F.col("n_removed") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))} if "n_chars" in docs.columns else {}
    return left.withColumns(lengths).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Of rows that share this id one stays; a null id comes after all others.
    """
    rows = by_row(docs)
    groups = jaccard_join.link_similar(rows.select(F.col("row_key").alias("doc_id"), "text"))
    placed = write_parquet(
        groups.select(F.col("doc_id").alias("row_key"), "component_id").join(rows.select("row_key", "doc_id"), "row_key"),
        fresh_folder(spark, "similar_rows"),
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key"))
    kept = placed.groupBy("component_id").agg(first.alias("first")).select("first.row_key")
    others = placed.join(kept, "row_key", "left_anti").select("row_key")
    return rows.join(others, "row_key", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    rows = by_row(docs)
    found = decontaminate.find_items(rows.select(F.col("row_key").alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return rows.join(found.select(F.col("doc_id").alias("row_key")).distinct(), "row_key", "left_anti").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and the text that they stand for."""
    return piece_codec.encode_pieces(docs, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", drop_bad_documents),
    ("line dedup", cut_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding and decoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), fresh_folder(spark, "corpus_pipeline"))
    return docs
