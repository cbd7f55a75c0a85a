"""The training-data jobs over a folder of tables, one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import (
    centroids, decontaminate, fill_middle, jaccard_join, language, line_dedup, piece_codec, piece_counts, quality_rules,
    repeats, site_quality, token_store, word_lexicon,
)
from cohortlens.plans.storage import fresh_folder


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as compressed planes, read them back and digest them."""
    store = fresh_folder(spark, "token_store")
    token_store.write_tokens(documents(spark, folder), store, tokenizer_path("byte_bpe_50k.json"))
    return token_store.read_tokens(spark, store).select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a fixed quarter of the ids is never learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = documents(spark, folder)
    model = language.learn_languages(docs.where(~held_out))
    return language.predict_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to SentencePiece ids, decode them and digest both."""
    return _digests(piece_codec.encode_pieces(documents(spark, folder), tokenizer_path("piece_bpe_32k.model")))


def _digests(coded: DataFrame) -> DataFrame:
    return coded.select(
        "doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def word_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return piece_counts.count_pieces(documents(spark, folder), tokenizer_path("word_bpe_49k.json"))


def repeated_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Cut every 400-byte string that occurs more than once out of the documents."""
    return repeats.remove_repeats(documents(spark, folder)).select(
        "doc_id", "n_bytes", F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.begin)").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word n-grams."""
    found = jaccard_join.link_similar(documents(spark, folder), words=3, percent=90)
    return found.select("doc_id", F.col("n_ngrams").alias("n_shingles"), "component_id")


def quality_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures of every document and whether the rules' votes keep it."""
    return quality_rules.judge_quality(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability"
    )


def repeated_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of three lines or more than 50 words that occurred before."""
    return line_dedup.remove_repeated_lines(documents(spark, folder)).select("doc_id", "n_removed", "text")


def site_quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document is good enough, by its words and its site."""
    docs = documents(spark, folder)
    words = site_quality.learn_words(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return site_quality.classify_quality(docs, words).select("doc_id", "kept", "bad_probability", "evidence", "site_share")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and where it is."""
    return decontaminate.find_items(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def word_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to word-piece ids through a lexicon of its frequent words, decode them and digest both."""
    docs, path = documents(spark, folder), tokenizer_path("word_bpe_49k.json")
    coded = word_lexicon.encode_words(docs, path, word_lexicon.share_lexicon(word_lexicon.frequent_words(docs), path))
    return _digests(coded)


def middle_filling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Arrange every document for fill-in-the-middle training, restore it and digest both texts."""
    arranged = fill_middle.fill_in_middle(documents(spark, folder))
    return fill_middle.restore_texts(arranged).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the document embeddings, with each vector's distance and each cluster's inertia."""
    found = centroids.cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.assigned.join(F.broadcast(found.figures()), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
