"""Queries that run each operator on a full table in a data directory, with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import bpe
from rollcall.llm.block_search import quantize, top_inner_products
from rollcall.llm.cross_entropy import cross_entropy_difference
from rollcall.llm.jaccard_join import find_near_duplicate_groups
from rollcall.llm.language_id import (
    docs_to_pages,
    identify_languages,
    train_language_model,
)
from rollcall.llm.line_dedup import drop_repeated_lines
from rollcall.llm.mixing import Margin, mix_to_targets, with_tokens_and_topics
from rollcall.llm.quality import QualityModel, score_quality, train_quality
from rollcall.llm.toxicity import score_toxicity, train_toxicity
from rollcall.sources.files import repartition_single_file
from rollcall.sources.folders import Folder

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
NEAR_DUPLICATE_PERCENT = 80
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# Downweight large sources the most and large languages less; preserve the topic distribution.
MIXTURE = (
    Margin("topic"),
    Margin("lang", exponent=0.7),
    Margin("source", exponent=0.5),
)
MIXED_TOKEN_SHARE = 0.5


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_repartitioned(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Like `read`, but repartition so text processing uses all cores even for one small file."""
    source = Folder(spark, data_dir) / f"{table}.parquet"
    return repartition_single_file(spark.read.parquet(source.path), source)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and a hash of its deduplicated text."""
    deduplicated = drop_repeated_lines(read(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's mixture cell, calibrated sampling probability and ``sampled`` flag."""
    cell_columns = "source", "lang", "topic"
    mixture = apply_mixture(read(spark, data_dir, "documents"))
    return mixture.select("doc_id", *cell_columns, "n_tokens", "probability", "sampled")


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group."""
    return find_near_duplicate_groups(
        read(spark, data_dir, "documents"), percent=NEAR_DUPLICATE_PERCENT
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the IDs from training."""
    docs = read_repartitioned(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = train_toxicity(
        docs, _read_labels(spark, data_dir, "toxic").where(~held_out)
    )
    prediction_columns = _prediction_columns(held_out, TOXICITY_THRESHOLD)
    return score_toxicity(docs, model).select(
        *prediction_columns, "toxic_clauses", "toxic_weight"
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between the labelled-good set and the corpus."""
    positive_labels = _read_labels(spark, data_dir, "quality").where("label = 1")
    return cross_entropy_difference(read(spark, data_dir, "documents"), positive_labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a quarter of the IDs from training."""
    docs = read_repartitioned(spark, data_dir, "documents")
    n_bad_lines = F.size(F.filter("line_scores", lambda prob: prob < 0.5)).alias(
        "n_bad_lines"
    )
    scored = score_quality(docs, fit_quality_model(spark, docs, data_dir))
    prediction_columns = _prediction_columns(_in_fold(2, of=4), QUALITY_THRESHOLD)
    return scored.select(
        *prediction_columns, F.size("line_scores").alias("n_lines"), n_bad_lines
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token IDs and decoded text."""
    return bpe.round_trip(
        read_repartitioned(spark, data_dir, "documents"), load_vocabulary()
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five inner-product matches for each embedding whose ID is divisible by 50."""
    vectors = quantize(read(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page and document with a model trained on the documents."""
    docs, pages = (
        read_repartitioned(spark, data_dir, table) for table in ("documents", "pages")
    )
    all_pages = pages.select("page_id", "url", "html").unionByName(
        docs_to_pages(docs), True
    )
    return identify_languages(
        all_pages, train_language_model(docs), ids=["doc_id", "page_id"]
    )


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    return train_quality(
        docs, _read_labels(spark, data_dir, "quality").where(~_in_fold(2, of=4))
    )


def apply_mixture(docs: DataFrame) -> DataFrame:
    return mix_to_targets(with_tokens_and_topics(docs), MIXTURE, MIXED_TOKEN_SHARE)


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.read(os.path.join(folder, VOCABULARY_FILE))


def _read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return read(spark, data_dir, "labels").select(
        "doc_id", F.col(column).alias("label")
    )


def _in_fold(fold: int, of: int) -> Column:
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % of).eqNullSafe(fold)


def _prediction_columns(held_out: Column, threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return ["doc_id", held_out.alias("held_out"), "score", predicted]
