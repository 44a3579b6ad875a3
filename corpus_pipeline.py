"""Pipeline that turns raw documents into the token ids of a training mixture.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the ``documents`` schema; any extra columns are dropped. Null text is treated
as empty, other nulls pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import bpe, queries
from rollcall.llm.jaccard_join import drop_near_duplicates
from rollcall.llm.line_dedup import drop_repeated_lines
from rollcall.llm.quality import score_quality
from rollcall.workspace import materialize, temporary_workspace

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. Keep all rows if there are no labels."""
    scored_df = score_quality(
        docs.select(COLUMNS), queries.fit_quality_model(spark, docs, sf_dir)
    )
    return scored_df.where(F.col("score") >= queries.QUALITY_THRESHOLD).select(COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long lines shared by three documents, keeping the last. No rows are dropped."""
    deduplicated_df = drop_repeated_lines(docs.select(COLUMNS))
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long")).select(
        COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of exact and near duplicates."""
    return drop_near_duplicates(
        docs.select(COLUMNS), percent=queries.NEAR_DUPLICATE_PERCENT
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target source, language and topic mix. Duplicate rows are sampled together."""
    return queries.apply_mixture(docs.select(COLUMNS)).where("sampled").select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode text as ids in ``token_bytes``; ``round_trip`` flags rows that decode losslessly."""
    tokenized_df = bpe.round_trip(docs.select(COLUMNS), queries.load_vocabulary())
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    checked_df = tokenized_df.withColumn("round_trip", is_lossless)
    return checked_df.select(
        "doc_id", "lang", "source", "n_tokens", "token_bytes", "round_trip"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``sf_dir``, materializing intermediates as Parquet on shared storage."""
    *cleaning_stages, (_, last_filter), (_, encoding_stage) = STAGES
    docs = queries.read_repartitioned(spark, sf_dir, "documents")
    with temporary_workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir), workspace)
        docs = materialize(last_filter(spark, docs, sf_dir))
    return encoding_stage(spark, docs, sf_dir)
