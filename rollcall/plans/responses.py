"""Validation and acceptance-rate reports for profile service responses."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.layouts import RESPONSES
from rollcall.operators.profiles import (
    REJECTS,
    validate_responses,
    complete_profiles,
    is_publishable,
)
from rollcall.sources.datasets import load_repartitioned
from rollcall.sources.stores import Store, create_scratch_store

FLAWED_RESPONSES = replace(REJECTS, name="UserData.FlawedResponses")


def audit_responses(responses: DataFrame, store: Store) -> DataFrame:
    """Save each response that the producer skips or sends with nulls, with its body and reason."""
    invalid = validate_responses(responses).dropna(subset="reason")
    return store.table(FLAWED_RESPONSES).replace(
        invalid.select(*REJECTS.columns).distinct()
    )


def run_yield(responses: DataFrame) -> DataFrame:
    """Count API calls, HTTP failures and publishable profiles per producer run."""
    is_http_success = F.coalesce(F.col("http_status").between(200, 299), F.lit(False))
    api_calls = validate_responses(responses).select(
        "response_id",
        "run_id",
        "producer_id",
        "fetched_at",
        "http_status",
        is_publishable().alias("accepted"),
    )
    return (
        api_calls.distinct()
        .groupBy("run_id", "producer_id")
        .agg(
            F.count("*").alias("response_count"),
            F.count_if(~is_http_success).alias("http_failures"),
            F.count_if("accepted").alias("accepted_count"),
            (F.count_if("accepted") / F.count("*")).alias("accepted_share"),
            F.min("fetched_at").alias("first_fetch"),
            F.max("fetched_at").alias("last_fetch"),
        )
    )


def reject_bad_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the responses and return those that fail validation."""
    invalid = audit_responses(
        load_repartitioned(spark, data_dir, RESPONSES), create_scratch_store(spark)
    )
    return invalid.select("response_id", "http_status", "reason", "field_path")


def flatten_all_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the responses and return every complete profile, not just the first per response."""
    return complete_profiles(load_repartitioned(spark, data_dir, RESPONSES))


def producer_run_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the responses and count calls, failures and publishable profiles per producer run."""
    return run_yield(load_repartitioned(spark, data_dir, RESPONSES))
