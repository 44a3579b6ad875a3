"""End-to-end repair: build a clean user table from the store and topic, then rebuild the counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.people import account_key
from rollcall.layouts import (
    COUNTS,
    MESSAGES,
    REQUESTS,
    STORED_USERS,
    USER_COLUMNS,
    USER_FIELDS,
    Layout,
)
from rollcall.maintenance.count_store import rebuild_counts
from rollcall.maintenance.user_store import LOST_FIELDS, legacy_fields_struct
from rollcall.operators.accounts import filter_requests_by_kind
from rollcall.operators.counts import sums
from rollcall.operators.payloads import encode_event, parse_messages
from rollcall.operators.skew import skew_aware_join
from rollcall.plans.reconcile import check_count_store
from rollcall.sources.datasets import load, load_repartitioned
from rollcall.sources.folders import Folder
from rollcall.sources.stores import Store, create_scratch_store
from rollcall.workspace import materialize_measured, temporary_workspace

# `digest` is a hash of the record's 13 fields. `added` flags records found only in the topic.
CLEAN_USERS = Layout(
    "UserData.CleanUser",
    {"digest": "string"} | USER_COLUMNS | {"added": "boolean"},
    ("digest",),
)


def repair_stores(
    users: DataFrame, messages: DataFrame, requests: DataFrame, store: Store
) -> DataFrame:
    """Merge the user store and the topic into one deduplicated table, and rebuild the counts.

    Drops all-null records, legacy-schema duplicates of events that also exist with an id, and
    accounts that requested erasure, which the topic would otherwise reintroduce. Both tables are
    fully overwritten, so the repair is safe to rerun at any point. Reconciles the two tables and
    returns per-minute counts, including how many users were added or have a null id.
    """
    with temporary_workspace(users.sparkSession) as scratch:
        retained = _filter_retained_records(
            _deduplicate_records(users, messages), requests, scratch
        )
        clean_users = store.table(CLEAN_USERS).replace(retained)
    return _reconcile_minute_counts(rebuild_counts(clean_users, store), clean_users)


def _deduplicate_records(users: DataFrame, messages: DataFrame) -> DataFrame:
    stored_records = users.select(*USER_FIELDS, F.lit(False).alias("added"))
    topic_records = parse_messages(messages).select(*USER_FIELDS, F.lit(True))
    records = stored_records.union(topic_records).dropna(how="all", subset=USER_FIELDS)
    return records.groupBy(*USER_FIELDS).agg(F.bool_and("added").alias("added"))


def _filter_retained_records(
    records: DataFrame, requests: DataFrame, scratch: Folder
) -> DataFrame:
    has_id = F.col("named")
    # Among distinct null-id records with the same legacy fields, at most one has all LOST_FIELDS
    # null. This gives an upper bound on rows per join key, which usually avoids hot key detection.
    max_rows_per_key = 1 + F.count_if(~has_id & F.coalesce(*LOST_FIELDS).isNotNull())
    records, metrics = materialize_measured(
        records.withColumn("named", F.isnotnull("id")),
        scratch,
        ["named"],
        most_alike=max_rows_per_key,
    )
    records = records.select("*", legacy_fields_struct(), account_key())
    # A duplicate has the same email as its original, so erasure can be applied first. Its hot key
    # detection then reads a single column and doesn't have to evaluate the other join.
    erased_accounts = (
        filter_requests_by_kind(requests, "erase").select("account").distinct()
    )
    retained = skew_aware_join(
        records, erased_accounts, ["account"], USER_FIELDS, "left_anti", metrics["rows"]
    )
    keys_with_id = records.where(has_id).select("surviving").distinct()
    unmatched_legacy = skew_aware_join(
        retained.where(~has_id),
        keys_with_id,
        ["surviving"],
        USER_FIELDS,
        "left_anti",
        metrics["most_alike"],
    )
    return (
        retained.where(has_id)
        .unionByName(unmatched_legacy)
        .withColumn("digest", F.sha2(encode_event(), 256))
    )


def _reconcile_minute_counts(counts: DataFrame, clean_users: DataFrame) -> DataFrame:
    """Compute per-minute counts and check that the two tables agree, in a single pass."""
    comparison = check_count_store(
        counts,
        clean_users.withColumn("nameless", F.isnull("id")),
        *sums(*COUNTS),
        F.count_if("added").alias("added_count"),
        F.count_if("nameless").alias("null_id_count"),
    )
    is_mismatch = F.col("status") != "equal"
    minute_counts, metrics = materialize_measured(
        comparison, wrong=F.count_if(is_mismatch)
    )
    if metrics["wrong"]:
        mismatch = minute_counts.where(is_mismatch).first()
        raise RuntimeError(
            f"the rebuilt counts disagree with the users at {mismatch.window_start}"
        )
    return minute_counts.select("window_start", *COUNTS, "added_count", "null_id_count")


def repair_stores_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the stores in ``data_dir`` from its topic and return the per-minute counts."""
    users = load(spark, data_dir, STORED_USERS)
    requests = load(spark, data_dir, REQUESTS)
    messages = load_repartitioned(spark, data_dir, MESSAGES)
    return repair_stores(users, messages, requests, create_scratch_store(spark))
