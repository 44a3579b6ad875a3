"""Recover events that were never written to the user store."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.json_numbers import unescape_numbers
from rollcall.functions.times import parse_iso_time
from rollcall.layouts import EVENT_KEYS, MESSAGES, POSITION, STORED_USERS, USER_FIELDS
from rollcall.maintenance.user_store import legacy_fields_struct
from rollcall.operators.json_objects import with_pushdown_barrier
from rollcall.operators.payloads import parse_messages, parse_untyped, validate_messages
from rollcall.operators.skew import skew_aware_join
from rollcall.plans.reconcile import extract_sent_ids, reconcile_ids
from rollcall.sources.datasets import load, load_repartitioned
from rollcall.sources.stores import Store, create_scratch_store
from rollcall.streaming.ingest import USERS, as_documents
from rollcall.workspace import materialize, temporary_workspace

RECOVERED_USERS = replace(USERS, name="UserData.RecoveredUser")
SALVAGED_USERS = replace(
    USERS,
    name="UserData.SalvagedUser",
    columns=USERS.columns | {"missing_fields": "string"},
)


def recover_missing(messages: DataFrame, users: DataFrame, store: Store) -> DataFrame:
    """Recover documents lost to failed writes, using the first message for each missing id.

    A missing id is skipped if any of its messages matches a document stored without an id under
    the legacy schema. Ids are reconciled on a narrow projection, and only messages with missing
    ids are fully parsed.
    """
    legacy_records = (
        users.where(F.isnull("id")).select(legacy_fields_struct()).distinct()
    )
    with temporary_workspace(users.sparkSession) as scratch:
        sent_ids = materialize(extract_sent_ids(messages), scratch)
        missing_ids = (
            reconcile_ids(sent_ids, users)
            .where("status = 'missing'")
            .select("id", "first_message")
        )
        positions = skew_aware_join(sent_ids, missing_ids, ["id"], POSITION).select(
            *POSITION, "first_message"
        )
        candidates = parse_messages(messages.join(positions, list(POSITION))).drop(
            "msg_value"
        )
        candidates = materialize(candidates, scratch).select(
            "*", legacy_fields_struct()
        )
        already_stored = skew_aware_join(
            candidates, legacy_records, ["surviving"], POSITION, "left_semi"
        )
        first_messages = candidates.where(
            F.col("first_message") == F.struct("msg_timestamp", *POSITION)
        )
        lost_events = first_messages.join(
            already_stored.select("id").distinct(), "id", "left_anti"
        )
        return store.table(RECOVERED_USERS).replace(
            as_documents(lost_events, "recovered")
        )


def salvage_renamed(messages: DataFrame, store: Store) -> DataFrame:
    """Recover events that are incomplete only because a producer spelled a key differently.

    Key matching ignores case and punctuation, so ``Gender``, ``postcode`` and ``_id`` are all
    recognised. The canonical key's value takes precedence. Quarantined messages are valid input.
    """
    incomplete = validate_messages(messages).where(F.col("status") == "missing_field")
    parsed = parse_untyped(incomplete.drop(*USER_FIELDS)).withColumn(
        "payload", F.col("payload").cast("map<string,string>")
    )
    events = (
        with_pushdown_barrier(
            parsed, {key: _resolve_key_variants(key) for key in EVENT_KEYS}
        )
        .withColumn("event_time", parse_iso_time(F.col("timestamp")))
        .dropna(subset=USER_FIELDS)
    )
    return store.table(SALVAGED_USERS).replace(as_documents(events, "salvaged"))


def _resolve_key_variants(key: str) -> Column:
    """Return the value for ``key``, falling back to the minimum value among its variants."""

    def is_key_variant(payload_key: Column, value: Column) -> Column:
        return F.lower(F.translate(payload_key, "_- .", "")) == key.replace("_", "")

    variant_values = F.map_values(F.map_filter("payload", is_key_variant))
    return unescape_numbers(
        F.coalesce(F.try_element_at("payload", F.lit(key)), F.array_min(variant_values))
    )


def recover_missing_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover users in ``data_dir`` that reached the topic in time but were never stored."""
    messages = load_repartitioned(spark, data_dir, MESSAGES)
    users = load(spark, data_dir, STORED_USERS)
    return recover_missing(messages, users, create_scratch_store(spark)).select(
        *POSITION, *USER_FIELDS
    )


def salvage_renamed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return topic events in ``data_dir`` that become complete once their keys are normalized."""
    salvaged = salvage_renamed(
        load_repartitioned(spark, data_dir, MESSAGES), create_scratch_store(spark)
    )
    return salvaged.select(
        *POSITION, F.col("missing_fields").alias("renamed_fields"), *USER_FIELDS
    )
