"""Fix user store duplicates and missing fields caused by retries, restarts and the legacy schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.layouts import (
    MESSAGES,
    POSITION,
    POSITION_COLUMNS,
    STORED_USERS,
    USER_COLUMNS,
    USER_FIELDS,
    Layout,
)
from rollcall.operators.payloads import parse_messages
from rollcall.operators.skew import skew_aware_join
from rollcall.session import cached
from rollcall.sources.datasets import load, load_repartitioned
from rollcall.sources.segments import new_label
from rollcall.sources.stores import Store, create_scratch_store

USERS_BY_ID = Layout(
    "UserData.UserById", USER_COLUMNS | {"action": "string"}, ("id",), updatable=True
)
USERS_WITHOUT_ID = Layout(
    "UserData.UserWithoutId",
    STORED_USERS.columns | POSITION_COLUMNS,
    ("doc_id", *POSITION),
    updatable=True,
)
DISTINCT_USERS = Layout(
    "UserData.DistinctUser",
    STORED_USERS.columns | {"copies": "bigint"},
    STORED_USERS.keys,
)
REPAIRED_USERS = Layout(
    "UserData.RepairedUser",
    STORED_USERS.columns | {"repaired": "boolean"},
    STORED_USERS.keys,
)

LOST_FIELDS = ("id", "username", "dob")
_ARRIVAL_ORDER = ("msg_timestamp", *POSITION)
# The maximum possible doc_id, so rows already in the merged table take precedence on ties.
_MERGED_SENTINEL = 2**63 - 1


def legacy_fields_struct() -> Column:
    """Return the ten legacy schema fields as a struct, for null-safe comparison."""
    return F.struct(*(name for name in USER_FIELDS if name not in LOST_FIELDS)).alias(
        "surviving"
    )


def merge_by_id(users: DataFrame, messages: DataFrame, store: Store) -> DataFrame:
    """Upsert messages into the stored users, keeping the latest version of each event id.

    Only changed rows are written. A message replaces a stored row only if its event time is later,
    so the merge is idempotent and safe to rerun after an interruption. Documents and messages
    without an id are written to a side table.
    """
    table = store.table(USERS_BY_ID)
    existing_rows = table.read().withColumn("doc_id", F.lit(_MERGED_SENTINEL))
    documents = users.unionByName(existing_rows, allowMissingColumns=True)
    with cached(
        parse_messages(messages).select(*USER_FIELDS, *_ARRIVAL_ORDER)
    ) as events:
        null_id_rows = users.unionByName(events, allowMissingColumns=True).where(
            F.isnull("id")
        )
        store.table(USERS_WITHOUT_ID).upsert(null_id_rows, new_label())
        changes = _get_latest_versions(documents, events).where(
            ~F.col("doc_id").eqNullSafe(_MERGED_SENTINEL)
        )
        table.upsert(changes, new_label())
    return table.read()


def _get_latest_versions(documents: DataFrame, events: DataFrame) -> DataFrame:
    """Return the latest version per id. Documents win ties, as messages have a null ``doc_id``."""
    version = F.struct("doc_id", *(field for field in USER_FIELDS if field != "id"))
    action = (
        F.when(F.isnotnull("winner.doc_id"), "kept")
        .when(F.col("documents") > 0, "updated")
        .otherwise("inserted")
    )
    return (
        documents.unionByName(events, allowMissingColumns=True)
        .dropna(subset="id")
        .groupBy("id")
        .agg(
            F.max_by(version, F.struct("event_time", "doc_id", *_ARRIVAL_ORDER)).alias(
                "winner"
            ),
            F.count("doc_id").alias("documents"),
        )
        .select("id", "winner.*", action.alias("action"))
    )


def remove_copies(users: DataFrame, store: Store) -> DataFrame:
    """Drop all-null documents and deduplicate the rest, keeping the earliest stored.

    ``copies`` records the size of each duplicate group.
    """
    order_columns = ("stored_at", "doc_id")
    extra_columns = users.drop(*USER_FIELDS, *order_columns, "copies").columns
    earliest = F.min(F.struct(*order_columns, *extra_columns)).alias("first")
    deduplicated = (
        users.dropna(how="all", subset=USER_FIELDS)
        .groupBy(*USER_FIELDS)
        .agg(earliest, F.count("*").alias("copies"))
        .select("*", "first.*")
    )
    return store.table(DISTINCT_USERS.keeping(users.dtypes)).replace(deduplicated)


def restore_lost_fields(
    users: DataFrame, messages: DataFrame, store: Store
) -> DataFrame:
    """Backfill the id, username and birth date of null-id documents from their source messages.

    The source is the earliest message with an id and the same email and event time. Stored values
    are never overwritten. ``repaired`` indicates whether a source was found, and is null for
    documents that already had an id.
    """
    join_keys = ["email", "event_time"]
    source_messages = (
        parse_messages(messages, [*join_keys, *LOST_FIELDS])
        .dropna(subset=["id", *join_keys])
        .groupBy(*join_keys)
        .agg(
            F.min_by(F.struct(*LOST_FIELDS), F.struct(*_ARRIVAL_ORDER)).alias("origin")
        )
    )
    backfill_columns = {
        field: F.coalesce(field, f"origin.{field}") for field in LOST_FIELDS
    }
    repaired = skew_aware_join(
        users.where(F.isnull("id")), source_messages, join_keys, ["doc_id"], "left"
    )
    repaired = repaired.withColumns(
        backfill_columns | {"repaired": F.isnotnull("origin")}
    ).drop("origin")
    all_users = repaired.unionByName(
        users.dropna(subset="id"), allowMissingColumns=True
    )
    return store.table(REPAIRED_USERS.keeping(users.dtypes)).replace(all_users)


def upsert_users_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic in ``data_dir`` with its user store and return the result."""
    users = load(spark, data_dir, STORED_USERS)
    messages = load_repartitioned(spark, data_dir, MESSAGES)
    return merge_by_id(users, messages, create_scratch_store(spark))


def remove_replayed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the user store in ``data_dir`` and return the remaining documents."""
    deduplicated = remove_copies(
        load(spark, data_dir, STORED_USERS), create_scratch_store(spark)
    )
    return deduplicated.select(
        "doc_id", "stored_at", "id", "email", "event_time", "copies"
    )


def backfill_lost_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the documents in ``data_dir`` that were stored without an id."""
    users = load(spark, data_dir, STORED_USERS)
    messages = load_repartitioned(spark, data_dir, MESSAGES)
    restored = restore_lost_fields(users, messages, create_scratch_store(spark))
    return restored.where(F.isnotnull("repaired")).select(
        "doc_id", *LOST_FIELDS, "repaired"
    )
