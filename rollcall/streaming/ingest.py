"""Ingestion from the topic into the user store, with validated and legacy-schema variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rollcall.functions.identifiers import document_id
from rollcall.layouts import (
    MESSAGES,
    POSITION,
    POSITION_COLUMNS,
    STORED_USERS,
    USER_FIELDS,
    Layout,
)
from rollcall.operators.payloads import (
    parse_declared,
    parse_messages,
    validate_messages,
)
from rollcall.session import cached
from rollcall.sources.stores import Store
from rollcall.sources.topics import Topic
from rollcall.streaming.replay import consume_backlog
from rollcall.streaming.runner import Run, start_stateless

# Stored users with lineage columns. `route` is `direct` or the name of the recovery path used.
USERS = Layout(
    "UserData.User",
    STORED_USERS.columns
    | POSITION_COLUMNS
    | {"msg_timestamp": "timestamp", "route": "string"},
    POSITION,
)
QUARANTINE = Layout(
    "UserData.Quarantine",
    MESSAGES.columns | {"status": "string", "missing_fields": "string"},
    POSITION,
)

# The schema that legacy readers expect. It uses `_id` instead of `id`, omits `dob`, and declares
# `username` as a timestamp, so all three fields are lost.
LEGACY_USER_SCHEMA = (
    "_id string, first_name string, last_name string, gender string, address string, "
    "post_code string, email string, username timestamp, registered_date string, phone string, "
    "picture string, timestamp timestamp"
)


def as_documents(users: DataFrame, route: str = "direct") -> DataFrame:
    """Add the user store's metadata columns to parsed messages and drop the raw key and value."""
    metadata = {
        "doc_id": document_id(),
        "stored_at": F.current_timestamp(),
        "route": F.lit(route),
    }
    return users.withColumns(metadata).drop("msg_key", "msg_value")


def start_ingest(topic: Topic, store: Store, run: Run) -> StreamingQuery:
    """Append every message to the user store, starting at the earliest offsets.

    Nothing is filtered: a malformed payload is stored with null fields. A failed write stops the
    job, and the batch is retried on restart.
    """
    users = as_documents(parse_messages(topic.stream()))
    return start_stateless(users, store.table(USERS).append, run)


def user_layout_from_schema(schema: str) -> Layout:
    """Build a user table layout from a DDL schema."""
    fields = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    return Layout(USERS.name, POSITION_COLUMNS | fields, POSITION)


def start_declared_ingest(
    topic: Topic, store: Store, run: Run, schema: str = LEGACY_USER_SCHEMA
) -> StreamingQuery:
    """Parse every message with the given DDL schema and append it to the user store.

    Defaults to the legacy 12-column schema for compatibility with readers that still expect it.
    """
    users = parse_declared(topic.stream(), StructType.fromDDL(schema)).select(
        *POSITION, "data.*"
    )
    return start_stateless(
        users, store.table(user_layout_from_schema(schema)).append, run
    )


def start_validated_ingest(topic: Topic, store: Store, run: Run) -> StreamingQuery:
    """Store complete events and quarantine the rest with their raw payload and rejection reason."""
    is_accepted = F.col("status") == "accepted"

    def route_batch(batch: DataFrame, batch_id: str) -> None:
        with cached(batch):
            store.table(USERS).append(as_documents(batch.where(is_accepted)), batch_id)
            store.table(QUARANTINE).append(batch.where(~is_accepted), batch_id)

    validated = validate_messages(topic.stream())
    pruned = validated.withColumn("msg_value", F.when(~is_accepted, F.col("msg_value")))
    return start_stateless(pruned, route_batch, run)


def routed_messages(store: Store) -> DataFrame:
    """Return the union of the user and quarantine tables, with each message's status."""
    accepted = store.table(USERS).read().withColumn("status", F.lit("accepted"))
    combined = accepted.unionByName(
        store.table(QUARANTINE).read(), allowMissingColumns=True
    )
    return combined.select(*POSITION, "status", "missing_fields", "id", "event_time")


def stream_ingest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic in ``data_dir`` and return the user table."""
    store = consume_backlog(spark, data_dir, start_ingest)
    return store.table(USERS).read().select(*POSITION, *USER_FIELDS)


def stream_ingest_declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic in ``data_dir`` with the legacy schema and return the user table."""
    store = consume_backlog(spark, data_dir, start_declared_ingest)
    return store.table(user_layout_from_schema(LEGACY_USER_SCHEMA)).read()


def stream_ingest_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic in ``data_dir`` with validation and return each message's status."""
    return routed_messages(consume_backlog(spark, data_dir, start_validated_ingest))
