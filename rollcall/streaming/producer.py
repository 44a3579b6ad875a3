"""Producer job that publishes user events from raw profile responses."""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall.layouts import POSITION, RESPONSES, TOPIC_NAME, USER_FIELDS
from rollcall.operators.payloads import encode_event, parse_messages, payload_text
from rollcall.operators.profiles import (
    REJECTS,
    validate_responses,
    is_publishable,
    with_event_fields,
)
from rollcall.sources.datasets import locate_table
from rollcall.sources.files import stream_files
from rollcall.sources.folders import Folder
from rollcall.sources.stores import Store, create_scratch_store
from rollcall.sources.topics import FolderTopic, Topic
from rollcall.streaming.history import (
    aggregate_key_history,
    is_batch_row,
    aggregate_per_key,
)
from rollcall.streaming.replay import create_scratch_run
from rollcall.streaming.runner import Run, await_termination, start_summarized

_OUTCOME_COLUMNS = (*REJECTS.columns, "msg_value")


def start_producer(
    landing: Folder,
    topic: Topic,
    store: Store,
    run: Run,
    landing_format: str = "parquet",
    landing_batch_files: int | None = None,
) -> StreamingQuery:
    """Publish one flat JSON event per profile response in the landing folder.

    Responses are deduplicated, and only the first result of each is used. Responses that can't be
    flattened go to the rejects table with a reason. Event ids are derived from a secret stored with
    the checkpoint, so they are stable across retries and restarts.
    """
    secret = run.checkpoint.decide_once("id_secret.json", secrets.token_hex)

    def publish_batch(outcomes: DataFrame, metrics: dict, batch_id: str) -> None:
        store.table(REJECTS).append(outcomes.where(~is_publishable()), batch_id)
        messages = outcomes.where(is_publishable()).withColumnRenamed(
            "response_id", "source_id"
        )
        topic.publish(messages, batch_id)

    responses = stream_files(
        landing, RESPONSES.ddl, landing_format, landing_batch_files
    )
    return start_summarized(
        outcomes_with_history(responses, secret),
        _deduplicate_outcomes,
        publish_batch,
        run,
    )


def outcomes_with_history(responses: DataFrame, secret: str) -> DataFrame:
    """Return each response's event (or its body, if rejected), unioned with the id history.

    Responses are flattened in the scan stage and the history aggregate reads only their ids, so
    the bodies of accepted responses are never shuffled or cached.
    """
    outcomes = with_event_fields(validate_responses(responses), secret).withColumns(
        {
            "msg_value": F.when(is_publishable(), encode_event().cast("binary")),
            "body": F.when(~is_publishable(), F.col("body")),
        }
    )
    history = aggregate_key_history(responses, RESPONSES.keys)
    return outcomes.select(*_OUTCOME_COLUMNS).unionByName(
        history, allowMissingColumns=True
    )


def _deduplicate_outcomes(batch: DataFrame) -> DataFrame:
    """Return one outcome per response, dropping responses seen in earlier batches."""
    first_outcome = F.first(
        F.when(is_batch_row(), F.struct(*_OUTCOME_COLUMNS)), ignorenulls=True
    )
    return (
        aggregate_per_key(batch, RESPONSES.keys, outcome=first_outcome)
        .where("is_new")
        .select("outcome.*")
    )


def _produce_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    store = create_scratch_store(spark)
    topic = FolderTopic(store.root / TOPIC_NAME)
    await_termination(
        start_producer(
            locate_table(spark, data_dir, RESPONSES),
            topic,
            store,
            create_scratch_run(spark),
        )
    )
    return topic.read()


def produce_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer on the responses in ``data_dir`` and return the decoded events."""
    return parse_messages(_produce_messages(spark, data_dir)).select(*USER_FIELDS)


def published_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer on ``data_dir`` and return the published messages with broker metadata."""
    key = F.col("msg_key").cast("string")
    payload = payload_text().alias("payload")
    return _produce_messages(spark, data_dir).select(
        "topic", *POSITION, "producer_id", key, payload
    )
