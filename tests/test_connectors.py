"""Tests for the options and rows passed to the Kafka and MongoDB connectors.

No broker or database is started. Spark's reader and writer are mocked where they would load a
connector, so these tests cover options and row schemas, not the connectors themselves.
"""

import json
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from rollcall.layouts import MESSAGES
from rollcall.operators.counts import count_by_window
from rollcall.operators.payloads import parse_messages
from rollcall.sources.stores import DocumentStore
from rollcall.sources.topics import KafkaTopic
from rollcall.streaming.counts import PARTIAL_COUNTS, RUNNING_COUNTS, as_partial_rows
from rollcall.streaming.ingest import USERS, as_documents
from tests.builders import NOON, make_df, make_message, make_timed_message
from tests.compare import row_multiset, collect_records


@pytest.fixture
def saved():
    """Capture the rows and options of every `DataFrameWriter.save` call."""
    writes = []

    def fake_save(writer, **options):
        writes.append((collect_records(writer._df), options))

    with patch.object(DataFrameWriter, "save", fake_save):
        yield writes


@pytest.fixture
def subscribed(spark):
    kafka_df = spark.sql("""
        SELECT binary(NULL) AS key, binary('{}') AS value, 'users_created' AS topic, 2 AS partition,
               7L AS offset, timestamp'2025-03-28 12:00:00Z' AS timestamp, 1 AS timestampType,
               array(struct('trace' AS key, binary('x') AS value),
                     struct('producer_id' AS key, binary('41') AS value)) AS headers
    """)
    with patch.object(DataStreamReader, "load", return_value=kafka_df) as mock_load:
        yield mock_load


def test_kafka_records_are_converted_to_messages(spark, subscribed):
    messages = KafkaTopic(
        spark, "broker:1", options={"maxOffsetsPerTrigger": "9"}
    ).stream()
    expected = make_df(
        spark, MESSAGES, [make_message(7, b"{}", partition=2, producer=41)]
    )
    assert messages.dtypes == expected.dtypes and row_multiset(
        messages
    ) == row_multiset(expected)
    assert subscribed.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:1",
        "subscribe": "users_created",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "maxOffsetsPerTrigger": "9",
    }


def test_kafka_starts_from_latest_or_saved_offsets(spark, subscribed, folder):
    topic = KafkaTopic(spark, "broker:1", partitions=3)
    topic.stream_new(folder)
    assert subscribed.call_args.kwargs["startingOffsets"] == "latest"
    topic.stream({1: 50})
    offsets = json.loads(subscribed.call_args.kwargs["startingOffsets"])
    assert offsets == {"users_created": {"0": -2, "1": 50, "2": -2}}


def test_kafka_messages_are_published_with_headers_and_no_key(spark, saved):
    messages = spark.sql(
        "SELECT binary('a') msg_value, bigint(NULL) producer_id, 5L source_id"
    )
    KafkaTopic(spark, "broker:1").publish(messages, "job.0")
    ((rows, options),) = saved
    assert (options["format"], options["topic"]) == ("kafka", "users_created")
    headers = [
        {"key": "producer_id", "value": None},
        {"key": "source_id", "value": b"5"},
    ]
    assert rows == [{"value": b"a", "headers": headers}]


def test_replayed_batch_upserts_same_document_ids(spark, saved):
    users = as_documents(
        parse_messages(
            make_df(
                spark,
                MESSAGES,
                [make_timed_message(0, NOON), make_timed_message(1, NOON)],
            )
        )
    )
    options = {"connection.uri": "mongodb://db", "convertJson": "any"}
    table = DocumentStore(spark, options).table(USERS)
    table.append(users, "job.0")
    table.append(users, "job.0")
    first_ids, second_ids = ({row["_id"] for row in rows} for rows, _ in saved)
    assert len(first_ids) == 2 and first_ids == second_ids
    assert saved[0][1] == {
        "format": "mongodb",
        "mode": "append",
        "connection.uri": "mongodb://db",
        "database": "UserData",
        "collection": "User",
        "convertJson": "any",
        "operationType": "replace",
        "upsertDocument": "true",
    }


def test_partial_counts_append_per_batch_and_running_counts_upsert_one_document(
    spark, saved
):
    counts = count_by_window(
        parse_messages(make_df(spark, MESSAGES, [make_timed_message(0, NOON)]))
    )
    store = DocumentStore(spark)
    for batch_id in ("job.0", "job.1"):
        store.table(PARTIAL_COUNTS).append(as_partial_rows(counts, batch_id), batch_id)
        store.table(RUNNING_COUNTS).upsert(counts, batch_id)
    document_keys = sorted(
        {(options["collection"], rows[0]["_id"]) for rows, options in saved}
    )
    assert [name for name, _ in document_keys] == [
        "GenderCounts",
        "GenderCounts",
        "RunningCounts",
    ]
