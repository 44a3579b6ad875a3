"""End-to-end pipeline that runs the producer and both consumers as one job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall.layouts import RESPONSES, TOPIC_NAME
from rollcall.operators.counts import ONE_MINUTE, event_window, flatten_window
from rollcall.sources.datasets import locate_table
from rollcall.sources.folders import Folder
from rollcall.sources.stores import Store, create_scratch_store
from rollcall.sources.topics import FolderTopic, Topic
from rollcall.streaming.counts import start_batch_counts, sum_partial_counts
from rollcall.streaming.ingest import USERS, start_ingest
from rollcall.streaming.producer import start_producer
from rollcall.streaming.replay import create_scratch_run
from rollcall.streaming.runner import Run, await_termination


def start_system(
    landing: Folder,
    topic: Topic,
    store: Store,
    run: Run,
    landing_format: str = "parquet",
    window: str = ONE_MINUTE,
) -> list[StreamingQuery]:
    """Publish responses from the landing folder and consume them into the user and count stores.

    The stages share only the topic. Their checkpoints are the subfolders ``produce``, ``ingest``
    and ``count``, so each stage can also be resumed independently.
    """
    producer = start_producer(
        landing, topic, store, run.stage("produce"), landing_format
    )
    if run.until_idle:
        await_termination(producer)
    return [
        producer,
        start_ingest(topic, store, run.stage("ingest")),
        start_batch_counts(
            topic, store, run.stage("count"), window, from_oldest=True, preview_rows=0
        ),
    ]


def compare_stores(store: Store, window: str = ONE_MINUTE) -> DataFrame:
    """Join the count store's totals to the user store's row and distinct id counts per window."""
    user_counts = (
        store.table(USERS)
        .read()
        .groupBy(event_window(window))
        .agg(F.count("*").alias("user_count"), F.count_distinct("id").alias("id_count"))
    )
    totals = sum_partial_counts(store).drop("partial_rows")
    return flatten_window(totals.join(user_counts, "time_window", "full").fillna(0))


def profiles_to_counts_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three stages on the responses in ``data_dir`` and compare the two stores."""
    store = create_scratch_store(spark)
    topic = FolderTopic(store.root / TOPIC_NAME)
    await_termination(
        start_system(
            locate_table(spark, data_dir, RESPONSES),
            topic,
            store,
            create_scratch_run(spark),
        )
    )
    return compare_stores(store)
