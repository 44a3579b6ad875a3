"""Replay an exported topic through a streaming job, for backfills and trial runs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from math import ceil, inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.layouts import MESSAGES
from rollcall.sources.datasets import load, load_repartitioned, locate_table
from rollcall.sources.files import BATCH_BYTES_PER_CORE, write_files
from rollcall.sources.folders import Folder
from rollcall.sources.stores import FolderStore, create_scratch_store
from rollcall.sources.topics import TOPIC_FILE_OPTIONS, FolderTopic
from rollcall.streaming.runner import (
    Run,
    StartedQueries,
    await_termination,
    as_query_list,
)
from rollcall.workspace import new_workspace, temporary_workspace

Consumer = Callable[[FolderTopic, FolderStore, Run], StartedQueries]

MIN_BATCHES = 3
_DELIVERY = "delivery"


class Playback:
    """Stages messages and delivers them in batches to an initially empty folder topic."""

    def __init__(self, messages: DataFrame, delivery: Column, folder: Folder):
        self.topic = FolderTopic((folder / "topic").create())
        self._waiting_room = folder / "waiting"
        numbered_messages = messages.withColumn(_DELIVERY, delivery)
        write_files(
            numbered_messages,
            self._waiting_room,
            "parquet",
            [_DELIVERY],
            **TOPIC_FILE_OPTIONS,
        )
        partition_dirs = self._waiting_room.names_descending(f"{_DELIVERY}=*")
        self._waiting = sorted(int(name.split("=")[1]) for name in partition_dirs)

    def deliver(self, up_to: float = inf) -> bool:
        """Move the next staged delivery into the topic with a single directory rename.

        Return False if no deliveries remain or the next one's number exceeds ``up_to``.
        """
        if not self._waiting or self._waiting[0] > up_to:
            return False
        partition_dir = f"{_DELIVERY}={self._waiting.pop(0)}"
        (self._waiting_room / partition_dir).rename(self.topic.folder / partition_dir)
        return True


@contextmanager
def playback(messages: DataFrame, delivery: Column) -> Iterator[Playback]:
    """Yield a `Playback` that groups and orders messages by the integer ``delivery`` expression."""
    with temporary_workspace(messages.sparkSession) as folder:
        yield Playback(messages, delivery, folder)


def bucket_by_arrival(messages: DataFrame, num_batches: int) -> Column:
    """Return delivery numbers that split messages into roughly equal buckets by broker time."""
    arrival_micros = F.unix_micros("msg_timestamp")
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    bounds = (
        messages.agg(F.percentile_approx(arrival_micros, quantiles, 100)).first()[0]
        or []
    )
    return sum(
        ((arrival_micros > bound).cast("int") for bound in bounds[:-1]), F.lit(0)
    )


def create_scratch_run(spark: SparkSession, until_idle: bool = True) -> Run:
    """Create a run configuration with a new checkpoint and no delay between batches."""
    return Run(new_workspace(spark), "0 seconds", until_idle)


def replay_messages(
    messages: DataFrame, delivery: Column, consumer: Consumer, store: FolderStore
) -> None:
    """Start a consumer on an empty topic and feed it the messages, one batch per delivery."""
    with playback(messages, delivery) as feed:
        run = create_scratch_run(messages.sparkSession, until_idle=False)
        queries = as_query_list(consumer(feed.topic, store, run))
        try:
            while feed.deliver():
                # Wait twice: a poll that started before the delivery can end the first wait early.
                for query in queries * 2:
                    query.processAllAvailable()
        finally:
            for query in queries:
                query.stop()


def batch_count(export_folder: Folder) -> int:
    """Return the number of batches for an export, targeting at most about 1 GB per core each."""
    batch_bytes = (
        export_folder.spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE
    )
    return max(MIN_BATCHES, ceil(export_folder.byte_count() / batch_bytes))


def replay(spark: SparkSession, data_dir: str, consumer: Consumer) -> FolderStore:
    """Replay the topic in ``data_dir`` in batches, oldest first, and return the output store."""
    num_batches = batch_count(locate_table(spark, data_dir, MESSAGES))
    delivery = bucket_by_arrival(load(spark, data_dir, MESSAGES), num_batches)
    store = create_scratch_store(spark)
    replay_messages(
        load_repartitioned(spark, data_dir, MESSAGES), delivery, consumer, store
    )
    return store


def consume_backlog(
    spark: SparkSession, data_dir: str, consumer: Consumer
) -> FolderStore:
    """Run a consumer directly on the topic files in ``data_dir`` and return the output store."""
    store = create_scratch_store(spark)
    await_termination(
        consumer(
            FolderTopic(locate_table(spark, data_dir, MESSAGES)),
            store,
            create_scratch_run(spark),
        )
    )
    return store
