"""Start streaming queries and manage their checkpoints, triggers, state and batch ids."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from math import ceil
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rollcall.session import SHUFFLE_PARTITIONS, cached, session_settings
from rollcall.sources.folders import Folder
from rollcall.sources.segments import batch_label, batch_number, new_label
from rollcall.workspace import materialize_measured, temporary_workspace

BatchHandler = Callable[[DataFrame, str], None]
StartedQueries = StreamingQuery | Sequence[StreamingQuery]

# Use RocksDB because state keyed by id or account outgrows the JVM heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a mounted file system, the default checkpoint file manager spawns several processes per rename.
_MOUNTED_FOLDER_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}
# Spark disables AQE for the stateful plan. That plan is fixed by the time the batch handler runs,
# so AQE can be re-enabled there.
_AQE_SETTINGS = {"spark.sql.adaptive.enabled": "true"}
_ROWS_PER_TASK = 50_000
_MIN_STATE_PARTITIONS = 8
_WINDOW_STATE_SHARE = 1 / 32


@dataclass(frozen=True)
class Run:
    """Run configuration for a streaming job.

    ``checkpoint`` is the checkpoint location. ``trigger`` is the processing-time interval, or None
    for the job's default. With ``until_idle``, the job instead processes all available data and
    stops. ``state_partitions`` is fixed at the first start. It defaults to the session's shuffle
    partitions if set, otherwise to the number of cores.
    """

    checkpoint: Folder
    trigger: str | None = None
    until_idle: bool = False
    state_partitions: int | None = None

    def stage(self, name: str) -> "Run":
        """Return a copy with its own checkpoint subfolder, for one query of a multi-query job."""
        return replace(self, checkpoint=self.checkpoint / name)

    def by_default_every(self, interval: str) -> "Run":
        return replace(self, trigger=self.trigger or interval)

    def for_window_counts(self) -> "Run":
        """Apply the defaults for windowed counts, whose small state needs few partitions."""
        num_partitions = ceil(
            _default_partitions(self.checkpoint.spark) * _WINDOW_STATE_SHARE
        )
        run = self.by_default_every("1 minute")
        return replace(
            run, state_partitions=self.state_partitions or max(num_partitions, 2)
        )


def start_stateless(
    stream: DataFrame, handler: BatchHandler, run: Run
) -> StreamingQuery:
    """Call ``handler(df, batch_id)`` for every micro-batch. An exception stops the stream.

    A retried batch keeps its id. The id also identifies the checkpoint, so batches from a new job
    writing to an existing table are never mistaken for ones already written.
    """
    return _start_query(stream, handler, run, "append")


def start_stateful(
    stream: DataFrame, handler: BatchHandler, run: Run, output_mode: str = "update"
) -> StreamingQuery:
    """Like `start_stateless`, but for a streaming aggregation. Empty batches are skipped.

    Each batch is fully computed and cached before the handler runs. This updates the state even if
    the handler skips an already written batch, and only once if it writes several tables.
    """

    def cache_and_process(batch: DataFrame, batch_id: str) -> None:
        with cached(batch):
            row_count = batch.count()
            if row_count:
                with session_settings(batch.sparkSession, _AQE_SETTINGS):
                    handler(batch.coalesce(ceil(row_count / _ROWS_PER_TASK)), batch_id)

    return _start_with_state(stream, cache_and_process, run, output_mode)


def start_summarized(
    stream: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
    handler: Callable[[DataFrame, dict[str, Any], str], None],
    run: Run,
    **measures: Column,
) -> StreamingQuery:
    """Like `start_stateful`, but pass ``handler`` a batch summary and its observed ``measures``.

    ``summarize`` must consume the whole batch. Its result is materialized on shared storage while
    the handler runs, which avoids caching, truncates the lineage and gives the planner its size.
    """

    def summarize_and_process(batch: DataFrame, batch_id: str) -> None:
        with temporary_workspace(batch.sparkSession) as workspace:
            with session_settings(batch.sparkSession, _AQE_SETTINGS):
                summary, metrics = materialize_measured(
                    summarize(batch), workspace, **measures
                )
                if metrics["rows"]:
                    handler(summary, metrics, batch_id)

    return _start_with_state(stream, summarize_and_process, run, "update")


def get_late_event_watermark(run: Run, batch_id: str) -> int:
    """Return the watermark used to drop this batch's late rows, in epoch milliseconds.

    Aggregations drop rows whose window ends at or before it. It is the previous batch's watermark,
    read from the checkpoint's offset log.
    """
    batch_index = batch_number(batch_id)
    if not batch_index:
        return 0
    _, metadata, *_ = (
        (run.checkpoint / f"offsets/{batch_index - 1}").read_bytes().splitlines()
    )
    return json.loads(metadata)["batchWatermarkMs"]


def as_query_list(queries: StartedQueries) -> list[StreamingQuery]:
    return [queries] if isinstance(queries, StreamingQuery) else list(queries)


def await_termination(queries: StartedQueries) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise."""
    running = as_query_list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


def _start_with_state(
    stream: DataFrame, handler: BatchHandler, run: Run, output_mode: str
) -> StreamingQuery:
    spark = stream.sparkSession
    shuffle_settings = {
        SHUFFLE_PARTITIONS: str(run.state_partitions or _default_partitions(spark))
    }
    with session_settings(
        spark, _missing_defaults(spark, _STATE_DEFAULTS) | shuffle_settings
    ):
        return _start_query(stream, handler, run, output_mode)


def _start_query(
    stream: DataFrame, handler: BatchHandler, run: Run, output_mode: str
) -> StreamingQuery:
    job_id = run.checkpoint.decide_once("job.json", new_label)
    interval_trigger = {"processingTime": run.trigger or "0 seconds"}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", run.checkpoint.path)
        .trigger(**({"availableNow": True} if run.until_idle else interval_trigger))
        .foreachBatch(
            lambda batch, batch_index: handler(batch, batch_label(job_id, batch_index))
        )
    )
    is_mounted = run.checkpoint.file_system.getUri().getScheme() == "file"
    settings = _missing_defaults(
        stream.sparkSession, _MOUNTED_FOLDER_DEFAULTS if is_mounted else {}
    )
    # A stream copies the session's settings when it starts.
    with session_settings(stream.sparkSession, settings):
        return writer.start()


def _default_partitions(spark: SparkSession) -> int:
    parallelism = max(spark.sparkContext.defaultParallelism, _MIN_STATE_PARTITIONS)
    return int(spark.conf.get(SHUFFLE_PARTITIONS, None) or parallelism)


def _missing_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
