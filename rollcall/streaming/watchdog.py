"""Monitor the ingest job's write latency and flag messages that are not stored by their deadline.

A stream-stream join would wait for the store's watermark, which stalls whenever the store does.
Instead, the two streams are unioned and deadlines expire based on topic timestamps alone. Each
message is then matched to the next write for its key using a running maximum rather than a join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions.times import MICROS
from rollcall.layouts import MESSAGES, POSITION, POSITION_COLUMNS, STORED_USERS, Layout
from rollcall.operators.ordered import OrderedGroups
from rollcall.operators.payloads import parse_messages
from rollcall.session import cached
from rollcall.sources.datasets import load, load_repartitioned, locate_table
from rollcall.sources.files import stream_files
from rollcall.sources.folders import Folder
from rollcall.sources.stores import FolderStore, Store, create_scratch_store
from rollcall.sources.topics import Topic
from rollcall.streaming.replay import (
    batch_count,
    bucket_by_arrival,
    playback,
    create_scratch_run,
)
from rollcall.streaming.runner import Run, await_termination, start_stateless

VERDICTS = Layout(
    "UserData.WriteVerdicts",
    POSITION_COLUMNS
    | {"deadline": "timestamp", "status": "string", "latency_micros": "bigint"},
    POSITION,
)
_MATCH_KEYS = ("email", "event_time")
# Holds messages and writes; writes have no offset. `at` is arrival or write time in microseconds.
_PENDING_RECORDS = Layout(
    "open_messages_and_writes",
    {"email": "string", "event_time": "timestamp", "at": "bigint"} | POSITION_COLUMNS,
    POSITION,
)


def start_watchdog(
    topic: Topic,
    store: Store,
    run: Run,
    writes: Folder,
    writes_format: str = "parquet",
    deadline_seconds: int = 60,
    grace_seconds: int = 0,
) -> StreamingQuery:
    """Record each message as ``stored`` or ``overdue`` once its deadline has passed.

    ``writes`` is the landing folder for the user store's documents. A message counts as stored if
    a document with the same email and event time was written between its arrival and its deadline.
    If documents become visible later than messages do, set ``grace_seconds`` to that lag.
    """
    max_latency_micros = deadline_seconds * MICROS
    retention_micros = (deadline_seconds + grace_seconds) * MICROS
    pending_table = FolderStore(run.checkpoint).table(_PENDING_RECORDS)
    is_message = F.isnotnull("msg_offset")

    def check_deadlines(batch: DataFrame, batch_id: str) -> None:
        with cached(pending_table.read(without=batch_id).unionByName(batch)) as records:
            row_count, latest_arrival = records.agg(
                F.count("*"), F.max(F.when(is_message, F.col("at")))
            ).first()
            is_expired = (
                F.lit(False)
                if latest_arrival is None
                else F.col("at") + retention_micros < latest_arrival
            )
            verdicts = _with_verdicts(
                records.dropna(subset=_MATCH_KEYS), row_count, max_latency_micros
            )
            store.table(VERDICTS).append(
                verdicts.where(is_message & is_expired), batch_id
            )
            pending_table.replace(records.where(~is_expired), batch_id)

    messages = parse_messages(topic.stream(uncut=True), _MATCH_KEYS)
    documents = stream_files(
        writes, STORED_USERS.ddl, writes_format, whole_backlog=True
    )
    combined = messages.select(
        *_MATCH_KEYS, F.unix_micros("msg_timestamp").alias("at"), *POSITION
    ).unionByName(
        documents.select(*_MATCH_KEYS, F.unix_micros("stored_at").alias("at")),
        allowMissingColumns=True,
    )
    return start_stateless(combined, check_deadlines, run)


def _with_verdicts(
    records: DataFrame, row_count: int, max_latency_micros: int
) -> DataFrame:
    """Add deadline, status and latency columns by matching each message to its next write.

    Rows are sorted by descending time, with writes first on ties, so a message's next write is the
    closest one preceding it in that order.
    """
    with_sort_key = records.withColumn("ago", -F.col("at"))
    newest_first = OrderedGroups.of(
        with_sort_key, _MATCH_KEYS, ("ago", *POSITION), row_count
    )
    with_next_write = newest_first.running_max(
        "write_ago", F.when(F.isnull("msg_offset"), F.col("ago"))
    )
    latency = F.col("ago") - F.col("write_ago")
    return with_next_write.rows().withColumns(
        {
            "deadline": F.timestamp_micros(F.col("at") + max_latency_micros),
            "status": F.when(latency <= max_latency_micros, "stored").otherwise(
                "overdue"
            ),
            "latency_micros": F.when(latency <= max_latency_micros, latency),
        }
    )


def stream_write_watchdog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and store writes in ``data_dir`` together and return the verdicts."""
    store = create_scratch_store(spark)
    run = create_scratch_run(spark)
    num_batches = batch_count(locate_table(spark, data_dir, MESSAGES))
    delivery = bucket_by_arrival(load(spark, data_dir, MESSAGES), num_batches)
    documents = load(spark, data_dir, STORED_USERS).select(*_MATCH_KEYS, "stored_at")
    with (
        playback(
            load_repartitioned(spark, data_dir, MESSAGES), delivery
        ) as message_feed,
        playback(
            documents.withColumn("msg_timestamp", F.col("stored_at")), delivery
        ) as write_feed,
    ):
        for batch_index in range(num_batches):
            message_feed.deliver(batch_index)
            write_feed.deliver(batch_index)
            await_termination(
                start_watchdog(message_feed.topic, store, run, write_feed.topic.folder)
            )
    return store.table(VERDICTS).read()
