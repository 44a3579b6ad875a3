"""Simple consumers that read a topic from its earliest or latest offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions.times import DAY, MICROS
from rollcall.layouts import MESSAGES, POSITION, POSITION_COLUMNS, USER_COLUMNS, Layout
from rollcall.operators.counts import PREVIEW_ROWS
from rollcall.operators.payloads import parse_messages, payload_text
from rollcall.sources.datasets import load, load_repartitioned
from rollcall.sources.stores import Store, create_scratch_store
from rollcall.sources.topics import Topic
from rollcall.streaming.replay import consume_backlog, playback, create_scratch_run
from rollcall.streaming.runner import Run, await_termination, start_stateless

ARRIVALS = Layout(
    "UserData.Arrivals",
    POSITION_COLUMNS | {"msg_timestamp": "timestamp"} | USER_COLUMNS,
    POSITION,
)


def start_export(topic: Topic, store: Store, run: Run) -> StreamingQuery:
    """Export all messages, starting at the earliest offsets, to a table for the batch jobs."""
    return start_stateless(topic.stream(), store.table(MESSAGES).append, run)


def start_tail(topic: Topic, store: Store, run: Run) -> StreamingQuery:
    """Append user events that arrive after the job's first start, including during downtime."""
    users = parse_messages(topic.stream_new(run.checkpoint)).select(*ARRIVALS.columns)
    return start_stateless(users, store.table(ARRIVALS).append, run)


def start_console(
    topic: Topic, run: Run, preview_rows: int = PREVIEW_ROWS
) -> StreamingQuery:
    """Print the first payloads of each new batch. Undecodable payloads are shown as null."""

    def show_batch(batch: DataFrame, batch_id: str) -> None:
        batch.orderBy("msg_timestamp", *POSITION).show(preview_rows, truncate=False)

    messages = topic.stream_new(run.checkpoint)
    payloads = messages.select(
        *POSITION, "msg_timestamp", payload_text().alias("payload_text")
    )
    return start_stateless(payloads, show_batch, run)


def scan_topic_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the whole topic in ``data_dir`` and return message metadata and payload digests."""
    exported = consume_backlog(spark, data_dir, start_export).table(MESSAGES).read()
    digest = F.md5("msg_value").alias("payload_md5")
    return exported.select("topic", *POSITION, "msg_timestamp", digest)


def scan_topic_latest(
    spark: SparkSession, data_dir: str, delay_seconds: int = DAY
) -> DataFrame:
    """Return the events read by a consumer that starts ``delay_seconds`` after the first message.

    The consumer stops immediately and restarts once the rest of the topic in ``data_dir`` arrives.
    """
    store = create_scratch_store(spark)
    run = create_scratch_run(spark)
    arrival_time = F.unix_micros("msg_timestamp")
    first_arrival_time = (
        load(spark, data_dir, MESSAGES).agg(F.min(arrival_time)).scalar()
    )
    is_after_start = arrival_time >= first_arrival_time + delay_seconds * MICROS
    with playback(
        load_repartitioned(spark, data_dir, MESSAGES), is_after_start.cast("int")
    ) as feed:
        while feed.deliver():
            await_termination(start_tail(feed.topic, store, run))
    arrivals = store.table(ARRIVALS).read()
    return arrivals.select(*POSITION, "msg_timestamp", "id", "gender", "event_time")
