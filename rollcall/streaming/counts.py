"""Windowed count jobs that read from the topic and write to the count store.

They differ in how they handle a late event: append a partial count, upsert its window's row, or
route it to a side table because its window is finalized.
"""

from itertools import compress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions.times import MICROS
from rollcall.layouts import (
    COUNTS,
    MESSAGES,
    POSITION,
    POSITION_COLUMNS,
    STORED_COUNTS,
    WINDOW_COLUMNS,
    Layout,
)
from rollcall.operators.counts import (
    ONE_MINUTE,
    PREVIEW_ROWS,
    count_by_window,
    earliest_windows,
    flatten_window,
    sums,
)
from rollcall.operators.payloads import parse_messages
from rollcall.session import cached
from rollcall.sources.stores import Store
from rollcall.sources.topics import Topic
from rollcall.streaming.replay import replay
from rollcall.streaming.runner import (
    Run,
    get_late_event_watermark,
    start_stateful,
    start_stateless,
)

PARTIAL_COUNTS = Layout(
    "UserData.GenderCounts",
    STORED_COUNTS.columns | {"batch_id": "string"},
    ("time_window", "batch_id"),
)
RUNNING_COUNTS = Layout(
    "UserData.RunningCounts", WINDOW_COLUMNS, ("time_window",), updatable=True
)
SLIDING_COUNTS = Layout(
    "UserData.SlidingCounts",
    WINDOW_COLUMNS | {"female_share": "double"},
    ("time_window",),
    updatable=True,
)
CLOSED_COUNTS = Layout("UserData.ClosedCounts", WINDOW_COLUMNS, ("time_window",))
OFF_TIME = Layout(
    "UserData.OffTimeMessages", MESSAGES.columns | {"event_time": "timestamp"}, POSITION
)
LATE_MESSAGES = Layout(
    "UserData.TooLateMessages",
    POSITION_COLUMNS | {"gender": "string", "event_time": "timestamp"},
    POSITION,
)

COUNTED_FIELDS = ("gender", "event_time")


def as_partial_rows(counts: DataFrame, batch_id: str) -> DataFrame:
    """Add the count store's metadata columns to one micro-batch's counts."""
    return counts.withColumns(
        {
            "count_id": F.xxhash64(F.lit(batch_id), "time_window"),
            "stored_at": F.current_timestamp(),
            "batch_id": F.lit(batch_id),
        }
    )


def start_batch_counts(
    topic: Topic,
    store: Store,
    run: Run,
    window: str = ONE_MINUTE,
    from_oldest: bool = False,
    preview_rows: int = PREVIEW_ROWS,
) -> StreamingQuery:
    """Append each micro-batch's counts by gender and window, every minute by default.

    The job is stateless and drops no late data: a window gets one partial row from every batch with
    events in it. Unless ``from_oldest`` is set, it reads only messages that arrive after its first
    start. It also prints each batch's earliest windows.
    """

    def write_counts(batch: DataFrame, batch_id: str) -> None:
        with cached(count_by_window(batch, window)) as counts:
            store.table(PARTIAL_COUNTS).append(
                as_partial_rows(counts, batch_id), batch_id
            )
            if preview_rows:
                earliest_windows(counts, preview_rows).show(
                    preview_rows, truncate=False
                )

    messages = topic.stream() if from_oldest else topic.stream_new(run.checkpoint)
    users = parse_messages(messages, COUNTED_FIELDS).select(*COUNTED_FIELDS)
    return start_stateless(users, write_counts, run.by_default_every(ONE_MINUTE))


def start_running_counts(
    topic: Topic, store: Store, run: Run, window: str = ONE_MINUTE
) -> StreamingQuery:
    """Upsert running gender counts, keeping exactly one row per window.

    There is no watermark, so late events are always counted. The state holds three counters per
    window, so it grows with the number of windows rather than with message volume.
    """
    counts = count_by_window(parse_messages(topic.stream(), COUNTED_FIELDS), window)
    upsert = store.table(RUNNING_COUNTS).upsert
    return start_stateful(counts, upsert, run.for_window_counts())


def start_sliding_counts(
    topic: Topic,
    store: Store,
    run: Run,
    window: str = "5 minutes",
    slide: str = ONE_MINUTE,
) -> StreamingQuery:
    """Upsert gender counts over sliding windows, for a smoother view of arrivals."""
    counts = count_by_window(
        parse_messages(topic.stream(), COUNTED_FIELDS), window, slide
    )
    shares = counts.withColumn(
        "female_share", F.col("female_count") / F.col("total_count")
    )
    upsert = store.table(SLIDING_COUNTS).upsert
    return start_stateful(shares, upsert, run.for_window_counts())


def start_closed_counts(
    topic: Topic,
    store: Store,
    run: Run,
    window: str = ONE_MINUTE,
    tolerance_seconds: int = 60,
    grace_seconds: int = 0,
) -> StreamingQuery:
    """Append each window's gender counts once it is finalized, keeping state only for open windows.

    Only messages whose event time is within the tolerance of their broker timestamp are counted.
    The rest go to a side table, so one producer's clock skew cannot close every window. Each batch
    reads all available messages, so as long as they arrive in broker order, no valid message falls
    behind a watermark delay of twice the tolerance. If some partitions lag, add that lag as
    ``grace_seconds``. Messages that still arrive after their window is finalized go to a second
    side table.
    """
    run = run.for_window_counts().stage("counts")
    clock_skew = F.abs(F.unix_micros("event_time") - F.unix_micros("msg_timestamp"))
    in_tolerance = F.coalesce(clock_skew <= tolerance_seconds * MICROS, F.lit(False))

    def route_batch(batch: DataFrame, batch_id: str) -> None:
        is_final = F.unix_millis("time_window.end") <= get_late_event_watermark(
            run, batch_id
        )
        is_count_row = F.isnotnull("total_count")
        routes = [
            (CLOSED_COUNTS, is_count_row),
            (OFF_TIME, ~in_tolerance & ~is_count_row),
            (LATE_MESSAGES, in_tolerance & is_final),
        ]
        has_rows = batch.agg(*(F.bool_or(condition) for _, condition in routes)).first()
        for layout, condition in compress(routes, has_rows):
            store.table(layout).append(batch.where(condition), batch_id)

    messages = parse_messages(topic.stream(uncut=True), COUNTED_FIELDS)
    users = messages.where(in_tolerance).select(*LATE_MESSAGES.columns)
    watermarked = users.withWatermark(
        "event_time", f"{2 * tolerance_seconds + grace_seconds} seconds"
    )
    # The aggregation silently drops late rows, so union every message with its output for routing.
    passthrough = messages.withColumn(
        "msg_value", F.when(~in_tolerance, F.col("msg_value"))
    ).withColumn(
        "time_window", F.window(F.coalesce("event_time", "msg_timestamp"), window)
    )
    combined = count_by_window(watermarked, window).unionByName(
        passthrough, allowMissingColumns=True
    )
    return start_stateful(combined, route_batch, run, "append")


def sum_partial_counts(store: Store) -> DataFrame:
    """Sum the stored partial counts per window and include the number of ``partial_rows``."""
    by_window = store.table(PARTIAL_COUNTS).read().groupBy("time_window")
    return by_window.agg(*sums(*COUNTS), F.count("*").alias("partial_rows"))


def stream_batch_gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in ``data_dir`` and return the per-batch counts summed per minute."""
    store = replay(spark, data_dir, start_batch_counts)
    return flatten_window(sum_partial_counts(store))


def stream_stateful_gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in ``data_dir`` and return the running counts."""
    store = replay(spark, data_dir, start_running_counts)
    return flatten_window(store.table(RUNNING_COUNTS).read())


def stream_sliding_gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in ``data_dir`` and return the five-minute sliding window counts."""
    store = replay(spark, data_dir, start_sliding_counts)
    return flatten_window(store.table(SLIDING_COUNTS).read())


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in ``data_dir`` and return the counts for finalized one-minute windows."""
    store = replay(spark, data_dir, start_closed_counts)
    return flatten_window(store.table(CLOSED_COUNTS).read())
