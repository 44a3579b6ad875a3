"""Windowed gender counts, deduplicated by event ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions.people import has_gender
from rollcall.layouts import POSITION, WINDOW_COLUMNS, Layout
from rollcall.operators.counts import ONE_MINUTE, event_window, flatten_window
from rollcall.operators.payloads import parse_messages
from rollcall.sources.stores import Store
from rollcall.sources.topics import Topic
from rollcall.streaming.history import shuffle_for_reuse, start_first_occurrence_stream
from rollcall.streaming.replay import replay
from rollcall.streaming.runner import Run
from rollcall.streaming.totals import add_to_totals

DISTINCT_COUNTS = Layout(
    "UserData.DistinctCounts",
    WINDOW_COLUMNS | {"repeat_count": "bigint"},
    ("time_window",),
    updatable=True,
)


def start_distinct_counts(
    topic: Topic, store: Store, run: Run, window: str = ONE_MINUTE
) -> StreamingQuery:
    """Maintain gender counts per window, deduplicating producer retries and resends.

    For each event ID, the first message to reach the broker is counted. Duplicates increment the
    ``repeat_count`` of that message's window, regardless of their delay or payload.
    """
    table = store.table(DISTINCT_COUNTS).journaled(run.checkpoint)

    def update_counts(deltas: DataFrame, batch_id: str) -> None:
        event_count = F.col("key_count")
        counts = deltas.select("sighting.*", "key_count", "row_count").select(
            event_window(window),
            F.when(has_gender("male"), event_count).alias("male_count"),
            F.when(has_gender("female"), event_count).alias("female_count"),
            event_count.alias("total_count"),
            (F.col("row_count") - event_count).alias("repeat_count"),
        )
        add_to_totals(table, counts, batch_id)

    seen_at = F.unix_micros("msg_timestamp").alias("seen_at")
    occurrences = (
        parse_messages(topic.stream(uncut=True), ["id", "gender", "event_time"])
        .dropna(subset=["id", "event_time"])
        .select(
            "id", F.struct(seen_at, *POSITION, "event_time", "gender").alias("sighting")
        )
    )
    run = run.by_default_every(ONE_MINUTE)
    return start_first_occurrence_stream(
        shuffle_for_reuse(occurrences), ["id"], update_counts, run
    )


def stream_distinct_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in ``data_dir`` and return the distinct event counts."""
    store = replay(spark, data_dir, start_distinct_counts)
    return flatten_window(store.table(DISTINCT_COUNTS).read())
