"""Take over a legacy deployment's user and count collections without breaking their readers."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions.times import MINUTE, floor_time
from rollcall.layouts import COUNTS, STORED_COUNTS, Layout
from rollcall.operators.counts import count_by_window, sums
from rollcall.operators.payloads import parse_messages
from rollcall.session import cached
from rollcall.sources.positions import CommitLog
from rollcall.sources.stores import Store
from rollcall.sources.topics import Topic
from rollcall.streaming.counts import COUNTED_FIELDS, PARTIAL_COUNTS
from rollcall.streaming.ingest import USERS
from rollcall.streaming.resume import start_from_commits, start_resumed_ingest
from rollcall.streaming.runner import Run

# Maps column names to the field names used by legacy deployments.
LEGACY_FIELD_NAMES = {"event_time": "timestamp", "time_window": "window"}
# Holds the legacy documents, plus at most one `merged` document per window for the backlog counts.
SHARED_COUNTS = Layout(
    PARTIAL_COUNTS.name,
    STORED_COUNTS.columns | {"merged": "boolean"},
    ("time_window", "count_id"),
    updatable=True,
)


def with_legacy_field_names(store: Store) -> Store:
    """Return a copy of the store using legacy field names. Its own mappings take precedence."""
    return replace(store, fields=LEGACY_FIELD_NAMES | dict(store.fields))


def start_take_over(
    topic: Topic,
    store: Store,
    run: Run,
    commits: DataFrame,
    user_group: str = "user_ingest",
    count_group: str = "gender_counts",
) -> list[StreamingQuery]:
    """Resume both consumers from their committed offsets, writing to their existing collections.

    Users are appended. One additional count document is upserted for each window in the backlog,
    so readers can keep summing a window's documents. Legacy documents are never modified, and new
    ones use the same ``timestamp`` and ``window`` field names.
    """
    store = with_legacy_field_names(store)
    count_run = run.stage("count")
    table = store.table(SHARED_COUNTS).journaled(count_run.checkpoint)

    def upsert_counts(messages: DataFrame, batch_id: str) -> None:
        with cached(
            count_by_window(parse_messages(messages, COUNTED_FIELDS))
        ) as batch_counts:
            existing = table.read(
                without=batch_id, matching=batch_counts.select("time_window")
            )
            combined = batch_counts.unionByName(
                existing.where("merged").select(batch_counts.columns)
            )
            metadata_columns = {
                "merged": F.lit(True),
                "stored_at": F.current_timestamp(),
            }
            totals = combined.groupBy("time_window").agg(*sums(*COUNTS))
            table.upsert(
                totals.withColumns(metadata_columns | {"count_id": F.lit(None)}),
                batch_id,
            )

    return [
        start_resumed_ingest(topic, store, run.stage("ingest"), commits, user_group),
        start_from_commits(
            CommitLog(count_group, commits, store), topic, upsert_counts, count_run
        ),
    ]


def taken_over_minutes(store: Store) -> DataFrame:
    """Return per-minute counts of legacy and new users alongside the count documents' totals."""
    store = with_legacy_field_names(store)
    users = (
        store.table(USERS)
        .read()
        .select("event_time", F.isnotnull("route").alias("is_new"))
    )
    counts = (
        store.table(SHARED_COUNTS)
        .read()
        .withColumn("event_time", F.col("time_window.start"))
    )
    return (
        users.unionByName(counts, allowMissingColumns=True)
        .dropna(subset="event_time")
        .groupBy(floor_time("event_time", MINUTE).alias("window_start"))
        .agg(
            F.count_if(~F.col("is_new")).alias("old_users"),
            F.count_if("is_new").alias("new_users"),
            *sums(*COUNTS),
        )
    )
