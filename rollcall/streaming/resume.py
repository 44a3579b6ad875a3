"""Resume a stopped consumer from its last committed offsets."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall.layouts import (
    COMMITS,
    COUNTS,
    POSITION,
    STORED_COUNTS,
    USER_FIELDS,
    WINDOW_COLUMNS,
    Layout,
)
from rollcall.operators.counts import (
    count_by_window,
    flatten_window,
    merge_partial_counts,
    sums,
)
from rollcall.operators.payloads import parse_messages
from rollcall.session import cached
from rollcall.sources.datasets import load
from rollcall.sources.positions import CommitLog, starting_positions
from rollcall.sources.stores import Store, Table
from rollcall.sources.topics import Topic
from rollcall.streaming.counts import COUNTED_FIELDS
from rollcall.streaming.ingest import USERS, as_documents
from rollcall.streaming.replay import consume_backlog
from rollcall.streaming.runner import BatchHandler, Run, start_stateless

MERGED_COUNTS = Layout(
    "UserData.MergedCounts",
    WINDOW_COLUMNS | {"action": "string"},
    ("time_window",),
    updatable=True,
)


def start_resumed_ingest(
    topic: Topic, store: Store, run: Run, commits: DataFrame, group: str = "user_ingest"
) -> StreamingQuery:
    """Ingest only the backlog since a consumer group's last committed offsets."""

    def ingest_batch(messages: DataFrame, batch_id: str) -> None:
        store.table(USERS).append(as_documents(parse_messages(messages)), batch_id)

    return start_from_commits(
        CommitLog(group, commits, store), topic, ingest_batch, run
    )


def start_resumed_counts(
    topic: Topic,
    store: Store,
    run: Run,
    commits: DataFrame,
    counts: DataFrame,
    group: str = "gender_counts",
) -> StreamingQuery:
    """Merge the backlog since a consumer group's last committed offsets into its existing counts.

    The table is initialized from the existing partial counts, aggregated to one row per minute.
    ``action`` records whether the backlog ``kept``, ``updated`` or ``inserted`` each row.
    """
    table = store.table(MERGED_COUNTS).journaled(run.checkpoint)
    _backfill_if_new(
        table, merge_partial_counts(counts).withColumn("action", F.lit("kept")), run
    )

    def upsert_counts(messages: DataFrame, batch_id: str) -> None:
        with cached(
            count_by_window(parse_messages(messages, COUNTED_FIELDS))
        ) as batch_counts:
            existing = table.read(
                without=batch_id, matching=batch_counts.select("time_window")
            )
            is_preexisting = F.bool_or(F.col("action") != "inserted")
            action = (
                F.when(is_preexisting, "updated").otherwise("inserted").alias("action")
            )
            combined = existing.unionByName(batch_counts, allowMissingColumns=True)
            table.upsert(
                combined.groupBy("time_window").agg(*sums(*COUNTS), action), batch_id
            )

    return start_from_commits(
        CommitLog(group, commits, store), topic, upsert_counts, run
    )


def _backfill_if_new(table: Table, df: DataFrame, run: Run) -> None:
    """Backfill the table if it was new when the job first started.

    A failure can leave a collection partially written, so the checkpoint records separately that
    a backfill is needed and that it has completed.
    """
    if run.checkpoint.decide_once("fills.json", table.is_new):
        run.checkpoint.decide_once("filled.json", lambda: table.replace(df).columns)


def start_from_commits(
    commit_log: CommitLog, topic: Topic, handler: BatchHandler, run: Run
) -> StreamingQuery:
    """Start a stream from the committed offsets, committing again after each batch is processed.

    Committing last keeps the offsets from getting ahead of the store. Each batch reads all
    available messages; otherwise, committing its maximum offset could skip unread ones.
    """

    def process_and_commit(messages: DataFrame, batch_id: str) -> None:
        handler(messages, batch_id)
        commit_log.commit(messages, batch_id)

    backlog = topic.stream(
        starting_positions(run.checkpoint, commit_log.positions), uncut=True
    )
    return start_stateless(backlog, process_and_commit, run)


def resume_ingest_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the ingest job from the commits in ``data_dir`` and return the stored users."""
    job = partial(start_resumed_ingest, commits=load(spark, data_dir, COMMITS))
    store = consume_backlog(spark, data_dir, job)
    return store.table(USERS).read().select(*POSITION, *USER_FIELDS)


def resume_and_merge_gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the count job from the commits in ``data_dir`` and return the merged counts."""
    commits = load(spark, data_dir, COMMITS)
    counts = load(spark, data_dir, STORED_COUNTS)
    job = partial(start_resumed_counts, commits=commits, counts=counts)
    store = consume_backlog(spark, data_dir, job)
    return flatten_window(store.table(MERGED_COUNTS).read())
