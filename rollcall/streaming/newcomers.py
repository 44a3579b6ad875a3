"""Hourly counts of new and returning accounts."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions.people import account_key
from rollcall.functions.times import HOUR, period_number, period_start
from rollcall.layouts import POSITION, STORED_USERS, Layout
from rollcall.operators.accounts import with_account
from rollcall.operators.counts import ONE_MINUTE
from rollcall.operators.payloads import parse_messages
from rollcall.sources.datasets import load
from rollcall.sources.files import stream_files
from rollcall.sources.stores import FolderStore, Store
from rollcall.sources.topics import Topic
from rollcall.streaming.history import shuffle_for_reuse, start_first_occurrence_stream
from rollcall.streaming.replay import replay
from rollcall.streaming.runner import Run
from rollcall.streaming.totals import add_to_totals

_COUNTERS = ("message_count", "anonymous_count", "new_accounts", "returning_accounts")
HOURLY_ACCOUNTS = Layout(
    "UserData.HourlyAccounts",
    {"hour_start": "timestamp"} | dict.fromkeys(_COUNTERS, "bigint"),
    ("hour_start",),
    updatable=True,
)
_KNOWN_ACCOUNTS = Layout(
    "known_accounts", {"account": "string", "stored_at": "timestamp"}, ("account",)
)


def start_newcomer_counts(
    topic: Topic, store: Store, run: Run, users: DataFrame
) -> StreamingQuery:
    """Maintain exact counts of new and returning accounts per arrival hour.

    An account is returning if it sent a message or had a stored document before that hour. The user
    store is read once, on first start, and seeds the state as if its rows were earlier messages.

    Each message produces two keys: ``(account, hour)`` to count the hour's active accounts, and
    ``(account, null)`` to find the hour in which the account first appeared.
    """
    table = store.table(HOURLY_ACCOUNTS).journaled(run.checkpoint)

    def update_counts(deltas: DataFrame, batch_id: str) -> None:
        has_hour = F.isnotnull("hour")
        has_account = F.isnotnull("account")
        active_count = F.when(has_account & has_hour, F.col("key_count")).otherwise(0)
        new_count = F.when(has_account & ~has_hour, F.col("key_count")).otherwise(0)
        counts = deltas.where(~F.col("sighting.from_store")).select(
            period_start(F.col("sighting.seen_at"), HOUR).alias("hour_start"),
            F.when(has_hour, F.col("row_count")).alias("message_count"),
            F.when(has_hour & ~has_account, F.col("row_count")).alias(
                "anonymous_count"
            ),
            new_count.alias("new_accounts"),
            (active_count - new_count).alias("returning_accounts"),
        )
        add_to_totals(table, counts, batch_id)

    null_hour = F.lit(None).cast("bigint").alias("hour")
    messages = parse_messages(topic.stream(uncut=True), ["email"])
    arrivals = shuffle_for_reuse(
        messages.select(account_key(), "msg_timestamp", *POSITION)
    ).select(
        "account",
        F.explode(F.array(period_number("msg_timestamp", HOUR), null_hour)).alias(
            "hour"
        ),
        _occurrence_key("msg_timestamp", from_store=False),
    )
    known_accounts = _stream_known_accounts(users, run).select(
        "account", null_hour, _occurrence_key("stored_at", from_store=True)
    )
    run = run.by_default_every(ONE_MINUTE)
    return start_first_occurrence_stream(
        arrivals.unionByName(known_accounts), ["account", "hour"], update_counts, run
    )


def _occurrence_key(time_col: str, from_store: bool) -> Column:
    """Build a sort key that puts messages before stored documents within the same hour.

    This keeps a document stored in that hour from marking a new account as returning.
    """
    seen_at = period_number(time_col, HOUR).alias("seen_at")
    exact_time = F.col(time_col).alias("exactly")
    return F.struct(seen_at, F.lit(from_store).alias("from_store"), exact_time).alias(
        "sighting"
    )


def _stream_known_accounts(users: DataFrame, run: Run) -> DataFrame:
    """Stream a one-time snapshot of each stored account and its earliest ``stored_at``."""
    snapshot = FolderStore(run.checkpoint).table(_KNOWN_ACCOUNTS)
    by_account = with_account(users).groupBy("account")
    snapshot.append(by_account.agg(F.min("stored_at").alias("stored_at")), "start")
    return stream_files(snapshot.folder, _KNOWN_ACCOUNTS.ddl, whole_backlog=True)


def stream_new_and_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in ``data_dir`` and return the hourly account counts."""
    job = partial(start_newcomer_counts, users=load(spark, data_dir, STORED_USERS))
    return replay(spark, data_dir, job).table(HOURLY_ACCOUNTS).read()
