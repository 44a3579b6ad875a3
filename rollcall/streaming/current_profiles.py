"""Maintain the current profile for each account."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall.layouts import POSITION, Layout
from rollcall.operators.accounts import latest_non_null, with_account
from rollcall.operators.payloads import parse_messages
from rollcall.sources.stores import Store
from rollcall.sources.topics import Topic
from rollcall.streaming.replay import replay
from rollcall.streaming.runner import Run, start_stateful

PROFILE_FIELDS = ("first_name", "last_name", "gender", "address", "phone")
PROFILES = Layout(
    "UserData.Profiles",
    dict.fromkeys(("account", *PROFILE_FIELDS), "string")
    | {"first_seen": "timestamp", "last_seen": "timestamp", "message_count": "bigint"},
    ("account",),
    updatable=True,
)


def current_profiles(messages: DataFrame) -> DataFrame:
    """Return each field's latest non-null value per account, for batch or streaming input.

    Event time is tracked per field, so incomplete or late events cannot overwrite the latest
    known value.
    """
    users = parse_messages(messages, ["email", "event_time", *PROFILE_FIELDS])
    return (
        with_account(users.dropna(subset="event_time"))
        .groupBy("account")
        .agg(
            *(
                latest_non_null(field, "event_time", *POSITION)
                for field in PROFILE_FIELDS
            ),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.count("*").alias("message_count"),
        )
    )


def start_current_profiles(topic: Topic, store: Store, run: Run) -> StreamingQuery:
    """Maintain one current profile per account, upserting the accounts changed in each batch."""
    return start_stateful(
        current_profiles(topic.stream()), store.table(PROFILES).upsert, run
    )


def stream_current_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in ``data_dir`` and return the profile table."""
    return replay(spark, data_dir, start_current_profiles).table(PROFILES).read()
