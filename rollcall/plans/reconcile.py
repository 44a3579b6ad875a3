"""Reconciliation of the topic, the user store and the count store.

Each check unions both sides and aggregates once. Unlike an outer join, this allows map-side
aggregation of hot keys before the single shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.people import has_gender
from rollcall.functions.times import MINUTE, floor_time
from rollcall.layouts import COUNTS, MESSAGES, POSITION, STORED_COUNTS, STORED_USERS
from rollcall.operators.counts import sums
from rollcall.operators.payloads import parse_messages
from rollcall.sources.datasets import load, load_repartitioned


def check_user_store(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Compare message and document counts per event id to detect missing or duplicate writes.

    An id that reached the topic only after the store's last write is ``pending``, not ``missing``.
    """
    return reconcile_ids(extract_sent_ids(messages), users).drop("first_message")


def extract_sent_ids(messages: DataFrame) -> DataFrame:
    """Return the ``id``, timestamp and position of each message with a non-null id."""
    ids = parse_messages(messages, ["id"]).dropna(subset="id")
    return ids.select("id", "msg_timestamp", *POSITION)


def reconcile_ids(sent_ids: DataFrame, users: DataFrame) -> DataFrame:
    """Return the `check_user_store` rows plus each id's ``first_message`` time and position."""
    order_cols = ("msg_timestamp", *POSITION)
    last_write = users.agg(F.max("stored_at")).scalar()
    message_count = F.col("message_count")
    doc_count = F.col("doc_count")
    status = (
        F.when(message_count == 0, "store_only")
        .when((doc_count == 0) & (F.col("first_sent") <= last_write), "missing")
        .when(doc_count == 0, "pending")
        .when(doc_count > message_count, "doubled")
        .otherwise("stored")
    )
    return (
        sent_ids.unionByName(users.select("id"), allowMissingColumns=True)
        .where(F.isnotnull("id"))
        .groupBy("id")
        .agg(
            F.count("msg_timestamp").alias("message_count"),
            F.count_if(F.isnull("msg_timestamp")).alias("doc_count"),
            F.min("msg_timestamp").alias("first_sent"),
            F.min(F.when(F.isnotnull("msg_timestamp"), F.struct(*order_cols))).alias(
                "first_message"
            ),
        )
        .select("id", message_count, doc_count, status.alias("status"), "first_message")
    )


def check_count_store(counts: DataFrame, users: DataFrame, *more: Column) -> DataFrame:
    """Return the stored counts minus counts recomputed from the user store, per minute."""
    count_rows = counts.select(F.col("time_window.start").alias("event_time"), *COUNTS)
    # Aggregates in `more` may reference the counts and any user column. Unused columns are pruned.
    user_rows = users.drop(*COUNTS).withColumn("is_user", F.lit(True))
    male, female, total = sums(*COUNTS)
    user_count = F.count("is_user")
    differences = {
        "male_diff": male - F.count_if(has_gender("male")),
        "female_diff": female - F.count_if(has_gender("female")),
        "total_diff": total - user_count,
    }
    status = (
        F.when(user_count == F.count("*"), "no_counts")
        .when(user_count == 0, "no_users")
        .when(F.greatest(*map(F.abs, differences.values())) == 0, "equal")
        .otherwise("different")
    )
    return (
        count_rows.unionByName(user_rows, allowMissingColumns=True)
        .where(F.isnotnull("event_time"))
        .groupBy(floor_time("event_time", MINUTE).alias("window_start"))
        .agg(
            total.alias("counted_total"),
            user_count.alias("user_total"),
            *(difference.alias(name) for name, difference in differences.items()),
            status.alias("status"),
            *more,
        )
    )


def reconcile_topic_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic and check the user store for missing or duplicated events."""
    messages = load_repartitioned(spark, data_dir, MESSAGES)
    return check_user_store(messages, load(spark, data_dir, STORED_USERS))


def reconcile_counts_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the count and user stores and check each minute for mismatched counts."""
    counts = load(spark, data_dir, STORED_COUNTS)
    users = load(spark, data_dir, STORED_USERS)
    return check_count_store(counts, users)
