"""Account change history (SCD Type 2) and username collision detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.people import normalize_text
from rollcall.layouts import STORED_USERS, Layout
from rollcall.operators.accounts import with_account
from rollcall.operators.ordered import OrderedGroups
from rollcall.sources.datasets import load
from rollcall.sources.stores import Store, create_scratch_store
from rollcall.workspace import materialize_measured

TRACKED_FIELDS = ("last_name", "address", "post_code", "phone")
HISTORY = Layout(
    "UserData.ProfileHistory",
    {"account": "string", "version_no": "int"}
    | dict.fromkeys(TRACKED_FIELDS, "string")
    | {"valid_from": "timestamp", "valid_to": "timestamp", "doc_count": "bigint"},
    ("account", "version_no"),
)


def build_history(users: DataFrame, store: Store) -> DataFrame:
    """Write the SCD Type 2 history of each account's tracked fields, with validity intervals.

    Reverting to earlier values starts a new version. The current version has a null ``valid_to``.
    """
    documents = with_account(users.where(F.isnotnull("event_time"))).select(
        "account", "event_time", "doc_id", F.struct(*TRACKED_FIELDS).alias("profile")
    )
    version_end_flag = F.when(F.col("next.profile") != F.col("profile"), 1).otherwise(0)
    versions = (
        OrderedGroups.of(documents, ["account"], ["event_time", "doc_id"])
        .following("next", "profile", "event_time")
        .running_sum("versions_ended", version_end_flag)
        .rows()
        .withColumn("version_no", F.col("versions_ended") - version_end_flag + 1)
        .groupBy("account", "version_no", "profile")
        .agg(
            F.min("event_time").alias("valid_from"),
            F.max(F.when(version_end_flag == 1, F.col("next.event_time"))).alias(
                "valid_to"
            ),
            F.count("*").alias("doc_count"),
        )
    )
    return store.table(HISTORY).replace(versions.select("*", "profile.*"))


def contested_usernames(users: DataFrame) -> DataFrame:
    """Return accounts that share a username, ranked by when each first used it."""
    claims, metrics = materialize_measured(
        with_account(users)
        .withColumn("username", normalize_text("username"))
        .dropna(subset="username")
        .groupBy("username", "account")
        .agg(F.min("event_time").alias("first_seen"))
        .withColumn("undated", F.isnull("first_seen"))
    )
    order_by = ["undated", "first_seen", "account"]
    return (
        OrderedGroups.of(claims, ["username"], order_by, metrics["rows"])
        .size("account_count")
        .running_sum("claim_rank", F.lit(1))
        .rows()
        .where(F.col("account_count") > 1)
        .withColumn("claim_rank", F.col("claim_rank").cast("int"))
        .select("username", "account", "first_seen", "account_count", "claim_rank")
    )


def profile_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user store from ``data_dir`` and build each account's version history."""
    return build_history(
        load(spark, data_dir, STORED_USERS), create_scratch_store(spark)
    )


def username_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user store from ``data_dir`` and find usernames shared by multiple accounts."""
    return contested_usernames(load(spark, data_dir, STORED_USERS))
