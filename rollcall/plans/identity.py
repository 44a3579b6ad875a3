"""Identity resolution: find accounts that belong to the same person."""

from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.people import full_name, phone_digits, place
from rollcall.functions.times import parse_date_prefix
from rollcall.layouts import REQUESTS, STORED_USERS
from rollcall.operators.accounts import (
    get_current_accounts,
    filter_requests_by_kind,
    with_account,
)
from rollcall.operators.graph import connected_components, nearest_sources
from rollcall.operators.similarity import find_similar_names
from rollcall.operators.skew import HotKeys, get_hot_key_threshold, skew_aware_join
from rollcall.sources.datasets import load
from rollcall.sources.folders import Folder
from rollcall.workspace import materialize, materialize_measured, temporary_workspace


def similar_accounts(users: DataFrame) -> DataFrame:
    """Find account pairs with the same birth date and country, and names within edit distance 2.

    Fuzzy matching runs on distinct names and accounts are joined back afterwards, so duplicate
    names cost only the extra output rows.
    """
    with temporary_workspace(users.sparkSession) as scratch:
        return materialize(_find_similar_accounts(users, scratch))


def _find_similar_accounts(users: DataFrame, scratch: Folder) -> DataFrame:
    block_keys = ["birth_date", "country"]
    profiles = get_current_accounts(
        users, "first_name", "last_name", "dob", place("country")
    ).select(
        "account", full_name(), parse_date_prefix("dob").alias("birth_date"), "country"
    )
    accounts, metrics = materialize_measured(profiles.dropna(), scratch)
    name_pairs = _find_name_pairs(accounts, block_keys, metrics["rows"], scratch)
    # Output is quadratic in accounts per name, so use the square root of the hot-key threshold.
    hot_keys = HotKeys.find(
        accounts, [*block_keys, "name"], limit=isqrt(get_hot_key_threshold(accounts))
    )
    partial_pairs = hot_keys.join(accounts, name_pairs, ["account"]).select(
        *block_keys,
        F.col("name_b").alias("name"),
        F.col("account").alias("other"),
        "distance",
    )
    return (
        hot_keys.join(accounts, partial_pairs, ["account"])
        .where((F.col("distance") > 0) | (F.col("account") < F.col("other")))
        .select(
            F.least("account", "other").alias("account_a"),
            F.greatest("account", "other").alias("account_b"),
            *block_keys,
            F.col("distance").alias("name_distance"),
        )
    )


def _find_name_pairs(
    df: DataFrame, block_keys: list[str], row_count: int, scratch: Folder
) -> DataFrame:
    """Return pairs of similar names, plus a self-pair for each name shared by multiple accounts."""
    name_counts = df.groupBy(*block_keys, "name").count()
    self_pairs = name_counts.where(F.col("count") > 1).select(
        *block_keys, "name", "name", F.lit(0)
    )
    similar_pairs = find_similar_names(
        name_counts.drop("count"), block_keys, row_count, scratch
    )
    return similar_pairs.union(self_pairs).withColumnRenamed("name_a", "name")


def resolve_identities(users: DataFrame) -> DataFrame:
    """Cluster accounts that are transitively linked by shared phone numbers.

    A cluster's ``identity_id`` is its minimum account. Each phone links its accounts only to its
    own minimum account, so it adds one edge per account.
    """
    with temporary_workspace(users.sparkSession) as scratch:
        usage, row_count = _count_phone_uses(users, scratch)
        edges = (
            _filter_shared_phones(usage, row_count)
            .select("account", "least_account")
            .toDF("a", "b")
        )
        components = connected_components(edges, scratch).withColumnRenamed(
            "node", "account"
        )
        identity_id = F.coalesce(F.max("root"), "account").alias("identity_id")
        members = materialize(
            usage.unionByName(components, allowMissingColumns=True)
            .groupBy("account")
            .agg(F.sum("documents").alias("documents"), identity_id)
        )
    sizes = members.groupBy("identity_id").agg(
        F.count("*").alias("account_count"), F.sum("documents").alias("doc_count")
    )
    resolved = skew_aware_join(
        members, sizes, ["identity_id"], ["account"], row_count=row_count
    )
    return resolved.select("account", "identity_id", "account_count", "doc_count")


def erasure_neighbours(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Find accounts linked to an erasure requester through shared phone numbers, for review.

    The graph is bipartite (accounts and phones), so one hop between accounts spans two edges.
    Phone nodes are prefixed with a space, which no account starts with.
    """
    requested = filter_requests_by_kind(requests, "erase").select("account").distinct()
    with temporary_workspace(users.sparkSession) as scratch:
        usage, row_count = _count_phone_uses(users, scratch)
        requesters = materialize(
            requested.join(usage.select("account").distinct(), "account"), scratch
        )
        edges = _filter_shared_phones(usage, row_count).select(
            F.col("account").alias("a"), F.concat(F.lit(" "), "phone_digits").alias("b")
        )
        reachable = nearest_sources(
            materialize(edges, scratch), requesters.toDF("node"), scratch
        )
        accounts = reachable.where(~F.col("node").startswith(" ")).select(
            F.col("node").alias("account"),
            (F.col("distance") / 2).cast("int").alias("hops"),
            F.col("source").alias("nearest_requester"),
        )
        return materialize(accounts)


def _count_phone_uses(users: DataFrame, scratch: Folder) -> tuple[DataFrame, int]:
    """Return document counts per account and phone (including null), and the result's row count."""
    grouped = with_account(users).groupBy("account", phone_digits())
    usage, metrics = materialize_measured(
        grouped.agg(F.count("*").alias("documents")), scratch
    )
    return usage, metrics["rows"]


def _filter_shared_phones(usage: DataFrame, row_count: int) -> DataFrame:
    """Keep rows whose phone is shared by multiple accounts, adding its ``least_account``."""
    shared_phones = (
        usage.dropna(subset="phone_digits")
        .groupBy("phone_digits")
        .agg(F.min("account").alias("least_account"), F.count("*").alias("accounts"))
        .where(F.col("accounts") > 1)
    )
    return skew_aware_join(
        usage, shared_phones, ["phone_digits"], ["account"], row_count=row_count
    )


def similar_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user store and find account pairs that likely belong to the same person."""
    return similar_accounts(load(spark, data_dir, STORED_USERS))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user store and assign each account an identity based on shared phone numbers."""
    return resolve_identities(load(spark, data_dir, STORED_USERS))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user store and list the accounts to review before processing erasure requests."""
    return erasure_neighbours(
        load(spark, data_dir, STORED_USERS), load(spark, data_dir, REQUESTS)
    )
