"""Process data subject access and erasure requests.

The requests table grows with the user base, so it is not broadcast. Skew-aware joins spread
accounts with very many documents across multiple tasks.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.people import account_key
from rollcall.layouts import REQUESTS, STORED_USERS, Layout
from rollcall.operators.accounts import (
    latest_record,
    filter_requests_by_kind,
    with_account,
)
from rollcall.operators.skew import skew_aware_join
from rollcall.sources.datasets import load
from rollcall.sources.segments import new_label
from rollcall.sources.stores import Store, create_scratch_store
from rollcall.workspace import materialize, temporary_workspace

REMAINING_USERS = replace(STORED_USERS, name="UserData.RemainingUser")
RECEIPTS = Layout(
    "UserData.ErasureReceipts",
    {"request_id": "bigint", "erased_documents": "bigint", "erased_at": "timestamp"},
    ("request_id",),
    updatable=True,
)
DISCLOSED_USERS = Layout(
    "UserData.DisclosedUser",
    STORED_USERS.columns | {"account": "string"},
    STORED_USERS.keys,
)


def erase_users(users: DataFrame, requests: DataFrame, store: Store) -> DataFrame:
    """Write the user store without accounts that requested erasure, plus one receipt per request.

    A receipt records the number of matching documents but not the account. It is written before
    the erasure and ``erased_at`` is set afterwards, so the count stays correct if the job fails
    and is rerun on the remaining data. Receipts completed by an earlier run are left unchanged.
    """
    erasure_requests = filter_requests_by_kind(requests, "erase")
    receipts = store.table(RECEIPTS)
    match_counts = (
        with_account(users).groupBy("account").agg(F.count("*").alias("matches"))
    )
    erased_count = F.greatest("erased_documents", "matches", F.lit(0)).alias(
        "erased_documents"
    )
    results = _join_request_results(erasure_requests, match_counts).join(
        receipts.read(), "request_id", "left"
    )
    open_requests = results.where(F.isnull("erased_at")).select(
        "request_id", erased_count, "erased_at"
    )
    with temporary_workspace(users.sparkSession) as scratch:
        pending_receipts = materialize(open_requests, scratch)
        receipts.upsert(pending_receipts, new_label())
        retained_users = _join_requested_accounts(users, erasure_requests, "left_anti")
        remaining_users = store.table(REMAINING_USERS.keeping(users.dtypes)).replace(
            retained_users
        )
        receipts.upsert(
            pending_receipts.withColumn("erased_at", F.current_timestamp()), new_label()
        )
    return remaining_users


def disclose_users(users: DataFrame, requests: DataFrame, store: Store) -> DataFrame:
    """Export the documents of accounts that requested access and return a summary per request."""
    access_requests = filter_requests_by_kind(requests, "access")
    requested_users = _join_requested_accounts(users, access_requests, "left_semi")
    exported = store.table(DISCLOSED_USERS.keeping(users.dtypes)).replace(
        requested_users
    )
    summaries = exported.groupBy("account").agg(
        F.count("*").alias("doc_count"),
        F.min("stored_at").alias("first_stored_at"),
        latest_record("doc_id", "first_name", "last_name", "address", "phone").alias(
            "newest"
        ),
    )
    results = _join_request_results(access_requests, summaries).fillna({"doc_count": 0})
    return results.select(
        "request_id", "account", "doc_count", "first_stored_at", "newest.*"
    )


def _join_requested_accounts(
    users: DataFrame, requests: DataFrame, how: str
) -> DataFrame:
    accounts = requests.select("account").distinct()
    return skew_aware_join(
        users.select("*", account_key()), accounts, ["account"], ["doc_id"], how
    )


def _join_request_results(requests: DataFrame, account_results: DataFrame) -> DataFrame:
    return skew_aware_join(
        requests, account_results, ["account"], ["request_id"], "left"
    )


def erase_requested_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the erasure requests in ``data_dir`` and return the remaining documents."""
    users = load(spark, data_dir, STORED_USERS)
    requests = load(spark, data_dir, REQUESTS)
    remaining_users = erase_users(users, requests, create_scratch_store(spark))
    return remaining_users.select("doc_id", "id", "email", "event_time")


def retrieve_requested_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the access requests in ``data_dir`` and return a summary per request."""
    users = load(spark, data_dir, STORED_USERS)
    requests = load(spark, data_dir, REQUESTS)
    return disclose_users(users, requests, create_scratch_store(spark))
