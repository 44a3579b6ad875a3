"""Backfill the stores from an exported topic in one batch, mirroring the streaming jobs."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.layouts import COUNTS, MESSAGES, POSITION, USER_FIELDS
from rollcall.operators.counts import ONE_MINUTE, count_by_window, flatten_window
from rollcall.operators.payloads import parse_messages
from rollcall.sources.datasets import load_repartitioned
from rollcall.sources.stores import Store, create_scratch_store
from rollcall.streaming.counts import COUNTED_FIELDS, PARTIAL_COUNTS, as_partial_rows
from rollcall.streaming.ingest import USERS, as_documents


def load_users(
    messages: DataFrame, store: Store, label: str = "bulk_load"
) -> DataFrame:
    """Append parsed users to the user store, unless ``label`` was already loaded."""
    table = store.table(USERS)
    table.append(as_documents(parse_messages(messages)), label)
    return table.read()


def load_counts(
    messages: DataFrame,
    store: Store,
    label: str = "bulk_load",
    window: str = ONE_MINUTE,
) -> DataFrame:
    """Append windowed counts to the count store, unless ``label`` was already loaded."""
    table = store.table(PARTIAL_COUNTS)
    counts = count_by_window(parse_messages(messages, COUNTED_FIELDS), window)
    table.append(as_partial_rows(counts, label), label)
    return table.read()


def bulk_load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported topic in ``data_dir`` into a new user store and return the users."""
    users = load_users(
        load_repartitioned(spark, data_dir, MESSAGES), create_scratch_store(spark)
    )
    return users.select(*POSITION, *USER_FIELDS)


def bulk_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported topic in ``data_dir`` into a new count store and return the counts."""
    counts = load_counts(
        load_repartitioned(spark, data_dir, MESSAGES), create_scratch_store(spark)
    )
    return flatten_window(counts.select("time_window", *COUNTS))
