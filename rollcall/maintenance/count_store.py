"""Rebuild and compact the count store."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.layouts import COUNTS, STORED_COUNTS, STORED_USERS, WINDOW_COLUMNS, Layout
from rollcall.operators.counts import (
    ONE_MINUTE,
    count_by_window,
    flatten_window,
    merge_partial_counts,
)
from rollcall.sources.datasets import load
from rollcall.sources.stores import Store, create_scratch_store

REBUILT_COUNTS = Layout("UserData.RebuiltCounts", WINDOW_COLUMNS, ("time_window",))
COMPACT_COUNTS = Layout(
    "UserData.CompactCounts",
    STORED_COUNTS.columns | {"partial_rows": "bigint"},
    ("time_window",),
)
WINDOWLESS_COUNTS = replace(STORED_COUNTS, name="UserData.CountsWithoutWindow")


def rebuild_counts(
    users: DataFrame, store: Store, window: str = ONE_MINUTE
) -> DataFrame:
    """Recount the stored users by gender and window, replacing any earlier rebuild."""
    return store.table(REBUILT_COUNTS).replace(count_by_window(users, window))


def compact_counts(counts: DataFrame, store: Store) -> DataFrame:
    """Merge the count store's partial rows into one row per minute.

    Each minute keeps its minimum ``count_id`` and latest ``stored_at``, so the result is itself a
    valid count store. Rows with a null window start are written to a separate table.
    """
    store.table(WINDOWLESS_COUNTS).replace(counts.where(F.isnull("time_window.start")))
    compacted = merge_partial_counts(
        counts,
        F.count("*").alias("partial_rows"),
        F.min("count_id").alias("count_id"),
        F.max("stored_at").alias("stored_at"),
    )
    return store.table(COMPACT_COUNTS).replace(compacted)


def gender_counts_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count male, female and total users per minute from the user store in ``data_dir``."""
    return flatten_window(
        rebuild_counts(load(spark, data_dir, STORED_USERS), create_scratch_store(spark))
    )


def compact_gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a compacted copy of the count store in ``data_dir``."""
    compacted = compact_counts(
        load(spark, data_dir, STORED_COUNTS), create_scratch_store(spark)
    )
    last_stored_at = F.col("stored_at").alias("last_stored_at")
    return flatten_window(
        compacted.select("time_window", *COUNTS, "partial_rows", last_stored_at)
    )
