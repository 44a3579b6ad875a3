"""Scratch folders and DataFrame materialization on storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rollcall.session import session_settings
from rollcall.sources.folders import Folder

# Clean up shuffle files as soon as the write finishes instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Concurrent writers let a task write to a small number of partitions without sorting first.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.split("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="rollcall-"))
    return context.getCheckpointDir()


def new_workspace(spark: SparkSession) -> Folder:
    """Return a unique path under the shared root."""
    return Folder(spark, shared_root(spark)) / f"rollcall-{uuid.uuid4().hex}"


@contextmanager
def temporary_workspace(
    spark: SparkSession, keep_on_error: bool = False
) -> Iterator[Folder]:
    """Create a workspace and delete it when the context exits."""
    folder = new_workspace(spark).create()
    failed = True
    try:
        yield folder
        failed = False
    finally:
        if not (failed and keep_on_error):
            folder.file_system.delete(folder.hadoop_path, True)


def materialize(
    rows: DataFrame, within: Folder | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write rows to shared storage and read them back.

    This truncates the lineage, survives executor loss and gives the planner an accurate size.
    For intermediate results, pass the job's `temporary_workspace` as ``within``.
    The ``partition_by`` columns enable partition pruning and should have low cardinality.
    """
    spark = rows.sparkSession
    path = (within / uuid.uuid4().hex if within else new_workspace(spark)).path
    with session_settings(
        spark, _SHUFFLE_CLEANUP_SETTINGS | _CONCURRENT_WRITER_SETTINGS
    ):
        rows.write.parquet(path, partitionBy=partition_by or None)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_measured(
    rows: DataFrame,
    within: Folder | None = None,
    partition_by: Sequence[str] = (),
    **measures: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return the metrics observed during the write.

    The metrics always include the row count, under the key ``rows``.
    """
    observation = Observation()
    metric_columns = [measure.alias(name) for name, measure in measures.items()]
    observed = rows.observe(observation, F.count("*").alias("rows"), *metric_columns)
    materialized = materialize(observed, within, partition_by)
    return materialized, observation.get
