"""SparkSession creation and context managers for temporary configuration and caching."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Cached data is read only two or three times, so skip compression and coalesce empty partitions.
_TEMP_CACHE_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
# Streaming jobs build the same plans for every batch. Caching generated code and disabling
# per-column Python call site capture removes much of the fixed per-batch overhead.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(job_name: str) -> SparkSession:
    """Get or create a SparkSession. Master, resources and connectors come from ``spark-submit``."""
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        return active_session
    return (
        SparkSession.builder.appName(f"rollcall {job_name}")
        .config(map=JOB_SETTINGS)
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across writes. Blocks lost with an executor are recomputed."""
    with session_settings(rows.sparkSession, _TEMP_CACHE_SETTINGS):
        rows.persist()
        try:
            yield rows
        finally:
            rows.unpersist()
