"""Lossless readers and writers for data files."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from rollcall.session import session_settings
from rollcall.sources.folders import Folder

# Spark's JSON defaults would truncate timestamps to milliseconds and omit null fields.
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
        "timeZone": "UTC",
        "ignoreNullFields": "false",
    },
}
_WRITE_SETTINGS = {
    # The default timestamp type has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Concurrent writers let a task skip sorting when it writes to only a few output partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}
_MIN_BYTES_PER_TASK = 256 * 1024
BATCH_BYTES_PER_CORE = 1024**3
# By default Spark silently skips a file that is a week older than the newest, such as a backfill.
_MAX_FILE_AGE = "365000d"


def write_files(
    rows: DataFrame,
    folder: Folder,
    file_format: str,
    partition_by: Sequence[str] = (),
    **options,
) -> None:
    """Write a DataFrame to a folder, which must not already exist."""
    writer = rows.write.format(file_format).options(**FORMAT_OPTIONS[file_format])
    with session_settings(rows.sparkSession, _WRITE_SETTINGS):
        writer.partitionBy(*partition_by).save(folder.path, **options)


def file_reader(spark: SparkSession, schema: str, file_format: str) -> DataFrameReader:
    return (
        spark.read.format(file_format)
        .schema(schema)
        .options(**FORMAT_OPTIONS[file_format])
    )


def stream_files(
    source: Folder,
    schema: str,
    file_format: str = "parquet",
    batch_files: int | None = None,
    whole_backlog: bool = False,
) -> DataFrame:
    """Create a streaming DataFrame from a single file or a recursively scanned folder.

    Micro-batches are limited to ``batch_files`` files, or 1 GiB per core by default, so cached
    data fits the cluster and retries are cheap. Batch boundaries follow file modification time,
    not event time. ``whole_backlog`` disables the limit, so a batch reads all available files.
    """
    reader = source.spark.readStream.format(file_format).schema(schema)
    reader = reader.options(recursiveFileLookup="true", **FORMAT_OPTIONS[file_format])
    reader = reader.option("maxFileAge", _MAX_FILE_AGE)
    if batch_files is not None and not whole_backlog:
        reader = reader.option("maxFilesPerTrigger", batch_files)
    elif not whole_backlog:
        num_cores = source.spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", num_cores * BATCH_BYTES_PER_CORE)
    if source.is_file():
        # The file source requires a folder or a glob, so use a glob that matches only this file.
        parent, separator, file_name = source.path.rpartition("/")
        return reader.load(f"{parent}{separator}{{{file_name}}}")
    return reader.load(source.path)


def repartition_single_file(rows: DataFrame, source: Folder) -> DataFrame:
    """Repartition a single Parquet file that has too few row groups to use the available cores.

    Only one task can read a row group, and parsing JSON costs several times more than shuffling
    it. Folder sources, which include all large tables, are returned unchanged.
    """
    if not source.is_file():
        return rows
    jvm, path = source.spark._jvm, source.hadoop_path
    file_size = source.file_system.getFileStatus(path).getLen()
    num_tasks = min(
        source.spark.sparkContext.defaultParallelism, file_size // _MIN_BYTES_PER_TASK
    )
    parquet_reader = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    num_row_groups = len(
        parquet_reader.readFooter(source.file_system.getConf(), path).getBlocks()
    )
    return (
        rows.repartition(num_tasks, "_metadata.row_index")
        if num_tasks >= 2 * num_row_groups > 0
        else rows
    )


def write_bucketed(
    rows: DataFrame, folder: Folder, key: str, buckets: int
) -> DataFrame:
    """Write sorted buckets and return a DataFrame that needs no shuffle when joined on ``key``.

    Each task writes one file per bucket it has rows for, so repartition by the key first.
    """
    table = f"rollcall_{uuid.uuid4().hex}"
    writer = rows.write.format("parquet").option("path", folder.path)
    writer.bucketBy(buckets, key).sortBy(key).saveAsTable(table)
    return _detach_from_catalog(rows.sparkSession, table)


def read_bucketed(folder: Folder, schema: str, key: str, buckets: int) -> DataFrame:
    """Read the output of `write_bucketed` in any later session, preserving its bucketing."""
    table = f"rollcall_{uuid.uuid4().hex}"
    location = folder.path.replace("\\", "\\\\").replace("'", "\\'")
    folder.spark.sql(
        f"CREATE TABLE {table} ({schema}) USING parquet "
        f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    return _detach_from_catalog(folder.spark, table)


def _detach_from_catalog(spark: SparkSession, table: str) -> DataFrame:
    """Load an external table and drop its catalog entry, leaving the data files in place.

    The entry is needed first because Spark reads bucketing metadata only from the catalog.
    """
    df = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return df
