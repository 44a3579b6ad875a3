"""Export the user store to a topic or a long-term archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.times import utc_date
from rollcall.layouts import STORED_USERS
from rollcall.operators.payloads import encode_event, parse_messages, payload_text
from rollcall.sources.datasets import load_repartitioned
from rollcall.sources.files import file_reader, write_files
from rollcall.sources.folders import Folder
from rollcall.sources.segments import SEGMENT, Segments, new_label
from rollcall.sources.topics import FolderTopic, Topic
from rollcall.workspace import new_workspace

_DAY_COLUMN = "event_day"


def republish_users(users: DataFrame, topic: Topic) -> None:
    """Publish every stored document in the producer's wire format to backfill expired messages."""
    messages = users.select(
        encode_event().cast("binary").alias("msg_value"),
        F.lit(None).cast("bigint").alias("producer_id"),
        F.col("doc_id").alias("source_id"),
    )
    topic.publish(messages, new_label())


def archive_users(users: DataFrame, archive: Folder) -> DataFrame:
    """Export documents as JSON Lines partitioned by event day, and return the archive manifest.

    Each export is atomic and overwrites only the day partitions it contains. There is no shuffle:
    each task writes its own files per day, so a very large day is still written in parallel.
    """
    event_day = F.coalesce(utc_date("event_time").cast("string"), F.lit("unknown"))
    documents = users.select(*STORED_USERS.columns, event_day.alias(_DAY_COLUMN))
    exports = Segments(archive)
    exports.add(
        exports.upcoming(new_label()),
        lambda staging_dir: write_files(documents, staging_dir, "json", [_DAY_COLUMN]),
    )
    return build_archive_manifest(archive)


def read_archive(archive: Folder) -> DataFrame:
    """Read each ``event_day`` partition from the latest export that contains it."""
    partition_paths: dict[str, str] = {}
    for export in Segments(archive).newest_first():
        for partition in (archive / export.name).names_descending(f"{_DAY_COLUMN}=*"):
            partition_paths.setdefault(
                partition, (archive / export.name / partition).path
            )
    schema = f"{STORED_USERS.ddl}, {SEGMENT} string, {_DAY_COLUMN} string"
    reader = file_reader(archive.spark, schema, "json").option("basePath", archive.path)
    return reader.load(list(partition_paths.values())).drop(SEGMENT)


def build_archive_manifest(archive: Folder) -> DataFrame:
    """Compute per-day validation metrics from the archived files."""
    return (
        read_archive(archive)
        .groupBy(_DAY_COLUMN)
        .agg(
            F.count("*").alias("doc_count"),
            F.count_distinct("id").alias("id_count"),
            F.count_if(F.isnull("email")).alias("null_emails"),
            F.count_if(F.col("email") == "").alias("empty_emails"),
            F.coalesce(F.sum(F.length("address")), F.lit(0)).alias("address_chars"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
    )


def republish_stored_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the user store in ``data_dir`` and return the payloads with their parsed fields."""
    topic = FolderTopic(new_workspace(spark))
    republish_users(load_repartitioned(spark, data_dir, STORED_USERS), topic)
    fields = ("id", "last_name", "address", "timestamp")
    return (
        parse_messages(topic.read(), fields)
        .select("source_id", payload_text().alias("payload"), *fields)
        .withColumnsRenamed({"source_id": "doc_id", "timestamp": "timestamp_text"})
    )


def archive_users_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the user store in ``data_dir`` to a new archive and return its manifest."""
    return archive_users(
        load_repartitioned(spark, data_dir, STORED_USERS), new_workspace(spark)
    )
