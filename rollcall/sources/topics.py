"""Topic sources and sinks backed by Kafka or by a directory of files.

Both are read as streams with the ``MESSAGES`` schema, so jobs are independent of the backend.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.lookups import lookup_number
from rollcall.layouts import MESSAGES, TOPIC_NAME
from rollcall.sources.files import (
    file_reader,
    repartition_single_file,
    stream_files,
    write_files,
)
from rollcall.sources.folders import Folder
from rollcall.sources.positions import (
    Positions,
    at_or_after,
    end_positions,
    starting_positions,
)
from rollcall.sources.segments import Segments

# Small row groups let many tasks read one file, so even batches with few files run in parallel.
TOPIC_FILE_OPTIONS = {"parquet.block.size": str(2 * 1024 * 1024)}
# Headers of a published message: the producer ID and the ID of the source row.
HEADERS = ("producer_id", "source_id")
_END_POSITIONS_FILE = "_end_positions.json"
_LOG_APPEND_TIME = 1
# Kafka's sentinel value for a partition's earliest offset.
_EARLIEST_OFFSET = -2
_MAX_OFFSETS_OPTION = "maxoffsetspertrigger"


class Topic(Protocol):
    spark: SparkSession

    def stream(
        self, positions: Positions | None = None, uncut: bool = False
    ) -> DataFrame:
        """Stream messages from the given offsets, or from the earliest for unlisted partitions.

        A batch size limit can split a backlog into batches with overlapping broker timestamps.
        Order-sensitive jobs should set ``uncut`` so that each batch reads all available messages.
        """

    def stream_new(self, checkpoint: Folder) -> DataFrame:
        """Stream messages that arrive after the job first starts with this checkpoint."""

    def publish(self, messages: DataFrame, label: str) -> None:
        """Publish ``msg_value`` and headers with null keys, blocking until all rows are written."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of files, which are read in write order.

    ``batch_files`` limits the number of files per micro-batch.
    """

    folder: Folder
    file_format: str = "parquet"
    name: str = TOPIC_NAME
    batch_files: int | None = None
    most_partitions: int = 8_192

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    def read(self) -> DataFrame:
        """Read the topic's current contents as a batch DataFrame, including all headers."""
        reader = file_reader(
            self.spark, f"{MESSAGES.ddl}, source_id bigint", self.file_format
        )
        return reader.load(self._existing().path, recursiveFileLookup="true")

    def stream(
        self, positions: Positions | None = None, uncut: bool = False
    ) -> DataFrame:
        source = self._existing()
        messages = stream_files(
            source, MESSAGES.ddl, self.file_format, self.batch_files, uncut
        )
        if self.file_format == "parquet":
            messages = repartition_single_file(messages, self.folder)
        return messages.where(at_or_after(positions)) if positions else messages

    def stream_new(self, checkpoint: Folder) -> DataFrame:
        return self.stream(starting_positions(checkpoint, self._ends))

    def publish(self, messages: DataFrame, label: str) -> None:
        """Append messages once per label. Each task appends to one partition, with no shuffle."""
        segments = Segments(self.folder)

        def write_segment(staging_dir: Folder) -> None:
            end_offsets = self._ends()
            records = self._enveloped(messages, end_offsets)
            write_files(records, staging_dir, self.file_format, **TOPIC_FILE_OPTIONS)
            end_offsets |= end_positions(
                FolderTopic(staging_dir, self.file_format).read()
            )
            staging_dir.write_note(_END_POSITIONS_FILE, [*end_offsets.items()])

        segments.add(segments.upcoming(label), write_segment)

    def _ends(self) -> Positions:
        """Return the end offsets. Each publish saves them so that the next one can skip a scan."""
        latest_segment = Segments(self.folder).latest()
        if latest_segment is not None:
            return dict(
                (self.folder / latest_segment.name).read_note(_END_POSITIONS_FILE)
            )
        return end_positions(self.read())

    def _existing(self) -> Folder:
        return self.folder if self.folder.exists() else self.folder.create()

    def _enveloped(self, messages: DataFrame, end_offsets: Positions) -> DataFrame:
        # The low 33 bits of monotonically_increasing_id are the 0-based row index in a partition.
        indexed = messages.coalesce(self.most_partitions).withColumns(
            {
                "msg_partition": F.spark_partition_id().cast("bigint"),
                "place": F.monotonically_increasing_id().bitwiseAND(2**33 - 1),
            }
        )
        base_offset = F.zeroifnull(lookup_number(end_offsets, F.col("msg_partition")))
        return indexed.select(
            "msg_partition",
            (base_offset + F.col("place")).alias("msg_offset"),
            F.lit(self.name).alias("topic"),
            F.lit(None).cast("binary").alias("msg_key"),
            "msg_value",
            F.timestamp_millis(F.unix_millis(F.current_timestamp())).alias(
                "msg_timestamp"
            ),
            F.lit(_LOG_APPEND_TIME).alias("timestamp_type"),
            *HEADERS,
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic accessed through Spark's Kafka connector, which receives ``options`` unchanged.

    ``partitions`` is only needed to start from saved offsets, where the connector requires every
    partition to be listed. The query fails on an expired offset unless ``failOnDataLoss`` is false.
    Writes are at-least-once: a message resent after a failure has the same event ID.
    """

    spark: SparkSession
    servers: str
    name: str = TOPIC_NAME
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 0

    def stream(
        self, positions: Positions | None = None, uncut: bool = False
    ) -> DataFrame:
        if not positions:
            return self._subscribe("earliest", uncut)
        offsets = dict.fromkeys(range(self.partitions), _EARLIEST_OFFSET) | positions
        return self._subscribe(json.dumps({self.name: offsets}), uncut)

    def stream_new(self, checkpoint: Folder) -> DataFrame:
        return self._subscribe("latest")

    def publish(self, messages: DataFrame, label: str) -> None:
        headers = (
            F.expr(f"struct('{key}' AS key, binary(string({key})) AS value)")
            for key in HEADERS
        )
        records = messages.select("msg_value", F.array(*headers)).toDF(
            "value", "headers"
        )
        records.write.save(
            format="kafka", mode="append", **self._options(topic=self.name)
        )

    def _options(self, **overrides: str) -> dict[str, str]:
        return {**self.options, "kafka.bootstrap.servers": self.servers, **overrides}

    def _subscribe(self, starting_offsets: str, uncut: bool = False) -> DataFrame:
        options = self._options(
            subscribe=self.name, startingOffsets=starting_offsets, includeHeaders="true"
        )
        if uncut:
            options = {
                key: value
                for key, value in options.items()
                if key.lower() != _MAX_OFFSETS_OPTION
            }
        producer_headers = F.filter(
            "headers", lambda header: header["key"] == "producer_id"
        )
        return self.spark.readStream.load(format="kafka", **options).select(
            F.col("partition").cast("bigint").alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            "topic",
            F.col("key").alias("msg_key"),
            F.col("value").alias("msg_value"),
            F.col("timestamp").alias("msg_timestamp"),
            F.col("timestampType").alias("timestamp_type"),
            F.get(producer_headers, 0)["value"]
            .cast("string")
            .try_cast("bigint")
            .alias("producer_id"),
        )
