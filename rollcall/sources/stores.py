"""Table stores backed by a file system or a document database.

Writes are idempotent and identified by a label, normally the micro-batch ID.
A store's ``fields`` map logical column names to stored names for both reads and writes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.layouts import Layout
from rollcall.sources.files import FORMAT_OPTIONS, file_reader, write_files
from rollcall.sources.folders import Folder
from rollcall.sources.segments import (
    SEGMENT,
    Segment,
    Segments,
    is_batch_label,
    new_label,
)
from rollcall.workspace import materialize, new_workspace, temporary_workspace

_METADATA_FILE = "_table.json"
_TOMBSTONE_COLUMN = "row_removed"
_DEFAULT_DATABASE = "UserData"
# Tiered compaction: every 16th upsert compacts the previous 15, every 256th the previous 255, and
# so on. Reads scan few segments, and each row is rewritten only a logarithmic number of times.
FOLD_EVERY = 16


class Table(Protocol):
    layout: Layout

    def read(
        self, without: str | None = None, matching: DataFrame | None = None
    ) -> DataFrame: ...

    def is_new(self) -> bool: ...

    def append(self, rows: DataFrame, label: str) -> None: ...

    def upsert(
        self, rows: DataFrame, label: str, remove: Column | None = None
    ) -> None: ...

    def replace(self, rows: DataFrame) -> DataFrame: ...

    def journaled(self, checkpoint: Folder) -> "Table":
        """Return a table that can safely retry read-modify-write upserts, such as increments."""


class Store(Protocol):
    fields: Mapping[str, str]

    def table(self, layout: Layout) -> Table: ...


class FolderTable:
    """A table of Parquet, ORC or JSON files, with one segment per write.

    Upserts are merge-on-read: only changed rows are written, and reads keep the latest per key.
    """

    def __init__(
        self,
        folder: Folder,
        layout: Layout,
        file_format: str = "parquet",
        fields: Mapping[str, str] | None = None,
    ):
        self.folder = folder
        self.layout = layout
        self.file_format = file_format
        self.segments = Segments(folder)
        self._stored = layout.renamed(fields or {})

    @classmethod
    def open(cls, folder: Folder) -> "FolderTable | None":
        """Open the table in ``folder``, or return None if it has no table metadata."""
        metadata = folder.read_note(_METADATA_FILE)
        if metadata is None:
            return None
        keys = tuple(metadata["upsert_keys"])
        layout = Layout(folder.path, metadata["columns"], keys, updatable=bool(keys))
        return cls(folder, layout, metadata["format"])

    def read(
        self, without: str | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot of the table.

        ``without`` excludes the write with that label, so a retried batch sees the same snapshot
        as its first attempt. ``matching`` holds values for a subset of the key columns and is
        applied as a semi join before deduplication.
        """
        segments = self.segments.current(without)
        df = self._scan(segments)
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi")
        if self.layout.updatable:
            df = self._latest(df) if len(segments) > 1 else df
            df = df.where(~F.col(_TOMBSTONE_COLUMN))
        return self._declared(df)

    def is_new(self) -> bool:
        """Return whether the table has no committed writes."""
        return self.segments.latest() is None

    def read_segments(self, *segments: Segment) -> DataFrame:
        """Read the rows stored in the given segments."""
        return self._declared(self._scan(segments))

    def append(self, rows: DataFrame, label: str) -> None:
        self._write(
            self.segments.upcoming(label), _conform_to_layout(rows, self.layout)
        )

    def upsert(self, rows: DataFrame, label: str, remove: Column | None = None) -> None:
        """Upsert rows, deleting keys where ``remove`` is true. Expects one row per key."""
        changes = _conform_to_layout(rows, self.layout, remove)
        segment = self.segments.upcoming(label)
        segments_to_compact = self._absorbed_by(segment.number)
        if segments_to_compact:
            segment = segment._replace(first=segments_to_compact[-1].first)
            versioned_changes = changes.withColumn(SEGMENT, F.lit(segment.version))
            changes = self._latest(
                self._scan(segments_to_compact).unionByName(versioned_changes)
            )
            changes = changes.repartitionByRange(*self.layout.keys)
        self._write(segment, changes)

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Atomically overwrite the table and return its new contents."""
        segment = self.segments.upcoming(label or new_label())
        self._write(segment._replace(first=1), _conform_to_layout(rows, self.layout))
        return self.read()

    def journaled(self, checkpoint: Folder) -> "FolderTable":
        """Return this table. Writes are already atomic and idempotent, so no journal is needed."""
        return self

    def superseded(self) -> list[str]:
        """Return the obsolete paths that a retention job can delete.

        Segments superseded by the latest micro-batch are retained until the next one, in case it
        is retried. Segments superseded by any other write are returned immediately, along with
        staging folders left by earlier failed writes.
        """
        active_segments = self.segments.current()
        if not active_segments:
            return []
        retained = set(active_segments)
        latest = active_segments[0]
        oldest = active_segments[-1]
        if is_batch_label(latest.label):
            retained.update(self.segments.current(without=latest.label))
        obsolete = [
            self.folder / s.name
            for s in self.segments.newest_first()
            if s not in retained
        ]
        orphaned = (
            self.segments.drafts_up_to(oldest.number)
            if oldest.first < oldest.number
            else []
        )
        return [folder.path for folder in obsolete + orphaned]

    def _absorbed_by(self, number: int) -> list[Segment]:
        compaction_span = 1
        while number % (compaction_span * FOLD_EVERY) == 0:
            compaction_span *= FOLD_EVERY
        candidates = self.segments.current() if compaction_span > 1 else []
        return [
            segment
            for segment in candidates
            if segment.number > number - compaction_span
        ]

    def _write(self, segment: Segment, rows: DataFrame) -> None:
        keys = list(self._stored.keys) if self.layout.updatable else []
        metadata = {
            "format": self.file_format,
            "columns": self._stored.columns,
            "upsert_keys": keys,
        }
        if self.folder.decide_once(_METADATA_FILE, lambda: metadata) != metadata:
            raise ValueError(
                f"{self.folder.path} holds a table of another layout or format"
            )
        rows = (
            rows
            if self._stored == self.layout
            else _rename_leading_columns(rows, self._stored)
        )
        self.segments.add(
            segment,
            lambda staging_folder: write_files(rows, staging_folder, self.file_format),
        )

    def _declared(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(*(f"`{name}`" for name in self.layout.columns))

    def _scan(self, segments: Sequence[Segment]) -> DataFrame:
        schema = f"{self._stored.ddl}, {_TOMBSTONE_COLUMN} boolean, {SEGMENT} string"
        reader = file_reader(self.folder.spark, schema, self.file_format)
        if segments:
            reader = reader.option("basePath", self.folder.path)
        df = reader.load([(self.folder / segment.name).path for segment in segments])
        return (
            df
            if self._stored == self.layout
            else _rename_leading_columns(df, self.layout)
        )

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        keys = self.layout.keys
        values = F.struct(
            *(name for name in self.layout.columns if name not in keys),
            _TOMBSTONE_COLUMN,
        )
        latest_df = versions_df.groupBy(*keys).agg(
            F.max_by(values, SEGMENT).alias("latest")
        )
        return latest_df.select(*keys, "latest.*")


@dataclass(frozen=True)
class FolderStore:
    """A store with one subfolder of ``root`` per table. ``names`` overrides default table names."""

    root: Folder
    file_format: str = "parquet"
    names: Mapping[str, str] = field(default_factory=dict)
    fields: Mapping[str, str] = field(default_factory=dict)

    def table(self, layout: Layout) -> FolderTable:
        name = self.names.get(layout.name, layout.name)
        return FolderTable(self.root / name, layout, self.file_format, self.fields)


def create_scratch_store(spark: SparkSession) -> FolderStore:
    """Create an empty store in the shared working folder."""
    return FolderStore(new_workspace(spark))


@dataclass(frozen=True)
class Collection:
    """A MongoDB collection accessed through version 10 of the MongoDB Spark connector.

    Documents are upserted with an ``_id`` derived from the layout's keys, so retried or partial
    batches create no duplicates. The connector can't delete, so rows are soft-deleted by setting
    ``row_removed`` and filtered out on read.
    """

    spark: SparkSession
    layout: Layout
    options: Mapping[str, str]
    fields: Mapping[str, str]
    journal: FolderTable | None = None

    def read(
        self, without: str | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the collection. ``without`` is ignored because retries replay from the journal."""
        stored_layout = self._written_layout().renamed(self.fields)
        documents = self.spark.read.load(
            format="mongodb", schema=stored_layout.ddl, **self.options
        )
        df = _rename_leading_columns(documents, self.layout)
        if self.layout.updatable:
            df = df.where(~F.col(_TOMBSTONE_COLUMN).eqNullSafe(True)).drop(
                _TOMBSTONE_COLUMN
            )
        return (
            df if matching is None else df.join(matching, matching.columns, "left_semi")
        )

    def is_new(self) -> bool:
        return self.read().isEmpty()

    def append(self, rows: DataFrame, label: str) -> None:
        self._write(_conform_to_layout(rows, self.layout), "append")

    def upsert(self, rows: DataFrame, label: str, remove: Column | None = None) -> None:
        changes = _conform_to_layout(rows, self.layout, remove)
        if self.journal is not None:
            journal_df = self.journal.replace(
                changes.toDF(*self.journal.layout.columns), label
            )
            changes = journal_df.toDF(*changes.columns)
        self._write(changes, "append")

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the collection and return its new contents.

        The connector truncates the collection before writing, so the rows are staged first. If the
        write fails, the staged data is the only copy; it is kept and the error reports its path.
        """
        with temporary_workspace(self.spark, keep_on_error=True) as folder:
            staged_df = materialize(_conform_to_layout(rows, self.layout), folder)
            try:
                self._write(staged_df, "overwrite")
            except Exception as error:
                raise OSError(
                    f"the collection may be incomplete; see {folder.path}"
                ) from error
        return self.read()

    def journaled(self, checkpoint: Folder) -> "Collection":
        """Return a copy that records upserts in a write-ahead journal and replays them on retry.

        Recomputing the upserts would be incorrect, as some may already have been applied.
        """
        layout = Layout(
            "journal", self.layout.columns | {"removes": "boolean"}, self.layout.keys
        )
        journal = FolderTable(checkpoint / f"journal.{self.layout.name}", layout)
        return replace(self, journal=journal)

    def _written_layout(self) -> Layout:
        tombstone_columns = (
            {_TOMBSTONE_COLUMN: "boolean"} if self.layout.updatable else {}
        )
        return replace(self.layout, columns=self.layout.columns | tombstone_columns)

    def _write(self, rows: DataFrame, mode: str) -> None:
        document_id = F.to_json(F.struct(*self.layout.keys), FORMAT_OPTIONS["json"])
        if "_id" in self.layout.columns:
            document_id = F.coalesce("_id", document_id)
        stored_layout = self.layout.renamed(self.fields)
        documents = _rename_leading_columns(
            rows.withColumn("_id", document_id), stored_layout
        )
        options = {"operationType": "replace", "upsertDocument": "true", **self.options}
        documents.write.save(format="mongodb", mode=mode, **options)


@dataclass(frozen=True)
class DocumentStore:
    """A MongoDB store. ``UserData.User`` refers to collection ``User`` in database ``UserData``.

    ``options``, such as ``connection.uri``, are passed through to the connector.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(default_factory=dict)
    names: Mapping[str, str] = field(default_factory=dict)
    fields: Mapping[str, str] = field(default_factory=dict)

    def table(self, layout: Layout) -> Collection:
        name = self.names.get(layout.name, layout.name)
        database, collection = (
            name.split(".", 1) if "." in name else (_DEFAULT_DATABASE, name)
        )
        options = {**self.options, "database": database, "collection": collection}
        return Collection(self.spark, layout, options, self.fields)


def _conform_to_layout(
    rows: DataFrame, layout: Layout, remove: Column | None = None
) -> DataFrame:
    """Select and cast the layout's columns, adding a tombstone flag if the layout is updatable."""
    cast_exprs = [
        f"CAST(`{name}` AS {dtype}) `{name}`" for name, dtype in layout.columns.items()
    ]
    if not layout.updatable:
        return rows.selectExpr(*cast_exprs)
    flagged_df = rows.withColumn(
        _TOMBSTONE_COLUMN, F.lit(False) if remove is None else remove
    )
    return flagged_df.selectExpr(*cast_exprs, _TOMBSTONE_COLUMN)


def _rename_leading_columns(rows: DataFrame, layout: Layout) -> DataFrame:
    """Rename the leading columns by position to match the layout."""
    return rows.toDF(*layout.columns, *rows.columns[len(layout.columns) :])
