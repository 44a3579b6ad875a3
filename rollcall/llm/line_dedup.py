"""Cross-document line deduplication using a tiered, LSM-style index of line hashes.

The index consists of a few sorted runs. Each batch of documents is anti-joined against them with a
sort-merge join, and its new hashes are written as a new run. When a level reaches ``fan_in`` runs,
they are compacted into one run at the next level, so each batch is joined to a logarithmic number
of runs. All runs share the same bucketing and sort order, so only the batch is shuffled. The
implementation uses only the DataFrame API.

Text is split on ``\\n``; null or empty text counts as one empty line. A line's deduplication key is
the line with ASCII whitespace trimmed and A-Z lowercased. Keys are compared by a 128-bit hash.
"""

import uuid
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.batches import temp_column_name, whole_text
from rollcall.llm.words import WHITE_SPACE
from rollcall.operators.skew import HotKeys, get_split_count, get_hot_key_threshold
from rollcall.session import session_settings, get_shuffle_partitions
from rollcall.sources.files import read_bucketed, write_bucketed
from rollcall.sources.folders import Folder
from rollcall.workspace import materialize, materialize_measured, temporary_workspace

_INDEX_SCHEMA = "line_hash binary, doc_id long"
_MIN_HOT_KEY_ROWS = 500
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Lets the planner use the existing sort order of a run's files instead of sorting them again.
SORTED_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


@dataclass(frozen=True)
class Run:
    name: str
    level: int


class LineIndex:
    """Persistent index mapping each line hash to the ``doc_id`` that retains the line.

    Each batch is committed by writing a numbered manifest of the runs, so a crash leaves the index
    unchanged. Adding a batch is idempotent. ``buckets`` is fixed when the index is first used.
    """

    def __init__(self, folder: Folder, fan_in: int = 3, buckets: int | None = None):
        if fan_in < 2:
            raise ValueError("a compaction must merge at least two runs")
        self.folder, self.fan_in = folder, fan_in
        requested_buckets = buckets or get_shuffle_partitions(folder.spark)
        self.buckets = folder.decide_once("buckets.json", lambda: requested_buckets)
        latest = next(folder.names_descending("runs-*.json"), None)
        manifest = folder.read_note(latest) if latest else {"batches": 0, "runs": []}
        self.batches = manifest["batches"]
        self.runs = {Run(**run): self._open(run["name"]) for run in manifest["runs"]}

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return the hashes not yet in the index, each with its highest ``doc_id``."""
        batch = self._by_hash(lines)
        for run in self.runs.values():
            batch = batch.join(run.hint("merge"), "line_hash", "left_anti")
        return batch

    def add(self, lines: DataFrame) -> None:
        """Index a batch of `hash_lines` output and compact any level that becomes full."""
        runs = self.runs | self._write(self.unseen(lines), level=0)
        level = 0
        while (
            len(level_runs := [run for run in runs if run.level == level])
            >= self.fan_in
        ):
            level += 1
            merged = reduce(DataFrame.union, [runs.pop(run) for run in level_runs])
            runs |= self._write(merged.repartition(self.buckets, "line_hash"), level)
        manifest = {"batches": self.batches + 1, "runs": [asdict(run) for run in runs]}
        self.folder.write_note(f"runs-{manifest['batches']:012d}.json", manifest)
        self.batches, self.runs = manifest["batches"], runs

    def entries(self, lines: DataFrame | None = None) -> DataFrame:
        """Return index entries, optionally filtered to the hashes in ``lines`` by a merge join."""
        runs = list(self.runs.values())
        if lines is not None:
            hashes = self._by_hash(lines)
            runs = [
                run.hint("merge").join(hashes, "line_hash", "left_semi") for run in runs
            ]
        return reduce(DataFrame.union, runs)

    def _by_hash(self, lines: DataFrame) -> DataFrame:
        batch = lines.groupBy("line_hash").agg(F.max("doc_id").alias("doc_id"))
        is_copartitioned = self.runs and self.buckets == get_shuffle_partitions(
            self.folder.spark
        )
        return (
            batch if is_copartitioned else batch.repartition(self.buckets, "line_hash")
        )

    def _write(self, entries: DataFrame, level: int) -> dict[Run, DataFrame]:
        run = Run(f"level{level}-{uuid.uuid4().hex}", level)
        with session_settings(self.folder.spark, SORTED_SCAN_CONF):
            return {
                run: write_bucketed(
                    entries, self.folder / run.name, "line_hash", self.buckets
                )
            }

    def _open(self, name: str) -> DataFrame:
        return read_bucketed(
            self.folder / name, _INDEX_SCHEMA, "line_hash", self.buckets
        )


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_docs: int = 3,
    batches: int = 4,
    fan_in: int = 3,
) -> DataFrame:
    """Deduplicate lines in ``text`` and add ``n_lines`` (the original count) and ``n_dropped``.

    A line whose key has at least ``min_chars`` code points and appears in at least ``min_docs``
    documents is retained only in the document with the highest ID. Documents are indexed in
    ``batches`` descending ID ranges; the number of batches does not affect the result.

    All rows are preserved, and null text becomes an empty string. Rows with the same ID count as
    one document. Rows with a null ID are excluded from deduplication. Other columns pass through
    unless they share a name with an output column. Empty input produces an empty result.
    """
    with temporary_workspace(docs.sparkSession) as scratch:
        lines = materialize(hash_lines(docs, min_chars), scratch)
        index = LineIndex(scratch / "index", fan_in)
        for batch_filter in _descending_ranges(lines, batches):
            index.add(lines.where(batch_filter))
        duplicates, metrics = materialize_measured(
            _find_duplicate_lines(lines, index.entries()), scratch
        )
        other_doc_counts = duplicates.groupBy("line_hash").agg(
            F.count_distinct("doc_id").alias("others")
        )
        frequent_hashes = other_doc_counts.where(F.col("others") + 1 >= min_docs)
        # A few lines dominate the duplicates, so a key is hot above a fraction of a task's rows.
        threshold = min(
            max(metrics["rows"] // get_split_count(duplicates), _MIN_HOT_KEY_ROWS),
            get_hot_key_threshold(duplicates),
        )
        hot_keys = HotKeys.find(duplicates, ["line_hash"], metrics["rows"], threshold)
        return _remove_lines(
            docs, hot_keys.join(duplicates, frequent_hashes, ["doc_id"], "left_semi")
        )


def drop_seen_lines(
    batch: DataFrame, index: LineIndex, min_chars: int = 20
) -> DataFrame:
    """Add a batch to a persistent index and drop the lines retained by another document.

    A line is retained in the first batch that contains it, in the document with the highest ID.
    Output columns and edge cases match `drop_repeated_lines`. Replaying a batch drops the same
    lines, so this is safe to use in ``foreachBatch``.
    """
    with temporary_workspace(batch.sparkSession) as scratch:
        lines = materialize(hash_lines(batch, min_chars), scratch)
        index.add(lines)
        with session_settings(batch.sparkSession, SORTED_SCAN_CONF):
            return _remove_lines(
                batch, _find_duplicate_lines(lines, index.entries(lines))
            )


def hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Hash each line whose key has at least ``min_chars`` code points.

    The result has ``doc_id``, ``text_hash``, ``line_number`` and ``line_hash`` columns.
    """
    texts = docs.where(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"), whole_text()
    )
    lines = texts.withColumn("text_hash", F.xxhash64("text")).select(
        "doc_id",
        "text_hash",
        F.posexplode(F.split("text", "\n")).alias("line_number", "line"),
    )
    line = F.col("line")
    trimmed = lines.withColumn("line", F.btrim(line, F.lit(WHITE_SPACE)))
    # `lower` is much faster than `translate`, but it would also change non-ASCII letters.
    key = F.when(F.length(line) == F.octet_length(line), F.lower(line))
    key = key.otherwise(F.translate(line, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()))
    eligible_lines = trimmed.where(F.length(line) >= min_chars)
    return eligible_lines.withColumn("line_hash", F.unhex(F.md5(key))).drop("line")


def _find_duplicate_lines(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Return lines retained by another document. Having ``doc_id`` in the join key avoids skew."""
    return lines.join(entries, ["line_hash", "doc_id"], "left_anti")


def _descending_ranges(lines: DataFrame, num_ranges: int) -> list[Column]:
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    bounds = (
        lines.agg(F.percentile_approx("doc_id", quantiles, 1000)).first()[0]
        if quantiles
        else None
    )
    doc_id = F.col("doc_id")
    upper_bound_filter = F.lit(True)
    filters = []
    for bound in sorted(set(bounds or []), reverse=True):
        filters.append(upper_bound_filter & (doc_id > bound))
        upper_bound_filter = doc_id <= bound
    return [*filters, upper_bound_filter]


def _remove_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    doc_id_col, text_hash_col, indices_col, lines_col = (
        temp_column_name() for _ in range(4)
    )
    drops_by_doc = lines_to_drop.groupBy("doc_id", "text_hash").agg(
        F.collect_set("line_number").alias("numbers")
    )
    drops_by_doc = materialize(drops_by_doc).toDF(
        doc_id_col, text_hash_col, indices_col
    )
    join_condition = (F.col("doc_id") == F.col(doc_id_col)) & (
        F.xxhash64(whole_text()) == F.col(text_hash_col)
    )
    split_docs = docs.join(drops_by_doc, join_condition, "left").withColumn(
        lines_col, F.split(whole_text(), "\n")
    )
    drop_indices = F.coalesce(indices_col, F.array().cast("array<int>"))
    keep_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), drop_indices
    )
    output_columns = {
        "text": F.array_join(
            F.transform(keep_indices, lambda i: F.col(lines_col)[i]), "\n"
        ),
        "n_lines": F.size(lines_col).cast("long"),
        "n_dropped": F.size(drop_indices).cast("long"),
    }
    return split_docs.withColumns(output_columns).drop(
        doc_id_col, text_hash_col, indices_col, lines_col
    )
