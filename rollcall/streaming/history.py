"""Track per-key state across micro-batches.

Jobs that detect duplicates need state for every key ever seen. Joining each batch to a table of
past keys would scan the full history every time. ``dropDuplicates`` and Python stateful functions
would send all rows of a hot key to one task. A streaming aggregation avoids both: it partially
aggregates before the shuffle and accesses state only for the keys in the batch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall.sources.segments import batch_number
from rollcall.streaming.runner import BatchHandler, Run, start_summarized


def with_key_history(
    stream: DataFrame, keys: Sequence[str], **running_aggs: Column
) -> DataFrame:
    """Union each batch with one row per key in it, holding a cumulative ``history`` struct.

    The struct contains the key's row count (``rows``) and ``running_aggs`` over all batches so far.
    Input rows have a null ``history``.
    """
    return stream.unionByName(
        aggregate_key_history(stream, keys, **running_aggs), allowMissingColumns=True
    )


def aggregate_key_history(
    stream: DataFrame, keys: Sequence[str], **running_aggs: Column
) -> DataFrame:
    """Return only the per-key aggregate rows that `with_key_history` adds."""
    agg_exprs = (aggregate.alias(name) for name, aggregate in running_aggs.items())
    return stream.groupBy(*keys).agg(
        F.struct(F.count("*").alias("rows"), *agg_exprs).alias("history")
    )


def shuffle_for_reuse(stream: DataFrame) -> DataFrame:
    """Repartition narrow, distinct rows so both branches of the history union reuse one shuffle.

    Otherwise each branch would read and parse the payloads separately. Hashing on every column
    prevents column pruning from producing a different exchange for each branch.
    """
    return stream.repartition(*stream.columns)


def is_batch_row() -> Column:
    """Return a predicate that is true for input rows and false for added history rows."""
    return F.col("history").isNull()


def aggregate_per_key(
    batch: DataFrame, keys: Sequence[str], **batch_aggs: Column
) -> DataFrame:
    """Return one row per key with ``history``, ``batch_rows``, ``is_new`` and ``batch_aggs``."""
    return (
        batch.groupBy(*keys)
        .agg(
            F.max("history").alias("history"),
            F.count_if(is_batch_row()).alias("batch_rows"),
            *(aggregate.alias(name) for name, aggregate in batch_aggs.items()),
        )
        .withColumn("is_new", F.col("batch_rows") == F.col("history.rows"))
    )


def start_first_occurrence_stream(
    stream: DataFrame, keys: Sequence[str], handler: BatchHandler, run: Run
) -> StreamingQuery:
    """Attribute every row to its key's first occurrence, defined as the minimum ``sighting``.

    ``sighting`` is a struct that distinguishes rows with the same key. ``handler`` receives
    additive deltas: the keys, the affected ``sighting``, and the changes in its ``key_count`` and
    ``row_count``. If an earlier occurrence arrives late, the previous counts are retracted and
    reassigned to it, so the result is independent of arrival order.

    An in-order batch accesses state only for its own keys. An out-of-order batch, such as a
    backfill, looks up superseded occurrences in Spark's state store as of the previous batch.
    """
    supersedes_first = F.col("leads") & ~F.col("is_new")

    def summarize_batch(batch: DataFrame) -> DataFrame:
        return aggregate_per_key(batch, keys, batch_first=F.min("sighting")).select(
            *keys,
            "is_new",
            "batch_rows",
            (F.col("history.rows") - F.col("batch_rows")).alias("earlier_rows"),
            F.col("history.first").alias("sighting"),
            (F.col("history.first") == F.col("batch_first")).alias("leads"),
        )

    def emit_deltas(summary: DataFrame, metrics: dict, batch_id: str) -> None:
        reassigned_rows = F.when(F.col("leads"), F.col("earlier_rows")).otherwise(0)
        deltas = summary.select(
            *keys,
            "sighting",
            F.col("leads").cast("int").alias("key_count"),
            (F.col("batch_rows") + reassigned_rows).alias("row_count"),
        )
        if metrics["overtaken"]:
            previous_state = _read_previous_state(run, batch_id)
            deltas = deltas.unionByName(
                _build_retractions(
                    previous_state, summary.where(supersedes_first), keys
                )
            )
        handler(deltas, batch_id)

    history_stream = with_key_history(stream, keys, first=F.min("sighting"))
    return start_summarized(
        history_stream,
        summarize_batch,
        emit_deltas,
        run,
        overtaken=F.count_if(supersedes_first),
    )


def _read_previous_state(run: Run, batch_id: str) -> DataFrame:
    """Read each ``key`` and its minimum ``sighting`` from the previous batch's state."""
    reader = run.checkpoint.spark.read.option("batchId", batch_number(batch_id) - 1)
    state = reader.load(run.checkpoint.path, "statestore")
    return state.select("key", F.col("value.min").alias("sighting"))


def _build_retractions(
    previous_state: DataFrame, superseding: DataFrame, keys: Sequence[str]
) -> DataFrame:
    affected_keys = superseding.select(F.struct(*keys).alias("key"), "earlier_rows")
    return affected_keys.join(previous_state, "key").select(
        "key.*",
        "sighting",
        F.lit(-1).alias("key_count"),
        (-F.col("earlier_rows")).alias("row_count"),
    )
