"""Look up corpus-wide counts for each document's n-grams.

Documents are hash-partitioned into blocks of a few megabytes. Each block pre-aggregates its n-grams
and sends each distinct one to its hash bucket, so even an n-gram found in every document is
shuffled only once per block. Each bucket sums its counts and returns the totals to each block in
request order. Each request or response between a block and a bucket is packed into one row. Blocks
and buckets grow in number with the corpus, not in size, and nothing is broadcast.
"""

from collections.abc import Callable, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.batches import arrow_schema, to_record_batch
from rollcall.llm.ragged import Ragged, to_contiguous_array

BLOCK_BYTES_SETTING = "spark.rollcall.textBlockBytes"
DEFAULT_BLOCK_BYTES = 3 << 20
_MIN_BLOCK_BYTES = 1 << 17
_BYTES_PER_ROW = 64
_BLOCKS_PER_BUCKET = 2
# A hash's high 24 bits select its bucket. The low 40 are its key among the million others there,
# so about one n-gram in a million collides with another and shares its count.
_KEY_BYTES = 5
_KEY_BITS = np.uint64(8 * _KEY_BYTES)
# Counts take one byte. This sentinel means the count is next in the eight-byte overflow list.
_OVERFLOW_MARKER = 255
_COUNT_REQUEST_SCHEMA = "block int, bucket int, keys binary, small binary, large binary"
_COUNT_RESPONSE_SCHEMA = "block int, bucket int, small binary, large binary"


def get_block_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES)))


def row_bytes() -> Column:
    """Estimate a row's size as the byte length of ``text`` plus a fixed overhead."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _BYTES_PER_ROW


def block_count(docs: DataFrame, total_bytes: int | None = None) -> int:
    """Return the number of blocks needed for the texts; small corpora get up to one per core.

    The texts are scanned only if ``total_bytes``, the sum of their `row_bytes`, isn't given.
    """
    spark = docs.sparkSession
    if total_bytes is None:
        total_bytes = docs.agg(F.sum(row_bytes())).first()[0] or 0
    parallelism = min(
        spark.sparkContext.defaultParallelism, total_bytes // _MIN_BLOCK_BYTES
    )
    return max(ceil(total_bytes / get_block_bytes(spark)), parallelism, 1)


def with_corpus_counts(
    df: DataFrame,
    partition_key: Column,
    num_blocks: int,
    count_fn: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    finalize_fn: Callable[[pa.Table, np.ndarray], Sequence],
    ddl: str,
) -> DataFrame:
    """Apply ``finalize_fn`` to each block of rows and the corpus-wide counts of its n-grams.

    ``count_fn`` returns a block's distinct hashes in ascending order and a matrix with one row of
    counts per hash. ``finalize_fn`` receives that matrix, flattened and summed over all blocks, and
    returns the output columns. The block ID is in ``block`` and depends only on ``partition_key``.
    """
    num_buckets = ceil(num_blocks / _BLOCKS_PER_BUCKET)
    request_schema, response_schema, output_schema = map(
        arrow_schema, (_COUNT_REQUEST_SCHEMA, _COUNT_RESPONSE_SCHEMA, ddl)
    )

    def build_requests(block: pa.Table) -> pa.Table:
        columns = _build_count_requests(
            block["block"][0].as_py(), *count_fn(block), num_buckets
        )
        return pa.table(to_record_batch(columns, request_schema))

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        return pa.table(to_record_batch(_aggregate_counts(bucket), response_schema))

    def finalize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        return pa.table(
            to_record_batch(
                finalize_fn(block, _unpack_counts(responses.sort_by("bucket"))),
                output_schema,
            )
        )

    block_id = F.pmod(F.xxhash64(partition_key), F.lit(num_blocks)).cast("int")
    requests = (
        df.withColumn("block", block_id)
        .groupBy("block")
        .applyInArrow(build_requests, _COUNT_REQUEST_SCHEMA)
    )
    totals = requests.groupBy("bucket").applyInArrow(
        aggregate_bucket, _COUNT_RESPONSE_SCHEMA
    )
    # Both groupings of the input reuse the same exchange, which Spark writes once and reads twice.
    cogrouped = (
        df.withColumn("block", block_id)
        .groupBy("block")
        .cogroup(totals.groupBy("block"))
    )
    return cogrouped.applyInArrow(finalize_block, ddl)


def _build_count_requests(
    block_id: int, hashes: np.ndarray, counts: np.ndarray, num_buckets: int
) -> list:
    bucket_ids = (hashes >> _KEY_BITS) * np.uint64(num_buckets) >> (
        np.uint64(64) - _KEY_BITS
    )
    bucket_ids = bucket_ids.astype(np.int32)
    starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    offsets = np.append(starts, len(hashes))
    low_bytes = (
        hashes.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES]
    )
    keys = Ragged(low_bytes.ravel(), offsets * _KEY_BYTES).to_bytes()
    return [
        np.full(len(starts), block_id),
        bucket_ids[starts],
        keys,
        *_pack_counts(counts, offsets),
    ]


def _aggregate_counts(requests: pa.Table) -> list:
    packed = Ragged.from_bytes(requests["keys"])
    keys = np.zeros((len(packed.values) // _KEY_BYTES, 8), np.uint8)
    keys[:, :_KEY_BYTES] = packed.values.reshape(-1, _KEY_BYTES)
    _, key_idx = np.unique(keys.view("<u8").ravel(), return_inverse=True)
    counts = _unpack_counts(requests).reshape(len(key_idx), -1)
    for column in counts.T:
        column[:] = np.bincount(key_idx, column)[key_idx]
    id_columns = [
        to_contiguous_array(requests["block"]),
        to_contiguous_array(requests["bucket"]),
    ]
    return [*id_columns, *_pack_counts(counts, packed.offsets // _KEY_BYTES)]


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    exact = Ragged(counts.astype("<i8", copy=False).ravel(), offsets * counts.shape[1])
    capped = Ragged(
        np.minimum(exact.values, _OVERFLOW_MARKER).astype(np.uint8), exact.offsets
    )
    return capped.to_bytes(), exact.where(capped.values == _OVERFLOW_MARKER).to_bytes()


def _unpack_counts(table: pa.Table) -> np.ndarray:
    if not table.num_rows:
        return np.zeros(0, np.int64)
    counts = Ragged.from_bytes(table["small"]).values.astype(np.int64)
    counts[counts == _OVERFLOW_MARKER] = Ragged.from_bytes(table["large"]).values.view(
        "<i8"
    )
    return counts
