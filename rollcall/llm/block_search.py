"""Exact top-k inner product search with block-max pruning.

Follows Mallia, Suel and Tonellotto (2024), treating each (dimension, sign) pair as a term.
Documents are sorted by id and split into small blocks, each storing the maximum of every term. The
query-weighted sum of these maxima is an upper bound on the block's scores. Each query visits blocks
in descending order of upper bound, scores them from the forward index, and stops once a bound falls
below its k-th best score.

Id ranges are hash-partitioned into document shards and query groups, both of bounded size. Each
task searches one shard for one group, and only each query's top k per shard are shuffled.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.batches import arrow_schema, to_record_batch
from rollcall.llm.ragged import Ragged
from rollcall.workspace import materialize_measured

_HITS_SCHEMA = "query_id long, vec_id long, score long"
# Inner products fit in 64 bits when both vectors' squared norms are below this limit.
_MAX_SQUARED_NORM = float(2**62)
_RANGES_PER_PARTITION = 64
_QUERY_BATCH_SIZE = 64
_BLOCKS_PER_STEP = 16


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each x in ``embedding`` to ``floor(scale * x)``; return ``vec_id`` and ``vector``.

    Rows are dropped if the id, the vector or any component is null, if a component isn't
    finite, or if the norm is so large that a score could overflow.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    scaled_df = embeddings.select(F.col("vec_id").cast("long"), scaled.alias("vector"))
    # The filter also drops null and NaN components: null propagates, and Spark sorts NaN highest.
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
    valid_df = scaled_df.where(
        F.isnotnull("vec_id") & (squared_norm < _MAX_SQUARED_NORM)
    )
    return valid_df.withColumn("vector", F.transform("vector", lambda x: F.floor(x)))


def top_inner_products(
    queries: DataFrame,
    documents: DataFrame,
    k: int = 5,
    block_size: int = 16,
    shard_rows: int = 65_536,
    group_rows: int = 65_536,
) -> DataFrame:
    """Return each query's top ``k`` documents as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs use the output format of `quantize`, and either may be empty. Self-matches are
    excluded, ties go to the lower id, and a query with fewer than ``k`` candidates returns them
    all. Rows are deduplicated by id, keeping the maximum vector. Shorter vectors are zero-padded.
    """
    if min(k, block_size, shard_rows, group_rows) < 1:
        raise ValueError("k and all sizes must be positive")
    documents, num_shards = _assign_partitions(documents, "shard", shard_rows)
    queries, num_groups = _assign_partitions(queries, "group", group_rows)
    schema = arrow_schema(_HITS_SCHEMA)

    def search_shard(shard: pa.Table, group: pa.Table) -> pa.Table:
        if not (shard.num_rows and group.num_rows):
            return schema.empty_table()
        index = BlockIndex(
            shard["vec_id"].to_numpy(), _to_matrix(shard["vector"]), block_size
        )
        ids = group["vec_id"].to_numpy()
        vectors = _to_matrix(group["vector"], index.width)
        batches = (
            slice(i, i + _QUERY_BATCH_SIZE)
            for i in range(0, len(ids), _QUERY_BATCH_SIZE)
        )
        results = (
            index.search(ids[batch], vectors[batch, : index.width], k)
            for batch in batches
        )
        return pa.Table.from_batches(
            [to_record_batch(hits, schema) for hits in results]
        )

    grouped_docs = documents.withColumn(
        "group", _explode_partition_ids(num_groups)
    ).groupBy("shard", "group")
    grouped_queries = queries.withColumn(
        "shard", _explode_partition_ids(num_shards)
    ).groupBy("shard", "group")
    hits_df = grouped_docs.cogroup(grouped_queries).applyInArrow(
        search_shard, _HITS_SCHEMA
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked_df = hits_df.withColumn("rank", F.row_number().over(rank_window))
    return ranked_df.where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


class BlockIndex:
    """Per-block forward index and term maxima for one shard, with a ``blocks_scored`` counter."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_size: int):
        order = np.argsort(ids)
        self.ids = ids[order]
        self.width = vectors.shape[1]
        self.blocks_scored = 0
        # Pad the last block by repeating its last row. Padding rows are never returned.
        padded_order = np.pad(order, (0, -len(order) % block_size), mode="edge")
        forward_index = vectors[padded_order].reshape(-1, block_size, self.width)
        self._term_maxima = np.hstack(
            [forward_index.max(axis=1), (-forward_index).max(axis=1)]
        )
        self._largest = np.abs(vectors).max(axis=0).astype(float)
        self._forward = {np.int64: forward_index}

    def search(
        self, query_ids: np.ndarray, vectors: np.ndarray, k: int
    ) -> list[np.ndarray]:
        """Return ``query_id``, ``vec_id`` and ``score`` arrays for each query's top k hits."""
        # Use the narrowest dtype that represents every sum exactly.
        max_magnitude = max(
            (np.abs(vectors) @ self._largest).max(), self._largest.max()
        )
        dtype = (
            np.float32
            if max_magnitude < 2**24
            else np.float64 if max_magnitude < 2**52 else object
        )
        if dtype not in self._forward:
            self._forward[dtype] = self._forward[np.int64].astype(dtype)
        forward_index = self._forward[dtype]
        weights = vectors.astype(dtype)
        term_weights = np.hstack([np.maximum(weights, 0), np.maximum(-weights, 0)])
        upper_bounds = term_weights @ self._term_maxima.astype(dtype).T
        order = np.argsort(-upper_bounds, axis=1)

        top_scores = np.full((len(weights), k), -np.inf, dtype)
        top_rows = np.full((len(weights), k), len(self.ids))
        active = np.arange(len(weights))
        for start in range(0, len(forward_index), _BLOCKS_PER_STEP):
            # Also score blocks that can only tie, since they may contain a lower id.
            active = active[
                upper_bounds[active, order[active, start]] >= top_scores[active, -1]
            ]
            if not len(active):
                break
            blocks = order[active, start : start + _BLOCKS_PER_STEP]
            self.blocks_scored += blocks.size
            doc_vectors = forward_index[blocks].reshape(len(active), -1, self.width)
            scores = (doc_vectors @ weights[active, :, None])[:, :, 0]
            needs_merge = (scores >= top_scores[active, -1:]).any(axis=1)
            self._keep_best(
                top_scores,
                top_rows,
                query_ids,
                active[needs_merge],
                blocks[needs_merge],
                scores[needs_merge],
            )
        query_idx, rank_idx = np.nonzero(top_scores > -np.inf)
        hit_ids = self.ids[top_rows[query_idx, rank_idx]]
        return [
            query_ids[query_idx],
            hit_ids,
            top_scores[query_idx, rank_idx].astype(np.int64),
        ]

    def _keep_best(
        self, top_scores, top_rows, query_ids, query_idx, blocks, scores
    ) -> None:
        """Merge the ``scores`` from ``blocks`` into the selected queries' top k, in place."""
        block_size = scores.shape[1] // blocks.shape[1]
        rows = (blocks[:, :, None] * block_size + np.arange(block_size)).reshape(
            scores.shape
        )
        is_self_match = self.ids.take(rows, mode="clip") == query_ids[query_idx, None]
        scores[is_self_match | (rows >= len(self.ids))] = -np.inf
        scores = np.hstack([top_scores[query_idx], scores])
        rows = np.hstack([top_rows[query_idx], rows])
        top_k_idx = np.lexsort((rows, -scores))[:, : top_scores.shape[1]]
        top_scores[query_idx] = np.take_along_axis(scores, top_k_idx, axis=1)
        top_rows[query_idx] = np.take_along_axis(rows, top_k_idx, axis=1)


def _assign_partitions(
    vectors: DataFrame, partition_col: str, max_rows: int
) -> tuple[DataFrame, int]:
    deduplicated_df = vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    df, metrics = materialize_measured(deduplicated_df)
    range_size = ceil(max_rows / _RANGES_PER_PARTITION)
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism,
        metrics["rows"] // (4 * range_size),
    )
    num_partitions = max(ceil(metrics["rows"] / max_rows), parallelism, 1)
    partition_id = F.expr(
        f"int(pmod(xxhash64(vec_id div {range_size}), {num_partitions}))"
    )
    return df.withColumn(partition_col, partition_id), num_partitions


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _to_matrix(column: pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    vectors = Ragged.from_lists(column)
    return vectors.to_matrix(vectors.sizes().max(initial=min_width))
