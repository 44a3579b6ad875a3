"""Index of a corpus's distinct texts as hash sets, sorted rarest first, for Jaccard joins."""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.batches import map_slices, whole_text
from rollcall.llm.ragged import Ragged, to_contiguous_array, sizes_to_offsets
from rollcall.llm.tally import (
    get_block_bytes,
    block_count,
    row_bytes,
    with_corpus_counts,
)
from rollcall.operators.skew import skew_aware_join
from rollcall.session import get_shuffle_partitions
from rollcall.sources.folders import Folder
from rollcall.workspace import materialize_measured

_TEXTS_SCHEMA = "doc_id long, digest binary, text string"
_SETS_SCHEMA = "text_id long, doc_id long, digest binary, size long, shared array<long>, parities array<long>"
PARITY_WORDS = 16
_SLICE_BYTES = 16 << 20
# Maximum number of text digests to broadcast, which takes tens of megabytes.
_MAX_SKEWED_TEXTS = 200_000
# Approximate maximum number of sets per tile side when comparing sets that share an element.
_TILE_SETS = 1024


def text_digest() -> Column:
    return F.unhex(F.sha2(whole_text(), 256)).alias("digest")


@dataclass(frozen=True)
class SetIndex:
    """Prefix-filter index for set similarity joins at a Jaccard threshold of ``percent``.

    ``sets`` has one row per distinct text: ``text_id``, minimum ``doc_id``, ``digest``, ``size``.
    Elements unique to one text sort first by rarity and can never match, so ``shared`` stores only
    the remaining elements. It is empty if there are too few of them to reach ``percent``.
    Each bit of ``parities`` is set if an odd number of shared elements hash to that bit.
    ``documents`` holds the ``doc_id`` and ``digest`` of every input row.
    """

    sets: DataFrame
    documents: DataFrame
    percent: int
    document_count: int
    text_count: int
    prefix_count: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        extract_sets: Callable[[pa.Array], Ragged],
        percent: int,
        workspace: Folder | None = None,
    ) -> "SetIndex":
        if not 0 < percent <= 100:
            raise ValueError("the least likeness must be from 1 to 100 percent")

        def count_elements(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            sets = extract_sets(
                to_contiguous_array(_deduplicate_by_digest(block)["text"])
            )
            elements, doc_freqs = np.unique(sets.values, return_counts=True)
            return elements, doc_freqs[:, None]

        def encode_sets(block: pa.Table, doc_freqs: np.ndarray) -> list:
            texts = _deduplicate_by_digest(block)
            sets = extract_sets(to_contiguous_array(texts["text"]))
            ids = (block["block"][0].as_py() << 32) + np.arange(len(sets))
            doc_keys = [
                to_contiguous_array(texts["doc_id"]),
                to_contiguous_array(texts["digest"]),
            ]
            shared = _encode_rarity(sets, doc_freqs, percent)
            return [
                ids,
                *doc_keys,
                sets.sizes(),
                shared.to_lists(),
                _parity_bitmaps(shared).to_lists(),
            ]

        rows = docs.select(F.col("doc_id").cast("long"), text_digest(), whole_text())
        doc_sizes = rows.select("doc_id", "digest", row_bytes().alias("bytes"))
        doc_sizes, corpus_metrics = materialize_measured(
            doc_sizes, bytes=F.sum("bytes")
        )
        # Duplicates all hash to the same block, so drop most of them before the shuffle.
        rows = drop_skewed_duplicates(rows, doc_sizes, workspace)
        deduped = map_slices(
            rows,
            lambda batch: _deduplicate_by_digest(batch).columns,
            _TEXTS_SCHEMA,
            _SLICE_BYTES,
        )
        num_blocks = block_count(docs, corpus_metrics["bytes"] or 0)
        encoded = with_corpus_counts(
            deduped,
            F.col("digest"),
            num_blocks,
            count_elements,
            encode_sets,
            _SETS_SCHEMA,
        )
        sets, set_metrics = materialize_measured(
            encoded, workspace, prefixes=F.sum(_prefix_size(percent))
        )
        counts = (
            corpus_metrics["rows"],
            set_metrics["rows"],
            set_metrics["prefixes"] or 0,
        )
        return cls(sets, doc_sizes.drop("bytes"), percent, *counts)

    def prefixes(self) -> DataFrame:
        """Return each set's rarest elements, enough that any two similar sets must share one."""
        return self._linkable().select(
            "text_id",
            "size",
            F.size("shared").alias("shared_size"),
            F.slice("shared", 1, _prefix_size(self.percent)).alias("prefix"),
        )

    def sketches(self) -> DataFrame:
        return self._linkable().select(
            "text_id", "parities", F.size("shared").alias("shared_size")
        )

    def with_sets(self, pairs: DataFrame, pair_count: int) -> DataFrame:
        """Add ``size_a``, ``shared_a``, ``size_b`` and ``shared_b`` for texts ``a`` and ``b``."""
        sets = self._linkable().select("text_id", "size", "shared")
        for side, other in ("ab", "ba"):
            side_sets = sets.toDF(side, f"size_{side}", f"shared_{side}")
            pairs = skew_aware_join(
                pairs, side_sets, [side], [other], row_count=pair_count
            )
        return pairs

    def as_documents(self, links: DataFrame) -> DataFrame:
        """Map linked texts to their minimum doc IDs, as ``doc_a <= doc_b`` with ``jaccard``."""
        ids = self.sets.select("text_id", "doc_id")
        for side, other in ("ab", "ba"):
            links = skew_aware_join(
                links, ids.toDF(side, f"doc_{side}"), [side], [other]
            )
        ordered_ids = F.least("doc_a", "doc_b").alias("doc_a"), F.greatest(
            "doc_a", "doc_b"
        ).alias("doc_b")
        return links.select(*ordered_ids, "jaccard")

    def members(self) -> DataFrame:
        """Map each ``doc_id`` to its ``representative``, the minimum ID with the same text.

        A document with an empty set is its own representative.
        """
        texts = self.sets.select("digest", "size", F.col("doc_id").alias("least"))
        representative = F.when(F.col("size") > 0, F.col("least")).otherwise(
            F.col("doc_id")
        )
        return self.per_document(texts).select(
            "doc_id", representative.alias("representative")
        )

    def per_document(self, texts: DataFrame) -> DataFrame:
        """Join each document's ``doc_id`` to its row in ``texts`` on ``digest``."""
        docs = self.documents
        return skew_aware_join(
            docs, texts, ["digest"], ["doc_id"], row_count=self.document_count
        )

    def _linkable(self) -> DataFrame:
        return self.sets.where(F.size("shared") > 0)


def drop_skewed_duplicates(
    rows: DataFrame, doc_sizes: DataFrame, workspace: Folder | None = None
) -> DataFrame:
    """For texts whose duplicates would fill a block, keep only rows with the minimum ``doc_id``.

    ``doc_sizes`` holds each row's ``doc_id``, ``digest`` and ``bytes``. Less skewed texts, and any
    beyond the broadcast limit, are left to be deduplicated within their block.
    """
    duplicate_bytes = (F.sum("bytes") - F.max("bytes")).alias("copied")
    texts = doc_sizes.groupBy("digest").agg(
        F.min("doc_id").alias("least"), duplicate_bytes
    )
    skewed = texts.where(F.col("copied") > get_block_bytes(rows.sparkSession))
    top_skewed = skewed.orderBy(F.desc("copied"), "digest").limit(_MAX_SKEWED_TEXTS)
    top_skewed, metrics = materialize_measured(top_skewed, workspace)
    if not metrics["rows"]:
        return rows
    keep_row = F.isnull("copied") | F.col("doc_id").eqNullSafe(F.col("least"))
    return (
        rows.join(F.broadcast(top_skewed), "digest", "left")
        .where(keep_row)
        .select(rows.columns)
    )


def build_postings(prefixes: DataFrame) -> DataFrame:
    """Return one row per prefix ``element``; ``rest`` counts the set's elements from it onward."""
    exploded = prefixes.select("*", F.posexplode("prefix").alias("place", "element"))
    remaining = F.col("shared_size").cast("long") - F.col("place")
    return exploded.withColumn("rest", remaining).drop("prefix", "shared_size", "place")


def tiled_join(probes: DataFrame, postings: DataFrame, keys: list[str]) -> DataFrame:
    """Join postings as structs ``a`` and ``b``, tiling hot keys to spread them across tasks.

    Both inputs must carry approximate per-key row counts in ``probers`` and ``holders``.
    """
    # A small side is cheap to replicate, so the other side is split into smaller tiles.
    tile_size = F.least(
        F.least("probers", "holders") + ceil(_TILE_SETS / 16), F.lit(_TILE_SETS)
    )
    grid_rows = F.ceil(F.col("probers") / tile_size)
    grid_cols = F.ceil(F.col("holders") / tile_size)

    def assign_tiles(
        df: DataFrame, alias: str, num_salts: Column, num_replicas: Column
    ) -> DataFrame:
        salt = F.pmod(F.xxhash64("text_id"), num_salts)
        replica = F.explode(F.sequence(F.lit(0).cast("long"), num_replicas - 1))
        return df.select(*keys, F.struct("*").alias(alias), salt, replica)

    left = assign_tiles(probes, "a", grid_rows, grid_cols).toDF(
        *keys, "a", "row", "column"
    )
    right = assign_tiles(postings, "b", grid_cols, grid_rows).toDF(
        *keys, "b", "column", "row"
    )
    # Input size understates this join's cost, so stop Spark from broadcasting or coalescing tiles.
    join_keys = [*keys, "row", "column"]
    num_partitions = get_shuffle_partitions(postings.sparkSession)
    return (
        left.repartition(num_partitions, *join_keys)
        .hint("merge")
        .join(right.repartition(num_partitions, *join_keys), join_keys)
    )


def _prefix_size(percent: int) -> Column:
    min_overlap = F.expr(f"(size * {percent:d} + 99) div 100")
    size = F.size("shared") - min_overlap + 1
    return F.when(F.size("shared") > 0, size).otherwise(0).cast("int")


def _deduplicate_by_digest(
    rows: pa.Table | pa.RecordBatch,
) -> pa.Table | pa.RecordBatch:
    """Return the row with the minimum ``doc_id`` for each digest, sorted by digest."""
    order = pc.sort_indices(rows, [("digest", "ascending"), ("doc_id", "ascending")])
    codes = (
        to_contiguous_array(rows["digest"])
        .take(order)
        .dictionary_encode()
        .indices.to_numpy()
    )
    return rows.take(order.filter(np.diff(codes, prepend=-1) != 0))


def _encode_rarity(sets: Ragged, doc_freqs: np.ndarray, percent: int) -> Ragged:
    """Return the shared elements with a frequency bin in the top byte, so the rarest sort first."""
    doc_freqs = doc_freqs[np.unique(sets.values, return_inverse=True)[1]]
    linkable = 100 * sets.sums(doc_freqs > 1) >= percent * sets.sizes()
    keep = (doc_freqs > 1) & np.repeat(linkable, sets.sizes())
    shared = sets.where(keep)
    freq_bins = np.minimum(4 * np.log2(doc_freqs[keep] + 0.5), 127).astype(np.int64)
    encoded = freq_bins << 56 | (shared.values >> np.uint64(8)).astype(np.int64)
    return Ragged(encoded, shared.offsets).distinct()


def _parity_bitmaps(sets: Ragged) -> Ragged:
    offsets = sizes_to_offsets(PARITY_WORDS * (sets.sizes() > 0))
    bitmaps = np.zeros(offsets[-1], np.int64)
    word_idx = np.repeat(offsets[:-1], sets.sizes()) + (sets.values >> 6) % PARITY_WORDS
    np.bitwise_xor.at(bitmaps, word_idx, 1 << (sets.values & 63))
    return Ragged(bitmaps, offsets)
