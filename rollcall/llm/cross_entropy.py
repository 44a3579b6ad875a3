"""Score documents by how much better a target language model predicts them than a corpus model.

Implements the cross-entropy difference of Moore and Lewis, "Intelligent Selection of Language Model
Training Data" (2010). The two n-gram models are matched: they use the same order and smoothing,
background counts are scaled to the target size, and both back off to the same distribution over a
shared vocabulary of every corpus word plus one unknown token.

All n-grams of all documents are counted. Scoring is leave-one-out: a document's own counts are
excluded, because a model overfits text it has seen. Words unique to that document are treated as
unknown. Counts from its duplicates are not excluded, so deduplicate first.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.batches import whole_text
from rollcall.llm.ragged import (
    Ragged,
    to_contiguous_array,
    sizes_to_offsets,
    concat_ranges,
)
from rollcall.llm.tally import block_count, with_corpus_counts
from rollcall.llm.words import extend, tokenize_whitespace

_SCORES_SCHEMA = (
    "doc_id long, in_target boolean, n_tokens long, "
    "target_entropy double, background_entropy double, score double"
)
# Reserved hash key for a block's total token count. It sorts after every n-gram hash.
_TOTAL_TOKENS_KEY = np.uint64(2**64 - 1)


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    order: int = 2,
    prior_count: float = 300.0,
    shared_weight: float = 0.1,
) -> DataFrame:
    """Return each row's cross-entropies in bits per token and ``score`` (target minus background).

    The target is the set of documents whose ``doc_id`` is in ``target_ids``; lower scores are more
    similar to it. Text is split on whitespace, ASCII-lowercased and terminated by an end-of-text
    token; null or empty text yields only that token. Each context is smoothed towards the next
    shorter one with ``prior_count`` pseudo-counts, and unigrams are interpolated with the shared
    distribution, which has weight ``shared_weight``.

    Duplicate rows are each counted and scored. Rows with a null id are never in the target. If the
    target is empty, both models equal the shared distribution and all scores are 0. Only ``doc_id``
    and ``text`` are read. Empty input returns an empty result.
    """
    if order < 1 or prior_count <= 0 or not 0 < shared_weight <= 1:
        raise ValueError(
            "order and prior_count must be positive, and shared_weight in (0, 1]"
        )
    doc_id = F.col("doc_id").cast("long")
    # Avoid a join by shuffling each target id to its document's block as a null-text marker row.
    target_markers = target_ids.where(doc_id.isNotNull()).select(doc_id).distinct()
    rows = docs.select(doc_id, whole_text()).unionByName(
        target_markers, allowMissingColumns=True
    )

    def count_ngrams(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return _Grams.of(block, order).counts()

    def score_block(block: pa.Table, totals: np.ndarray) -> list:
        ngrams = _Grams.of(block, order)
        target, background = ngrams.entropies(
            totals.reshape(-1, 2), prior_count, shared_weight
        )
        doc_columns = [ngrams.doc_ids, ngrams.in_target, np.diff(ngrams.offsets)]
        return [*doc_columns, target, background, target - background]

    partition_key = F.coalesce("doc_id", F.xxhash64("text"))
    return with_corpus_counts(
        rows,
        partition_key,
        block_count(docs),
        count_ngrams,
        score_block,
        _SCORES_SCHEMA,
    )


@dataclass(frozen=True)
class _Grams:
    """A block's n-grams. ``hashes[entries[k, t]]`` is the hash of the (k + 1)-gram ending at t."""

    doc_ids: pa.Array
    in_target: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, order: int) -> "_Grams":
        target_ids = to_contiguous_array(
            block["doc_id"].filter(block["text"].is_null())
        )
        docs = block.filter(block["text"].is_valid())
        doc_ids = to_contiguous_array(docs["doc_id"])
        words = tokenize_whitespace(to_contiguous_array(docs["text"])).hashes
        # Hash 0 serves as both the left padding and the end-of-text token.
        padded = words.padded(order - 1, 1)
        token_positions = concat_ranges(
            padded.offsets[:-1] + order - 1, words.sizes() + 1
        )
        ngrams = [padded.values[token_positions]]
        for lag in range(1, order):
            ngrams.append(extend(ngrams[-1], padded.values[token_positions - lag]))
        hashes, entries = np.unique(np.concatenate(ngrams), return_inverse=True)
        in_target = pc.is_in(doc_ids, target_ids).to_numpy(zero_copy_only=False)
        offsets = sizes_to_offsets(words.sizes() + 1)
        return cls(doc_ids, in_target, offsets, hashes, entries.reshape(order, -1))

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Count each n-gram and the total tokens, split into non-target and target counts."""
        token_in_target = np.repeat(self.in_target, np.diff(self.offsets))
        counts = np.bincount(
            (2 * self.entries + token_in_target).ravel(),
            minlength=2 * len(self.hashes) + 2,
        )
        counts[-2:] = np.bincount(token_in_target, minlength=2)
        return np.append(self.hashes, _TOTAL_TOKENS_KEY), counts.reshape(-1, 2)

    def entropies(
        self, totals: np.ndarray, prior_count: float, shared_weight: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's per-token cross-entropy under the target and background models."""
        tokens = Ragged(self.entries[0], self.offsets)
        sizes, doc_index = tokens.sizes(), tokens.owners()
        doc_counts = [
            _count_occurrences(doc_index * len(self.hashes) + entries)
            for entries in self.entries
        ]
        target_counts = totals[:, 1]
        corpus_counts = totals.sum(axis=1)
        target_size = target_counts[-1] - sizes * self.in_target
        corpus_size = corpus_counts[-1] - sizes
        shared_probs = (
            np.maximum(corpus_counts[self.entries[0]] - doc_counts[0], 1)
            / (corpus_size + 1)[doc_index]
        )
        weight = np.where(target_size > 0, shared_weight, 1.0)

        def cross_entropy(counts: list[np.ndarray]) -> np.ndarray:
            unigram_scale = (1 - weight) / np.maximum(target_size, 1)
            probs = (
                counts[0] * unigram_scale[doc_index] + shared_probs * weight[doc_index]
            )
            for lower_order, higher_order in zip(counts, counts[1:]):
                # The context is the lower-order n-gram ending at the previous token. The start
                # context occurs once per text, so it reuses the end-of-text token's count.
                context_counts = np.roll(lower_order, 1)
                context_counts[self.offsets[:-1]] = counts[0][self.offsets[1:] - 1]
                probs = (higher_order + prior_count * probs) / (
                    context_counts + prior_count
                )
            return -np.bincount(doc_index, np.log2(probs), len(sizes)) / sizes

        token_in_target = self.in_target[doc_index]
        scale = (target_size / np.maximum(corpus_size, 1))[doc_index]
        by_order = list(zip(self.entries, doc_counts))
        target = cross_entropy(
            [
                target_counts[entries] - held_out * token_in_target
                for entries, held_out in by_order
            ]
        )
        return target, cross_entropy(
            [
                (corpus_counts[entries] - held_out) * scale
                for entries, held_out in by_order
            ]
        )


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]
