"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line is labelled good or bad. Its log odds are linear in its own features and those of the
previous and next lines, and transition weights couple adjacent labels. The forward-backward
algorithm gives each line's probability of being good, and the document score is the length-weighted
mean of those probabilities.

Labels are document-level, so each line inherits its document's label for training. Training
sequences concatenate passages from several documents; otherwise the CRF would never see a
transition between different labels.
"""

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.batches import add_batch_columns, map_slices, whole_text
from rollcall.llm.learning import sample_labelled_docs, minimise, sigmoid
from rollcall.llm.ragged import Ragged, sizes_to_offsets, concat_ranges
from rollcall.llm.words import (
    STOP_WORDS,
    WordLists,
    byte_class,
    extend,
    tokenize_alphanumeric,
)

PASSAGE_LINES = 8
_PASSAGES_PER_CHAIN = 4
_NUM_BASE_FEATURES = 10
_NUM_FEATURES = 2 * (_NUM_BASE_FEATURES + 1)
NUM_PARAMETERS = 3 * _NUM_FEATURES + 3
# Prior log odds that a line is good, equivalent to a probability of 0.88.
_PRIOR_ODDS = 2.0
_STOP_WORDS = WordLists(STOP_WORDS)
_BYTE_CLASSES = (
    byte_class(string.ascii_uppercase),
    byte_class(string.digits),
    byte_class("!#$%&*+<=>@[\\]^_`{|}~"),
)


@dataclass(frozen=True)
class QualityModel:
    """CRF parameters. ``weights`` has one row each for the previous, current and next line.

    ``transitions`` holds the bad-to-good, good-to-bad and good-to-good weights, relative to
    bad-to-bad.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def of(cls, parameters: np.ndarray) -> "QualityModel":
        return cls(parameters[:-3].reshape(3, _NUM_FEATURES), parameters[-3:])

    def line_odds(self, features: np.ndarray, chains: "Chains") -> np.ndarray:
        prev_scores, logits, next_scores = self.weights @ features.T
        logits[chains.later] += prev_scores[chains.later - 1]
        logits[chains.later - 1] += next_scores[chains.later]
        return logits


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = 10_000,
    sample_passages: int = 10_000,
    l2_penalty: float = 0.1,
) -> QualityModel:
    """Fit the CRF to ``labels`` (``doc_id`` and ``label``, 1 for good) with L2 regularisation.

    Training uses at most ``sample_passages`` passages of up to eight complete lines, from at most
    ``sample_documents`` documents; both are sampled by hash. With no labels, this returns the prior
    model, which classifies every line as good.
    """
    examples = sample_labelled_docs(docs, labels, sample_documents)
    passages = map_slices(
        examples, _split_passages, "doc_id long, label int, features binary"
    )
    sampling_key = F.xxhash64("doc_id", "features")
    sample = (
        passages.orderBy(sampling_key)
        .limit(sample_passages)
        .select("label", "features")
        .collect()
    )
    prior = np.zeros(NUM_PARAMETERS)
    prior[_NUM_FEATURES] = _PRIOR_ODDS
    if not sample:
        return QualityModel.of(prior)
    matrices = [
        np.frombuffer(row.features, np.float32).reshape(-1, _NUM_FEATURES)
        for row in sample
    ]
    features = np.concatenate(matrices, dtype=float)
    sizes = [len(matrix) for matrix in matrices]
    line_labels = np.repeat([float(row.label) for row in sample], sizes)
    chains = Chains(
        np.append(sizes_to_offsets(sizes)[:-1:_PASSAGES_PER_CHAIN], len(line_labels))
    )
    # The features are strongly correlated, so whitening makes the optimiser converge much faster.
    preconditioner = np.eye(NUM_PARAMETERS) / np.sqrt(len(line_labels))
    cholesky_factor = np.linalg.cholesky(features.T @ features + np.eye(_NUM_FEATURES))
    preconditioner[:-3, :-3] = np.kron(np.eye(3), np.linalg.inv(cholesky_factor).T)

    def objective(whitened_params: np.ndarray) -> tuple[float, np.ndarray]:
        delta = preconditioner @ whitened_params
        loss, gradient = chain_loss(
            QualityModel.of(prior + delta), features, line_labels, chains
        )
        return (
            loss + l2_penalty * (delta @ delta) / 2,
            (gradient + l2_penalty * delta) @ preconditioner,
        )

    return QualityModel.of(
        prior + preconditioner @ minimise(objective, np.zeros(NUM_PARAMETERS))
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``line_scores`` (each line's probability of being good).

    The full ``text`` is the only input; null or empty text counts as one empty line. Duplicate rows
    are scored independently. Other columns pass through unless they share a name with an output
    column. Empty input produces an empty result. No shuffle is required.
    """

    def score_batch(texts: pa.Array) -> list:
        lines, offsets = _split_lines(texts)
        chains = Chains(offsets)
        logits = model.line_odds(line_features(lines, offsets), chains)
        probs = Ragged(chains.marginals(logits, model.transitions)[0], offsets)
        lengths = pc.utf8_length(lines).to_numpy() + 1.0
        return [
            probs.sums(probs.values * lengths) / probs.sums(lengths),
            probs.to_lists(),
        ]

    return add_batch_columns(
        docs, [whole_text()], score_batch, "score double, line_scores array<double>"
    )


class Chains:
    """A batch of contiguous, non-empty line sequences, processed together position by position."""

    def __init__(self, offsets: np.ndarray):
        self.offsets = offsets
        positions = concat_ranges(0, np.diff(offsets))
        order = np.argsort(positions, kind="stable")
        self.later = np.flatnonzero(positions)
        self._steps = [
            order[a:b]
            for a, b in pairwise(sizes_to_offsets(np.bincount(positions))[1:])
        ]

    def marginals(
        self, logits: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return P(good) for each line, P(both good) for each pair of adjacent lines,
        and the log partition function summed over all chains.

        With binary labels (0 for bad, 1 for good), each forward or backward message is a single
        log-odds value.
        """
        w_01, w_10, w_11 = transitions
        forward, backward = logits.copy(), logits.copy()
        for indices in self._steps:
            prev_msg = forward[indices - 1]
            forward[indices] += np.logaddexp(w_01, prev_msg + w_11) - np.logaddexp(
                0, prev_msg + w_10
            )
        for indices in reversed(self._steps):
            next_msg = backward[indices]
            backward[indices - 1] += np.logaddexp(w_10, next_msg + w_11) - np.logaddexp(
                0, next_msg + w_01
            )
        probs = sigmoid(forward + backward - logits)
        prev_msg = forward[self.later - 1]
        pair_probs = probs[self.later] * sigmoid(prev_msg + w_11 - w_01)
        normaliser_logits = np.concatenate(
            [prev_msg + w_10, forward[self.offsets[1:] - 1]]
        )
        return probs, pair_probs, np.logaddexp(0, normaliser_logits).sum()


def chain_loss(
    model: QualityModel, features: np.ndarray, labels: np.ndarray, chains: Chains
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood of the line labels and its gradient."""
    next_idx = chains.later
    prev_idx = chains.later - 1

    def count_transitions(p_good: np.ndarray, p_both_good: np.ndarray) -> np.ndarray:
        n_11 = p_both_good.sum()
        return np.array(
            [p_good[next_idx].sum() - n_11, p_good[prev_idx].sum() - n_11, n_11]
        )

    logits = model.line_odds(features, chains)
    probs, pair_probs, log_partition = chains.marginals(logits, model.transitions)
    observed_counts = count_transitions(labels, labels[prev_idx] * labels[next_idx])
    errors = np.zeros((3, len(labels)))
    errors[1] = probs - labels
    errors[0, prev_idx], errors[2, next_idx] = errors[1, next_idx], errors[1, prev_idx]
    gradient = np.append(
        errors @ features, count_transitions(probs, pair_probs) - observed_counts
    )
    return (
        log_partition - logits @ labels - model.transitions @ observed_counts,
        gradient,
    )


def line_features(lines: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return a bias term and ten features per line, plus a copy scaled by log line length."""
    line_bytes = Ragged.from_bytes(lines)
    words = tokenize_alphanumeric(lines)
    n_bytes = np.maximum(line_bytes.sizes(), 1)
    n_words = np.maximum(words.hashes.sizes(), 1)
    hashes = words.hashes
    bigrams = Ragged(extend(np.roll(hashes.values, 1), hashes.values), hashes.offsets)
    bigrams = bigrams.where(concat_ranges(0, hashes.sizes()) > 0)
    doc_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    line_keys = doc_indices * len(lines) + lines.dictionary_encode().indices.to_numpy()
    is_duplicate = np.ones(len(lines))
    is_duplicate[np.unique(line_keys, return_index=True)[1]] = 0
    feature_columns = [
        np.ones(len(lines)),
        *(
            line_bytes.where(mask.take(line_bytes.values)).sizes() / n_bytes
            for mask in _BYTE_CLASSES
        ),
        hashes.where(_STOP_WORDS.find(hashes.values)).sizes() / n_words,
        np.minimum(hashes.sums(words.sizes) / n_words / 10, 2),
        1 - hashes.sums(words.sizes) / n_bytes,
        (hashes.sizes() - hashes.distinct().sizes()) / n_words,
        (bigrams.sizes() - bigrams.distinct().sizes()) / n_words,
        pc.ends_with(pc.ascii_rtrim_whitespace(lines), ".").to_numpy(
            zero_copy_only=False
        ),
        is_duplicate,
    ]
    base_features = np.stack(feature_columns, axis=1, dtype=np.float32)
    length_weights = np.minimum(np.log1p(line_bytes.sizes() / 10) / 3, 2).astype(
        np.float32
    )
    return np.hstack([base_features, base_features * length_weights[:, None]])


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    return lines.flatten(), sizes_to_offsets(lines.value_lengths().to_numpy())


def _split_passages(examples: pa.RecordBatch) -> list:
    lines, offsets = _split_lines(examples["text"])
    starts = np.flatnonzero(concat_ranges(0, np.diff(offsets)) % PASSAGE_LINES == 0)
    features = line_features(lines, offsets).ravel()
    passages = Ragged(features, np.append(starts, len(lines)) * _NUM_FEATURES)
    parent_docs = examples.select(["doc_id", "label"]).take(
        offsets.searchsorted(starts, "right") - 1
    )
    return [*parent_docs.columns, passages.to_bytes()]
