"""Score toxicity by matching clauses against a weighted grammar of insults and threats.

Training learns two things from labels: additional insults, in any language, and the calibration
from a document's matched weight to its score. The grammar is defined in `abuse_grammar`. A lexicon
entry that ends in ``*`` is a stem and matches every word with that prefix.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.abuse_grammar import (
    ENGLISH,
    Role,
    clause_weight,
    compile_cascade,
    prepend_target,
)
from rollcall.llm.batches import add_batch_columns, map_slices, whole_text
from rollcall.llm.learning import sample_labelled_docs, minimise, sigmoid
from rollcall.llm.ragged import Ragged, concat_ranges
from rollcall.llm.words import WordLists, Words, byte_class, tokenize_alphanumeric
from rollcall.workspace import materialize_measured, temporary_workspace

_IS_CLAUSE_DELIMITER = byte_class(".!?;\n")
# Untrained log-odds intercept, and coefficients for weight and density in `_calibration_features`.
_PRIOR_CALIBRATION = (-5.0, 2.5, 3.5)
# Added to the word count when computing density, so very short texts don't get inflated scores.
_LENGTH_SMOOTHING = 50
_COUNT_BATCH_BYTES = 4 << 20
_STEM_BYTES = range(4, 11)
# Minimums for a learnt insult: purity (0 = base rate, 1 = always toxic) and log-likelihood ratio.
_LEAST_PURITY, _LEAST_SURPRISE = 0.75, 9


@dataclass(frozen=True)
class ToxicityModel:
    """Per-role lexicon and score calibration. The defaults work for English without training."""

    lexicon: Mapping[Role, Sequence[str]] = field(default_factory=ENGLISH.copy)
    calibration: tuple[float, ...] = _PRIOR_CALIBRATION


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 50_000,
    max_terms: int = 20_000,
    lexicon: Mapping[Role, Sequence[str]] = ENGLISH,
) -> ToxicityModel:
    """Train a model on ``labels`` (``doc_id`` and ``label``, where 1 is toxic).

    Sample at most ``sample_size`` labelled documents by hash, and add at most ``max_terms``
    insults to ``lexicon``. Unless the sample contains both classes, return an untrained model.
    """
    with temporary_workspace(docs.sparkSession) as workspace:
        sample = sample_labelled_docs(docs, labels, sample_size)
        examples, metrics = materialize_measured(
            sample, workspace, toxic_share=F.avg("label")
        )
        if metrics["toxic_share"] in (None, 0, 1):
            return ToxicityModel(lexicon)
        insults = _select_toxic_terms(examples, metrics["toxic_share"], max_terms)
        model = ToxicityModel(
            {**lexicon, Role.INSULT: [*lexicon.get(Role.INSULT, ()), *insults]}
        )
        return replace(model, calibration=_calibrate(score_toxicity(examples, model)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``toxic_clauses``, their total ``toxic_weight``, and ``n_words``.

    Only the full ``text`` is read; null or empty text matches nothing and gets the minimum score.
    Duplicate rows are preserved, existing columns pass through unless a new column has the same
    name, and empty input gives an empty result. Does not shuffle.
    """
    transitions = compile_cascade()
    lexer = _Lexer(model.lexicon)
    calibration = np.array(model.calibration)

    def score_batch(texts: pa.Array) -> list:
        weights, n_words = _match_clauses(texts, lexer, transitions)
        weight = weights.sums(weights.values)
        return [
            sigmoid(_calibration_features(weight, n_words) @ calibration),
            weights.sizes(),
            weight,
            n_words,
        ]

    output_schema = (
        "score double, toxic_clauses long, toxic_weight double, n_words long"
    )
    return add_batch_columns(docs, [whole_text()], score_batch, output_schema)


class _Lexer:
    """Assigns each word a role by exact match, falling back to its shortest matching stem."""

    def __init__(self, lexicon: Mapping[Role, Sequence[str]]):
        entries = [lexicon.get(role, ()) for role in list(Role)[1:]]
        stems = [
            [word[:-1].lower() for word in terms if word.endswith("*")]
            for terms in entries
        ]
        self._words = WordLists(*entries)
        self._stems = WordLists(*stems)
        self._stem_sizes = sorted(
            {len(stem.encode()) for terms in stems for stem in terms}
        )

    def roles(self, words: Words) -> np.ndarray:
        roles = self._words.find(words.hashes.values)
        for stems, indices in map(words.stems, self._stem_sizes):
            assigned = roles[indices]
            roles[indices] = np.where(
                assigned, assigned, self._stems.find(stems.hashes.values)
            )
        return roles


def _match_clauses(
    texts: pa.Array, lexer: _Lexer, transitions: list
) -> tuple[Ragged, np.ndarray]:
    """Return the matched clause weights and the word count of each text."""
    words = tokenize_alphanumeric(texts)
    roles = lexer.roles(words)
    starts_clause = np.zeros(len(roles) + 1, bool)
    starts_clause[
        words.starts.searchsorted(np.flatnonzero(_IS_CLAUSE_DELIMITER.take(words.data)))
    ] = True
    starts_clause[words.hashes.offsets] = True
    starts_clause[:-1] |= roles == Role.END
    clauses = Ragged(roles, np.flatnonzero(starts_clause))
    # Only clauses containing an insult or a violent verb can have a positive weight.
    candidates = np.flatnonzero(clauses.where(roles >= Role.VIOLENCE).sizes())
    sequences = (prepend_target(clause.tolist()) for clause in clauses.take(candidates))
    weights = np.array([clause_weight(transitions, sequence) for sequence in sequences])
    per_text = Ragged(
        weights, clauses.offsets[candidates].searchsorted(words.hashes.offsets)
    )
    return per_text.where(weights > 0), words.hashes.sizes()


def _calibration_features(weight: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build the feature matrix: intercept, log1p of weight, and log1p of weight per 100 words."""
    density = 100 * weight / (n_words + _LENGTH_SMOOTHING)
    return np.stack([np.ones(len(weight)), np.log1p(weight), np.log1p(density)], axis=1)


def _select_toxic_terms(examples: DataFrame, base_rate: float, limit: int) -> list[str]:
    """Select words and stems that occur mostly in toxic documents, significantly above chance.

    Duplicates of one toxic text would make all its rare words look predictive. A term's evidence
    is therefore capped by its number of distinct preceding words, estimated with a 64-bit sketch.
    """
    counts_schema = "word string, toxic long, n long, contexts long"
    totals = (
        map_slices(examples, _count_words, counts_schema, _COUNT_BATCH_BYTES)
        .groupBy("word")
        .agg(F.sum("toxic"), F.sum("n"), F.bit_count(F.bit_or("contexts")))
        .toDF("word", "toxic", "n", "contexts")
    )
    toxic = F.col("toxic")
    clean = F.col("n") - F.col("toxic")
    n = F.col("n")
    # Log-likelihood ratio of the term's toxic rate against the base rate of all examples.
    llr = toxic * F.log(toxic / n / base_rate)
    llr += clean * F.log(F.greatest(clean, F.lit(1)) / n / (1 - base_rate))
    llr *= F.least(F.try_divide("contexts", toxic), F.lit(1))
    meets_purity = toxic / n >= base_rate + _LEAST_PURITY * (1 - base_rate)
    ranked = totals.where(meets_purity & (llr >= _LEAST_SURPRISE)).orderBy(
        llr.desc(), "word"
    )
    return _prune_redundant_terms({row.word: row.toxic for row in ranked.take(limit)})


def _prune_redundant_terms(toxic_counts: Mapping[str, int]) -> list[str]:
    """Drop redundant words and stems, given the number of toxic documents for each.

    A stem is kept only if it matches more documents than any longer one. ``path*`` adds nothing to
    ``pathetic*``, and would flag "path" as an insult in unseen texts.
    """
    stems = {
        word: {f"{word[:end]}*" for end in range(len(word) + 1)} - {word}
        for word in toxic_counts
    }
    selected = set(toxic_counts)
    for longer in (word for word in toxic_counts if word.endswith("*")):
        selected -= {
            stem
            for stem in stems[longer]
            if toxic_counts.get(stem) == toxic_counts[longer]
        }
    return sorted(word for word in selected if selected.isdisjoint(stems[word]))


def _count_words(examples: pa.RecordBatch) -> list:
    words = tokenize_alphanumeric(examples["text"])
    labels = examples["label"].to_numpy()
    has_previous = concat_ranges(0, words.hashes.sizes()) > 0
    context_bits = np.roll(words.hashes.values, 1) % np.uint64(64) * has_previous
    contexts = labels[words.hashes.owners()].astype(np.int64) << context_bits.astype(
        np.int64
    )

    def count_terms(
        terms: Words, indices: np.ndarray | slice, suffix: str = "*"
    ) -> list[pa.Array]:
        _, first_idx, term_ids = np.unique(
            terms.hashes.values, return_index=True, return_inverse=True
        )
        doc_terms = Ragged(term_ids, terms.hashes.offsets).distinct()
        sketches = np.zeros_like(first_idx)
        np.bitwise_or.at(sketches, term_ids, contexts[indices])
        toxic_counts = np.bincount(
            doc_terms.values[labels[doc_terms.owners()] == 1], minlength=len(first_idx)
        )
        vocabulary = pc.binary_join_element_wise(terms.spell(first_idx), suffix, "")
        return [
            vocabulary,
            *map(pa.array, (toxic_counts, np.bincount(doc_terms.values), sketches)),
        ]

    parts = [
        count_terms(words, slice(None), ""),
        *(count_terms(*words.stems(n)) for n in _STEM_BYTES),
    ]
    return [pa.concat_arrays(column) for column in zip(*parts)]


def _calibrate(scored: DataFrame) -> tuple[float, ...]:
    """Fit a logistic regression on a histogram with 8 bins per doubling of weight and of length."""
    bins = [
        F.round(8 * F.log2(F.col(name) + 1)) / 8 for name in ("toxic_weight", "n_words")
    ]
    weight, n_words, label, count = np.array(
        scored.groupBy(*bins, "label").count().collect()
    ).T
    features = _calibration_features(2**weight - 1, 2**n_words - 1)
    prior = np.array(_PRIOR_CALIBRATION)

    def objective(calibration: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ calibration
        delta = calibration - prior
        loss = count @ (np.logaddexp(0, logits) - label * logits) + delta @ delta / 2
        return loss, (count * (sigmoid(logits) - label)) @ features + delta

    return tuple(minimise(objective, prior, tolerance=1e-10).round(6).tolist())
