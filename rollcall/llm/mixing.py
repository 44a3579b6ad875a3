"""Corpus sampling that jointly matches target token shares by source, language and topic.

Tokens are summed per cell, a combination of one category from each dimension. Iterative
proportional fitting (raking) scales the cell weights to each dimension's targets in turn until
convergence. A cell's weight divided by its token count is the sampling probability of its
documents, which are then sampled by hash.

Each value of a dimension has its own target, regardless of cardinality. A small cell table is
fitted on the driver and broadcast, so the documents are scanned twice and never shuffled. A large
cell table is fitted on the executors with the same algorithm, then joined to the documents with a
skew-aware join.
"""

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.batches import add_batch_columns, temp_column_name, whole_text
from rollcall.llm.words import WordLists, tokenize_alphanumeric
from rollcall.operators.skew import HotKeys, skew_aware_join
from rollcall.workspace import materialize, materialize_measured, temporary_workspace

DEFAULT_TOPIC = "general"
# Keywords used to infer topics for corpora that have no topic column.
TOPIC_WORDS = {
    "legal": "license licensed licence copyright rights reserved warranty liability".split(),
    "technical": "api key token secret password config server http https".split(),
    "contact": "email mail phone tel contact address call".split(),
}
# Above this cell count, fitting runs on the executors (same result). Configurable per session.
LOCAL_CELLS_SETTING = "spark.rollcall.localCells"
DEFAULT_LOCAL_CELLS = 200_000
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9
# Cap the rate to prevent overflow when a category has too few tokens to reach its target.
_MAX_RATE = 1e6


@dataclass(frozen=True)
class Margin:
    """Target token shares for the values of one column.

    If given, ``weights`` sets the shares explicitly, and ``rest`` is the combined weight of all
    other values and null. Otherwise each value, including null, gets its observed share raised to
    ``exponent``: 1 preserves the distribution and 0 makes it uniform.
    """

    column: str
    weights: Mapping[str, float] | None = None
    rest: float = 0.0
    exponent: float = 1.0

    def category(self) -> Column:
        """Return a row's category as a non-null join key, so rows with null values still match."""
        value = F.col(self.column).cast("string")
        if self.weights is None:
            return F.coalesce(F.concat(F.lit("="), value), F.lit(""))
        explicit_values = F.lit(list(self.weights)).cast("array<string>")
        return F.coalesce(F.array_position(explicit_values, value), F.lit(0)).cast(
            "int"
        )

    def weight(self, category: Column, tokens: Column) -> Column:
        """Return a category's unnormalised target share, or 0 if it has no tokens."""
        if self.weights is None:
            target_weight = F.pow(tokens, float(self.exponent))
        else:
            target_weight = F.lit(
                list(map(float, [self.rest, *self.weights.values()]))
            )[category]
        return F.when(tokens > 0, target_weight).otherwise(0.0)


def with_tokens_and_topics(
    docs: DataFrame, topic_words: Mapping[str, Sequence[str]] = TOPIC_WORDS
) -> DataFrame:
    """Add ``n_tokens`` (the word count) and ``topic`` (the topic with the most keyword matches).

    Ties go to the topic listed first. Null text or text with no matches gets `DEFAULT_TOPIC`.
    """
    keywords = WordLists(*topic_words.values())
    topic_names = pa.array([DEFAULT_TOPIC, *topic_words])

    def annotate_batch(texts: pa.Array) -> list:
        words = tokenize_alphanumeric(texts).hashes
        topic_ids = keywords.find(words.values)
        match_counts = np.zeros((len(words), len(topic_names)), np.int64)
        np.add.at(
            match_counts, (words.where(topic_ids).owners(), topic_ids[topic_ids > 0]), 1
        )
        return [words.sizes(), topic_names.take(match_counts.argmax(axis=1))]

    return add_batch_columns(
        docs, [whole_text()], annotate_batch, "n_tokens long, topic string"
    )


def mix_to_targets(
    docs: DataFrame, margins: Sequence[Margin], token_share: float = 0.5, seed: int = 0
) -> DataFrame:
    """Add a calibrated sampling ``probability`` and a ``sampled`` flag to each row.

    Requires ``doc_id``, ``n_tokens`` and each margin's column. In expectation, the sample contains
    ``token_share`` of all tokens. Sampling is without replacement, so a category with too few
    tokens for its target is included in full. If targets conflict, later margins are matched more
    closely.

    A null or negative ``n_tokens`` counts as 0. A cell with no tokens is sampled at
    ``token_share``. Sampling is deterministic in ``doc_id`` and ``seed``, so duplicate rows get the
    same result; rows with a null ID are hashed by cell and token count. Other columns pass through
    unless they share a name with an output column. Empty input produces an empty result.
    """
    if not margins or not 0 <= token_share <= 1:
        raise ValueError("give at least one margin, and a token_share from 0 to 1")
    spark = docs.sparkSession
    rate_col = temp_column_name()
    dimensions = {temp_column_name(): margin for margin in margins}
    keys = list(dimensions)
    keyed_docs = docs.withColumns(
        {key: margin.category() for key, margin in dimensions.items()}
    )
    token_sum = F.sum(F.greatest(F.col("n_tokens").cast("long"), F.lit(0))).alias(
        "available"
    )
    with temporary_workspace(spark) as scratch:
        cell_totals = keyed_docs.groupBy(*keys).agg(token_sum)
        cells, metrics = materialize_measured(
            cell_totals, scratch, tokens=F.sum("available")
        )
        budget = token_share * (metrics["tokens"] or 0)
        fits_on_driver = metrics["rows"] <= int(
            spark.conf.get(LOCAL_CELLS_SETTING, str(DEFAULT_LOCAL_CELLS))
        )
        fit = _fit_locally if fits_on_driver else _fit_distributed
        rates = fit(cells, dimensions, budget, token_share).toDF(*keys, rate_col)
    if fits_on_driver:
        docs_with_rates = keyed_docs.join(F.broadcast(rates), keys)
    else:
        docs_with_rates = skew_aware_join(
            keyed_docs, rates, keys, ["doc_id", "n_tokens"]
        )

    sampling_key = F.coalesce(
        F.col("doc_id").cast("long"), F.xxhash64(*keys, "n_tokens")
    )
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(sampling_key, F.lit(seed)), 11) / 2**53
    )
    output_columns = {
        "probability": F.col(rate_col),
        "sampled": uniform_draw < F.col(rate_col),
    }
    return docs_with_rates.withColumns(output_columns).drop(*keys, rate_col)


def rake(
    available_tokens: np.ndarray,
    categories: Sequence[np.ndarray],
    targets: Sequence[np.ndarray],
    start: float,
) -> np.ndarray:
    """Fit per-cell sampling rates so that each category's token total matches its target.

    A cell's rate is the product of one scaling factor for each of its categories, capped at 1.
    """
    rates = np.full(len(available_tokens), float(start))
    for _ in range(_MAX_ITERATIONS):
        prev_rates = np.minimum(rates, 1)
        for category_ids, target in zip(categories, targets):
            totals = np.bincount(
                category_ids, available_tokens * np.minimum(rates, 1), len(target)
            )
            factors = np.divide(
                target, totals, out=np.ones(len(target)), where=totals > 0
            )
            rates = np.minimum(rates * factors[category_ids], _MAX_RATE)
        if np.abs(np.minimum(rates, 1) - prev_rates).max(initial=0) < _TOLERANCE:
            break
    return np.where(available_tokens > 0, np.minimum(rates, 1), start)


def _fit_locally(
    cells: DataFrame, dimensions: Mapping[str, Margin], budget: float, start: float
) -> DataFrame:
    """Run `rake` on the driver and return each cell's categories and sampling rate."""
    table = cells.toArrow().sort_by([(key, "ascending") for key in dimensions])
    categories, targets = [], []
    for key, margin in dimensions.items():
        names, weights = (
            _category_weights(cells, key, margin).toArrow().sort_by(key).columns
        )
        categories.append(pc.index_in(table[key], names.combine_chunks()).to_numpy())
        targets.append(budget * weights.to_numpy() / (weights.to_numpy().sum() or 1))
    rates = rake(table["available"].to_numpy(), categories, targets, start)
    columns = {key: table[key].combine_chunks() for key in dimensions}
    return cells.sparkSession.createDataFrame(pa.table(columns | {"rate": rates}))


def _fit_distributed(
    cells: DataFrame, dimensions: Mapping[str, Margin], budget: float, start: float
) -> DataFrame:
    """Distributed `_fit_locally`: each `rake` step sums by category and joins the factors back."""
    keys = list(dimensions)
    available_tokens = F.col("available")
    capped_rate = F.least(F.col("rate"), F.lit(1.0))
    expected_tokens = F.sum(available_tokens * capped_rate)
    steps = []
    for key, margin in dimensions.items():
        total_weight = (
            _category_weights(cells, key, margin).agg(F.sum("weight")).first()[0] or 1
        )
        target = (
            budget * margin.weight(F.col(key), F.sum(available_tokens)) / total_weight
        )
        factor = (
            F.when(expected_tokens > 0, target / expected_tokens)
            .otherwise(1.0)
            .alias("factor")
        )
        steps.append((key, factor, HotKeys.find(cells, [key])))
    scaled_rate = F.least(F.col("rate") * F.col("factor"), F.lit(_MAX_RATE)).alias(
        "rate"
    )
    max_delta = F.max(F.abs(capped_rate - F.col("before")))

    cells = cells.withColumn("rate", F.lit(float(start)))
    with ExitStack() as stack:
        for _ in range(_MAX_ITERATIONS):
            # Delete the previous iteration's files only after this iteration has been written.
            with stack.pop_all():
                scratch = stack.enter_context(temporary_workspace(cells.sparkSession))
                cells = cells.withColumn("before", capped_rate)
                for key, factor, hot_keys in steps:
                    joined = hot_keys.join(cells, cells.groupBy(key).agg(factor), keys)
                    rescaled = joined.select(
                        *keys, available_tokens, "before", scaled_rate
                    )
                    cells, metrics = materialize_measured(
                        rescaled, scratch, moved=max_delta
                    )
            if metrics["moved"] < _TOLERANCE:
                break
        rate = (
            F.when(available_tokens > 0, capped_rate)
            .otherwise(float(start))
            .alias("rate")
        )
        return materialize(cells.select(*keys, rate))


def _category_weights(cells: DataFrame, key: str, margin: Margin) -> DataFrame:
    return cells.groupBy(key).agg(
        margin.weight(F.col(key), F.sum("available")).alias("weight")
    )
