"""Tests for quality scoring. The junk lines are synthetic test data."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from rollcall.llm import queries
from rollcall.llm.quality import (
    NUM_PARAMETERS,
    Chains,
    QualityModel,
    chain_loss,
    score_quality,
    train_quality,
)
from tests.compare import collect_records, shared_data_dir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_labels_df,
    prose,
    with_conflicting_columns,
)
from tests.llm.folds import assert_held_out_labels_are_unused, held_out_recall


def junk(random, words):
    return "".join(f"{word.upper()}$$$ " for word in prose(random, words).split())


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on good and bad documents, both containing ambiguous ``ok`` lines."""
    rng = Random(1)

    def make_text(make_line):
        lines = (
            rng.choice(["ok", make_line(rng, 15), make_line(rng, 30)]) for _ in range(6)
        )
        return "\n".join(lines)

    rows = [(n, make_text(prose if n % 2 else junk)) for n in range(300)]
    return train_quality(
        documents(spark, rows), make_labels_df(spark, [(n, n % 2) for n in range(300)])
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 4, 5, 8])
    logits = rng.normal(size=8)
    transitions = rng.normal(size=3)
    chains = Chains(offsets)
    transition_matrix = np.append(0, transitions).reshape(2, 2)
    paths = np.array(list(product([0, 1], repeat=8)))
    edges = [
        (t - 1, t) for start, end in pairwise(offsets) for t in range(start + 1, end)
    ]
    weights = np.exp(
        paths @ logits
        + sum(transition_matrix[paths[:, a], paths[:, b]] for a, b in edges)
    )
    node_marginals, edge_marginals, log_normaliser = chains.marginals(
        logits, transitions
    )
    assert log_normaliser == pytest.approx(np.log(weights.sum()))
    probs = weights / weights.sum()
    assert node_marginals == pytest.approx(probs @ paths)
    assert edge_marginals == pytest.approx(
        [probs @ (paths[:, a] * paths[:, b]) for a, b in edges]
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    point = rng.normal(size=NUM_PARAMETERS)
    features = rng.random((9, QualityModel.of(point).weights.shape[1])) / 4
    labels = rng.integers(0, 2, 9).astype(float)
    chains = Chains(np.array([0, 5, 6, 9]))

    def loss_fn(parameters):
        return chain_loss(QualityModel.of(parameters), features, labels, chains)

    steps = 1e-6 * np.eye(NUM_PARAMETERS)
    numeric_grad = [
        (loss_fn(point + step)[0] - loss_fn(point - step)[0]) / 2e-6 for step in steps
    ]
    assert loss_fn(point)[1] == pytest.approx(numeric_grad, abs=1e-5)


def test_lines_are_scored_individually_and_weighted_by_length(spark, model):
    rng = Random(3)
    lines = [prose(rng, 40), prose(rng, 50), junk(rng, 20), junk(rng, 10)]
    (row,) = collect_records(
        score_quality(documents(spark, [(0, "\n".join(lines))]), model)
    )
    assert [round(score) for score in row["line_scores"]] == [1, 1, 0, 0]
    lengths = [len(line) + 1 for line in lines]
    assert row["score"] == pytest.approx(
        np.average(row["line_scores"], weights=lengths)
    )


def test_ambiguous_line_gets_label_of_adjacent_lines(spark, model):
    rng = Random(4)
    texts = [
        f"{make_line(rng, 20)}\nok\n{make_line(rng, 20)}" for make_line in (prose, junk)
    ]
    scored = score_quality(documents(spark, enumerate(texts)), model).orderBy("doc_id")
    score_in_prose, score_in_junk = (row.line_scores[1] for row in scored.collect())
    assert score_in_prose > 0.9 and score_in_junk < 0.1


def test_training_and_scoring_handle_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "No id.")]
    rows += [(20, "Line.\n" * 20_000), (21, "x" * 2_000_000)]
    docs = with_conflicting_columns(documents(spark, rows * 2))
    labels = make_labels_df(
        spark, [(n, n % 2) for n in range(22)] + [(None, 1), (3, None)]
    )
    scored = collect_records(
        score_quality(docs, train_quality(docs, labels, sample_passages=300))
    )
    assert len(scored) == 2 * len(rows)
    for row in scored:
        assert 0 <= row["score"] <= 1 and row["label"] == "mine"
        assert len(row["line_scores"]) == (row["text"] or "").count("\n") + 1


@pytest.mark.parametrize("rows", [[], [(1, "$$$"), (2, None)]])
def test_model_trained_without_labels_accepts_all_documents(spark, rows):
    docs = documents(spark, rows)
    scored = score_quality(docs, train_quality(docs, make_labels_df(spark, [])))
    assert scored.where(scored.score >= queries.QUALITY_THRESHOLD).count() == len(rows)


def test_held_out_recall_meets_thresholds(spark):
    data_dir = shared_data_dir("sf0.1")
    recall = held_out_recall(
        queries.quality_scores(spark, data_dir), data_dir, "quality"
    )
    assert recall[0] >= 0.98 and recall[1] >= 0.99


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    assert_held_out_labels_are_unused(
        spark, tmp_path, queries.quality_scores, 2, 4, 0.7
    )
