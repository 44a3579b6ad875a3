from collections import Counter
from math import log2
from random import Random
from statistics import fmean

import pytest

from rollcall.llm import queries
from rollcall.llm.cross_entropy import cross_entropy_difference
from tests.compare import row_multiset, shared_data_dir
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns

BOUNDARY_TOKEN = b""


def extract_ngrams(text, order):
    tokens = [
        *[BOUNDARY_TOKEN] * (order - 1),
        *(text or "").encode().lower().split(),
        BOUNDARY_TOKEN,
    ]
    return [tuple(tokens[end - order : end]) for end in range(order, len(tokens) + 1)]


def count_ngrams(texts, order):
    """Count n-grams up to the given order. The empty n-gram holds the total token count."""
    ngrams = (ngram for text in texts for ngram in extract_ngrams(text, order))
    return Counter(ngram[start:] for ngram in ngrams for start in range(order + 1))


def brute_force_scores(rows, target_ids, order):
    for i, (doc_id, text) in enumerate(rows):
        other_rows = rows[:i] + rows[i + 1 :]
        corpus_counts = count_ngrams((text for _, text in other_rows), order)
        target_counts = count_ngrams(
            (text for other_id, text in other_rows if other_id in target_ids), order
        )
        scaled_counts = Counter(
            {
                ngram: count * target_counts[()] / corpus_counts[()]
                for ngram, count in corpus_counts.items()
            }
        )

        def smoothed_prob(counts, ngram):
            if len(ngram) == 1:
                background_prob = max(corpus_counts[ngram], 1) / (corpus_counts[()] + 1)
                return 0.9 * counts[ngram] / counts[()] + 0.1 * background_prob
            context_count = counts[ngram[:-1] if any(ngram[:-1]) else (BOUNDARY_TOKEN,)]
            return (counts[ngram] + 3 * smoothed_prob(counts, ngram[1:])) / (
                context_count + 3
            )

        ngrams = extract_ngrams(text, order)
        losses = [
            -fmean(log2(smoothed_prob(model, g)) for g in ngrams)
            for model in (target_counts, scaled_counts)
        ]
        yield doc_id, doc_id in target_ids, len(ngrams), *losses, losses[0] - losses[1]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_brute_force_leave_one_out_models(spark, tiny_blocks, order):
    rng = Random(order)
    texts = [
        *(prose(rng, rng.randrange(120)) for _ in range(40)),
        *EDGE_CASE_TEXTS,
        "THE " * 700,
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, texts[5])]
    target_ids = set(range(0, 60, 2))
    target_df = with_conflicting_columns(
        documents(spark, [(doc_id,) for doc_id in [*target_ids, 4, None]])
    )
    scored_rows = cross_entropy_difference(
        with_conflicting_columns(documents(spark, rows)), target_df, order, 3
    ).collect()
    expected = {row[0]: row for row in brute_force_scores(rows, target_ids, order)}
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        assert tuple(row) == pytest.approx(expected[row.doc_id], abs=1e-9)


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "word " * 400_000), (2, "word")]]
)
def test_scores_are_zero_without_target_documents(spark, rows):
    scored_df = cross_entropy_difference(
        documents(spark, rows), documents(spark, [(9,)])
    )
    assert list(row_multiset(scored_df, "score").elements()) == [(0,)] * len(rows)


def test_low_quality_documents_have_higher_cross_entropy_difference(spark):
    data_dir = shared_data_dir("sf0.1")
    scored_df = queries.cross_entropy_scores(spark, data_dir)
    labeled_pdf = (
        scored_df.join(queries.read(spark, data_dir, "labels"), "doc_id")
        .toArrow()
        .to_pandas()
    )
    low_quality_scores, high_quality_scores = (
        labeled_pdf.score[labeled_pdf.quality == label].to_numpy() for label in (0, 1)
    )
    assert (low_quality_scores[:, None] > high_quality_scores).mean() > 0.8


def test_plan_reuses_shuffle_and_has_no_broadcast(spark, capsys):
    scored_df = queries.cross_entropy_scores(spark, shared_data_dir("sf0.001"))
    scored_df.collect()
    scored_df.explain()
    plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert "ReusedExchange" in plan and "Broadcast" not in plan
