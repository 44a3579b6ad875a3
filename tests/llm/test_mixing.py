from random import Random

import numpy as np
import pyarrow as pa
import pytest

from rollcall.llm import queries
from rollcall.llm.mixing import (
    LOCAL_CELLS_SETTING,
    Margin,
    mix_to_targets,
    rake,
    with_tokens_and_topics,
)
from rollcall.session import session_settings
from tests.compare import row_multiset, collect_records
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

TARGETS = {
    "source": {"web": 0.4, "books": 0.35, "news": 0.25},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {"law": 0.5, "art": 0.5},
}


@pytest.fixture(scope="module")
def crawl(spark):
    """Build a corpus skewed towards one source, with correlated source, language and topic."""
    rng, rows = Random(1), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", "news"], [7, 2, 1])[0]
        lang = "en" if rng.random() < (0.8 if source == "web" else 0.5) else "de"
        topic = "law" if rng.random() < (0.3 if lang == "en" else 0.6) else "art"
        n_tokens = rng.randrange(1, 400 if source == "books" else 200)
        rows.append(
            dict(
                doc_id=doc_id, source=source, lang=lang, topic=topic, n_tokens=n_tokens
            )
        )
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def test_margins_match_targets_exactly_in_expectation_and_approximately_in_sample(
    crawl,
):
    margins = [Margin(column, weights) for column, weights in TARGETS.items()]
    mixed = mix_to_targets(crawl, margins, token_share=0.2).toArrow().to_pandas()
    token_budget = 0.2 * mixed.n_tokens.sum()
    for column, target_shares in TARGETS.items():
        for inclusion, tolerance in (mixed.probability, 1e-6), (mixed.sampled, 0.03):
            shares = (mixed.n_tokens * inclusion).groupby(
                mixed[column]
            ).sum() / token_budget
            assert shares.to_dict() == pytest.approx(target_shares, abs=tolerance)


def test_scarce_source_is_fully_sampled_and_unlisted_source_is_excluded(crawl):
    margin = Margin("source", {"news": 1, "web": 1, "absent": 5})
    mixed = mix_to_targets(crawl, [margin], token_share=0.6).toArrow().to_pandas()
    sample_rates = mixed.groupby("source").sampled.mean()
    assert (sample_rates["news"], sample_rates["books"]) == (1, 0)
    web = mixed[mixed.source == "web"]
    assert web.n_tokens @ web.probability == pytest.approx(0.3 * mixed.n_tokens.sum())


@pytest.mark.parametrize("first", [10, 4995])
def test_each_of_a_thousand_sources_has_its_own_target(spark, first):
    tokens = np.array([first] + [10] * 999)
    rows = [
        (n, f"site{n}", "en", "art", size) for n, size in enumerate(tokens.tolist())
    ]
    docs = spark.createDataFrame(
        rows, ["doc_id", "source", "lang", "topic", "n_tokens"]
    )
    mixed = mix_to_targets(docs, queries.MIXTURE).toArrow().sort_by("doc_id")
    target_tokens = 0.5 * tokens.sum() * tokens**0.5 / (tokens**0.5).sum()
    assert mixed["probability"].to_numpy() == pytest.approx(target_tokens / tokens)


@pytest.mark.parametrize(
    "margins",
    [
        [Margin("topic", {"law": 2}, rest=3), Margin("source", exponent=0.5)],
        [Margin("source", {"news": 9, "web": 1, "absent": 5})],
    ],
)
def test_distributed_fit_matches_local_fit(spark, crawl, easily_hot, margins):
    edge_case_df = spark.createDataFrame([(-1, "empty", "en", None, 0)], crawl.schema)
    docs = crawl.replace("books", None).union(edge_case_df)
    local = mix_to_targets(docs, margins, token_share=0.2).toArrow().sort_by("doc_id")
    with session_settings(spark, {LOCAL_CELLS_SETTING: "0"}):
        distributed = (
            mix_to_targets(docs, margins, token_share=0.2).toArrow().sort_by("doc_id")
        )
    assert distributed.num_rows == docs.count()
    assert (
        distributed.drop("probability").to_pydict()
        == local.drop("probability").to_pydict()
    )
    np.testing.assert_allclose(
        distributed["probability"], local["probability"], atol=1e-9
    )


def test_sample_depends_on_seed_but_not_on_partitioning(crawl):
    def sample(docs, seed):
        return row_multiset(
            mix_to_targets(docs, [Margin("lang")], seed=seed).where("sampled"), "doc_id"
        )

    assert sample(crawl, 1) == sample(crawl.repartition(5), 1) != sample(crawl, 2)


def test_raking_preserves_odds_ratio_of_two_by_two_table():
    tokens = np.array([400, 100, 100, 400])
    cells = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    a, b, c, d = tokens * rake(
        tokens, cells, [np.array([70, 30]), np.array([50, 50])], 0.1
    )
    assert (a + b, a + c, a * d / (b * c)) == pytest.approx((70, 50, 16), rel=1e-5)


def test_assigns_topic_with_most_keyword_matches_and_breaks_ties_by_order(spark):
    texts = ["LICENSE: api key", "license api", "nothing here", None]
    tagged = with_tokens_and_topics(documents(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    expected = [(3, "technical"), (2, "legal"), (2, "general"), (0, "general")]
    assert tagged.select("n_tokens", "topic").collect() == expected


def test_edge_case_rows_get_valid_probabilities_and_duplicates_are_sampled_together(
    spark,
):
    languages, sources = [None, "en"], [None, "", "a"]
    rows = [
        (n, text, languages[n % 2], sources[n % 3])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(None, "no id"), (50, "word " * 300_000, "de", "b")]
    mixed = queries.apply_mixture(with_conflicting_columns(documents(spark, rows * 2)))
    assert list(row_multiset(mixed, "doc_id", "sampled").values()) == [2] * len(rows)
    assert all(
        0 <= row["probability"] <= 1 and row["count"] == "mine"
        for row in collect_records(mixed)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_tokens_is_sampled_uniformly(spark, rows):
    mixed = queries.apply_mixture(documents(spark, rows))
    assert [row.probability for row in mixed.collect()] == [
        queries.MIXED_TOKEN_SHARE
    ] * len(rows)


def test_fits_over_a_million_cells(spark):
    columns = "id AS doc_id", "id AS source", "1 + id % 2 * 3 AS n_tokens"
    docs = spark.range(1_000_002).selectExpr(*columns)
    mixed = mix_to_targets(docs, [Margin("source", exponent=0.5)], token_share=0.3)
    rates = mixed.selectExpr("n_tokens", "round(probability, 9) AS rate")
    counts = rates.groupBy("n_tokens", "rate").count().collect()
    assert sorted(counts) == [(1, 0.5, 500_001), (4, 0.25, 500_001)]
