from math import floor, inf, nan
from random import Random

import numpy as np
import pytest

from rollcall.llm import queries
from rollcall.llm.block_search import BlockIndex, quantize, top_inner_products
from rollcall.sqltext import sql_text
from tests.compare import assert_matches_sql, row_multiset, shared_data_dir
from tests.llm.corpus import table, with_conflicting_columns


def make_quantized_vectors(spark, rows):
    return quantize(
        with_conflicting_columns(spark.createDataFrame(table("embeddings", rows)))
    )


def brute_force_top_k(rows, query_ids, k):
    quantized = {
        vec_id: [floor(256 * x) for x in embedding] for vec_id, embedding in rows
    }
    for query_id in query_ids:
        candidate_ids = (other_id for other_id in quantized if other_id != query_id)
        neg_scores = [
            (-sum(x * y for x, y in zip(quantized[query_id], quantized[i])), i)
            for i in candidate_ids
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], start=1):
            yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize("scale", [1 / 512, 129, 1_000_001])
def test_sharded_search_matches_brute_force_with_many_ties(spark, scale):
    rng = Random(1)
    rows = [
        (vec_id, [scale * rng.randrange(-3, 4) for _ in range(rng.randrange(4))])
        for vec_id in range(-100, 300)
    ]
    vectors_df = make_quantized_vectors(spark, rows)
    hits_df = top_inner_products(
        vectors_df.where("vec_id % 5 = 0"), vectors_df, 5, 2, 150, 30
    )
    assert sorted(row_multiset(hits_df).elements()) == list(
        brute_force_top_k(rows, range(-100, 300, 5), 5)
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(0, [1, 0]), (1, [-1, 0.5]), (2, [0, 0])]
    invalid_rows = [
        (3, None),
        (4, [1, None]),
        (5, [nan, 1]),
        (6, [-inf, 1]),
        (7, [1e30]),
        (None, [1]),
    ]
    vectors_df = make_quantized_vectors(
        spark, [*valid_rows, *invalid_rows, valid_rows[1], (0, [0.5, 9])]
    )
    hits = row_multiset(top_inner_products(vectors_df, vectors_df))
    assert sorted(hits.elements()) == list(brute_force_top_k(valid_rows, range(3), 5))


def test_prunes_most_blocks_when_vectors_are_clustered_by_id():
    rng = np.random.default_rng(1)
    matrix = rng.integers(-99, 99, (128, 24)).repeat(32, axis=0)
    matrix += rng.integers(0, 5, (4096, 24))
    ids = np.arange(len(matrix))
    index = BlockIndex(ids, matrix, 16)
    _, _, scores = index.search(ids[::100], matrix[::100], 5)
    inner_products = matrix[::100] @ matrix.T
    inner_products[np.arange(len(inner_products)), ids[::100]] = -(10**9)
    assert scores.tolist() == np.sort(inner_products)[:, :-6:-1].ravel().tolist()
    assert index.blocks_scored < 0.1 * 256 * len(inner_products)


@pytest.mark.parametrize("asking, held", [([], []), ([(0, [1])], []), ([], [(0, [1])])])
def test_empty_queries_or_candidates_return_no_rows(spark, asking, held):
    assert (
        top_inner_products(
            make_quantized_vectors(spark, asking), make_quantized_vectors(spark, held)
        ).collect()
        == []
    )


def test_matches_reference_sql_on_shared_dataset(spark):
    data_dir = shared_data_dir("sf0.1")
    sql = sql_text("llm/greatest_inner_products")
    assert_matches_sql(queries.nearest_vectors(spark, data_dir), sql, data_dir)
