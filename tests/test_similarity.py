"""Test fuzzy name matching against a brute-force comparison of all pairs."""

import re
from itertools import combinations
from random import Random
from unittest.mock import patch

import pyarrow as pa
import pytest

from rollcall.operators import similarity
from rollcall.plans.identity import similar_user_pairs
from rollcall.sqltext import sql_text
from tests.compare import query_duckdb, row_multiset, shared_data_dir


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def add_typos(rng: Random, name: str) -> str:
    for _ in range(rng.randrange(4)):
        position = rng.randrange(len(name) + 1)
        inserted = rng.choice(["", "a", "é", "🌿"])
        delete_count = rng.randrange(2)
        name = name[:position] + inserted + name[position + delete_count :]
    return name


@pytest.mark.parametrize("pieces", [3, 5, 8])
def test_finds_all_similar_pairs_regardless_of_segment_count(spark, pieces):
    rng = Random(pieces)
    lengths = (1, 2, 3, 4, 5, 7, 9, 14, 23, 70)
    base_names = ["".join(rng.choices("abé🌿 ", k=length)) for length in lengths]
    blocks = [
        {base_name, *(add_typos(rng, base_name) for _ in range(40))} - {""}
        for base_name in base_names
    ]
    records = [
        {"block": block, "name": name}
        for block, names in enumerate(blocks)
        for name in names
    ]
    names_df = spark.createDataFrame(pa.Table.from_pylist(records))
    with patch.object(similarity, "_FEWEST_PIECES", pieces):
        pairs = row_multiset(similarity.find_similar_names(names_df, ["block"]))
    expected = [
        (block, a, b, distance)
        for block, names in enumerate(blocks)
        for a, b in combinations(sorted(names), 2)
        if (distance := edit_distance(a, b)) <= 2
    ]
    assert (
        sorted((block, *sorted([a, b]), n) for block, a, b, n in pairs.elements())
        == expected
    )


def test_finds_all_similar_pairs_in_large_block_with_shared_last_name(spark):
    rng = Random(1)
    first_names = {
        "".join(rng.choices("abcde", k=rng.randrange(1, 8))) for _ in range(1_300)
    }
    names = pa.table(
        {
            "block": [0] * len(first_names),
            "name": [f"{first} elm" for first in first_names],
        }
    )
    pairs = row_multiset(
        similarity.find_similar_names(spark.createDataFrame(names), ["block"]),
        "name_a",
        "name_b",
    )
    expected_pairs = (
        pair
        for pair in combinations(sorted(first_names), 2)
        if edit_distance(*pair) <= 2
    )
    assert sorted(map(sorted, pairs.elements())) == [
        [f"{a} elm", f"{b} elm"] for a, b in expected_pairs
    ]


def assert_all_similar_pairs(spark, data_dir):
    candidates = row_multiset(
        query_duckdb(sql_text("plans/similar_candidates"), data_dir)
    )
    expected = {
        (*pair, edit_distance(a, b)): 1
        for *pair, a, b in candidates
        if edit_distance(a, b) <= 2
    }
    assert expected and row_multiset(similar_user_pairs(spark, data_dir)) == expected


def test_finds_similar_accounts_in_shared_dataset(spark):
    assert_all_similar_pairs(spark, shared_data_dir("sf0.01"))


def test_finds_similar_accounts_with_many_duplicate_names(
    spark, awkward_dir, easily_hot
):
    assert_all_similar_pairs(spark, awkward_dir)


def test_short_names_with_same_hash_use_salted_join(spark, easily_hot, capsys):
    names = [chr(0x4E00 + n) + chr(0x5E00 + n) for n in range(40)]
    names_df = spark.createDataFrame(pa.table({"block": [0] * 40, "name": names}))
    pairs_df = similarity.find_similar_names(names_df, ["block"])
    assert pairs_df.count() == 40 * 39 // 2
    pairs_df.explain()
    assert re.search(r"SortMergeJoin \[hash#\d+L, __salt", capsys.readouterr().out)
