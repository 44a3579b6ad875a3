from collections import Counter
from itertools import combinations
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm import jaccard_join, queries, set_index
from rollcall.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.compare import row_multiset, shared_data_dir
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_pairs(rows, width=5, threshold_pct=80):
    shingle_sets = [
        (doc_id, shingles(text, width))
        for doc_id, text in sorted(rows, key=lambda r: r[0])
    ]
    for (id_a, set_a), (id_b, set_b) in combinations(shingle_sets, 2):
        if (overlap := len(set_a & set_b)) and 100 * overlap >= threshold_pct * (
            len(set_a) + len(set_b) - overlap
        ):
            yield id_a, id_b, round(overlap / len(set_a | set_b), 9)


def brute_force_groups(rows, width=5, threshold_pct=80):
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for id_a, id_b, _ in brute_force_pairs(rows, width, threshold_pct):
        merged = groups[id_a] | groups[id_b]
        groups |= dict.fromkeys(merged, merged)
    return Counter(
        (member_id, len(shingles(text, width)), min(groups[member_id]))
        for member_id, text in rows
    )


def apply_random_edits(rng, text):
    words = text.split(" ")
    pos = rng.randrange(len(words))
    words[pos : pos + rng.randrange(3)] = rng.choices("xyz", k=rng.randrange(3))
    return " ".join(words)


def make_near_duplicates(seed):
    """Generate clusters by editing earlier texts, so that many pairs are near the similarity threshold."""
    rng, texts = Random(seed), []
    for num_words in (3, 6, 30, 45, 60, 90):
        cluster = [prose(rng, num_words)]
        for _ in range(25):
            cluster.append(apply_random_edits(rng, rng.choice(cluster)))
        texts += [*cluster, cluster[0].upper().replace(" ", "\t\n")]
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return list(enumerate(texts, start=-20))


@pytest.fixture
def tiny_tiles(tiny_blocks):
    with patch.object(set_index, "_TILE_SETS", 3):
        yield


def test_groups_match_brute_force_when_all_keys_are_hot(spark, tiny_tiles, easily_hot):
    rows = make_near_duplicates(1)
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows))
    )
    assert row_multiset(groups_df) == brute_force_groups(rows)


@pytest.mark.parametrize("width, percent", [(5, 80), (1, 50), (3, 100)])
def test_finds_all_similar_pairs_of_distinct_texts(spark, tiny_tiles, width, percent):
    rows = make_near_duplicates(width)
    min_id_by_text = {text or "": doc_id for doc_id, text in reversed(rows)}
    pairs_df, members_df = find_similar_pairs(documents(spark, rows), width, percent)
    expected = brute_force_pairs(
        [(doc_id, text) for text, doc_id in min_id_by_text.items()], width, percent
    )
    assert sorted(
        (id_a, id_b, round(jaccard, 9)) for id_a, id_b, jaccard in pairs_df.collect()
    ) == list(expected)
    assert row_multiset(members_df) == {
        (member_id, min_id_by_text[text] if shingles(text, 1) else member_id): 1
        for member_id, text in rows
    }


def test_similarity_threshold_is_inclusive_at_80_percent(spark):
    words = [f"w{i}" for i in range(104)]
    rows = [(0, " ".join(words)), (1, " ".join(words[:84])), (2, " ".join(words[21:]))]
    assert sorted(row_multiset(find_near_duplicate_groups(documents(spark, rows)))) == [
        (0, 100, 0),
        (1, 80, 0),
        (2, 79, 2),
    ]


@pytest.fixture
def verified():
    """Count how many times each candidate pair is verified."""
    original_verify = jaccard_join._PrefixJoin.verify
    pair_counts = Counter()

    def verify_spy(join, candidates):
        pairs_df = original_verify(join, candidates)
        pair_counts.update(row_multiset(pairs_df, "a", "b"))
        return pairs_df

    with patch.object(jaccard_join._PrefixJoin, "verify", verify_spy):
        yield pair_counts


@pytest.mark.parametrize("excerpts", [0, 60])
def test_near_duplicates_avoid_all_pairs_verification(spark, verified, excerpts):
    """Excerpts rank the shared n-grams earliest but do not match any of the near-duplicates."""
    rng = Random(3)
    original = prose(rng, 200)
    texts = [
        apply_random_edits(rng, apply_random_edits(rng, original)) for _ in range(600)
    ]
    texts += [" ".join(original.split()[3 * i : 3 * i + 25]) for i in range(excerpts)]
    groups_df = find_near_duplicate_groups(documents(spark, enumerate(texts)))
    assert row_multiset(groups_df, "component_id")[0,] == 600
    assert (
        set(verified.values()) == {1} and len(verified) < (30 if excerpts else 12) * 600
    )


def test_templated_texts_just_below_threshold_are_pruned_before_shuffle(
    spark, verified
):
    rng = Random(6)
    template, rows = prose(rng, 200).split(), []
    for doc_id in range(300):
        edit_positions = rng.sample(range(4, 196, 5), 4)
        words = (
            f"own{doc_id}" if pos in edit_positions else word
            for pos, word in enumerate(template)
        )
        rows.append((doc_id, " ".join(words)))
    assert row_multiset(
        find_near_duplicate_groups(documents(spark, rows))
    ) == brute_force_groups(rows)
    assert len(verified) < 10 * len(rows)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = prose(Random(4), 150_000)
    short_text = prose(Random(5), 40)
    expected_rows = [
        (1, long_text),
        (3, short_text),
        (4, None),
        (5, ""),
        (None, "no id"),
        (3, "a second text"),
    ]
    duplicate_rows = [
        (2, f"{long_text} more"),
        (3, short_text),
        (None, short_text),
        (9, short_text.upper()),
    ]
    docs_df = with_conflicting_columns(documents(spark, duplicate_rows + expected_rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert row_multiset(deduped_df) == row_multiset(
        with_conflicting_columns(documents(spark, expected_rows))
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


def test_groups_match_brute_force_on_shared_dataset(spark):
    data_dir = shared_data_dir("sf0.001")
    rows = list(
        row_multiset(queries.read(spark, data_dir, "documents"), "doc_id", "text")
    )
    assert row_multiset(queries.jaccard_groups(spark, data_dir)) == brute_force_groups(
        rows
    )


@settings(deadline=None, max_examples=500)
@given(*[st.sets(st.integers(0, 25), min_size=1)] * 2, st.integers(1, 100))
def test_filters_have_no_false_negatives(a, b, threshold_pct):
    sorted_a = np.array(sorted(a))
    sorted_b = np.array(sorted(b))
    assert jaccard_join.suffix_overlap_bound(sorted_a, sorted_b) >= len(a & b)
    expected = (
        len(a & b) / len(a | b)
        if 100 * len(a & b) >= threshold_pct * len(a | b)
        else None
    )
    assert (
        jaccard_join.verify_jaccard(sorted_a, sorted_b, len(a), len(b), threshold_pct)
        == expected
    )


def test_suffix_overlap_bound_is_low_for_disjoint_ranges():
    assert jaccard_join.suffix_overlap_bound(np.arange(100), np.arange(100, 200)) < 25
