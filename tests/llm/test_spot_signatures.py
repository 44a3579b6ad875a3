import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from rollcall.llm.spot_signatures import (
    ANCHORS,
    SpotSignatureExtractor,
    compare_texts,
    find_matching_pairs,
    pruned_jaccard,
    decode_fingerprint,
)
from rollcall.llm.words import STOP_WORDS
from tests.compare import collect_records
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns


def spots(text, chain=2, distance=1):
    words = re.findall(r"\w+", text.lower())
    signatures = set()
    for i, word in enumerate(words):
        if word in ANCHORS:
            content_words = [
                w for w in words[i:] if w not in STOP_WORDS and w not in ANCHORS
            ]
            if chain_words := content_words[distance - 1 :: distance][:chain]:
                signatures.add((word, *chain_words))
    return signatures


def jaccard(a, b):
    return len(a & b) / len(a | b)


@pytest.mark.parametrize("chain, distance", [(2, 1), (3, 2), (1, 3)])
def test_signatures_match_reference_implementation(chain, distance):
    text = prose(Random(chain), 300)
    texts = [text, text[:900], text[600:], f"{text} the last"]
    signatures = SpotSignatureExtractor(chain=chain, distance=distance).signatures(
        pa.array(texts)
    )
    actual = [set(hashes.tolist()) for hashes in signatures]
    expected = [spots(t, chain, distance) for t in texts]
    overlaps = [len(a & b) for a in actual for b in actual]
    assert overlaps == [len(a & b) for a in expected for b in expected]


def test_signatures_ignore_menus_case_and_stop_words_within_chains():
    texts = [
        "The mayor of Ava is opening new parks.",
        "Home | Shop\nTHE MAYOR, AVA IS OPENING NEW",
    ]
    first, second = SpotSignatureExtractor().signatures(pa.array(texts))
    assert len(first) == 2 and first.tolist() == second.tolist()


@pytest.mark.parametrize(
    "size, gap, notices", [(200, " ", 1), (12, "\n", 1), (200, "\n", 9)]
)
def test_licence_line_does_not_dominate_signatures_of_text_without_anchors(
    size, gap, notices
):
    rng = Random(size)
    notice = f"{gap}Licensed under the Example License" * notices
    word_lists = ([w for w in prose(rng, 999).split() if len(w) > 4] for _ in "ab")
    text, other = (" ".join(words[:size]) for words in word_lists)
    signatures = SpotSignatureExtractor().signatures(
        pa.array([text, text + notice, other + notice])
    )
    plain, licensed, unrelated = (set(hashes.tolist()) for hashes in signatures)
    assert jaccard(plain, licensed) >= (size - 2) / (size + 8)
    assert jaccard(licensed, unrelated) <= 3 / size


def test_licence_line_does_not_dominate_signatures_after_repeated_anchors():
    # Synthetic junk text.
    texts = [
        f"{word} " * 100 + "the " * 100 + "\nLicensed as Example"
        for word in ("up", "down")
    ]
    first, second = SpotSignatureExtractor().signatures(pa.array(texts))
    assert pruned_jaccard(first, second, 80) == 0


@pytest.mark.parametrize("percent", [0, 30, 80, 100])
def test_pruning_only_zeroes_similarity_below_threshold(percent):
    rng = Random(percent)
    for _ in range(60):
        a, b = (
            set(rng.sample(range(1000), rng.choice([5, 700, 930, 1000]))) for _ in "ab"
        )
        expected = jaccard(a, b) if 100 * len(a & b) >= percent * len(a | b) else 0
        assert (
            pruned_jaccard(np.array(sorted(a)), np.array(sorted(b)), percent)
            == expected
        )


def test_edge_case_texts_match_themselves_but_not_each_other(spark):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "list of words without anchor",
        prose(Random(1), 200_000),
    ]
    rows = [(0, text, text, texts[n - 1]) for n, text in enumerate(texts)] + [
        (None, None, "", "x")
    ]
    docs = with_conflicting_columns(documents(spark, rows * 2))
    compared = collect_records(compare_texts(docs, ["lang", "source"]))
    assert len(compared) == 2 * len(rows)
    for row in compared:
        assert (
            row["fingerprint"] == row["lang_fingerprint"] != row["source_fingerprint"]
        )
        assert (row["near_lang"], row["near_source"], row["score"]) == (1, 0, "mine")
        assert row["matches_lang"] and not row["matches_source"]
        assert bool(len(decode_fingerprint(row["fingerprint"]))) == bool(row["text"])


def test_matcher_finds_all_pairs_across_length_partitions(spark, tiny_blocks):
    rng = Random(2)
    word_lists = [prose(rng, 400).split() for _ in range(3)]
    texts = [
        " ".join(words[:end]) for words in word_lists for end in range(100, 400, 17)
    ]
    signature_sets = list(enumerate(map(spots, texts)))
    pairs = (
        (a, b, jaccard(x, y)) for (a, x), (b, y) in combinations(signature_sets, 2)
    )
    matches, members = find_matching_pairs(
        documents(spark, enumerate([*texts, texts[5], None, ""]))
    )
    assert sorted(map(tuple, matches.collect())) == [
        pair for pair in pairs if pair[2] >= 0.8
    ]
    assert members.where("doc_id != representative").collect() == [(len(texts), 5)]


def test_empty_input_returns_no_rows(spark):
    results = compare_texts(documents(spark, [])), *find_matching_pairs(
        documents(spark, [])
    )
    assert not any(df.collect() for df in results)
