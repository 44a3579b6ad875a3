import struct
from hashlib import sha256
from random import Random
from unittest.mock import patch

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm import bpe, queries
from tests.compare import row_multiset, collect_records, shared_data_dir
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_vocabulary()


@pytest.fixture(scope="module")
def expected(vocabulary):
    return tiktoken_encoder(vocabulary)


def tiktoken_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def encode_to_lists(texts, vocabulary):
    return (
        bpe.encode_texts(pa.array(texts, pa.string()), vocabulary)
        .to_lists()
        .to_pylist()
    )


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("ab ", max_size=70), max_size=5),
)
def test_merges_match_tiktoken_for_arbitrary_ranks(tokens, texts):
    synthetic_vocab = bpe.Vocabulary.of(
        BYTE_RANKS | {token.encode(): 256 + i for i, token in enumerate(tokens)}
    )
    for min_step_size in (1, 1000):
        with patch.object(bpe, "_FEWEST_IN_STEP", min_step_size):
            assert encode_to_lists(texts, synthetic_vocab) == list(
                map(tiktoken_encoder(synthetic_vocab), texts)
            )


def test_merges_leftmost_pair_on_rank_tie():
    assert encode_to_lists(["aaaaa"], bpe.Vocabulary.of(BYTE_RANKS | {b"aa": 256})) == [
        [256, 256, 97]
    ]


def test_matches_tiktoken_on_unicode_control_characters_and_whitespace(
    vocabulary, expected
):
    rng = Random(1)
    code_points = [
        *range(0x530),
        *range(0x2000, 0x2070),
        *range(0x3000, 0x3100),
        0x1F33F,
        0xFEFF,
    ]
    fragments = [
        *map(chr, code_points),
        *["'s", "'LL", " ", "\n", "the", "12", "<|endoftext|>"] * 150,
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(500)]
    texts += ["a" * size for size in (7, 8, 9, 4095, 4096, 50_000)] + [
        " " * 999,
        "界" * 2000,
    ]
    assert encode_to_lists(texts, vocabulary) == list(map(expected, texts))


def test_edge_case_rows_round_trip(spark, vocabulary, expected):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, prose(Random(2), 300_000)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows * 2))
    results = collect_records(bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary))
    assert len(results) == 2 * len(rows)
    for row in results:
        text = row["text"] or ""
        assert (row["token_ids"], row["decoded"]) == (expected(text), text.encode())
        assert row["n_tokens"] == len(row["token_ids"]) and row["size"] == "mine"


def test_unknown_ids_decode_to_null():
    token_ids = pa.array(
        [[104, 105], [], None, [256], [-1], [104, None], [300]], pa.list_(pa.int32())
    )
    tokens = bpe.Vocabulary.of(BYTE_RANKS | {b"aa": 257}).tokens
    assert bpe.decode_token_ids(token_ids, tokens).to_pylist() == [
        b"hi",
        b"",
        *[None] * 5,
    ]


def test_vocabulary_requires_all_256_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary.of({b"a": 0})


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_digests_match_tiktoken_on_shared_dataset(spark, expected):
    def make_expected_row(doc_id, text):
        token_ids = expected(text)
        packed = struct.pack(f"<{len(token_ids)}I", *token_ids)
        return (
            doc_id,
            len(token_ids),
            sha256(packed).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    data_dir = shared_data_dir("sf0.01")
    rows = row_multiset(queries.read(spark, data_dir, "documents"), "doc_id", "text")
    assert row_multiset(queries.bpe_round_trip(spark, data_dir)) == {
        make_expected_row(*row): 1 for row in rows
    }
