"""Tests comparing the array helpers with plain Python equivalents."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm.batches import add_batch_columns, iter_slices, whole_text
from rollcall.llm.learning import sample_labelled_docs, minimise
from rollcall.llm.ragged import Ragged
from rollcall.llm.words import WordLists, tokenize_alphanumeric, tokenize_whitespace
from tests.compare import row_multiset
from tests.llm.corpus import documents, make_labels_df


def to_word_lists(words):
    flat_words = words.spell(np.arange(len(words.starts))).to_pylist()
    return [
        row.tolist()
        for row in Ragged(np.array(flat_words, object), words.hashes.offsets)
    ]


@settings(deadline=None)
@given(st.lists(st.text("aAbÉ🌿\0 \n\v ", max_size=40), max_size=6))
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = tokenize_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [re.findall(r"[^ \t-\r]+", text.replace("A", "a")) for text in texts]
    assert to_word_lists(words) == expected
    flat_words = sum(expected, [])
    hashes = words.hashes.values.tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


def test_long_word_hash_depends_on_every_position():
    words = ["a" * i + "b" + "a" * (99 - i) for i in range(100)]
    assert len(set(tokenize_whitespace(pa.array(words)).hashes.values.tolist())) == 100


def test_alphanumeric_tokenizer_drops_unicode_punctuation():
    words = tokenize_alphanumeric(pa.array(["«Été» — don’t, 42!", "你好。世界", "…"]))
    assert to_word_lists(words) == [["été", "don", "t", "42"], ["你好", "世界"], []]
    assert WordLists(["ÉTÉ"], ["t", "été"]).find(words.hashes.values).tolist() == [
        1,
        0,
        2,
        0,
        0,
        0,
    ]
    assert not WordLists().find(words.hashes.values).any()


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 4), max_size=6), max_size=6))
def test_ragged_distinct_deduplicates_and_sorts_each_list(lists):
    ragged = Ragged.from_lists(pa.array(lists, pa.list_(pa.int64())))
    assert ragged.distinct().to_lists().to_pylist() == [
        sorted(set(values)) for values in lists
    ]


def test_slices_cover_all_rows_without_splitting_long_text():
    texts = pa.array(["aaaa", None, "b" * 30, "c", "d"])
    assert [(part.start, part.stop) for part in iter_slices([texts], 10)] == [
        (0, 3),
        (3, 5),
    ]


def test_invalid_utf8_is_passed_to_operator_as_replacement_character(spark):
    # Synthetic input containing an invalid UTF-8 byte.
    df = spark.sql("SELECT string(X'61FF') AS text")
    result_df = add_batch_columns(
        df, [whole_text()], lambda texts: [texts], "echo string"
    )
    assert result_df.select("echo").first().echo == "a�"


def test_sample_respects_size_limit_and_ignores_invalid_labels(spark):
    docs = documents(spark, [(n, str(n)) for n in range(30)])
    labels = make_labels_df(
        spark, [(0, 0), (0, 1), (1, None), (None, 1), (2, 7), (3, 0), (99, 1)]
    )
    assert row_multiset(sample_labelled_docs(docs, labels, 10), "doc_id", "label") == {
        (0, 1): 1,
        (3, 0): 1,
    }
    assert (
        sample_labelled_docs(
            docs, make_labels_df(spark, [(n, 1) for n in range(30)]), 7
        ).count()
        == 7
    )


def test_minimise_converges_on_ill_conditioned_quadratic():
    scales = np.array([1, 30, 1000.0])
    optimum = np.array([3, -2, 0.5])
    solution = minimise(
        lambda x: (scales @ (x - optimum) ** 2, 2 * scales * (x - optimum)),
        np.zeros(3),
        tolerance=1e-14,
    )
    assert solution == pytest.approx(optimum, abs=1e-4)
