"""Tests for the set index on heavily duplicated texts. All texts are synthetic."""

from functools import partial
from random import Random

import pytest
from pyspark.sql import functions as F

from rollcall.llm.jaccard_join import shingle_sets
from rollcall.llm.set_index import SetIndex, text_digest, drop_skewed_duplicates
from rollcall.llm.tally import BLOCK_BYTES_SETTING, row_bytes
from rollcall.session import session_settings
from tests.compare import row_multiset
from tests.llm.corpus import documents, prose

HEAVY, NAMELESS, LIGHT, LONG = (
    prose(Random(size), size) for size in (30, 31, 32, 2000)
)
ROWS = [
    *((n, HEAVY) for n in [None, *range(400, 99, -1)]),
    *[(None, NAMELESS)] * 40,
    *[(1, LIGHT), (2, LIGHT), (3, LONG)],
    *((n, None) for n in range(500, 600)),
]


@pytest.fixture
def docs(spark):
    with session_settings(spark, {BLOCK_BYTES_SETTING: "5000"}):
        yield documents(spark, ROWS)


def test_duplicates_that_would_fill_a_block_are_dropped_before_shuffle(docs):
    df = docs.select("doc_id", text_digest(), "text")
    result_df = drop_skewed_duplicates(df, df.withColumn("bytes", row_bytes()))
    assert result_df.columns == df.columns
    assert row_multiset(result_df, "doc_id") == {
        (None,): 40,
        **{(n,): 1 for n in (1, 2, 3, 100, 500)},
    }


def test_index_members_include_dropped_duplicates(docs):
    index = SetIndex.build(docs, partial(shingle_sets, width=5), 80)
    assert (index.document_count, index.text_count) == (len(ROWS), 5)
    min_doc_id = F.when(F.col("text") == HEAVY, 100).when(F.col("text") == LIGHT, 1)
    assert row_multiset(index.members()) == row_multiset(
        docs.select("doc_id", F.coalesce(min_doc_id, "doc_id"))
    )
