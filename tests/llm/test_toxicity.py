"""Tests for toxicity scoring. All insults and threats are synthetic and target no one."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm import queries
from rollcall.llm.abuse_grammar import (
    CASCADE,
    Role,
    Symbol,
    clause_weight,
    compile_cascade,
)
from rollcall.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tests.compare import row_multiset, collect_records, shared_data_dir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_labels_df,
    prose,
    with_conflicting_columns,
)
from tests.llm.folds import assert_held_out_labels_are_unused, held_out_recall

TABLE = compile_cascade()


def get_learned_insults(model):
    return set(model.lexicon[Role.INSULT]) - set(ToxicityModel().lexicon[Role.INSULT])


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(Role), max_size=12))
def test_compiled_cascade_matches_running_transducers_sequentially(roles):
    symbols = [Symbol(role) for role in (*roles, Role.END)]
    total_weight = 0
    for state, step in CASCADE:
        for i, symbol in enumerate(symbols):
            state, symbols[i], weight = step(state, symbol)
            total_weight += weight
    assert clause_weight(TABLE, roles) == pytest.approx(total_weight)


def test_toxic_weight_depends_on_clause_context(spark):
    expected_weights = {
        "You are an idiot.": 2,
        "Idiot, you!": 2,
        "What an idiot. You know?": 1,
        "You are not an idiot.": 0,
        "You aren't stupid": 0,
        "That is not true but you are stupid": 2,
        "Not now.\nIdiot": 1,
        "The witness said you are a stupid idiot.": 0.1,
        "I will kill you": 3,
        "I would never hurt you": 0,
        "Kill the process. You can restart it.": 0,
        "The letter claimed that Kim would hurt them": 0.15,
        "I will hurt you, you PATHETIC loser": 7,
    }
    scored = collect_records(
        score_toxicity(documents(spark, enumerate(expected_weights)), ToxicityModel())
    )
    assert {row["text"]: row["toxic_weight"] for row in scored} == expected_weights
    assert all((row["score"] >= 0.5) == (row["toxic_weight"] >= 1) for row in scored)


def test_counts_all_insults_in_long_clause_regardless_of_target_position(spark):
    clause = ("idiot " + "word " * 9) * 500
    texts = [clause, f"you {clause}", f"{clause} you", f"{clause} but {clause} you"]
    scored = score_toxicity(documents(spark, enumerate(texts)), ToxicityModel())
    rows = scored.orderBy("doc_id").collect()
    assert [row.toxic_weight for row in rows] == [500, 1000, 1000, 1500]
    assert all(row.score >= 0.5 for row in rows)


def test_learns_new_insults_from_labels_and_applies_grammar_rules(spark):
    rng = Random(1)
    rows = [(n, prose(rng, 40) + " Blörg." * (n % 8 == 0)) for n in range(240)]
    labels = make_labels_df(spark, [(n, int(n % 8 == 0)) for n, _ in rows])
    model = train_toxicity(documents(spark, rows), labels)
    assert get_learned_insults(model) == {"blörg*"}
    scored = score_toxicity(
        documents(spark, enumerate(["you BLÖRGS", "never a blörg"])), model
    )
    assert [row.score >= 0.5 for row in scored.orderBy("doc_id").collect()] == [
        True,
        False,
    ]


def test_learned_stem_is_longest_common_prefix_of_examples(spark):
    rng = Random(4)
    suffixes = {0: " Clown.", 1: " Trashy.", 2: " Trashed."}
    rows = [(n, prose(rng, 40) + suffixes.get(n % 16, "")) for n in range(320)]
    labels = make_labels_df(spark, [(n, int(n % 16 in suffixes)) for n, _ in rows])
    model = train_toxicity(documents(spark, rows), labels)
    assert get_learned_insults(model) == {"clown*", "trash*"}
    expected = {
        "You clowns": True,
        "Utter trash": True,
        "A clowder": False,
        "Día tras día": False,
    }
    scored = collect_records(
        score_toxicity(documents(spark, enumerate(expected)), model)
    )
    assert {row["text"]: row["score"] >= 0.5 for row in scored} == expected


def test_duplicates_of_one_toxic_text_do_not_extend_lexicon(spark):
    rng = Random(3)
    rows = [
        (n, prose(rng, 40) if n % 8 else "Quiet zebras graze, idiot")
        for n in range(240)
    ]
    labels = make_labels_df(spark, [(n, int(n % 8 == 0)) for n, _ in rows])
    assert (
        train_toxicity(documents(spark, rows), labels).lexicon
        == ToxicityModel().lexicon
    )


def test_edge_case_rows_are_non_toxic_and_long_text_is_not_truncated(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "fine"),
        (99, prose(Random(2), 200_000) + " I kill you"),
    ]
    docs = with_conflicting_columns(documents(spark, rows * 2))
    scored = score_toxicity(
        docs, train_toxicity(docs, make_labels_df(spark, [(0, 1), (1, 0), (2, None)]))
    )
    assert row_multiset(scored, "toxic_clauses") == {(0,): 2 * len(rows) - 2, (1,): 2}
    for row in collect_records(scored):
        assert (row["score"] >= 0.5) == (row["doc_id"] == 99) and row["label"] == "mine"


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        score_toxicity(docs, train_toxicity(docs, make_labels_df(spark, []))).collect()
        == []
    )


def test_held_out_recall_meets_thresholds(spark):
    data_dir = shared_data_dir("sf0.1")
    recall = held_out_recall(
        queries.toxicity_scores(spark, data_dir), data_dir, "toxic"
    )
    assert recall[0] >= 0.99 and recall[1] >= 0.9


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    assert_held_out_labels_are_unused(
        spark, tmp_path, queries.toxicity_scores, 0, 5, 0.5
    )
