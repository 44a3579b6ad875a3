from collections import Counter, defaultdict
from random import Random
from unittest.mock import patch

import pytest

from rollcall.llm import queries
from rollcall.llm.line_dedup import (
    SORTED_SCAN_CONF,
    LineIndex,
    drop_repeated_lines,
    drop_seen_lines,
    hash_lines,
)
from rollcall.session import session_settings
from rollcall.sources.folders import Folder
from rollcall.sqltext import sql_text
from tests.compare import assert_matches_sql, row_multiset, shared_data_dir
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

FOOTER = "All rights reserved, always."


def brute_force_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 20:
                doc_ids_by_line[normalize(line)].add(doc_id)
    max_id_by_line = {
        line: max(ids) for line, ids in doc_ids_by_line.items() if len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id in (None, max_id_by_line.get(normalize(line), doc_id))
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("batches, fan_in", [(1, 3), (5, 2)])
def test_matches_brute_force_on_edge_cases_regardless_of_batching(
    spark, easily_hot, batches, fan_in
):
    rng = Random(batches)
    line_pool = [f"line number {i} of the shared pool" for i in range(60)] + [
        "",
        "short",
    ]
    line_pool += [
        FOOTER,
        f" \t{FOOTER.upper()}\r",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "🌿" * 10,
        "ÉA" * 10,
    ]
    rows = [
        (i - 9, "\n".join(rng.choices(line_pool, k=rng.randrange(8))))
        for i in range(50)
    ]
    rows += [(100 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        rows[3],
        (rows[4][0], FOOTER),
        (None, FOOTER),
        (60, "\n".join(line_pool * 300)),
    ]
    deduped_df = drop_repeated_lines(
        with_conflicting_columns(documents(spark, rows)), batches=batches, fan_in=fan_in
    )
    assert row_multiset(
        deduped_df, "doc_id", "text", "n_lines", "n_dropped"
    ) == Counter(brute_force_dedup(rows))
    assert set(row_multiset(deduped_df, "line_hash", "a.b")) == {("mine", "mine")}


def test_dedup_requires_three_documents_and_keeps_line_in_highest_doc_id(spark):
    two_doc_line = "Only two documents have this."
    texts = [
        f"{FOOTER}\n{two_doc_line}\n{two_doc_line}",
        f"{two_doc_line}\n {FOOTER.lower()}",
        f"{FOOTER}\n{FOOTER}",
    ]
    deduped_df = drop_repeated_lines(documents(spark, enumerate(texts)))
    expected = [f"{two_doc_line}\n{two_doc_line}", two_doc_line, texts[2]]
    assert sorted(row_multiset(deduped_df, "doc_id", "text")) == list(
        enumerate(expected)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).count() == 0


def test_matches_reference_sql_on_shared_dataset(spark):
    data_dir = shared_data_dir("sf0.01")
    assert_matches_sql(
        queries.line_dedup(spark, data_dir), sql_text("llm/kept_lines"), data_dir
    )


def test_persistent_index_compacts_and_survives_restarts_and_replays(spark, folder):
    def ingest_document(doc_id):
        unique_line = f"the own line of document {doc_id}"
        batch_df = documents(spark, [(doc_id, f"{FOOTER}\n{unique_line}")])
        deduped_df = drop_seen_lines(batch_df, LineIndex(folder, fan_in=2, buckets=2))
        assert deduped_df.first().text == (
            unique_line if doc_id else f"{FOOTER}\n{unique_line}"
        )

    ingest_document(0)
    with patch.object(Folder, "write_note", side_effect=OSError), pytest.raises(
        OSError
    ):
        ingest_document(1)
    for doc_id in (1, 2, 0, 3):
        ingest_document(doc_id)
    runs = LineIndex(folder).runs
    assert sorted((run.level, run_df.count()) for run, run_df in runs.items()) == [
        (0, 1),
        (2, 4),
    ]
    assert not spark.catalog.listTables()


def test_batch_join_does_not_shuffle_or_sort_index_runs(spark, folder, capsys):
    index = LineIndex(folder)
    for doc_id in range(2):
        index.add(hash_lines(documents(spark, [(doc_id, f"{FOOTER} {doc_id}")]), 20))
    batch_df = queries.read(spark, shared_data_dir("sf0.001"), "documents")
    with session_settings(spark, SORTED_SCAN_CONF):
        index.unseen(hash_lines(batch_df, 20)).explain()
    plan = capsys.readouterr().out
    assert [plan.count(node) for node in ("SortMergeJoin", "Exchange", "- Sort ")] == [
        2,
        1,
        1,
    ]
