"""Tests for the corpus pipeline. The junk documents are synthetic test data."""

from random import Random

import corpus_pipeline
from tests.compare import collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    write_corpus,
)

FOOTER = "This is the footer of the whole site."


def test_each_stage_takes_effect_and_full_run_matches_staged_run(spark, tmp_path):
    rng = Random(1)
    clean = [f"{prose(rng, 80)}\n{prose(rng, 60)}\n{FOOTER}" for _ in range(160)]
    duplicates = [clean[0], clean[1].replace(" ", " new ", 1)]
    junk = [" | ".join(prose(rng, 90).upper().split()) for _ in range(40)]
    texts = [*clean, *duplicates, *junk]
    rows = [
        (n, text, "en", "big" if n % 8 else "small", len(text))
        for n, text in enumerate(texts)
    ]
    labels = [(n, int(text not in junk), 0) for n, text in enumerate(texts) if n % 2]
    data_dir = write_corpus(tmp_path, documents=rows, labels=labels)

    docs, outputs = documents(spark, rows), []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == corpus_pipeline.COLUMNS
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        outputs.append({row["doc_id"]: row for row in collect_records(docs)})
    filtered, trimmed, deduplicated, mixed, encoded = outputs

    assert filtered.keys() == trimmed.keys() == set(range(162))
    assert [n for n, row in trimmed.items() if FOOTER in row["text"]] == [161]
    assert all(row["n_chars"] == len(row["text"]) for row in trimmed.values())
    assert deduplicated == {n: trimmed[n] for n in range(160)}
    small_source_count = sum(row["source"] == "small" for row in mixed.values())
    assert 60 < len(mixed) < 100 and small_source_count / len(mixed) > 0.2
    assert encoded.keys() == mixed.keys() and all(
        row["round_trip"] for row in encoded.values()
    )
    assert {
        row["doc_id"]: row
        for row in collect_records(corpus_pipeline.run(spark, data_dir))
    } == encoded


def test_each_stage_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "No id."),
        (50, prose(Random(2), 100_000)),
    ] * 2
    docs = with_conflicting_columns(documents(spark, rows))
    data_dir = write_corpus(tmp_path)
    row_counts = [
        len(collect_records(stage(spark, docs, data_dir)))
        for _, stage in corpus_pipeline.STAGES
    ]
    assert row_counts == [
        len(rows),
        len(rows),
        len(rows) // 2,
        row_counts[3],
        len(rows),
    ]
    assert row_counts[3] % 2 == 0


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
