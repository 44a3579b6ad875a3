"""Holdout checks shared by the tests for both classifier queries."""

from zlib import crc32

from rollcall.llm.queries import read
from tests.compare import row_multiset, collect_records, shared_data_dir
from tests.llm.corpus import write_corpus


def held_out_recall(scored_df, data_dir, label_col) -> dict[int, float]:
    """Return the per-class recall on the held-out documents."""
    labeled_df = scored_df.where("held_out").join(
        read(scored_df.sparkSession, data_dir, "labels"), "doc_id"
    )
    outcomes_df = labeled_df.selectExpr(
        label_col, f"int(predicted = {label_col}) AS right"
    )
    return dict(outcomes_df.groupBy(label_col).avg("right").collect())


def assert_held_out_labels_are_unused(
    spark, tmp_path, query, held_out_fold, num_folds, threshold
):
    """Check for leakage: flipping held-out labels and nulling lang and source must not change the result."""

    def is_held_out(doc_id):
        return crc32(str(doc_id).encode()) % num_folds == held_out_fold

    data_dir = shared_data_dir("sf0.01")
    doc_rows = row_multiset(read(spark, data_dir, "documents"), "doc_id", "text")
    labels = read(spark, data_dir, "labels").collect()
    flipped_labels = [
        (doc_id, quality ^ is_held_out(doc_id), toxic ^ is_held_out(doc_id))
        for doc_id, quality, toxic in labels
    ]
    predictions = query(spark, data_dir).toArrow()
    assert row_multiset(
        query(spark, write_corpus(tmp_path, documents=doc_rows, labels=flipped_labels))
    ) == row_multiset(predictions)
    assert len(predictions) == len(doc_rows)
    for row in collect_records(predictions):
        assert row["held_out"] == is_held_out(row["doc_id"])
        assert 0 <= row["score"] <= 1 and row["predicted"] == (
            row["score"] >= threshold
        )
