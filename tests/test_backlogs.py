"""Tests that folder streams never lose or duplicate rows, regardless of backlog file layout."""

import os
import time
from dataclasses import replace
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest

from rollcall.cli import main
from rollcall.layouts import COMMITS, MESSAGES, POSITION, STORED_COUNTS
from rollcall.operators.counts import flatten_window
from rollcall.sources import files
from rollcall.sources.positions import CommitLog, at_or_after
from rollcall.sqltext import sql_text
from rollcall.streaming import counts, ingest, resume
from rollcall.streaming.phone_alerts import ALERTS, LATE_USES, start_phone_alerts
from tests.awkward import make_edge_case_tables
from tests.builders import NOON, at, make_df, make_message, make_timed_message
from tests.compare import assert_matches_sql, row_multiset


@pytest.mark.parametrize("batching", [[], ["--batch-files=1"]])
@pytest.mark.parametrize(
    "command, layout, statement",
    [
        ("count-closed", counts.CLOSED_COUNTS, "streaming/closed_counts"),
        ("phone-alerts", ALERTS, "streaming/phone_alerts"),
    ],
)
def test_backlog_with_one_file_per_partition_matches_sql(
    rig, awkward_dir, command, layout, statement, batching
):
    messages = make_edge_case_tables()[MESSAGES.name]
    for partition in {row["msg_partition"] for row in messages}:
        rig.send(*(row for row in messages if row["msg_partition"] == partition))
    path_args = [f"--topic={rig.topic.folder.path}", f"--store={rig.store.root.path}"]
    path_args.append(f"--checkpoint={rig.run.checkpoint.path}")
    with patch.object(files, "BATCH_BYTES_PER_CORE", 1):
        main([command, *path_args, "--until-idle", *batching])
    df = rig.store.table(layout).read()
    flat_df = flatten_window(df) if "time_window" in df.columns else df
    assert_matches_sql(flat_df, sql_text(statement), awkward_dir)


def test_every_message_is_counted_or_recorded_as_late(rig):
    job = counts.start_closed_counts
    rig.work(job, make_timed_message(0, NOON), make_timed_message(1, at(minutes=3)))
    rig.work(
        job,
        make_timed_message(2, at(seconds=59)),
        make_timed_message(3, at(seconds=60)),
        make_timed_message(4, at(minutes=9)),
    )
    published = rig.rows(counts.CLOSED_COUNTS, "time_window.start", "total_count")
    assert published == [(NOON, 1), (at(minutes=1), 1), (at(minutes=3), 1)]
    assert rig.rows(counts.LATE_MESSAGES, "msg_offset", "gender") == [(2, "female")]


def test_out_of_order_phone_use_is_recorded_as_late(rig):
    rig.work(
        start_phone_alerts,
        make_timed_message(0, NOON, email="a"),
        make_timed_message(1, at(hours=1), email="b"),
    )
    rig.work(
        start_phone_alerts,
        make_timed_message(2, at(minutes=1), email="c"),
        make_timed_message(3, at(hours=1), email="d"),
    )
    assert rig.rows(LATE_USES, "account") == [("c",)]


def test_backfill_of_old_files_is_ingested(rig):
    rig.work(ingest.start_ingest, make_timed_message(1, NOON))
    rig.send(make_timed_message(0, NOON))
    eight_days_ago = time.time() - 8 * 86_400
    os.utime(
        Path(rig.topic.folder.path) / "1.parquet", (eight_days_ago, eight_days_ago)
    )
    rig.work(ingest.start_ingest)
    assert rig.rows(ingest.USERS, "msg_offset") == [(0,), (1,)]


@pytest.mark.parametrize("group", ["user_ingest", "gender_counts"])
def test_multi_batch_rerun_over_unordered_files_is_idempotent(spark, rig, group):
    commits = make_df(spark, COMMITS, [])
    stored_counts = make_df(spark, STORED_COUNTS, [])
    job, layout, total_expr = {
        "user_ingest": (resume.start_resumed_ingest, ingest.USERS, "count(*)"),
        "gender_counts": (
            partial(resume.start_resumed_counts, counts=stored_counts),
            resume.MERGED_COUNTS,
            "sum(total_count)",
        ),
    }[group]
    job, rig.topic = partial(job, commits=commits), replace(rig.topic, batch_files=1)
    rig.send(make_timed_message(8, NOON), make_timed_message(9, NOON))
    rig.work(job, make_timed_message(4, NOON))
    rig.work(job, make_timed_message(1, NOON))
    assert CommitLog(group, commits, rig.store).positions() == {0: 10}
    rig.run = rig.run.stage("afresh")
    rig.work(job)
    assert rig.rows(layout, total_expr) == [(4,)]


@pytest.mark.parametrize(
    "positions", [{0: 3, 1: 7, 3: 5, -2: 1}, {p: p % 9 for p in range(3_000) if p % 7}]
)
def test_offset_filter_is_pushed_down_and_selects_exact_backlog(rig, capsys, positions):
    all_positions = [
        (partition, offset) for partition in range(-3, 30) for offset in range(10)
    ]
    rig.send(
        *(
            make_message(offset, None, partition=partition)
            for partition, offset in all_positions
        )
    )
    backlog = rig.topic.read().where(at_or_after(positions))
    expected = [pos for pos in all_positions if pos[1] >= positions.get(pos[0], 0)]
    assert sorted(row_multiset(backlog, *POSITION)) == expected
    backlog.explain("formatted")
    (pushed_filters,) = (
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    )
    assert "GreaterThanOrEqual(msg_offset," in pushed_filters
