"""Test streaming guarantees beyond final output, such as failure handling, offsets and state."""

import logging
from functools import partial
from random import Random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rollcall.layouts import COMMITS, MESSAGES, STORED_COUNTS, STORED_USERS
from rollcall.sources.positions import CommitLog
from rollcall.sources.stores import FolderTable
from rollcall.sqltext import sql_text
from rollcall.streaming import counts, follow, ingest, resume
from rollcall.streaming.dead_letters import (
    DEAD_LETTERS,
    replay_dead_letters,
    start_guarded_ingest,
)
from rollcall.streaming.distinct_events import DISTINCT_COUNTS, start_distinct_counts
from rollcall.streaming.phone_alerts import ALERTS, start_phone_alerts
from rollcall.streaming.replay import replay
from rollcall.streaming.sessions import SESSIONS, start_sessions
from rollcall.streaming.watchdog import VERDICTS, start_watchdog
from tests.builders import (
    NOON,
    make_arrow_table,
    at,
    make_document,
    make_df,
    make_message,
    make_timed_message,
    write_data,
)
from tests.compare import assert_matches_sql, row_multiset, collect_records


def simulate_outage():
    """Return a context manager that makes every append to the user table fail."""
    original_append = FolderTable.append

    def failing_append(table, df, label):
        if table.layout is ingest.USERS:
            raise OSError("store is down")
        original_append(table, df, label)

    return patch.object(FolderTable, "append", failing_append)


def make_commits_df(spark, consumer_group, *offsets):
    rows = [
        {
            "commit_id": n,
            "consumer_group": consumer_group,
            "msg_partition": 0,
            "next_offset": offset,
        }
        | {"committed_at": at(days=40_000)}
        for n, offset in enumerate(offsets)
    ]
    return make_df(spark, COMMITS, rows)


def test_failed_write_stops_ingest_without_data_loss(rig):
    with simulate_outage(), pytest.raises(
        StreamingQueryException, match="store is down"
    ):
        rig.work(ingest.start_ingest, make_timed_message(0, NOON))
    rig.work(ingest.start_ingest, make_timed_message(1, NOON))
    assert rig.rows(ingest.USERS, "msg_offset") == [(0,), (1,)]


def test_dead_letters_are_logged_persisted_and_replayed_once(rig, folder, caplog):
    job = partial(start_guarded_ingest, dead_letters=folder / "dead")
    with simulate_outage(), caplog.at_level(logging.ERROR):
        rig.work(job, make_timed_message(0, NOON), make_message(1, None))
    rig.work(job, make_timed_message(2, NOON))
    assert "store is down" in caplog.text
    dead_letter_rows = collect_records(
        FolderTable(folder / "dead", DEAD_LETTERS).read()
    )
    assert [row["error"] for row in dead_letter_rows] == ["OSError: store is down"] * 2
    assert all(row["batch_id"].endswith(".0") for row in dead_letter_rows)
    for _ in range(2):
        replay_dead_letters(rig.store, folder / "dead")
        stored_rows = rig.rows(ingest.USERS, "msg_offset", "route")
        assert stored_rows == [(0, "replayed"), (1, "replayed"), (2, "direct")]


def test_quarantine_preserves_raw_payload(rig):
    # The undecodable payload is synthetic test data.
    rig.work(
        ingest.start_validated_ingest,
        make_message(0, b"\xff\x00"),
        make_timed_message(1, NOON),
    )
    assert rig.rows(ingest.QUARANTINE, "status", "msg_value") == [
        ("not_utf8", b"\xff\x00")
    ]
    assert rig.rows(ingest.USERS, "msg_offset", "username") == [(1, "ada1")]


def test_batch_counts_skip_backlog_and_append_partial_counts(rig, capsys):
    rig.work(counts.start_batch_counts, make_timed_message(0, NOON))
    rig.work(
        counts.start_batch_counts,
        make_timed_message(1, at(seconds=59.999999)),
        make_timed_message(2, at(minutes=1)),
    )
    capsys.readouterr()
    rig.work(
        counts.start_batch_counts,
        *(make_timed_message(30 - n, at(minutes=2 * n)) for n in range(25)),
    )
    stored_rows = rig.rows(
        counts.PARTIAL_COUNTS, "time_window", "female_count", "total_count"
    )
    first_window = (NOON, at(minutes=1))
    second_window = (at(minutes=1), at(minutes=2))
    assert stored_rows[:3] == [
        (first_window, 1, 1),
        (first_window, 1, 1),
        (second_window, 1, 1),
    ]
    assert row_multiset(counts.sum_partial_counts(rig.store), "partial_rows") == {
        (2,): 1,
        (1,): 25,
    }
    printed_rows = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|{")
    ]
    assert len(printed_rows) == 20 and printed_rows == sorted(printed_rows)


def test_running_counts_write_only_changed_windows(rig):
    job = partial(counts.start_running_counts, window="1 hour")
    rig.work(
        job, make_timed_message(0, at(days=-400)), make_timed_message(1, at(days=400))
    )
    rig.work(job, make_timed_message(2, at(days=-400, minutes=59), gender="male"))
    table = rig.store.table(counts.RUNNING_COUNTS)
    assert rig.rows(table.layout, "male_count", "total_count") == [(0, 1), (1, 2)]
    assert table.read_segments(table.segments.current()[0]).count() == 1


def test_closed_windows_are_emitted_once_and_evicted_from_state(rig):
    job = counts.start_closed_counts
    future_message = make_timed_message(1, at(days=365), arrived=NOON)
    rig.work(
        job,
        make_timed_message(0, NOON),
        future_message,
        make_timed_message(2, at(seconds=179.999999)),
        make_message(3, None),
    )
    assert rig.rows(counts.CLOSED_COUNTS, "total_count") == []
    rig.work(job, make_timed_message(4, at(minutes=3)))
    assert rig.rows(counts.CLOSED_COUNTS, "time_window.start", "total_count") == [
        (NOON, 1)
    ]
    assert rig.rows(counts.OFF_TIME, "msg_offset") == [(1,), (3,)]
    state_df = rig.topic.spark.read.format("statestore").load(
        rig.run.stage("counts").checkpoint.path
    )
    assert state_df.count() == 2


def test_consumer_starts_at_latest_offset_and_keeps_position_on_restart(rig):
    rig.work(follow.start_tail, make_timed_message(5, NOON))
    rig.work(
        follow.start_tail,
        make_timed_message(6, NOON),
        make_message(0, None, partition=1),
    )
    rig.work(follow.start_tail, make_timed_message(7, NOON))
    assert rig.rows(follow.ARRIVALS, "msg_partition", "msg_offset") == [
        (0, 6),
        (0, 7),
        (1, 0),
    ]


def test_console_sink_tolerates_undecodable_payloads(rig, capsys):
    def job(topic, store, run):
        return follow.start_console(topic, run)

    rig.work(job, make_message(0, b"old news"))
    # The undecodable payload is synthetic test data.
    rig.work(job, make_message(1, b"\xff"), make_message(2, b"hello"))
    output = capsys.readouterr().out
    assert "hello" in output and "NULL" in output and "old news" not in output


def test_resumed_ingest_commits_offsets_only_after_successful_write(spark, rig):
    commits_df = make_commits_df(spark, "user_ingest", 9, 2)
    job = partial(resume.start_resumed_ingest, commits=commits_df)
    with simulate_outage(), pytest.raises(StreamingQueryException):
        rig.work(job, *(make_timed_message(offset, NOON) for offset in (1, 3, 4)))
    assert CommitLog("user_ingest", commits_df, rig.store).positions() == {0: 2}
    rig.work(job)
    assert CommitLog("user_ingest", commits_df, rig.store).positions() == {0: 5}
    rig.run = rig.run.stage("afresh")
    rig.work(job)
    assert rig.rows(ingest.USERS, "msg_offset") == [(3,), (4,)]


def test_resumed_counts_do_not_double_count_with_new_checkpoint(spark, rig):
    counts_df = make_df(
        spark, STORED_COUNTS, [{"time_window": {"start": NOON}, "total_count": 5}]
    )
    commits_df = make_commits_df(spark, "gender_counts", 1)
    job = partial(resume.start_resumed_counts, commits=commits_df, counts=counts_df)
    rig.work(job, make_timed_message(0, NOON), make_timed_message(1, NOON))
    rig.run = rig.run.stage("afresh")
    rig.work(job, make_timed_message(2, at(minutes=1)))
    merged_rows = rig.rows(resume.MERGED_COUNTS, "total_count", "action")
    assert merged_rows == [(1, "inserted"), (6, "updated")]


def test_earlier_duplicate_reassigns_event_to_earlier_window(rig):
    for offset, minute in enumerate([5, 3, 1]):
        rig.work(start_distinct_counts, make_timed_message(offset, at(minutes=minute)))
        stored_rows = rig.rows(
            DISTINCT_COUNTS, "time_window.start", "total_count", "repeat_count"
        )
        assert stored_rows == [(at(minutes=minute), 1, offset)]


def test_late_event_merges_sessions_and_deduplicates_ids(rig):
    columns = ("session_start", "session_end", "message_count", "id_count")
    rig.work(
        start_sessions,
        make_timed_message(0, NOON),
        make_timed_message(1, at(hours=1)),
        make_timed_message(2, at(hours=1), id="e2"),
    )
    assert rig.rows(SESSIONS, *columns) == [
        (NOON, NOON, 1, 1),
        (at(hours=1), at(hours=1), 2, 2),
    ]
    rig.work(start_sessions, make_timed_message(3, at(minutes=30), id=None))
    assert rig.rows(SESSIONS, *columns) == [(NOON, at(hours=1), 4, 2)]


def test_phone_usage_state_expires_after_ten_minutes(rig):
    rig.work(
        start_phone_alerts,
        make_timed_message(0, NOON, email="a"),
        make_timed_message(1, NOON, email="b"),
    )
    boundary_message = make_timed_message(2, at(minutes=10), email="c")
    post_expiry_message = make_timed_message(3, at(hours=1), email="d")
    rig.work(start_phone_alerts, boundary_message, post_expiry_message)
    assert rig.rows(ALERTS, "account", "other_accounts") == [("c", 2)]
    state_df = FolderTable.open(rig.run.checkpoint / "recent_phone_uses").read()
    assert row_multiset(state_df, "account") == {("d",): 1}


def test_skewed_phone_alerts_match_sql_at_slot_boundaries_with_duplicates_and_blanks(
    rig, tmp_path, easily_hot
):
    rng = Random(5)
    boundary_times = [
        at(minutes=5 * n, microseconds=delta) for n in range(12) for delta in (-1, 0, 1)
    ]
    emails = ["a", " A", "b", "c", "d", " ", None]
    phones = ["999-1", "9991", "999-2", "000", None]
    messages = [
        make_timed_message(
            offset, timestamp, email=rng.choice(emails), phone=rng.choice(phones)
        )
        for offset, timestamp in enumerate(sorted(rng.choices(boundary_times, k=150)))
    ]
    rig.work(start_phone_alerts, *messages[:70])
    rig.work(start_phone_alerts, make_message(999, None))
    rig.work(start_phone_alerts, *messages[70:])
    alerts_df = rig.store.table(ALERTS).read()
    data_dir = write_data(tmp_path, {MESSAGES.name: messages})
    assert_matches_sql(alerts_df, sql_text("streaming/phone_alerts"), data_dir)
    assert not alerts_df.isEmpty()


@pytest.mark.parametrize("files_per_core", [0, 4])
def test_export_is_replayed_in_three_batches_in_timestamp_order(
    spark, tmp_path, files_per_core
):
    num_files = max(files_per_core * spark.sparkContext.defaultParallelism, 1)
    messages_df = make_df(
        spark,
        MESSAGES,
        [make_timed_message(n, at(seconds=n)) for n in range(30 * num_files)],
    )
    messages_df.repartition(num_files, "msg_offset").write.parquet(
        str(tmp_path / "user_messages.parquet")
    )
    export_table = replay(spark, str(tmp_path), follow.start_export).table(MESSAGES)
    assert len(export_table.segments.current()) == 3
    assert row_multiset(export_table.read()) == row_multiset(messages_df)
    batch_dfs = (
        export_table.read_segments(batch)
        for batch in reversed(export_table.segments.current())
    )
    timestamps = [
        timestamp
        for batch in batch_dfs
        for timestamp in sorted(row_multiset(batch, "msg_timestamp"))
    ]
    assert timestamps == sorted(timestamps)


def test_out_of_order_duplicate_id_counts_once_per_session(rig):
    for batch_index, minutes in enumerate([[60], [0, 120], [120, 0, 900], [30]]):
        batch = (
            make_timed_message(9 * batch_index + n, at(minutes=minute))
            for n, minute in enumerate(minutes)
        )
        rig.work(start_sessions, *batch)
    assert rig.rows(SESSIONS, "session_start", "message_count", "id_count") == [
        (NOON, 4, 1),
        (at(hours=2), 2, 1),
        (at(hours=15), 1, 1),
    ]


def test_batch_spanning_many_days_extends_all_sessions(rig):
    for batch_index, minutes in enumerate([719, 721]):
        timestamps = (at(days=3 * n * (n - 20), minutes=minutes) for n in range(10, 60))
        rig.work(
            start_sessions,
            *(
                make_timed_message(99 * batch_index + n, timestamp)
                for n, timestamp in enumerate(timestamps)
            ),
        )
    assert rig.rows(SESSIONS, "message_count", "id_count") == [(2, 1)] * 50


def test_watchdog_advances_on_topic_time_when_store_is_idle(rig):
    job = partial(start_watchdog, writes=rig.landing)
    writes = [("a", -1), ("a", 5), ("a", 9), ("b", 60), ("c", 60.001)]
    documents = [
        make_document(0, email=email, stored_at=at(seconds=s)) for email, s in writes
    ]
    rig.work(
        job,
        *(make_timed_message(n, NOON, email=email) for n, email in enumerate("abc")),
    )
    pq.write_table(
        make_arrow_table(STORED_USERS, documents), f"{rig.landing.path}/writes.parquet"
    )
    rig.work_through_crashes(
        job,
        make_timed_message(3, NOON, at(seconds=9), email="a"),
        make_timed_message(4, at(seconds=60)),
    )
    assert rig.rows(VERDICTS, "msg_offset") == []
    rig.work_through_crashes(job, make_message(5, None, at(seconds=120)))
    assert rig.rows(VERDICTS, "msg_offset", "status", "latency_micros") == [
        (0, "stored", 5_000_000),
        (1, "stored", 60_000_000),
        (2, "overdue", None),
        (3, "stored", 0),
    ]
    state_df = FolderTable.open(rig.run.checkpoint / "open_messages_and_writes").read()
    assert state_df.where("email = 'a'").isEmpty()
