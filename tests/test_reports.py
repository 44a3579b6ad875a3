"""Test reports on small datasets against hand-calculated results."""

from math import sqrt

import pytest

from rollcall.layouts import COMMITS, MESSAGES, PRODUCERS, STORED_COUNTS, STORED_USERS
from rollcall.plans import count_series, event_time, reconcile, topic_health
from tests.builders import (
    NOON,
    at,
    make_document,
    make_df,
    make_message,
    make_timed_message,
)
from tests.compare import row_multiset, collect_records


def stored_counts(spark, *rows):
    """Build stored counts from (minutes after noon, male, female, total) tuples.

    An extra row with a null window is always included.
    """
    columns = "time_window", "male_count", "female_count", "total_count"
    windowed_rows = (
        ({"start": at(minutes=minute)}, *counts) for minute, *counts in rows
    )
    null_window_row = {"total_count": 9}
    return make_df(
        spark,
        STORED_COUNTS,
        [*(dict(zip(columns, row)) for row in windowed_rows), null_window_row],
    )


def test_offset_gaps_are_detected_per_partition(spark):
    arrivals = [(0, 5, 0), (0, 6, 9), (0, 10, 2), (0, 12, 3), (1, 7, 4), (1, 8, 5)]
    messages = [
        make_message(offset, None, at(seconds=s), partition)
        for partition, offset, s in arrivals
    ]
    assert sorted(
        row_multiset(
            topic_health.offset_gaps(make_df(spark, MESSAGES, messages))
        ).elements()
    ) == [
        (0, 7, 9, 3, at(seconds=9), at(seconds=2)),
        (0, 11, 11, 1, at(seconds=2), at(seconds=3)),
    ]


def test_producer_inactivity_requires_at_least_five_full_minutes(spark):
    activity = [(1, 0), (1, 5.9), (1, 11), (2, 0), (2, 2_000), (None, 0), (None, 99)]
    messages = [
        make_message(0, None, at(minutes=minute), producer=producer_id)
        for producer_id, minute in activity
    ]
    producers_df = make_df(spark, PRODUCERS, [{"producer_id": 1, "host_name": "one"}])
    inactivity_df = topic_health.silences(
        make_df(spark, MESSAGES, messages), producers_df
    )
    assert sorted(row_multiset(inactivity_df).elements()) == [
        (1, "one", at(minutes=6), at(minutes=11), 5),
        (2, None, at(minutes=1), at(minutes=2_000), 1_999),
    ]


def test_consumer_lag_uses_end_offset_at_commit_time(spark):
    messages = [
        make_message(offset, None, at(seconds=s))
        for offset, s in [(4, 10), (9, 20), (6, 30)]
    ]
    commits = [
        {"commit_id": n, "consumer_group": "g", "msg_partition": 0}
        | {"next_offset": offset, "committed_at": at(seconds=s)}
        for n, (offset, s) in enumerate([(0, 9), (2, 10), (12, 30), (3, 30)])
    ]
    input_dfs = make_df(spark, COMMITS, commits), make_df(spark, MESSAGES, messages)
    lag_df = topic_health.lag_history(*input_dfs)
    assert sorted(
        row_multiset(
            lag_df, "commit_id", "end_offset", "offset_lag", "rewound"
        ).elements()
    ) == [
        (0, None, None, False),
        (1, 5, 3, False),
        (2, 10, 0, False),
        (3, 10, 7, True),
    ]


def test_spike_threshold_is_four_stddevs_above_preceding_hour_mean(spark):
    totals = [(0, 30), (0, 30), (60, 31), (200, 4), (400, 60), (460, 32), (521, 5)]
    counts_df = stored_counts(
        spark, *((minute, 0, 0, total) for minute, total in totals)
    )
    assert sorted(row_multiset(count_series.count_spikes(counts_df)).elements()) == [
        (NOON, 60, 0, 0),
        (at(minutes=400), 60, 0, 0),
        (at(minutes=460), 32, 1, pytest.approx(sqrt(59))),
        (at(minutes=521), 5, 0, 0),
    ]


def test_rolling_hour_spans_midnight_and_daily_total_resets(spark):
    counts_df = stored_counts(spark, (719, 1, 3, 4), (720, 4, None, 4))
    trend = collect_records(count_series.count_trend(counts_df))
    metrics_by_window = {row["window_start"]: tuple(row.values())[3:] for row in trend}
    assert len(trend) == len(metrics_by_window) == 2 * 1_440
    assert [
        metrics_by_window[at(minutes=minute)]
        for minute in (718, 719, 720, 778, 779, 780)
    ] == [
        (0, 0, 0, None),
        (4, 4, 4, 0.75),
        (4, 4, 8, 0.375),
        (0, 4, 8, 0.375),
        (0, 4, 4, 0),
        (0, 4, 0, None),
    ]


def test_user_reconciliation_assigns_first_matching_status_per_id(spark):
    ids = ["lost", "twice", "ok", "ok", None]
    messages = [
        make_timed_message(n, NOON, id=event_id) for n, event_id in enumerate(ids)
    ]
    messages += [
        make_timed_message(8, at(seconds=1), id="new"),
        make_timed_message(9, at(seconds=1), id="lost"),
    ]
    users = [
        make_document(n, id=event_id)
        for n, event_id in enumerate(["twice", "twice", "ok", "old", None])
    ]
    input_dfs = make_df(spark, MESSAGES, messages), make_df(spark, STORED_USERS, users)
    assert sorted(row_multiset(reconcile.check_user_store(*input_dfs)).elements()) == [
        ("lost", 2, 0, "missing"),
        ("new", 1, 0, "pending"),
        ("ok", 2, 1, "stored"),
        ("old", 0, 1, "store_only"),
        ("twice", 1, 2, "doubled"),
    ]


def test_count_reconciliation_compares_stored_and_recomputed_counts_per_minute(spark):
    counts_df = stored_counts(
        spark, (0, 0, 1, 1), (0, None, None, None), (1, 1, 0, 1), (2, 0, 0, 0)
    )
    users = [make_document(n, event_time=at(minutes=n, seconds=59)) for n in (0, 1, 3)]
    report_df = reconcile.check_count_store(
        counts_df, make_df(spark, STORED_USERS, users)
    )
    assert sorted(row_multiset(report_df).elements()) == [
        (NOON, 1, 1, 0, 0, 0, "equal"),
        (at(minutes=1), 1, 1, 1, -1, 0, "different"),
        (at(minutes=2), 0, 0, 0, 0, 0, "no_users"),
        (at(minutes=3), 0, 1, 0, -1, -1, "no_counts"),
    ]


def test_non_quarter_hour_clock_offsets_are_classified_correctly(spark):
    cases = [(7, 7, "confirmed"), (20, 20, "confirmed"), (7, 0, "contradicted")]
    cases += [(-61, -60, "confirmed"), (3, None, "unrecorded")]
    messages = [
        make_timed_message(0, at(minutes=clock_offset, seconds=-delay), arrived=NOON)
        | {"producer_id": producer_id}
        for producer_id, (clock_offset, _, _) in enumerate(cases)
        for delay in (1, 2, 20, 86_400)
    ]
    producers = [
        {"producer_id": n, "clock_offset_minutes": case[1]}
        for n, case in enumerate(cases)
    ]
    input_dfs = make_df(spark, MESSAGES, messages), make_df(spark, PRODUCERS, producers)
    report_df = event_time.clock_offsets(*input_dfs)
    assert row_multiset(
        report_df, "measured_minutes", "recorded_minutes", "status"
    ) == dict.fromkeys(cases, 1)
    assert row_multiset(report_df, "agreeing_share") == {(0.75,): len(cases)}
