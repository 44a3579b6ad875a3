"""Test that streaming results are consistent across restarts, crashes and out-of-order input."""

from functools import partial
from random import Random
from unittest.mock import patch

import pytest

from rollcall.layouts import COMMITS, STORED_COUNTS, STORED_USERS
from rollcall.operators.counts import flatten_window
from rollcall.sources.datasets import load
from rollcall.sqltext import sql_text
from rollcall.streaming import counts, ingest, resume
from rollcall.streaming.current_profiles import PROFILES, start_current_profiles
from rollcall.streaming.distinct_events import (
    DISTINCT_COUNTS,
    start_distinct_counts,
    stream_distinct_event_counts,
)
from rollcall.streaming.newcomers import HOURLY_ACCOUNTS, start_newcomer_counts
from rollcall.streaming.phone_alerts import ALERTS, start_phone_alerts
from rollcall.streaming.sessions import SESSIONS, start_sessions
from rollcall.streaming.system import profiles_to_counts_end_to_end
from rollcall.streaming.top_countries import LEADERBOARD, start_country_board
from tests.awkward import make_edge_case_tables
from tests.compare import query_duckdb, assert_matches_sql


@pytest.fixture
def survives(rig, awkward_dir):
    """Return a helper that checks a job's output against reference SQL after recovery.

    The job processes three batches, restarting for each and crashing during the second.
    """

    def assert_recovers(job, layout, sql_name, in_order=False):
        messages = make_edge_case_tables()["user_messages"]
        Random(1).shuffle(messages)
        if in_order:
            messages.sort(key=lambda row: row["msg_timestamp"])
        rig.work(job, *messages[:150])
        assert rig.work_through_crashes(job, *messages[150:300]) > 0
        rig.work(job, *messages[300:])
        result_df = (
            layout(rig.store) if callable(layout) else rig.store.table(layout).read()
        )
        flat_df = (
            flatten_window(result_df)
            if "time_window" in result_df.columns
            else result_df
        )
        columns = query_duckdb(sql_text(sql_name), awkward_dir).column_names
        assert_matches_sql(flat_df.select(*columns), sql_text(sql_name), awkward_dir)

    return assert_recovers


def test_validated_ingest(survives):
    survives(
        ingest.start_validated_ingest,
        ingest.routed_messages,
        "streaming/validated_messages",
    )


def test_sliding_counts(survives):
    survives(
        counts.start_sliding_counts, counts.SLIDING_COUNTS, "streaming/sliding_counts"
    )


def test_closed_counts(survives):
    job = counts.start_closed_counts
    survives(job, counts.CLOSED_COUNTS, "streaming/closed_counts", in_order=True)


def test_distinct_counts(survives):
    survives(start_distinct_counts, DISTINCT_COUNTS, "streaming/distinct_event_counts")


def test_country_leaderboard(survives):
    survives(start_country_board, LEADERBOARD, "streaming/top_countries")


def test_sessions(survives):
    survives(start_sessions, SESSIONS, "streaming/sessions")


def test_current_profiles(survives):
    survives(start_current_profiles, PROFILES, "streaming/current_profiles")


def test_phone_alerts(survives):
    job = partial(start_phone_alerts, grace_minutes=0)
    survives(job, ALERTS, "streaming/phone_alerts", in_order=True)


def test_newcomer_counts(spark, survives, awkward_dir):
    job = partial(start_newcomer_counts, users=load(spark, awkward_dir, STORED_USERS))
    survives(job, HOURLY_ACCOUNTS, "streaming/hourly_accounts")


def test_resumed_ingest(spark, survives, awkward_dir):
    job = partial(
        resume.start_resumed_ingest, commits=load(spark, awkward_dir, COMMITS)
    )
    survives(job, ingest.USERS, "streaming/backlog_users")


def test_resumed_counts(spark, survives, awkward_dir):
    commits_df = load(spark, awkward_dir, COMMITS)
    counts_df = load(spark, awkward_dir, STORED_COUNTS)
    job = partial(resume.start_resumed_counts, commits=commits_df, counts=counts_df)
    survives(job, resume.MERGED_COUNTS, "streaming/merged_counts")


@pytest.mark.parametrize(
    "query, statement",
    [
        (profiles_to_counts_end_to_end, "streaming/compared_stores"),
        (stream_distinct_event_counts, "streaming/distinct_event_counts"),
    ],
)
def test_cache_loss_does_not_change_results(spark, awkward_dir, query, statement):
    """Simulate executor loss: without caching, each write recomputes its batch, including state."""
    with patch.object(type(spark.range(0)), "persist"):
        assert_matches_sql(query(spark, awkward_dir), sql_text(statement), awkward_dir)
