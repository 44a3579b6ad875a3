"""Regression tests for physical plan properties that a minor refactor could break."""

import re
from unittest.mock import patch

import pytest

from rollcall.layouts import MESSAGES, RESPONSES, STORED_USERS
from rollcall.maintenance import repair
from rollcall.operators.counts import count_by_window
from rollcall.operators.payloads import validate_messages
from rollcall.operators.profiles import complete_profiles
from rollcall.operators.skew import HOT_KEY_THRESHOLD_SETTING
from rollcall.plans import data_quality, demographics, event_time, responses, sketches
from rollcall.session import session_settings
from rollcall.sources.datasets import load, load_repartitioned
from rollcall.sources.stores import FolderTable
from rollcall.streaming.current_profiles import current_profiles
from rollcall.streaming.phone_alerts import start_phone_alerts
from tests.builders import NOON, make_timed_message
from tests.compare import shared_data_dir


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def spy_on(cls, method_name):
    """Patch a method to record its calls, including `self`, and delegate to the original."""
    return patch.object(
        cls, method_name, autospec=True, side_effect=getattr(cls, method_name)
    )


@pytest.mark.parametrize(
    "job, layout",
    [
        (
            lambda messages_df: validate_messages(messages_df).where(
                "status = 'accepted'"
            ),
            MESSAGES,
        ),
        (current_profiles, MESSAGES),
        (event_time.trigger_counts, MESSAGES),
        (event_time.lateness_losses, MESSAGES),
        (data_quality.key_counts, MESSAGES),
        (data_quality.shape_counts, MESSAGES),
        (sketches.frequent_senders, MESSAGES),
        (responses.run_yield, RESPONSES),
        (complete_profiles, RESPONSES),
    ],
)
def test_json_is_parsed_once_without_python_udfs(spark, plan_of, job, layout):
    plan = plan_of(job(load(spark, shared_data_dir("sf0.001"), layout)))
    assert len(re.findall(r"from_json\(|parseJson\(", plan)) == 1
    assert "Python" not in plan


def test_count_by_window_prunes_columns_and_preaggregates_before_single_shuffle(
    spark, plan_of
):
    plan = plan_of(
        count_by_window(load(spark, shared_data_dir("sf0.001"), STORED_USERS))
    )
    assert "ReadSchema: struct<gender:string,event_time:timestamp>" in plan
    assert "PushedFilters: [IsNotNull(event_time)]" in plan
    assert "partial_count" in plan and plan.count(") Exchange") == 1


def test_top_cities_applies_partial_limit_before_ranking_shuffle(spark, plan_of):
    plan = plan_of(
        demographics.top_cities_per_country(spark, shared_data_dir("sf0.001"))
    )
    assert "row_number(), 5, Partial" in plan


def test_load_repartitioned_shuffles_only_for_single_unsplittable_file(
    spark, plan_of, tmp_path
):
    single_file_df = load_repartitioned(spark, shared_data_dir("sf0.1"), MESSAGES)
    assert (
        "Exchange" in plan_of(single_file_df)
        or spark.sparkContext.defaultParallelism == 1
    )
    single_file_df.write.parquet(str(tmp_path / "user_messages.parquet"))
    assert "Exchange" not in plan_of(load_repartitioned(spark, str(tmp_path), MESSAGES))


def test_repair_detects_hot_keys_in_single_email_scan(spark, plan_of):
    with session_settings(spark, {HOT_KEY_THRESHOLD_SETTING: "100"}):
        with spy_on(type(spark.range(0)), "take") as take_spy:
            repair.repair_stores_end_to_end(spark, shared_data_dir("sf0.001"))
    plans = "".join(plan_of(call.args[0]) for call in take_spy.call_args_list)
    assert re.findall("ReadSchema: (.*)", plans) == ["struct<email:string>"]


def test_repair_prunes_partitions_and_reuses_check_results_for_report(spark, plan_of):
    with spy_on(FolderTable, "replace") as replace_spy:
        report_df = repair.repair_stores_end_to_end(spark, shared_data_dir("sf0.001"))
    plan = plan_of(replace_spy.call_args_list[0].args[1])
    assert len(re.findall(r"PartitionFilters: .*named", plan)) == 3
    assert repair.CLEAN_USERS.name not in "".join(report_df.inputFiles())
    assert "Exchange" not in plan_of(report_df)


@pytest.mark.parametrize("phones, searches", [(60, 0), (1, 2)])
def test_phone_alerts_run_hot_key_detection_only_when_skewed(
    spark, rig, phones, searches
):
    messages = [
        make_timed_message(n, NOON, phone=f"999-{n % phones}") for n in range(60)
    ]
    with session_settings(spark, {HOT_KEY_THRESHOLD_SETTING: "20"}):
        with spy_on(type(spark.range(0)), "take") as take_spy:
            rig.work(start_phone_alerts, *messages)
    assert take_spy.call_count == 1 + searches


def test_phone_alerts_do_not_reaggregate_cached_spans_by_account(rig, capsys):
    with patch.object(
        FolderTable, "append", lambda table, df, label: df.explain("cost")
    ):
        rig.work(start_phone_alerts, make_timed_message(0, NOON))
    plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    assert re.findall(r"- Aggregate \[(.*?)\]", plan) == ["phone_digits, slot, at"]
