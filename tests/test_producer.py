"""Test the producer from API responses to published events. All malformed bodies are synthetic."""

import json
import uuid
from collections import defaultdict
from dataclasses import replace

from rollcall.layouts import EVENT_KEYS, POSITION, RESPONSES
from rollcall.operators.profiles import REJECTS, validate_responses, complete_profiles
from rollcall.plans import stages
from rollcall.streaming.producer import (
    outcomes_with_history,
    published_messages,
    start_producer,
)
from tests.builders import (
    at,
    make_event,
    make_df,
    make_message,
    make_profile,
    make_response,
    write_data,
)
from tests.compare import row_multiset, collect_records

LOCATION = make_profile()["location"]


def make_producer(rig):
    return lambda topic, store, run: start_producer(rig.landing, topic, store, run)


def read_payloads(rig):
    return [json.loads(row["msg_value"]) for row in collect_records(rig.topic.read())]


def test_response_validation_reports_first_error(spark):
    cases = [
        (None, "unparseable", None),
        (json.dumps({"results": [make_profile()]}) + "<html>", "unparseable", None),
        ('{"error": "later"}', "no_result", None),
        ([], "no_result", None),
        ([None, make_profile()], "no_result", None),
        ([5], "missing_field", "name.first"),
        ([make_profile(name=None)], "missing_field", "name.first"),
        (
            [make_profile(name='{"first": "A", "last": "B"}')],
            "missing_field",
            "name.first",
        ),
        ([make_profile(gender=None, login={})], "missing_field", "login.username"),
        ([make_profile(gender=None, phone=None)], "null_field", "gender"),
        ([make_profile(gender=""), None], None, None),
        ('{"results": 1, "results": [%s]}' % json.dumps(make_profile()), None, None),
    ]
    responses = [
        make_response(response_id, body)
        for response_id, (body, _, _) in enumerate(cases)
    ]
    validated_df = validate_responses(make_df(spark, RESPONSES, responses)).select(
        "reason", "field_path"
    )
    assert [tuple(row) for row in validated_df.collect()] == [
        case[1:] for case in cases
    ]


def test_invalid_result_does_not_affect_others_in_same_response(spark):
    results = [
        make_profile(),
        None,
        "text",
        make_profile(email=None),
        make_profile(email=""),
        make_profile(),
    ]
    profiles_df = complete_profiles(
        make_df(spark, RESPONSES, [make_response(1, results)] * 2)
    )
    assert row_multiset(profiles_df, "result_index") == {(0,): 1, (4,): 1, (5,): 1}


def test_event_has_expected_keys_and_preserves_json_types(rig):
    edge_case_profile = make_profile(
        email=None, location=LOCATION | {"city": None, "postcode": "007"}
    )
    rig.land(
        make_response(
            1, [make_profile(), edge_case_profile], fetched_at=at(microseconds=179_575)
        ),
        make_response(2, [edge_case_profile], http_status=500),
    )
    rig.work(make_producer(rig))
    second, first = sorted(read_payloads(rig), key=lambda payload: payload["timestamp"])
    assert tuple(first) == tuple(second) == EVENT_KEYS
    assert first == make_event(
        id=first["id"], post_code=123, timestamp="2025-03-28T12:00:00.179575"
    )
    assert second == make_event(
        id=second["id"],
        email=None,
        post_code="007",
        address="12 Elm Road, None, North, Utopia",
    )
    assert row_multiset(rig.topic.read(), "topic", "msg_key") == {
        ("users_created", None): 2
    }


def test_publishes_exactly_once_with_stable_ids_despite_crashes_and_late_duplicates(
    rig,
):
    valid_responses = [make_response(n, [make_profile(phone=str(n))]) for n in range(9)]
    invalid_responses = [make_response(20, "<html>"), make_response(21, [])]
    rig.land(*valid_responses[:3], *valid_responses[:2], invalid_responses[0])
    rig.work(make_producer(rig))
    initial_payloads = read_payloads(rig)
    rig.land(*valid_responses[2:6], *invalid_responses)
    assert rig.work_through_crashes(make_producer(rig)) == 2
    rig.land(*valid_responses, *invalid_responses)
    rig.work(make_producer(rig))

    final_payloads = read_payloads(rig)
    assert sorted(payload["phone"] for payload in final_payloads) == list("012345678")
    assert len({payload["id"] for payload in final_payloads}) == 9
    assert all(payload in final_payloads for payload in initial_payloads)
    assert rig.rows(REJECTS, "response_id", "reason", "body") == [
        (20, "unparseable", "<html>"),
        (21, "no_result", '{"results": []}'),
    ]
    offsets_by_partition = defaultdict(list)
    for row in collect_records(rig.topic.read()):
        offsets_by_partition[row["msg_partition"]].append(row["msg_offset"])
    assert all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )


def test_many_tasks_publish_to_a_bounded_number_of_partitions(spark, rig):
    rig.send(make_message(41, None))
    six_partition_df = spark.range(0, 12, 1, 6)
    messages_df = six_partition_df.selectExpr(
        "X'61' msg_value", "id producer_id", "id source_id"
    )
    replace(rig.topic, most_partitions=2).publish(messages_df, "once")
    expected = [(0, offset) for offset in range(41, 48)] + [
        (1, offset) for offset in range(6)
    ]
    assert sorted(row_multiset(rig.topic.read(), *POSITION).elements()) == expected


def test_views_with_random_ids_have_one_valid_id_per_response(spark, tmp_path):
    responses = [make_response(1, [make_profile()])] * 2 + [
        make_response(2, [make_profile()]),
        make_response(3, None),
    ]
    data_dir = write_data(tmp_path, {RESPONSES.name: responses})
    for view in (stages.encode_json, published_messages):
        events = [
            json.loads(row["payload"]) for row in collect_records(view(spark, data_dir))
        ]
        assert len({uuid.UUID(event["id"]) for event in events}) == 2
        assert [event | {"id": "e1"} for event in events] == [
            make_event(post_code=123)
        ] * 2
    ids = {
        row["response_id"]: row["id"]
        for row in collect_records(stages.assign_user_id(spark, data_dir))
    }
    assert ids.keys() == {1, 2} and ids[1] != ids[2]


def test_published_post_code_preserves_numeric_literal(rig):
    rig.land(
        make_response(
            1, json.dumps({"results": [make_profile()]}).replace("123", "10115.0")
        )
    )
    rig.work(make_producer(rig))
    assert b'"post_code":10115.0,' in rig.topic.read().first().msg_value


def test_only_rejected_bodies_are_carried_into_deduplication(spark):
    responses_df = make_df(
        spark,
        RESPONSES,
        [make_response(1, [make_profile()]), make_response(2, "<html>")],
    )
    bodies_df = outcomes_with_history(responses_df, "secret").select("body")
    assert row_multiset(bodies_df) == {(None,): 3, ("<html>",): 1}
