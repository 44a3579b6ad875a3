"""Test the message wire format. All malformed payloads here are synthetic."""

import json
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from rollcall.functions.variants import child, get_text_at_path, json_type
from rollcall.layouts import (
    EVENT_KEYS,
    MESSAGES,
    STORED_USERS,
    TEXT_FIELDS,
    USER_FIELDS,
)
from rollcall.operators import payloads
from rollcall.plans.data_quality import payload_texts, schema_drift
from rollcall.streaming.ingest import LEGACY_USER_SCHEMA
from tests.builders import NOON, make_event, make_df, make_message
from tests.compare import row_multiset, collect_records

NON_OBJECT_PAYLOADS = [
    *(None, b"", b" ", b"null", b"42", b'"ping"', b"[1]", b"{oops"),
    *(b'[{"id": "a"}]', b'{"id": "a"', b'{"id": "a",}', b"{'id': 'a'}", b'{id: "a"}'),
    *(
        b'{"id": "a"} junk',
        b'{"id": "a"}{"id": "b"}',
        b'{"id": "a"},{}',
        b'{"id": "a"}]}',
    ),
    *(b'{"id": "a", "x": NaN}', b'{"id": "a", "x": 01}', b'{"id": "a", "x": "\\q"}'),
    *(
        b'{"gender": "\t,"id": "a"}',
        b'{"id": "a", "x": "\xff"}',
        b'\xef\xbb\xbf{"id": "a"}',
    ),
    *(
        b'{"id": "a"},{"__end_of_text":""}]} junk',
        b'{"id": "a", 1.5: 2}',
        b'{"id": 01.5}',
    ),
    *(
        b'{"id": 1.}',
        b'{"id": "a", "id": "b"} junk',
        b'{"id": "a", "id": "b", "x": "\\q"}',
    ),
]


def make_messages_df(spark, *values):
    return make_df(
        spark,
        MESSAGES,
        [make_message(offset, value) for offset, value in enumerate(values)],
    )


def test_malformed_or_non_object_payloads_yield_null_fields(spark):
    messages_df = make_messages_df(spark, *NON_OBJECT_PAYLOADS)
    assert row_multiset(payloads.parse_messages(messages_df), *USER_FIELDS) == {
        (None,) * 13: len(NON_OBJECT_PAYLOADS)
    }
    assert payloads.parse_untyped(messages_df).count() == 0


def test_top_level_fields_are_parsed_as_strings(spark):
    expected = {
        b' {"post_code": 123}\n': "123",
        b'{"post_code": " 007 "}': " 007 ",
        b'{"post_code": ""}': "",
        b'{"post_code": true}': "true",
        b'{"post_code": [1, {"a": null}]}': '[1,{"a":null}]',
        b'{"post_c\\u006fde": "\\ud83c\\udf3f"}': "🌿",
        b'{"post_code": "a", "post_code": "b"}': "b",
        b'{"post_code": "a", "post_code": null}': None,
        b'{"Post_Code": "a", "inner": {"post_code": "b"}}': None,
    }
    parsed_df = payloads.parse_messages(
        make_messages_df(spark, *expected), ["post_code"]
    )
    assert dict(list(row_multiset(parsed_df, "msg_value", "post_code"))) == expected


def test_invalid_timestamp_does_not_affect_other_fields(spark):
    parsed_df = payloads.parse_messages(
        make_messages_df(spark, make_event(timestamp=1743163200))
    )
    assert row_multiset(parsed_df, "id", "event_time") == {("e1", None): 1}


def test_legacy_schema_loses_id_username_and_birth_date(spark):
    schema = StructType.fromDDL(LEGACY_USER_SCHEMA)
    (user,) = collect_records(
        payloads.parse_declared(make_messages_df(spark, make_event()), schema).select(
            "data.*"
        )
    )
    assert (user["_id"], user["username"], user["timestamp"]) == (None, None, NOON)
    assert user["first_name"] == "Ada" and "dob" not in user


def test_type_mismatch_nulls_only_the_affected_field(spark):
    schema = StructType.fromDDL("n int, ok boolean, inner struct<a:int>")
    messages_df = make_messages_df(
        spark, {"n": 7, "ok": True, "inner": {"a": 1}}, {"n": "x", "ok": False}
    )
    parsed_df = payloads.parse_declared(messages_df, schema).select("data.*")
    assert row_multiset(parsed_df) == {(7, True, (1,)): 1, (None, False, None): 1}


def test_message_validation_reports_first_error(spark):
    incomplete_event = make_event(email=None, timestamp="soon")
    del incomplete_event["id"]
    values = [
        None,
        b"",
        b"\xff",
        b"[]",
        incomplete_event,
        make_event(timestamp="soon"),
        make_event(phone="", x=1),
    ]
    validated_rows = collect_records(
        payloads.validate_messages(make_messages_df(spark, *values))
    )
    assert [(row["status"], row["missing_fields"]) for row in validated_rows] == [
        *[("empty", None)] * 2,
        ("not_utf8", None),
        ("not_object", None),
        ("missing_field", "id,email"),
        ("bad_time", None),
        ("accepted", None),
    ]


def test_utf8_decoding_matches_python(spark):
    invalid = [b"\xff", b"a\xc3", b"\xc0\xaf", b"\xed\xa0\x80", b"\xf4\x90\x80\x80"]
    valid = ["", " a\x00 ", "�", "é🌿"]
    rows = collect_records(
        payload_texts(make_messages_df(spark, None, *invalid, *map(str.encode, valid)))
    )
    assert [tuple(row.values())[2:] for row in rows] == [
        (None, None, None, None),
        *((len(value), False, None, None) for value in invalid),
        *((len(text.encode()), True, text, len(text)) for text in valid),
    ]


def test_schema_drift_counts_duplicate_keys_once_and_includes_empty_objects(spark):
    drift_df = schema_drift(
        make_messages_df(spark, b'{"id": 1, "id": {"a": 1, "a": 2}, "": 1e3}', b"{}")
    )
    assert row_multiset(drift_df, "field_name", "json_type", "share", "declared") == {
        ("id", "object", 0.5, True): 1,
        ("", "number", 0.5, False): 1,
    }


user_strategy = st.fixed_dictionaries(
    {field: st.none() | st.text(max_size=12) for field in TEXT_FIELDS}
    | {
        "event_time": st.none()
        | st.datetimes(datetime(1, 1, 2), datetime(9999, 12, 30))
    }
)


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(user_strategy, min_size=1, max_size=20))
def test_encode_and_parse_round_trip(spark, rows):
    encoded_df = make_df(spark, STORED_USERS, rows).select(
        payloads.encode_event().cast("binary").alias("msg_value")
    )
    parsed_rows = collect_records(payloads.parse_messages(encoded_df))
    assert [{field: row[field] for field in USER_FIELDS} for row in parsed_rows] == rows
    assert {tuple(json.loads(row["msg_value"])) for row in parsed_rows} == {EVENT_KEYS}


def test_both_parsers_preserve_numeric_literals(spark):
    numbers = [
        "10115.0",
        "12345678.5",
        "1234567890" * 4 + "12",
        "-1E+3",
        "0.10",
        "7",
        "-12",
    ]
    literals = [*numbers, '[1.50,{"a":2e0}]']
    messages_df = make_messages_df(
        spark,
        *(b'{"a": "\\": 1.0,", "post_code": %b }' % text.encode() for text in literals)
    )
    parsed_df = payloads.parse_untyped(
        payloads.parse_messages(messages_df, ["a", "post_code"])
    )
    is_number = json_type(child("payload", "post_code")) == "number"
    rows = parsed_df.select(
        "a", "post_code", get_text_at_path("payload", "post_code"), is_number
    ).collect()
    assert rows == [('": 1.0,', text, text, text in numbers) for text in literals]


def test_duplicate_keys_keep_last_value_without_changing_session_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.variant.allowDuplicateKeys"
    parsed_df = payloads.parse_untyped(
        make_messages_df(session, b'{"a": 1, "a": {"b": 2, "b": 3}}')
    )
    assert session.conf.get(config_key) == "false"
    assert (
        parsed_df.union(parsed_df).select(get_text_at_path("payload", "a.b")).collect()
        == [("3",)] * 2
    )
