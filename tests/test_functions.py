import uuid
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import functions as F

from rollcall.functions import people, times
from rollcall.functions.identifiers import event_id
from tests.compare import collect_records

UTC_TIMESTAMP = pa.timestamp("us", "UTC")


def evaluate(spark, expr, values, input_col="value", kind=pa.string()):
    """Evaluate a column expression and return a dict mapping each input value to its result."""
    df = spark.createDataFrame(pa.table({input_col: pa.array(list(values), kind)}))
    return {
        row[input_col]: row["result"]
        for row in collect_records(df.withColumn("result", expr))
    }


def test_parse_iso_time_defaults_to_utc_without_offset(spark):
    expected = {
        "2025-03-28T12:00:00": datetime(2025, 3, 28, 12),
        "2025-03-28T12:00:00.5": datetime(2025, 3, 28, 12, 0, 0, 500_000),
        "2025-03-28T12:00:00.179575Z": datetime(2025, 3, 28, 12, 0, 0, 179_575),
        "2025-03-28T12:00:00+05:30": datetime(2025, 3, 28, 6, 30),
        "2025-03-28T23:00:00.12345-03:30": datetime(2025, 3, 29, 2, 30, 0, 123_450),
        # This wall-clock time falls in a DST gap in the session time zone.
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
    }
    assert evaluate(spark, times.parse_iso_time(F.col("value")), expected) == expected


def test_parse_iso_time_returns_null_for_invalid_input(spark):
    invalid_values = [
        *(None, "", "2025", "2025-03-28", "12:00:00", "1743163200", "now", "epoch"),
        *("2025-03-28 12:00:00", "2025-03-28T12:00", " 2025-03-28T12:00:00"),
        *(
            "2025-03-28T12:00:00\n",
            "2025-03-28T12:00:00.",
            "2025-03-28T12:00:00.1234567",
        ),
        *("2025-02-29T12:00:00", "2025-03-28T24:00:00", "2025-03-28T12:00:60"),
        *(
            "2025-03-28T12:00:00+0530",
            "2025-03-28T12:00:00+25:00",
            "0000-01-01T00:00:00",
        ),
    ]
    assert evaluate(
        spark, times.parse_iso_time(F.col("value")), invalid_values
    ) == dict.fromkeys(invalid_values)


def test_format_iso_time_matches_python_isoformat(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 28, 23, 59, 59, 120),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(987, 6, 5, 4, 3, 2, 100_000),
    ]
    formatted = evaluate(
        spark, times.format_iso_time("value"), [*timestamps, None], kind=UTC_TIMESTAMP
    )
    assert formatted == {None: None} | {ts: ts.isoformat() for ts in timestamps}


def test_parse_date_prefix(spark):
    expected = {"2000-02-29T01": date(2000, 2, 29), "2000-02-29": date(2000, 2, 29)}
    expected |= dict.fromkeys(
        [None, "", "2001-02-29", "2000-2-9T1", " 2000-02-29", "0000-01-01"]
    )
    assert evaluate(spark, times.parse_date_prefix("value"), expected) == expected


def test_account_key_only_lowercases_and_trims_spaces(spark):
    expected = {
        " A@x ": "a@x",
        "\tA@x": "\ta@x",
        "ÅSA@x": "åsa@x",
        " ": None,
        None: None,
    }
    assert evaluate(spark, people.account_key(), expected, "email") == expected


def test_phone_digits_returns_null_for_placeholders(spark):
    expected = {
        "(0) 12-3": "0123",
        "١٢٣": None,
        "000-000": None,
        "n/a": None,
        None: None,
    }
    assert evaluate(spark, people.phone_digits(), expected, "phone") == expected


def test_address_parts_are_indexed_from_the_end(spark):
    address_parts = F.struct(*map(people.place, ("city", "state", "country")))
    expected = {
        "1 Road, Flat 2, Ava, North, Utopia": ("Ava", "North", "Utopia"),
        "1 Road, Ava,East,  North, ": ("Ava,East", " North", ""),
        ", , , ": ("", "", ""),
        "Ava, North, Utopia": (None, None, None),
        None: (None, None, None),
    }
    assert evaluate(spark, address_parts, expected, "address") == expected


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    age = people.age_in_years(F.lit(date(2000, 2, 29)), F.col("value"))
    expected = {
        date(2000, 2, 28): None,
        date(2000, 2, 29): 0,
        date(2024, 2, 29): 24,
        date(2025, 2, 28): 24,
        date(2025, 3, 1): 25,
    }
    assert evaluate(spark, age, expected, kind=pa.date32()) == expected


def test_event_ids_are_uuid4_and_depend_only_on_secret_and_key(spark):
    def generate_ids(secret, num_partitions):
        df = spark.range(0, 500, 1, num_partitions).select(
            event_id(secret, F.col("id"))
        )
        return [value for (value,) in df.collect()]

    ids = generate_ids("one", 1)
    assert all(str(uuid.UUID(value, version=4)) == value for value in ids)
    assert len(set(ids)) == 500
    assert generate_ids("one", 7) == ids
    assert set(generate_ids("two", 1)).isdisjoint(ids)
