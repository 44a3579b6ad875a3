"""Builders for small test tables. All names, addresses and numbers are fictional."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rollcall import layouts
from rollcall.layouts import Layout

NOON = datetime(2025, 3, 28, 12)
INPUT_LAYOUTS = (
    layouts.MESSAGES,
    layouts.RESPONSES,
    layouts.STORED_USERS,
    layouts.STORED_COUNTS,
    layouts.COMMITS,
    layouts.REQUESTS,
    layouts.PRODUCERS,
)
_UTC_TIMESTAMP = pa.timestamp("us", "UTC")
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": _UTC_TIMESTAMP,
    layouts.WINDOW_COLUMNS["time_window"]: pa.struct(
        {"start": _UTC_TIMESTAMP, "end": _UTC_TIMESTAMP}
    ),
}


def at(**offset_from_noon) -> datetime:
    return NOON + timedelta(**offset_from_noon)


def make_event(**overrides) -> dict:
    return {
        "id": "e1",
        "first_name": "Ada",
        "last_name": "Elm",
        "gender": "female",
        "address": "12 Elm Road, Ava, North, Utopia",
        "post_code": "A 1",
        "email": "ada@mail.example",
        "username": "ada1",
        "dob": "1990-05-06T07:08:09.000Z",
        "registered_date": "2020-01-02T03:04:05.000Z",
        "phone": "999-1",
        "picture": "https://img.example/1.jpg",
        "timestamp": NOON.isoformat(),
    } | overrides


def make_message(
    offset: int, value: bytes | dict | None, arrived=NOON, partition=0, producer=1
) -> dict:
    return {
        "msg_partition": partition,
        "msg_offset": offset,
        "topic": layouts.TOPIC_NAME,
        "msg_value": json.dumps(value).encode() if isinstance(value, dict) else value,
        "msg_timestamp": arrived,
        "timestamp_type": 1,
        "producer_id": producer,
    }


def make_timed_message(
    offset: int, time: datetime, arrived: datetime | None = None, **overrides
) -> dict:
    """Build a message with the given event time. The arrival time defaults to the event time."""
    return make_message(
        offset, make_event(timestamp=time.isoformat(), **overrides), arrived or time
    )


def make_document(doc_id: int, **overrides) -> dict:
    return (
        make_event()
        | {"doc_id": doc_id, "stored_at": NOON, "event_time": NOON}
        | overrides
    )


def make_profile(**overrides) -> dict:
    return {
        "gender": "female",
        "name": {"first": "Ada", "last": "Elm"},
        "location": {
            "street": {"number": 12, "name": "Elm Road"},
            "city": "Ava",
            "state": "North",
            "country": "Utopia",
            "postcode": 123,
        },
        "email": "ada@mail.example",
        "login": {"username": "ada1"},
        "dob": {"date": "1990-05-06T07:08:09.000Z"},
        "registered": {"date": "2020-01-02T03:04:05.000Z"},
        "phone": "999-1",
        "picture": {"medium": "https://img.example/1.jpg"},
    } | overrides


def make_response(response_id: int, body: str | list | None, **overrides) -> dict:
    return {
        "response_id": response_id,
        "run_id": 1,
        "producer_id": 1,
        "fetched_at": NOON,
        "http_status": 200,
        "body": json.dumps({"results": body}) if isinstance(body, list) else body,
    } | overrides


def make_arrow_table(layout: Layout, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in layout.columns.items()}
    )
    return pa.Table.from_pylist(rows, schema)


def make_df(spark: SparkSession, layout: Layout, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(layout, rows))


def write_data(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write the input tables as Parquet and return the directory. Omitted tables are written empty."""
    for layout in INPUT_LAYOUTS:
        table = make_arrow_table(layout, tables.get(layout.name, []))
        pq.write_table(table, data_dir / f"{layout.name}.parquet")
    return str(data_dir)
