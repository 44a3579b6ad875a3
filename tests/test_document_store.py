"""Test every job against a document store, using an in-memory fake of the MongoDB connector."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from inspect import signature
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollcall import cli
from rollcall.commands import COMMANDS
from rollcall.layouts import COMMITS, REQUESTS, STORED_COUNTS, STORED_USERS
from rollcall.maintenance import count_store, privacy
from rollcall.sources.stores import DocumentStore
from rollcall.streaming import resume, take_over
from rollcall.streaming.distinct_events import DISTINCT_COUNTS, start_distinct_counts
from rollcall.streaming.sessions import SESSIONS, start_sessions
from tests.builders import (
    NOON,
    at,
    make_document,
    make_df,
    make_profile,
    make_response,
    make_timed_message,
    write_data,
)
from tests.compare import row_multiset
from tests.rig import Crash

FIRST_MINUTE = {"start": NOON, "end": at(minutes=1)}
COMMANDS_WITH_STORE = [
    name for name, job in COMMANDS.items() if "store" in signature(job).parameters
]


class FakeMongoServer:
    """In-memory document store keyed by connection URI, collection and ``_id``.

    Set ``dies_in`` to a collection name to crash the next write to it after the first document.
    """

    def __init__(self):
        self.collections = defaultdict(dict)
        self.dies_in = None

    def held(self, options):
        assert options["database"] and options["collection"]
        return self.collections[options.get("connection.uri"), options["collection"]]

    def load(self, spark, schema, **options):
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        return spark.createDataFrame(
            pa.Table.from_pylist([*self.held(options).values()], arrow_schema)
        )

    def save(self, rows, mode, **options):
        if mode == "overwrite":
            self.held(options).clear()
        for row in rows.toArrow().to_pylist():
            self.held(options)[row["_id"]] = row
            if self.dies_in == options["collection"]:
                self.dies_in = None
                raise Crash


@pytest.fixture
def server():
    fake_server = FakeMongoServer()
    original_load = DataFrameReader.load
    original_save = DataFrameWriter.save

    def patched_load(reader, *path, **options):
        if options.get("format") == "mongodb":
            return fake_server.load(reader._spark, **options)
        return original_load(reader, *path, **options)

    def patched_save(writer, *path, **options):
        if options.get("format") == "mongodb":
            return fake_server.save(writer._df, **options)
        return original_save(writer, *path, **options)

    with (
        patch.object(DataFrameReader, "load", patched_load),
        patch.object(DataFrameWriter, "save", patched_save),
    ):
        yield fake_server


@pytest.fixture
def rig(rig, spark, server):
    rig.store = DocumentStore(spark)
    return rig


def test_all_store_commands_run_on_document_store(spark, server, tmp_path):
    tables = {
        "user_messages": [
            make_timed_message(n, at(minutes=n), email=f"{n}@x") for n in range(5)
        ],
        "profile_responses": [
            make_response(1, [make_profile()]),
            make_response(2, None),
        ],
        "stored_users": [make_document(n, email=f"{n}@x") for n in range(5)],
        "stored_counts": [
            {"count_id": 1, "time_window": FIRST_MINUTE, "total_count": 1}
        ],
        "user_requests": [
            {"request_id": n, "email": "1@x", "request_kind": kind}
            for n, kind in enumerate(["erase", "access"])
        ],
    }
    write_data(tmp_path, tables)
    input_tables = {name: layout.name for name, layout in cli.INPUTS.items()}
    input_tables |= {
        "topic": "user_messages",
        "landing": "profile_responses",
        "writes": "stored_users",
    }

    def run_command(command):
        params = signature(COMMANDS[command]).parameters
        paths = {
            name: tmp_path / f"{input_tables[name]}.parquet"
            for name in params
            if name in input_tables
        }
        output_flags = {
            "run": "checkpoint",
            "dead_letters": "dead-letters",
            "landing": "topic",
        }
        paths |= {
            output_flags[name]: tmp_path / command / name
            for name in params
            if name in output_flags
        }
        flags = [f"--{name}={path}" for name, path in paths.items()]
        flags += ["--until-idle"] if "run" in params else []
        cli.main([command, "--store-format=mongodb", f"--store={command}", *flags])

    with patch.object(cli, "build_session", lambda name: spark.newSession()):
        with ThreadPoolExecutor(4) as pool:
            list(pool.map(run_command, COMMANDS_WITH_STORE))
    commands_with_writes = {
        uri for (uri, _), documents in server.collections.items() if documents
    }
    empty_output_commands = {
        "count",
        "tail",
        "replay-dead-letters",
        "recover-missing",
        "salvage",
    }
    read_only_commands = {"check-take-over", "score-gender"}
    assert (
        set(COMMANDS_WITH_STORE) - commands_with_writes
        == empty_output_commands | read_only_commands
    )


@pytest.mark.parametrize("name", ["distinct", "sessions", "resumed"])
def test_retry_of_partially_written_batch_is_idempotent(spark, rig, server, name):
    empty_inputs = {
        "commits": make_df(spark, COMMITS, []),
        "counts": make_df(spark, STORED_COUNTS, []),
    }
    resumed_job = partial(resume.start_resumed_counts, **empty_inputs)
    job, layout, column, expected = {
        "distinct": (
            start_distinct_counts,
            DISTINCT_COUNTS,
            "repeat_count",
            [(0,), (2,)],
        ),
        "sessions": (start_sessions, SESSIONS, "message_count", [(4,)]),
        "resumed": (
            resumed_job,
            resume.MERGED_COUNTS,
            "total_count",
            [(1,), (1,), (2,)],
        ),
    }[name]
    rig.work(job, make_timed_message(0, at(minutes=1)))
    server.dies_in = layout.name.removeprefix("UserData.")
    with pytest.raises(StreamingQueryException, match="Crash"):
        rig.work(
            job,
            make_timed_message(1, NOON),
            make_timed_message(2, at(minutes=1)),
            make_timed_message(3, at(minutes=2), id="e2"),
        )
    rig.work(job)
    assert rig.rows(layout, column) == expected


def test_in_place_erasure_writes_accurate_receipts(spark, server):
    store = DocumentStore(
        spark, names={privacy.REMAINING_USERS.name: STORED_USERS.name}
    )
    users_table = store.table(STORED_USERS)
    users_table.append(
        make_df(spark, STORED_USERS, [make_document(1), make_document(2, email="b@x")]),
        "start",
    )
    erasure_requests = [{"request_id": 7, "email": "b@x", "request_kind": "erase"}]
    privacy.erase_users(
        users_table.read(), make_df(spark, REQUESTS, erasure_requests), store
    )
    assert row_multiset(users_table.read(), "doc_id") == {(1,): 1}
    receipts_df = store.table(privacy.RECEIPTS).read()
    assert row_multiset(receipts_df, "request_id", "erased_documents") == {(7, 1): 1}


def test_failed_replace_keeps_staged_rows_and_reports_their_path(spark, server):
    users_df = make_df(
        spark,
        STORED_USERS,
        [make_document(1), make_document(2, event_time=at(minutes=5))],
    )
    server.dies_in = "RebuiltCounts"
    with pytest.raises(OSError, match="incomplete") as exc_info:
        count_store.rebuild_counts(users_df, DocumentStore(spark))
    (staged_path,) = Path(
        str(exc_info.value).split()[-1].removeprefix("file:")
    ).iterdir()
    assert spark.read.parquet(str(staged_path)).count() == 2


def test_take_over_preserves_legacy_documents_and_field_names(spark, rig, server):
    users = server.collections[None, "User"]
    counts = server.collections[None, "GenderCounts"]
    users["old"] = {"gender": "male", "timestamp": NOON}
    counts["old"] = {
        "window": FIRST_MINUTE,
        "male_count": 1,
        "female_count": 0,
        "total_count": 1,
    }
    legacy_documents = dict(users["old"]), dict(counts["old"])
    committed_offsets = [
        {
            "consumer_group": group,
            "msg_partition": 0,
            "next_offset": offset,
            "committed_at": NOON,
        }
        for group, offset in [("user_ingest", 1), ("gender_counts", 2)]
    ]
    job = partial(
        take_over.start_take_over, commits=make_df(spark, COMMITS, committed_offsets)
    )
    rig.work(job, *(make_timed_message(offset, NOON) for offset in range(3)))
    rig.run = rig.run.stage("afresh")
    rig.work(job, make_timed_message(3, NOON))
    assert row_multiset(take_over.taken_over_minutes(rig.store)) == {
        (NOON, 1, 3, 1, 2, 3): 1
    }
    assert (users["old"], counts["old"]) == legacy_documents and len(counts) == 2
    assert all(
        "timestamp" in user and "event_time" not in user for user in users.values()
    )
    assert all(row["window"].keys() == {"start", "end"} for row in counts.values())
