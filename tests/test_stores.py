from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from rollcall.layouts import PRODUCERS, STORED_USERS, Layout
from rollcall.sources import stores
from rollcall.sources.datasets import read_table
from rollcall.sources.folders import Folder
from rollcall.sources.segments import Segments
from rollcall.sources.stores import FolderStore, FolderTable
from rollcall.workspace import materialize_measured, shared_root, temporary_workspace
from tests.builders import make_document, make_df
from tests.compare import row_multiset

HOSTS = Layout("hosts", PRODUCERS.columns, PRODUCERS.keys, updatable=True)


def make_hosts_df(spark, names_by_id):
    rows = [
        {"producer_id": key, "host_name": name} for key, name in names_by_id.items()
    ]
    return make_df(spark, PRODUCERS, rows).coalesce(1)


def held(df):
    pairs = row_multiset(df, "producer_id", "host_name")
    assert sum(pairs.values()) == len(dict(list(pairs)))
    return dict(list(pairs))


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_values_round_trip_in_every_file_format(spark, folder, file_format):
    users_df = make_df(
        spark,
        STORED_USERS,
        [
            make_document(
                1, id=None, email="", phone=" ", last_name='"a"\\\n 🌿', event_time=None
            ),
            make_document(2, event_time=datetime(2025, 3, 9, 2, 30, 0, 179_575)),
        ],
    )
    table = FolderStore(folder, file_format).table(STORED_USERS)
    assert table.read().count() == 0
    table.append(users_df, "one")
    assert (
        row_multiset(table.read())
        == row_multiset(read_table(table.folder, STORED_USERS))
        == row_multiset(users_df)
    )


def test_append_is_idempotent_per_label(spark, store):
    table = store.table(PRODUCERS)
    for label, key in [("job.1", 1), ("job.1", 2), ("job.11", 3), ("other.1", 4)]:
        table.append(make_hosts_df(spark, {key: label}), label)
    assert held(table.read()).keys() == {1, 3, 4}


def test_failed_append_leaves_no_partial_data(spark, store):
    table = store.table(PRODUCERS)
    df = (
        spark.range(0, 8, 1, 8).selectExpr("id", "'host'", "0").toDF(*PRODUCERS.columns)
    )
    with pytest.raises(Exception, match="disk full"):
        table.append(
            df.where(F.assert_true(F.col("producer_id") < 7, "disk full").isNull()), "a"
        )
    assert table.is_new()
    table.append(df, "a")
    assert len(held(table.read())) == 8


def test_concurrent_appends_are_all_committed(spark, store):
    table = store.table(PRODUCERS)
    table.append(make_hosts_df(spark, {1: "replaced"}), "old")
    table.replace(make_hosts_df(spark, {2: "base"}))
    write_files = stores.write_files

    def write_after_concurrent_append(*args):
        with patch.object(stores, "write_files", write_files):
            table.append(make_hosts_df(spark, {3: "quick"}), "quick")
        write_files(*args)

    with patch.object(stores, "write_files", write_after_concurrent_append):
        table.append(make_hosts_df(spark, {4: "slow"}), "slow")
    assert held(table.read()) == {2: "base", 3: "quick", 4: "slow"}


def test_upserts_match_reference_dict_across_compactions(spark, store):
    table, expected = store.table(HOSTS), {}
    with patch.object(stores, "FOLD_EVERY", 2):
        for step in range(1, 8):
            previous, changes = expected, {
                step % 3: f"v{step}",
                10 + step: "new",
                8 + step: None,
            }
            expected = {key: name for key, name in (expected | changes).items() if name}
            table.upsert(
                make_hosts_df(spark, changes), f"s{step}", remove=F.isnull("host_name")
            )
            assert held(table.read()) == expected
            assert held(table.read(without=f"s{step}")) == previous
    assert [(s.first, s.number) for s in table.segments.current()] == [
        (7, 7),
        (5, 6),
        (1, 4),
    ]
    assert [path[-2:] for path in table.superseded()] == ["s5", "s3", "s2", "s1"]
    lookup_keys_df = make_hosts_df(spark, {1: None, 99: None}).select("producer_id")
    assert held(table.read(matching=lookup_keys_df)) == {1: "v7"}


def test_replace_accepts_query_on_same_table(spark, store):
    table = store.table(PRODUCERS)
    table.append(make_hosts_df(spark, {1: "a", 2: "b"}), "first")
    assert held(table.replace(table.read().where("producer_id = 2"))) == {2: "b"}


def test_folder_rejects_conflicting_layout(spark, folder):
    store = FolderStore(folder, names={HOSTS.name: "shared", PRODUCERS.name: "shared"})
    store.table(PRODUCERS).append(make_hosts_df(spark, {1: "a"}), "one")
    with pytest.raises(ValueError, match="another layout"):
        store.table(HOSTS).upsert(make_hosts_df(spark, {1: "b"}), "two")


def test_decide_once_persists_first_value(folder):
    assert folder.decide_once("choice.json", lambda: {"a": 1}) == {"a": 1}
    assert folder.decide_once("choice.json", lambda: {"a": 2}) == {"a": 1}


def test_intermediate_files_are_written_under_shared_root(spark):
    root = shared_root(spark).removeprefix("file:")
    df, metrics = materialize_measured(spark.range(5), total=F.sum("id"))
    assert metrics == {"rows": 5, "total": 10}
    assert all(root in path for path in df.inputFiles())
    with temporary_workspace(spark) as workspace:
        assert workspace.exists()
    assert not workspace.exists() and Path(root).exists()


def test_append_avoids_listing_segments_and_rebuilds_missing_index(spark, store):
    table = store.table(PRODUCERS)
    for number in range(1, 38):
        (table.folder / f"segment={number:010d}-{number}-job.{number}").create()
    table.append(make_hosts_df(spark, {1: "again"}), "job.20")
    names_descending = Folder.names_descending
    listed_names = []

    def record_listing(folder, pattern):
        listed_names.extend(matches := list(names_descending(folder, pattern)))
        return iter(matches)

    with patch.object(Folder, "names_descending", record_listing):
        table.append(make_hosts_df(spark, {2: "new"}), "job.38")
        assert Segments(table.folder).latest() == (38, 38, "job.38")
    assert len(listed_names) == 1 and held(table.read()) == {2: "new"}


def test_field_mapping_renames_stored_columns(spark, folder):
    table = FolderStore(
        folder, fields={"producer_id": "_key", "host_name": "host"}
    ).table(HOSTS)
    for name in ("old", "new"):
        table.upsert(make_hosts_df(spark, {1: name}), name)
    assert held(table.read()) == {1: "new"}
    assert row_multiset(FolderTable.open(table.folder).read(), "_key", "host") == {
        (1, "new"): 1
    }
