"""Test sketch-based estimates against exact results."""

from collections import Counter, defaultdict
from datetime import datetime
from math import ceil, floor
from random import Random

import pytest
from pyspark.sql import functions as F

from rollcall.layouts import MESSAGES
from rollcall.plans import sketches
from rollcall.sources.datasets import load
from rollcall.sqltext import with_views
from tests.builders import at, make_timed_message, write_data
from tests.compare import query_duckdb, collect_records, shared_data_dir

GROUND_TRUTH_SQL = with_views("""-- uses: parsed_messages
SELECT account, producer_id, arrived, epoch_us(arrived) - epoch_us(event_time) AS delay
FROM parsed_messages
""")


@pytest.fixture(scope="module", params=["shared", "awkward", "crowded"])
def data_dir(request, awkward_dir, tmp_path_factory):
    if request.param != "crowded":
        return awkward_dir if request.param == "awkward" else shared_data_dir("sf0.1")
    # Sender cardinality exceeds the sketch capacity. One sender is exactly at the 1% heavy-hitter
    # threshold and another is just below the 0.5% lower bound.
    rng = Random(4)
    emails = ["at@limit"] * 200 + ["below@half"] * 99 + ["hot@one"] * 6_000
    emails += [f"p{i}@d{i}" for i in range(20_000 - len(emails))]
    rng.shuffle(emails)
    outlier_time = datetime(1, 1, 2, 0, 0, 0, 1)
    rows = [
        make_timed_message(
            n,
            rng.choice([outlier_time, at(seconds=-n)]),
            at(minutes=n % 900),
            email=email,
        )
        for n, email in enumerate(emails)
    ]
    return write_data(tmp_path_factory.mktemp("crowded"), {MESSAGES.name: rows})


def test_approx_distinct_accounts_are_within_five_percent(spark, data_dir):
    accounts_by_period = defaultdict(list)
    for row in collect_records(query_duckdb(GROUND_TRUTH_SQL, data_dir)):
        if row["account"]:
            hour = f"{row['arrived']:%Y-%m-%d %H}"
            for key in [("hour", hour), ("day", hour[:10]), ("all", "all")]:
                accounts_by_period[key].append(row["account"])
    result = collect_records(sketches.approx_distinct_accounts(spark, data_dir))
    assert sorted((row["grain"], row["period"]) for row in result) == sorted(
        accounts_by_period
    )
    for row in result:
        accounts = accounts_by_period[row["grain"], row["period"]]
        assert row["message_count"] == len(accounts)
        assert abs(row["approx_accounts"] - len(set(accounts))) <= max(
            2, 0.05 * len(set(accounts))
        )


def test_stored_sketches_are_small(spark, store, data_dir):
    sketches.sketch_accounts(load(spark, data_dir, MESSAGES), store)
    sketches_df = store.table(sketches.ACCOUNT_SKETCHES).read()
    assert sketches_df.agg(F.max(F.length("accounts"))).first()[0] < 20_000


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    delays_by_producer = defaultdict(list)
    for row in collect_records(query_duckdb(GROUND_TRUTH_SQL, data_dir)):
        if None not in (row["producer_id"], row["delay"]):
            delays_by_producer[row["producer_id"]].append(row["delay"])
    result = collect_records(sketches.approx_delay_quantiles(spark, data_dir))
    assert sorted(row["producer_id"] for row in result) == sorted(delays_by_producer)
    for row in result:
        sorted_delays = sorted(delays_by_producer[row["producer_id"]])
        n = len(sorted_delays)
        assert row["message_count"] == n
        assert (row["min_delay"], row["max_delay"]) == (
            sorted_delays[0],
            sorted_delays[-1],
        )
        for percentile in (50, 90, 99):
            low = floor((percentile - 0.5) * n / 100)
            high = ceil((percentile + 0.5) * n / 100)
            assert (
                sorted_delays[max(low, 1) - 1]
                <= row[f"p{percentile}_delay"]
                <= sorted_delays[min(high, n) - 1]
            )


def test_frequent_senders_include_all_heavy_hitters_and_no_rare_senders(
    spark, data_dir
):
    accounts = [
        row["account"]
        for row in collect_records(query_duckdb(GROUND_TRUTH_SQL, data_dir))
        if row["account"]
    ]
    domains = [account.rpartition("@")[2] for account in accounts if "@" in account]
    exact_counts = Counter(
        [("account", a) for a in accounts] + [("domain", d) for d in domains if d]
    )
    total = len(accounts)
    result = collect_records(sketches.approx_frequent_senders(spark, data_dir))
    approx_counts = {
        (row["kind"], row["sender"]): row["approx_count"] for row in result
    }
    assert {row["total_messages"] for row in result} == {total}
    assert {
        sender for sender, count in exact_counts.items() if count >= 0.01 * total
    } <= approx_counts.keys()
    for sender, estimate in approx_counts.items():
        assert (
            exact_counts[sender]
            >= 0.005 * total
            >= abs(estimate - exact_counts[sender])
        )
