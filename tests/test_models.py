"""Test the ML jobs against simple baselines, held-out data and synthetic ground truth."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations, product
from math import prod
from random import Random
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollcall.layouts import MESSAGES, STORED_USERS
from rollcall.models import forecast, gender, linkage, segments
from rollcall.sources.datasets import load
from rollcall.sqltext import with_views
from tests.builders import NOON, at, make_document, make_df, make_timed_message
from tests.compare import query_duckdb, row_multiset, collect_records, shared_data_dir


@pytest.fixture(params=["shared", "awkward"])
def data_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else shared_data_dir("sf0.01")


def query_view(data_dir, view, statement):
    return row_multiset(
        query_duckdb(with_views(f"-- uses: {view}\nFROM {view} {statement}"), data_dir)
    )


def test_gender_accuracy_is_within_tolerance_of_majority_baseline(spark, data_dir):
    names_sql = "SELECT lower(trim(first_name, ' ')) AS name, gender WHERE name <> ''"
    training_rows = query_view(data_dir, "described_users", names_sql)
    scoring_rows = query_view(data_dir, "parsed_messages", names_sql)
    by_name = defaultdict(Counter)
    by_last_letter = defaultdict(Counter)
    message_counts = Counter()
    for (name, label), count in training_rows.items():
        if label in ("male", "female"):
            by_name[name][label] += count
            by_last_letter[name[-1]][label] += count
    predictions = {
        row["name"]: row
        for row in collect_records(gender.predict_gender_from_name(spark, data_dir))
    }
    hits = Counter()
    for (name, label), count in scoring_rows.items():
        message_counts[name] += count
        votes = by_name[name] or by_last_letter[name[-1]]
        hits["rule"] += count * (
            label == ("male" if votes["male"] > votes["female"] else "female")
        )
        hits["model"] += count * (label == predictions[name]["predicted_gender"])
        hits["labelled"] += count * (label in ("male", "female"))
    assert hits["model"] >= hits["rule"] - 0.02 * hits["labelled"]
    assert {
        name: row["message_count"] for name, row in predictions.items()
    } == message_counts
    for name, row in predictions.items():
        assert row["training_count"] == by_name[name].total()
        assert 0 <= row["female_probability"] <= 1


def test_saved_gender_model_classifies_unseen_names_by_suffix(spark, store):
    labels = {
        "Mara": "female",
        "Lina": "female",
        "Jon": "male",
        "Ben": "male",
        "Luca": "male",
    }
    users = [
        make_document(n, first_name=name, gender=labels[name])
        for n, name in enumerate(labels)
    ]
    gender.train_gender_model(make_df(spark, STORED_USERS, users), store)
    messages = [
        make_timed_message(n, NOON, first_name=name)
        for n, name in enumerate(["Eva", "Ivan", " LUCA"])
    ]
    scored_df = gender.score_names(make_df(spark, MESSAGES, messages), store)
    assert set(
        row_multiset(scored_df, "name", "training_count", "predicted_gender")
    ) == {
        ("eva", 0, "female"),
        ("ivan", 0, "male"),
        ("luca", 1, "male"),
    }


def test_forecast_error_is_within_tolerance_of_hourly_mean_baseline(spark, data_dir):
    counts = Counter()
    for (day, hour, label), n in query_view(
        data_dir, "parsed_messages", "SELECT arrived::DATE, hour(arrived), gender"
    ).items():
        counts.update({("total", day, hour): n, (label, day, hour): n})
    first_day, last_day = (agg(day for _, day, _ in counts) for agg in (min, max))
    training_days = [
        first_day + timedelta(days) for days in range((last_day - first_day).days)
    ]
    rows = collect_records(forecast.forecast_hourly_counts(spark, data_dir))
    assert len({(row["series"], row["hour_start"]) for row in rows}) == len(rows) == 72
    for row in rows:
        series, hour = row["series"], row["hour_start"].hour
        assert row["hour_start"].date() == last_day and row["forecast_count"] >= 0
        assert row["actual_count"] == counts[series, last_day, hour]
        mean = fmean(counts[series, day, hour] for day in training_days)
        assert row["baseline_count"] == pytest.approx(mean)
    forecast_mae, baseline_mae = (
        fmean(abs(row[column] - row["actual_count"]) for row in rows)
        for column in ("forecast_count", "baseline_count")
    )
    assert forecast_mae <= 1.1 * baseline_mae + 0.5


def test_forecast_has_no_leakage_from_holdout_day(spark):
    def run_forecast(timestamps):
        messages_df = make_df(
            spark,
            MESSAGES,
            [make_timed_message(n, ts) for n, ts in enumerate(timestamps)],
        )
        return row_multiset(
            forecast.forecast_last_day(messages_df),
            "series",
            "hour_start",
            "forecast_count",
        )

    history = [at(days=day, hours=hour) for day in (0, 2) for hour in (0, 0, day, 5)]
    assert run_forecast([*history, at(days=3)]) == run_forecast(
        history + [at(days=3, hours=7)] * 50
    )
    assert not run_forecast([NOON, at(hours=3)])


def test_forecast_dampens_spikes_and_preserves_steady_hours(spark):
    steady_timestamps = [
        at(days=day, hours=hour) for day in range(5) for hour in (-9, -9, -9, 1, 4, 4)
    ]
    timestamps = steady_timestamps + [at(days=1, hours=2)] * 200
    messages_df = make_df(
        spark, MESSAGES, [make_timed_message(n, ts) for n, ts in enumerate(timestamps)]
    )
    for row in collect_records(
        forecast.forecast_last_day(messages_df).where("series = 'total'")
    ):
        if row["hour_start"] == at(days=4, hours=2):
            assert (
                row["baseline_count"] / 2
                < row["forecast_count"]
                < row["baseline_count"]
            )
        else:
            assert row["forecast_count"] == row["actual_count"]


def test_segments_converge_with_sse_no_worse_than_age_quartiles(spark, data_dir):
    segments_df = segments.user_segments(spark, data_dir)
    assert row_multiset(
        segments_df, "doc_id", "age_years", "tenure_years"
    ) == query_view(
        data_dir,
        "described_users",
        """SELECT doc_id, (event_time::DATE - birth_date) / 365.25::DOUBLE AS age,
                  (event_time::DATE - registered_on) / 365.25::DOUBLE AS tenure
           WHERE age >= 0 AND tenure >= 0""",
    )
    rows = np.array(segments_df.orderBy("age_years", "doc_id").collect())
    points = rows[:, 1:3]
    labels = rows[:, 3]
    assigned_centroids = rows[:, 4:]
    centroids = np.unique(assigned_centroids, axis=0)
    assert len(centroids) == 4
    for segment, centroid in enumerate(centroids, 1):
        assert (assigned_centroids[labels == segment] == centroid).all()
        assert np.linalg.norm(points[labels == segment].mean(axis=0) - centroid) <= 0.2
        assert (
            ((points - assigned_centroids) ** 2).sum(axis=1)
            <= ((points - centroid) ** 2).sum(axis=1)
        ).all()
    quartile_sse = sum(
        ((quartile - quartile.mean(axis=0)) ** 2).sum()
        for quartile in np.array_split(points, 4)
    )
    assert ((points - assigned_centroids) ** 2).sum() <= quartile_sse


@pytest.mark.parametrize(
    "years, expected", [([1990] * 40 + [1950, 1951, 1952], 4), ([1990] * 5, 1)]
)
def test_segment_count_is_limited_by_distinct_points(spark, years, expected):
    users = [make_document(n, dob=f"{year}-01-01") for n, year in enumerate(years)]
    segments_df = segments.segment_users(make_df(spark, STORED_USERS, users))
    assert {segment for (segment,) in row_multiset(segments_df, "segment")} == set(
        range(1, expected + 1)
    )


def test_pattern_counts_match_brute_force_pairwise_comparison(spark, awkward_dir):
    profiles_df = linkage.build_account_profiles(load(spark, awkward_dir, STORED_USERS))
    rows = collect_records(profiles_df)
    expected = Counter(
        tuple(
            field
            for field in linkage.FIELDS
            if a[field] is not None and a[field] == b[field]
        )
        for a, b in combinations(rows, 2)
    )
    full_credibility = {
        f"{field}_credibility": F.lit(1.0) for field in linkage.DEFAULTED_FIELDS
    }
    groups = linkage.find_agreement_groups(profiles_df.withColumns(full_credibility))
    assert Counter(linkage.count_patterns(groups, len(rows))) == expected


def test_linkage_matches_injected_duplicates_but_not_relatives(
    spark, store, easily_hot
):
    rng = Random(9)

    def make_random_person():
        return {
            "first_name": f"first{rng.randrange(80)}",
            "last_name": f"last{rng.randrange(300)}",
            "dob": str(date(1950, 1, 1) + timedelta(rng.randrange(15_000))),
            "address": f"{rng.randrange(50_000)} Road",
            "phone": str(rng.randrange(1, 20_000)),
        }

    people = [make_random_person() for _ in range(1_200)]
    duplicates = [
        person | dict(rng.sample(list(make_random_person().items()), 1))
        for person in people[:150]
    ]
    placeholder_people = [
        make_random_person() | {"dob": "1970-01-01", "address": "n/a", "phone": "1"}
        for _ in range(600)
    ]
    relatives = [
        make_random_person()
        | {field: person[field] for field in ("last_name", "phone")}
        for person in people[-90:]
    ]
    all_people = people + duplicates + placeholder_people + relatives
    users = [
        make_document(n, email=f"{n:04}", **person)
        for n, person in enumerate(all_people)
    ]
    linked_df = linkage.link_accounts(make_df(spark, STORED_USERS, users), store)
    actual_pairs = set(row_multiset(linked_df, "account_a", "account_b"))
    expected_pairs = {(f"{n:04}", f"{n + 1_200:04}") for n in range(150)}
    assert len(actual_pairs & expected_pairs) >= 0.97 * max(
        len(actual_pairs), len(expected_pairs)
    )
    weights = {
        (row["comparison"], row["agreeing_fields"]): row["weight"]
        for row in collect_records(store.table(linkage.LINKAGE_WEIGHTS).read())
    }
    name_weights = [
        weights["name", fields]
        for fields in ("first_name,last_name", "last_name", "first_name")
    ]
    assert name_weights[0] > name_weights[1] > name_weights[2] > 0 > weights["name", ""]
    assert (
        weights["address", "address"]
        > weights["phone", "phone"]
        > 0
        > weights["phone", ""]
    )


def test_linkage_fit_is_calibrated_under_extreme_class_imbalance():
    def make_pattern_counts(total, *probabilities):
        agreement_probs = dict(zip(linkage.FIELDS, probabilities))
        return {
            fields: round(
                total
                * prod(p if f in fields else 1 - p for f, p in agreement_probs.items())
            )
            for fields in linkage.PATTERNS
        }

    non_match_counts = make_pattern_counts(1e16, 4e-4, 2e-4, 4e-5, 1e-11, 1e-11)
    match_counts = make_pattern_counts(1e7, *[0.7] * 5)
    total_counts = {
        fields: non_match_counts[fields] + match_counts[fields]
        for fields in linkage.PATTERNS
    }
    model = linkage.fit(total_counts)
    for fields, pair_count in total_counts.items():
        assert model.probability(fields) == pytest.approx(
            match_counts[fields] / pair_count, abs=0.02
        )


def test_linkage_returns_all_pairs_with_non_negative_match_weight(
    spark, store, easily_hot
):
    rng = Random(3)

    def make_random_person():
        values = {field: str(rng.randrange(1, 400)) for field in linkage.FIELDS}
        return values | {"dob": str(date(1980, 1, 1) + timedelta(rng.randrange(4_000)))}

    people = [make_random_person() for _ in range(120)]
    duplicates = [
        person | dict(rng.sample(list(make_random_person().items()), 1))
        for person in people[:25] * 3
    ]
    placeholder_people = [
        make_random_person() | {"dob": "1970-01-01"} for _ in range(60)
    ]
    indexed_people = enumerate(
        people + duplicates + [people[0]] * 12 + placeholder_people
    )
    users_df = make_df(
        spark,
        STORED_USERS,
        [make_document(n, email=f"{n:03}", **p) for n, p in indexed_people],
    )
    profiles_df = linkage.with_credibility(
        linkage.build_account_profiles(users_df), users_df.count()
    )
    rows = sorted(collect_records(profiles_df), key=lambda row: row["account"])
    model = linkage.fit(
        linkage.count_patterns(linkage.find_agreement_groups(profiles_df), len(rows))
    )
    pattern_weights = {fields: model.weight(fields) for fields in linkage.PATTERNS}

    def compute_match_weight(a, b):
        credibilities = {
            f: a.get(f"{f}_credibility", 1) for f in linkage.FIELDS if a[f] == b[f]
        }
        outcomes = product(
            *([((f,), prob), ((), 1 - prob)] for f, prob in credibilities.items())
        )
        return sum(
            prod(prob for _, prob in outcome)
            * pattern_weights[sum((f for f, _ in outcome), ())]
            for outcome in outcomes
        )

    pair_weights = {
        (a["account"], b["account"]): compute_match_weight(a, b)
        for a, b in combinations(rows, 2)
    }
    expected = {pair: weight for pair, weight in pair_weights.items() if weight >= 0}
    linked_rows = linkage.link_accounts(users_df, store).collect()
    assert len(linked_rows) == len(expected) > 200
    assert {
        (r.account_a, r.account_b): r.match_weight for r in linked_rows
    } == pytest.approx(expected)
    assert 0 < rows[-1]["birth_date_credibility"] < 0.25
