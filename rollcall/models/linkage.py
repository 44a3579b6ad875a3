"""Unsupervised record linkage to find accounts that belong to the same person.

Uses the Fellegi-Sunter model: each pair class has its own agreement probabilities for each
comparison. Besides same-person and unrelated pairs there is a third class, relatives, without which
everyone sharing a last name and phone would be matched. The probabilities are fitted by expectation
maximisation (EM) to the number of account pairs with each agreement pattern.

These counts cover all pairs without generating any: n accounts that share some values represent
n(n-1)/2 pairs that agree on at least those fields. Patterns with a high match probability then
serve as blocking keys, so no hand-written blocking rules are needed.

Agreement on frequent values is down-weighted. An unusually common birth date, address or phone,
such as a form default, gets a credibility near zero. In both fitting and scoring, a shared value
counts as an agreement with weight ``credibility`` and a disagreement with the remaining weight.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations
from math import comb, isqrt, log2, prod

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.people import normalize_text, phone_digits
from rollcall.functions.times import parse_date_prefix
from rollcall.layouts import STORED_USERS, Layout
from rollcall.operators.accounts import latest_non_null, with_account
from rollcall.operators.skew import HotKeys, get_hot_key_threshold, skew_aware_join
from rollcall.sources.datasets import load
from rollcall.sources.folders import Folder
from rollcall.sources.stores import Store, create_scratch_store
from rollcall.workspace import materialize, materialize_measured, temporary_workspace

# An agreement pattern: the fields on which two accounts agree.
Pattern = tuple[str, ...]
# Maps each comparison to the probabilities of its outcomes.
OutcomeProbabilities = Mapping[str, Mapping[Pattern, float]]

# A comparison's outcome is which of its fields agree, so a mistyped name is still a partial match.
COMPARISONS = {
    "name": ("first_name", "last_name"),
    "birth_date": ("birth_date",),
    "address": ("address",),
    "phone": ("phone",),
}
FIELDS = tuple(field for fields in COMPARISONS.values() for field in fields)
PATTERNS = [
    fields for size in range(len(FIELDS) + 1) for fields in combinations(FIELDS, size)
]
OUTCOMES = {
    name: [fields for fields in PATTERNS if set(fields) <= set(compared_fields)]
    for name, compared_fields in COMPARISONS.items()
}
PAIR_CLASSES = ("one_person", "relatives", "strangers")
# Relatives may agree on any field except these.
PERSONAL_FIELDS = {"first_name", "birth_date"}
LINKAGE_WEIGHTS = Layout(
    "UserData.LinkageWeights",
    {"comparison": "string", "agreeing_fields": "string", "weight": "double"}
    | {f"if_{pair_class}": "double" for pair_class in PAIR_CLASSES},
    ("comparison", "agreeing_fields"),
)
_EM_ITERATIONS = 300
# Additive smoothing, applied to every count to avoid zero probabilities.
_PSEUDOCOUNT = 0.5
# Fields that forms fill with defaults. Name frequency affects matches and non-matches alike.
DEFAULTED_FIELDS = ("birth_date", "address", "phone")
_CREDIBILITY_COLUMNS = [f"{field}_credibility" for field in DEFAULTED_FIELDS]
# Credibility falls to 0.5 at about this multiple of the typical number of accounts per value.
_HALF_CREDIBILITY_COUNT = 10


@dataclass(frozen=True)
class LinkageModel:
    """Estimated pair count and comparison outcome probabilities for each pair class."""

    pairs: Mapping[str, float]
    chances: Mapping[str, OutcomeProbabilities]

    def shares(self, pattern: Pattern) -> dict[str, float]:
        """Return the posterior probability of each pair class given the agreement pattern."""
        expected_counts = {
            pair_class: self.pairs[pair_class]
            * _pattern_probability(pattern, self.chances[pair_class])
            for pair_class in PAIR_CLASSES
        }
        if PERSONAL_FIELDS.intersection(pattern):
            expected_counts["relatives"] = 0.0
        return {
            pair_class: count / sum(expected_counts.values())
            for pair_class, count in expected_counts.items()
        }

    def probability(self, pattern: Pattern) -> float:
        return self.shares(pattern)["one_person"]

    def weight(self, pattern: Pattern) -> float:
        """Return the log2 match odds, which still rank pairs whose probability saturates at 1."""
        match_prob, *non_match_probs = self.shares(pattern).values()
        return log2(match_prob / sum(non_match_probs))

    def as_table(self) -> pa.Table:
        """Return each outcome's probabilities and its log2 match/non-match likelihood ratio."""
        rows, non_match_classes = [], PAIR_CLASSES[1:]
        for name in COMPARISONS:
            for outcome in OUTCOMES[name]:
                row = {
                    f"if_{pair_class}": self.chances[pair_class][name][outcome]
                    for pair_class in PAIR_CLASSES
                }
                non_match_count = sum(
                    self.pairs[pair_class] * row[f"if_{pair_class}"]
                    for pair_class in non_match_classes
                )
                u_probability = non_match_count / sum(
                    self.pairs[pair_class] for pair_class in non_match_classes
                )
                row["weight"] = log2(row["if_one_person"] / u_probability)
                rows.append(
                    row | {"comparison": name, "agreeing_fields": ",".join(outcome)}
                )
        return pa.Table.from_pylist(rows)


def link_accounts(
    users: DataFrame, store: Store, least_probability: float = 0.5
) -> DataFrame:
    """Fit and save the match weights, then score account pairs likely to be the same person.

    Every pair with a match probability of at least ``least_probability`` is returned exactly once.
    """
    with temporary_workspace(users.sparkSession) as scratch:
        profiles, metrics = materialize_measured(build_account_profiles(users), scratch)
        profiles = with_credibility(profiles, metrics["rows"], scratch)
        groups = materialize(find_agreement_groups(profiles), scratch)
        model = fit(count_patterns(groups, metrics["rows"]))
        store.table(LINKAGE_WEIGHTS).replace(
            users.sparkSession.createDataFrame(model.as_table())
        )
        candidate_groups = _score_groups(groups, model).where(
            F.col("match_probability") >= least_probability
        )
        return materialize(
            _generate_candidate_pairs(
                profiles, candidate_groups, metrics["rows"], scratch
            )
        )


def build_account_profiles(users: DataFrame) -> DataFrame:
    """Return the latest non-null normalized value of each comparison field per account."""
    normalized = {
        field: normalize_text(field) for field in ("first_name", "last_name", "address")
    }
    normalized |= {
        "birth_date": parse_date_prefix("dob").cast("string"),
        "phone": phone_digits(),
    }
    latest_values = (latest_non_null(field, "event_time", "doc_id") for field in FIELDS)
    return (
        with_account(users)
        .withColumns(normalized)
        .groupBy("account")
        .agg(*latest_values)
    )


def with_credibility(
    profiles: DataFrame, account_count: int, scratch: Folder | None = None
) -> DataFrame:
    """Add ``<field>_credibility``: 1 for a value shared by two accounts, decaying as 1 / n."""
    exploded = F.posexplode(F.array(*DEFAULTED_FIELDS)).alias("field", "value")
    account_values = profiles.select("account", exploded).dropna()
    value_counts = materialize(
        account_values.groupBy("field", "value").count(), scratch
    )
    geometric_means = dict(
        value_counts.groupBy("field").agg(F.exp(F.avg(F.log("count")))).collect()
    )
    scales = [
        _HALF_CREDIBILITY_COUNT * round(geometric_means.get(i, 1.0), 6)
        for i in range(len(DEFAULTED_FIELDS))
    ]
    credibility = 1 / (1 + (F.col("count") - 2) / F.lit(scales)[F.col("field")])
    frequent_values = value_counts.where("count > 2")
    frequent_values = skew_aware_join(
        account_values,
        frequent_values,
        ["field", "value"],
        ["account"],
        row_count=account_count,
    )
    aggregates = (
        F.min(F.when(F.col("field") == i, credibility)) for i in range(len(scales))
    )
    account_credibility = (
        frequent_values.groupBy("account")
        .agg(*aggregates)
        .toDF("account", *_CREDIBILITY_COLUMNS)
    )
    return materialize(
        profiles.join(account_credibility, "account", "left").fillna(
            1.0, _CREDIBILITY_COLUMNS
        ),
        scratch,
    )


def find_agreement_groups(profiles: DataFrame) -> DataFrame:
    """Find groups of two or more accounts that agree on a pattern, with per-field credibility."""
    return (
        _generate_blocking_keys(profiles)
        .groupBy("pattern", "key")
        .agg(
            F.count("*").alias("size"),
            *(F.min(name).alias(name) for name in _CREDIBILITY_COLUMNS),
        )
        .where(F.col("size") > 1)
    )


def count_patterns(groups: DataFrame, account_count: int) -> dict[Pattern, int]:
    """Count the account pairs with each exact agreement pattern, using inclusion-exclusion."""
    size = F.col("size").cast("double")
    weighted_count = F.sum(
        size * (size - 1) / 2 * prod(map(F.col, _CREDIBILITY_COLUMNS))
    )
    counts_by_index = dict(groups.groupBy("pattern").agg(weighted_count).collect())
    inclusive_counts = {
        fields: round(counts_by_index.get(index, 0))
        for index, fields in enumerate(PATTERNS)
    }
    inclusive_counts[()] = comb(account_count, 2)
    return {
        fields: sum(
            (-1) ** (len(superset) - len(fields)) * count
            for superset, count in inclusive_counts.items()
            if set(fields) <= set(superset)
        )
        for fields in PATTERNS
    }


def fit(pair_counts: Mapping[Pattern, int]) -> LinkageModel:
    """Fit the model with EM, alternating soft class assignment and parameter estimation."""
    posteriors = _initialize_class_assignments(pair_counts)
    for _ in range(_EM_ITERATIONS):
        expected_counts = {
            pair_class: {
                fields: pair_counts[fields] * posteriors[fields].get(pair_class, 0)
                for fields in PATTERNS
            }
            for pair_class in PAIR_CLASSES
        }
        model = LinkageModel(
            {
                pair_class: sum(expected_counts[pair_class].values()) + _PSEUDOCOUNT
                for pair_class in PAIR_CLASSES
            },
            {
                pair_class: _estimate_outcome_probabilities(expected_counts[pair_class])
                for pair_class in PAIR_CLASSES
            },
        )
        posteriors = {fields: model.shares(fields) for fields in PATTERNS}
    return model


def _initialize_class_assignments(
    pair_counts: Mapping[Pattern, int],
) -> dict[Pattern, dict[str, float]]:
    """Assign chance agreements to ``strangers``, as they outnumber true matches in large stores."""
    marginals = _estimate_outcome_probabilities(pair_counts)
    assignments = {}
    for fields, count in pair_counts.items():
        expected_by_chance = sum(pair_counts.values()) * _pattern_probability(
            fields, marginals
        )
        chance_fraction = min(expected_by_chance / max(count, 1), 1.0)
        remainder_class = (
            "one_person" if PERSONAL_FIELDS.intersection(fields) else "relatives"
        )
        assignments[fields] = {
            "strangers": chance_fraction,
            remainder_class: 1 - chance_fraction,
        }
    return assignments


def _pattern_probability(
    pattern: Pattern, probabilities: OutcomeProbabilities
) -> float:
    return prod(
        probabilities[name][_comparison_outcome(name, pattern)] for name in COMPARISONS
    )


def _estimate_outcome_probabilities(
    pair_counts: Mapping[Pattern, float],
) -> OutcomeProbabilities:
    """Estimate each comparison's smoothed outcome probabilities from the pair counts."""
    probabilities = {}
    for name in COMPARISONS:
        outcome_counts = dict.fromkeys(OUTCOMES[name], _PSEUDOCOUNT)
        for fields, count in pair_counts.items():
            outcome_counts[_comparison_outcome(name, fields)] += max(count, 0)
        probabilities[name] = {
            outcome: count / sum(outcome_counts.values())
            for outcome, count in outcome_counts.items()
        }
    return probabilities


def _comparison_outcome(comparison: str, pattern: Pattern) -> Pattern:
    return tuple(field for field in pattern if field in COMPARISONS[comparison])


def _generate_blocking_keys(profiles: DataFrame) -> DataFrame:
    """Generate a hashed blocking key per account and pattern whose fields are all non-null."""

    def build_pattern_sql(fields: Pattern) -> str:
        not_null_sql = " AND ".join(f"{field} IS NOT NULL" for field in fields)
        field_columns = zip(DEFAULTED_FIELDS, _CREDIBILITY_COLUMNS)
        credibility_sql = ", ".join(
            f"{name if field in fields else '1D'} {name}"
            for field, name in field_columns
        )
        return f"if({not_null_sql}, struct(xxhash64({', '.join(fields)}) key, {credibility_sql}), NULL)"

    patterns = F.expr(f"array(NULL, {', '.join(map(build_pattern_sql, PATTERNS[1:]))})")
    exploded = profiles.select("*", F.posexplode(patterns).alias("pattern", "values"))
    return exploded.where(F.isnotnull("values")).select(
        "account", *FIELDS, "pattern", "values.*"
    )


def _score_groups(groups: DataFrame, model: LinkageModel) -> DataFrame:
    """Compute each group's match score for a pair that agrees only on the group's pattern."""

    def compute_weight_term(excluded_fields: Pattern) -> Column:
        field_credibilities = zip(DEFAULTED_FIELDS, map(F.col, _CREDIBILITY_COLUMNS))
        probability = prod(
            1 - credibility if field in excluded_fields else credibility
            for field, credibility in field_credibilities
        )
        log_odds = [
            model.weight(tuple(f for f in fields if f not in excluded_fields))
            for fields in PATTERNS
        ]
        return probability * F.expr(
            f"array({', '.join(f'{value!r}D' for value in log_odds)})[pattern]"
        )

    weight = sum(
        compute_weight_term(fields)
        for fields in PATTERNS
        if set(fields) <= set(DEFAULTED_FIELDS)
    )
    return groups.select(
        "pattern",
        "key",
        F.lit(list(map(",".join, PATTERNS)))[F.col("pattern")].alias("agreeing_fields"),
        weight.alias("match_weight"),
        (1 / (1 + F.pow(2.0, -weight))).alias("match_probability"),
    )


def _generate_candidate_pairs(
    profiles: DataFrame,
    candidate_groups: DataFrame,
    account_count: int,
    scratch: Folder,
) -> DataFrame:
    """Generate pairs within candidate groups, emitting each only for its exact agreement pattern."""
    join_keys = ["pattern", "key"]
    candidate_groups, metrics = materialize_measured(
        candidate_groups, scratch, patterns=F.collect_set("pattern")
    )
    # The planner underestimates the size of exploded rows; the merge hint prevents a broadcast.
    keyed_profiles = (
        _generate_blocking_keys(profiles)
        .where(F.col("pattern").isin(*metrics["patterns"]))
        .hint("merge")
    )
    members = skew_aware_join(
        keyed_profiles,
        candidate_groups,
        join_keys,
        ["account"],
        row_count=account_count,
    )
    members = materialize(members, scratch)
    # Self-join output is quadratic in group size, so use the square root of the hot key threshold.
    hot_keys = HotKeys.find(
        members, join_keys, account_count, limit=isqrt(get_hot_key_threshold(members))
    )
    partners = members.select(*join_keys, F.struct("account", *FIELDS).alias("partner"))
    agreeing_fields = F.concat_ws(
        ",", *(F.when(F.col(f) == F.col("partner")[f], f) for f in FIELDS)
    )
    return (
        hot_keys.join(members, partners, ["account"])
        .where(F.col("account") < F.col("partner.account"))
        .where(F.col("agreeing_fields") == agreeing_fields)
        .withColumns(
            {"account_a": F.col("account"), "account_b": F.col("partner.account")}
        )
        .select(
            "account_a",
            "account_b",
            "agreeing_fields",
            "match_weight",
            "match_probability",
        )
    )


def learned_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the likely matching account pairs from the user store in ``data_dir``."""
    return link_accounts(
        load(spark, data_dir, STORED_USERS), create_scratch_store(spark)
    )
