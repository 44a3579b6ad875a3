"""Release k-anonymous aggregates of the user store for analysis."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.people import place
from rollcall.functions.times import parse_date_prefix
from rollcall.layouts import STORED_USERS, Layout
from rollcall.operators.accounts import get_current_accounts
from rollcall.operators.counts import sums
from rollcall.session import cached
from rollcall.sources.datasets import load
from rollcall.sources.stores import Store, create_scratch_store

log = logging.getLogger(__name__)

QUASI_IDENTIFIERS = ("gender", "birth_decade", "country", "state", "city")
SUPPRESSION_ORDER = ("city", "state", "birth_decade", "country", "gender")
RELEASE = Layout(
    "UserData.AnonymousGroups",
    {"level": "int"}
    | dict.fromkeys(QUASI_IDENTIFIERS, "string")
    | {"account_count": "bigint"},
    ("level", *QUASI_IDENTIFIERS),
)
WITHHELD = Layout(
    "UserData.WithheldAccounts", {"account_count": "bigint"}, ("account_count",)
)


def release_groups(
    users: DataFrame, store: Store, least_accounts: int = 5
) -> DataFrame:
    """Count accounts by gender, birth decade and location, enforcing a minimum group size.

    Groups below ``least_accounts`` roll up to the next level, where one more quasi-identifier is
    replaced with ``*``. The number of accounts still withheld after full suppression is logged and
    written to a side table. Only the first level reads accounts; each later level re-aggregates
    the undersized groups from the previous one.
    """
    meets_min_size = F.col("account_count") >= least_accounts
    groups = (
        _extract_quasi_identifiers(users)
        .groupBy(*QUASI_IDENTIFIERS)
        .agg(F.count("*").alias("account_count"))
    )
    levels = []
    for suppressed_column in SUPPRESSION_ORDER:
        levels.append(groups.where(meets_min_size))
        generalized = groups.where(~meets_min_size).withColumn(
            suppressed_column, F.lit("*")
        )
        groups = generalized.groupBy(*QUASI_IDENTIFIERS).agg(*sums("account_count"))
    numbered_levels = (
        df.withColumn("level", F.lit(level))
        for level, df in enumerate([*levels, groups])
    )
    with cached(reduce(DataFrame.unionByName, numbered_levels)) as all_groups:
        withheld = store.table(WITHHELD).replace(
            all_groups.where(~meets_min_size).agg(*sums("account_count"))
        )
        log.warning(
            "%d accounts are withheld from the release", withheld.first().account_count
        )
        return store.table(RELEASE).replace(all_groups.where(meets_min_size))


def _extract_quasi_identifiers(users: DataFrame) -> DataFrame:
    gender = F.when(F.col("gender").isin("male", "female"), F.col("gender")).otherwise(
        "other"
    )
    has_valid_dob = parse_date_prefix("dob").isNotNull()
    decade = F.when(has_valid_dob, F.concat(F.substring("dob", 1, 3), F.lit("0s")))
    accounts = get_current_accounts(users, "gender", "dob", "address")
    return (
        accounts.select(gender, decade, *map(place, QUASI_IDENTIFIERS[2:]))
        .toDF(*QUASI_IDENTIFIERS)
        .fillna("unknown")
    )


def release_anonymous_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the user store in ``data_dir`` into anonymous groups of at least five accounts."""
    return release_groups(
        load(spark, data_dir, STORED_USERS), create_scratch_store(spark)
    )
