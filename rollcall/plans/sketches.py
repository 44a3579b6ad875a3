"""Approximate aggregations using sketches whose size is independent of the topic size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.times import HOUR, floor_time
from rollcall.layouts import MESSAGES, Layout
from rollcall.operators.accounts import with_account
from rollcall.operators.counts import roll_up_hours, sums
from rollcall.operators.payloads import parse_messages
from rollcall.sources.datasets import load_repartitioned
from rollcall.sources.stores import Store, create_scratch_store

ACCOUNT_SKETCHES = Layout(
    "UserData.AccountSketches",
    {"hour_start": "timestamp", "message_count": "bigint", "accounts": "binary"},
    ("hour_start",),
)

# 2^14 registers: about 16 KB per hour, with a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of each quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000
_QUANTILES = {"p50_delay": 0.5, "p90_delay": 0.9, "p99_delay": 0.99}
# Per-task frequency sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 512


def sketch_accounts(messages: DataFrame, store: Store) -> DataFrame:
    """Save hourly HyperLogLog sketches and estimate distinct accounts per hour, day and overall."""
    hourly_sketches = (
        with_account(parse_messages(messages, ["email"]))
        .groupBy(floor_time("msg_timestamp", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("message_count"),
            F.hll_sketch_agg("account", _REGISTER_BITS).alias("accounts"),
        )
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias(
        "approx_accounts"
    )
    stored_sketches = store.table(ACCOUNT_SKETCHES).replace(hourly_sketches)
    return roll_up_hours(stored_sketches, *sums("message_count"), estimate)


def delay_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate delay percentiles (broker time minus event time) per producer, in microseconds."""
    delay = F.unix_micros("msg_timestamp") - F.unix_micros("event_time")
    min_delay, max_delay = F.min(delay), F.max(delay)
    estimates = F.percentile_approx(delay, list(_QUANTILES.values()), _RANK_ACCURACY)
    # Clamp to the exact range: the sketch's doubles lose precision on delays of centuries.
    quantiles = (
        F.least(F.greatest(estimates[index], min_delay), max_delay).alias(name)
        for index, name in enumerate(_QUANTILES)
    )
    return (
        parse_messages(messages.where(F.isnotnull("producer_id")), ["event_time"])
        .dropna(subset="event_time")
        .groupBy("producer_id")
        .agg(
            F.count("*").alias("message_count"),
            min_delay.alias("min_delay"),
            *quantiles,
            max_delay.alias("max_delay"),
        )
    )


def frequent_senders(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Find accounts and email domains that make up at least ``share`` of messages with an account.

    A frequent-items sketch with 32 / share counters has an error below share / 8. With a threshold
    of 0.75 * share, every sender at or above ``share`` is included and none below share / 2 is.
    """
    max_tracked = int(32 / share)
    top_k = int(2 / share)
    account = F.col("account")
    domain = F.when(account.contains("@"), F.substring_index(account, "@", -1))
    senders = with_account(parse_messages(messages, ["email"])).select(
        "account",
        F.nullif(domain, F.lit("")).alias("domain"),
        F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)).alias("merge_group"),
    )
    kinds = ("account", "domain")
    sketches = senders.groupBy("merge_group").agg(
        F.count("*").alias("total_messages"),
        *(
            F.expr(f"approx_top_k_accumulate({kind}, {max_tracked})").alias(kind)
            for kind in kinds
        ),
    )
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias(
        "sketch"
    )
    top_senders = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return (
        sketches.unpivot("total_messages", list(kinds), "kind", "sketch")
        .groupBy("kind")
        .agg(*sums("total_messages"), merged_sketch)
        .select("kind", top_senders.alias("sender", "approx_count"), "total_messages")
        .dropna(subset="sender")
        .where(F.col("approx_count") >= 0.75 * share * F.col("total_messages"))
    )


def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic and estimate distinct accounts per hour, per day and overall."""
    return sketch_accounts(
        load_repartitioned(spark, data_dir, MESSAGES), create_scratch_store(spark)
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic and estimate event delivery delay percentiles per producer."""
    return delay_quantiles(load_repartitioned(spark, data_dir, MESSAGES))


def approx_frequent_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic and estimate which accounts and email domains send at least 1% of messages."""
    return frequent_senders(load_repartitioned(spark, data_dir, MESSAGES))
