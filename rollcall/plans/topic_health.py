"""Topic health checks: offset gaps, producer inactivity and consumer lag.

Topics have a few very large partitions, so these jobs avoid windows over an entire partition.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.times import MICROS, MINUTE, period_number, period_start
from rollcall.layouts import COMMITS, MESSAGES, POSITION, PRODUCERS
from rollcall.operators.ordered import OrderedGroups
from rollcall.sources.datasets import load
from rollcall.workspace import materialize_measured


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Return each partition's missing offset ranges, with the timestamps before and after them.

    Each task first aggregates its messages into runs of consecutive offsets, so shuffle size
    scales with the number of gaps and files rather than the number of messages.
    """
    offset_and_time = F.struct("msg_offset", "msg_timestamp")
    offset_runs, metrics = materialize_measured(
        messages.select(*POSITION, "msg_timestamp")
        .sortWithinPartitions(*POSITION)
        .withColumn("task", F.spark_partition_id())
        .withColumn("run", F.col("msg_offset") - F.monotonically_increasing_id())
        .groupBy("task", "msg_partition", "run")
        .agg(
            F.min(offset_and_time).alias("first"), F.max(offset_and_time).alias("last")
        )
    )
    before_gap = F.col("before.last")
    after_gap = F.col("first")
    return (
        OrderedGroups.of(offset_runs, ["msg_partition"], ["first"], metrics["rows"])
        .previous("before", "last")
        .rows()
        .select(
            "msg_partition",
            (before_gap["msg_offset"] + 1).alias("first_missing"),
            (after_gap["msg_offset"] - 1).alias("last_missing"),
            (after_gap["msg_offset"] - before_gap["msg_offset"] - 1).alias(
                "missing_count"
            ),
            before_gap["msg_timestamp"].alias("time_before"),
            after_gap["msg_timestamp"].alias("time_after"),
        )
        .where(F.col("missing_count") > 0)
    )


def silences(
    messages: DataFrame, producers: DataFrame, least_minutes: int = 5
) -> DataFrame:
    """Return gaps of at least ``least_minutes`` whole minutes between a producer's messages.

    The window processes one row per active minute, regardless of the producer's message volume.
    """
    prev_minute = F.lag("minute").over(
        Window.partitionBy("producer_id").orderBy("minute")
    )
    return (
        messages.where(F.isnotnull("producer_id"))
        .select("producer_id", period_number("msg_timestamp", MINUTE).alias("minute"))
        .distinct()
        .withColumn("silent_minutes", F.col("minute") - prev_minute - 1)
        .where(F.col("silent_minutes") >= least_minutes)
        .join(producers, "producer_id", "left")
        .select(
            "producer_id",
            "host_name",
            period_start(F.col("minute") - F.col("silent_minutes"), MINUTE).alias(
                "silent_from"
            ),
            period_start(F.col("minute"), MINUTE).alias("silent_until"),
            "silent_minutes",
        )
    )


def lag_history(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the consumer lag at each commit and whether the commit rewound the offset.

    Commits and messages are unioned into one timeline per partition, where the log end offset is
    a running maximum. This avoids joining each commit to all earlier messages.
    """
    all_whole_seconds = F.bool_and(F.unix_micros("committed_at") % MICROS == 0)
    commit_count, has_second_precision = commits.agg(
        F.count("*"), all_whole_seconds
    ).first()
    timeline, metrics = materialize_measured(
        _log_end_offsets(messages, MICROS if has_second_precision else 1).unionByName(
            _with_rewinds(commits, commit_count).withColumn(
                "time", F.unix_micros("committed_at")
            ),
            allowMissingColumns=True,
        )
    )
    lag = F.col("end_offset") - F.col("next_offset")
    # Messages have a null commit_id, so they sort before commits with the same timestamp.
    return (
        OrderedGroups.of(
            timeline, ["msg_partition"], ["time", "commit_id"], metrics["rows"]
        )
        .running_max("end_offset", F.col("log_end"))
        .rows()
        .dropna(subset="commit_id")
        .select(
            "commit_id",
            "consumer_group",
            "msg_partition",
            "end_offset",
            F.when(lag < 0, 0).otherwise(lag).alias("offset_lag"),
            "rewound",
        )
    )


def _log_end_offsets(messages: DataFrame, precision_micros: int) -> DataFrame:
    """Return the log end offset per partition and timestamp, rounded up to commit precision."""
    arrival_micros = F.unix_micros("msg_timestamp")
    bucket_end = arrival_micros + F.pmod(-arrival_micros, F.lit(precision_micros))
    return messages.groupBy("msg_partition", bucket_end.alias("time")).agg(
        (F.max("msg_offset") + 1).alias("log_end")
    )


def _with_rewinds(commits: DataFrame, commit_count: int) -> DataFrame:
    group_keys = ["consumer_group", "msg_partition"]
    sort_keys = ["committed_at", "commit_id"]
    is_rewind = F.coalesce(
        F.col("next_offset") < F.col("before.next_offset"), F.lit(False)
    )
    return (
        OrderedGroups.of(commits, group_keys, sort_keys, commit_count)
        .previous("before", "next_offset")
        .rows()
        .withColumn("rewound", is_rewind)
        .drop("before")
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets for the topic in ``data_dir``, to validate it before a replay."""
    return offset_gaps(load(spark, data_dir, MESSAGES))


def producer_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periods when a producer in ``data_dir`` was inactive for at least five minutes."""
    return silences(load(spark, data_dir, MESSAGES), load(spark, data_dir, PRODUCERS))


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer lag and offset rewinds for each commit in ``data_dir``."""
    return lag_history(load(spark, data_dir, COMMITS), load(spark, data_dir, MESSAGES))
