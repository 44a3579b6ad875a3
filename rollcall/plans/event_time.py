"""Batch event-time counts of the topic, with late-data and clock-skew analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.times import (
    MICROS,
    MINUTE,
    has_timezone,
    period_number,
    period_start,
)
from rollcall.layouts import COUNTS, MESSAGES, PRODUCERS
from rollcall.operators.counts import (
    ONE_MINUTE,
    PREVIEW_ROWS,
    count_by_window,
    earliest_windows,
    event_window,
    flatten_window,
    gender_counts,
    sums,
)
from rollcall.operators.payloads import parse_messages
from rollcall.sources.datasets import load, load_repartitioned

CANDIDATE_DELAYS = (0, 30, 60, 120, 300, 900, 3600, 86400)


def preview_windows(
    messages: DataFrame, window: str = ONE_MINUTE, preview_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return gender counts for the earliest windows, ranked by start time."""
    counts = count_by_window(parse_messages(messages, ["gender", "event_time"]), window)
    rank = F.row_number().over(Window.orderBy("window_start")).alias("window_rank")
    return flatten_window(earliest_windows(counts, preview_rows)).select(rank, "*")


def trigger_counts(messages: DataFrame, trigger_seconds: int = MINUTE) -> DataFrame:
    """Simulate the partial counts the counting job appends per trigger, with running totals."""
    batch_end = period_start(
        period_number("msg_timestamp", trigger_seconds) + 1, trigger_seconds
    )
    partial_counts = (
        parse_messages(messages, ["gender", "event_time"])
        .groupBy(batch_end.alias("trigger_time"), event_window())
        .agg(*gender_counts())
    )
    cum_sum = F.sum("total_count").over(
        Window.partitionBy("window_start").orderBy("trigger_time")
    )
    return flatten_window(partial_counts).select(
        "trigger_time",
        "window_start",
        "window_end",
        *COUNTS,
        cum_sum.alias("total_so_far")
    )


def true_time_counts(messages: DataFrame, producers: DataFrame) -> DataFrame:
    """Count by gender per UTC minute, subtracting producer clock offsets from naive timestamps.

    Offsets are whole minutes, so messages are pre-aggregated by uncorrected minute. This limits
    the join input to one row per producer and minute, even for the busiest producer.
    """
    naive_producer_id = F.when(~has_timezone(F.col("timestamp")), F.col("producer_id"))
    minute = period_number("event_time", MINUTE)
    uncorrected = (
        parse_messages(messages, ["gender", "timestamp", "event_time"])
        .groupBy(naive_producer_id.alias("producer_id"), minute.alias("minute"))
        .agg(*gender_counts())
    )
    offset = F.coalesce("clock_offset_minutes", F.lit(0))
    corrected = uncorrected.join(producers, "producer_id", "left").withColumns(
        {
            "event_time": period_start(F.col("minute") - offset, MINUTE),
            "shifted_count": F.when(offset != 0, F.col("total_count")),
        }
    )
    return flatten_window(
        corrected.groupBy(event_window()).agg(*sums(*COUNTS, "shifted_count"))
    )


def clock_offsets(
    messages: DataFrame, producers: DataFrame, tolerance_minutes: int = 1
) -> DataFrame:
    """Estimate each producer's clock offset and compare it with the recorded offset.

    The estimate is the median of timezone-naive event time minus broker time, rounded to the
    minute, so it is robust to late events and outliers. Per-message and recorded offsets agree
    with the estimate if they are within ``tolerance_minutes`` of it.
    """
    offset_micros = F.unix_micros("event_time") - F.unix_micros("msg_timestamp")
    window = Window.partitionBy("producer_id")
    recorded = F.col("clock_offset_minutes")
    is_upper_half = 2 * F.sum("count").over(window.orderBy("lead")) >= F.sum(
        "count"
    ).over(window)

    def within_tolerance(minutes: Column) -> Column:
        return F.abs(minutes - F.col("measured_minutes")) <= tolerance_minutes

    agreeing_share = F.sum(
        F.when(within_tolerance(F.col("lead")), F.col("count"))
    ) / F.sum("count")
    status = F.when(recorded.isNull(), "unrecorded").when(
        within_tolerance(recorded), "confirmed"
    )
    return (
        parse_messages(
            messages.where(F.isnotnull("producer_id")), ["timestamp", "event_time"]
        )
        .where(F.isnotnull("event_time") & ~has_timezone(F.col("timestamp")))
        .groupBy(
            "producer_id",
            F.floor(offset_micros / (MINUTE * MICROS) + 0.5).alias("lead"),
        )
        .count()
        .withColumn("upper_lead", F.when(is_upper_half, F.col("lead")))
        .withColumn("measured_minutes", F.min("upper_lead").over(window))
        .groupBy("producer_id", "measured_minutes")
        .agg(
            F.sum("count").alias("message_count"),
            agreeing_share.alias("agreeing_share"),
        )
        .join(producers, "producer_id", "left")
        .select(
            "producer_id",
            "host_name",
            "message_count",
            "measured_minutes",
            "agreeing_share",
            recorded.alias("recorded_minutes"),
            status.otherwise("contradicted").alias("status"),
        )
    )


def lateness_losses(
    messages: DataFrame, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Report the data dropped for each allowed lateness in ``delays`` (seconds past window end).

    ``damaged_windows`` lose at least one message; ``vanished_windows`` lose all their messages.
    """
    minute = period_number("event_time", MINUTE)
    lateness_micros = F.unix_micros("msg_timestamp") - (minute + 1) * (MINUTE * MICROS)
    lost_counts = F.array(
        *(F.count_if(lateness_micros >= delay * MICROS) for delay in delays)
    )
    window_counts = (
        parse_messages(messages, ["event_time"])
        .dropna(subset="event_time")
        .groupBy(minute)
        .agg(F.count("*").alias("messages"), lost_counts.alias("losses"))
    )

    def summarize_losses(index: int, delay: int) -> Column:
        lost_count = F.col("losses")[index]
        return F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.coalesce(F.sum(lost_count), F.lit(0)).alias("lost_messages"),
            (F.sum(lost_count) / F.sum("messages")).alias("lost_share"),
            F.count_if(lost_count > 0).alias("damaged_windows"),
            F.count_if(lost_count == F.col("messages")).alias("vanished_windows"),
        )

    summaries = F.array(
        *(summarize_losses(index, delay) for index, delay in enumerate(delays))
    )
    return window_counts.agg(summaries.alias("outcomes")).select(F.inline("outcomes"))


def first_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic and return counts for the 20 earliest one-minute windows."""
    return preview_windows(load_repartitioned(spark, data_dir, MESSAGES))


def replay_trigger_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic and simulate the counting job's output with a one-minute trigger."""
    return trigger_counts(load_repartitioned(spark, data_dir, MESSAGES))


def clock_corrected_gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic and return per-minute counts corrected for producer clock offsets."""
    messages = load_repartitioned(spark, data_dir, MESSAGES)
    return true_time_counts(messages, load(spark, data_dir, PRODUCERS))


def producer_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic and compare each producer's measured and recorded clock offsets."""
    return clock_offsets(
        load_repartitioned(spark, data_dir, MESSAGES), load(spark, data_dir, PRODUCERS)
    )


def lateness_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic and report the messages and windows lost at each allowed lateness."""
    return lateness_losses(load_repartitioned(spark, data_dir, MESSAGES))
