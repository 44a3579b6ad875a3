"""Time series reports over the count store."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    period_number,
    period_start,
)
from rollcall.layouts import COUNTS, STORED_COUNTS
from rollcall.operators.counts import merge_partial_counts, roll_up_hours, sums
from rollcall.sources.datasets import load

_DAY_MINUTES = DAY // MINUTE
_HOUR_MINUTES = HOUR // MINUTE


def count_rollup(counts: DataFrame) -> DataFrame:
    """Roll up the stored counts into hourly, daily and grand totals."""
    hourly_counts = (
        counts.where(F.isnotnull("time_window.start"))
        .groupBy(floor_time("time_window.start", HOUR).alias("hour_start"))
        .agg(*sums(*COUNTS))
    )
    male, female, total = map(F.col, COUNTS)
    return roll_up_hours(hourly_counts, *sums(*COUNTS)).withColumns(
        {
            "other_count": total - male - female,
            "female_share": F.try_divide(female, total),
        }
    )


def count_trend(counts: DataFrame) -> DataFrame:
    """Return every minute of each day with data, with daily running and rolling one-hour totals."""
    minute_counts = _minutes_by_day(counts)
    midnight = F.col("day") * _DAY_MINUTES
    is_in_day = F.col("minute") >= midnight
    day_minutes = F.explode(F.sequence(midnight, midnight + _DAY_MINUTES - 1)).alias(
        "minute"
    )
    time_spine = (
        minute_counts.where(is_in_day)
        .select("day")
        .distinct()
        .select("day", day_minutes)
    )
    day_total = F.sum(F.when(is_in_day, F.col("total_count")))
    female, total = (
        _rolling_aggregate(F.sum(name), 1 - _HOUR_MINUTES, 0) for name in COUNTS[1:]
    )
    metrics = {
        "day_running_total": _rolling_aggregate(
            day_total, Window.unboundedPreceding, 0
        ),
        "hour_total": total,
        "hour_female_share": F.try_divide(female, total),
    }
    return (
        minute_counts.unionByName(time_spine, allowMissingColumns=True)
        .repartition("day")
        .groupBy("day", "minute")
        .agg(*sums(*COUNTS))
        .withColumns(metrics)
        .where(is_in_day)
        .select(_window_start(), *COUNTS, *metrics)
    )


def count_spikes(
    counts: DataFrame, least_count: int = 5, deviations: int = 4
) -> DataFrame:
    """Find minutes more than ``deviations`` standard deviations above the preceding hour's mean.

    The comparison uses exact sums and sums of squares to avoid rounding errors at the threshold.
    """
    total = F.col("total_count").cast("decimal(19,0)")
    n = _HOUR_MINUTES
    baseline = F.zeroifnull(_rolling_aggregate(F.sum(total), -n, -1))
    sum_of_squares = F.zeroifnull(_rolling_aggregate(F.sum(total * total), -n, -1))
    # The excess over the mean is scaled by n, and the variance by n squared.
    excess = n * total - F.col("baseline")
    scaled_variance = F.col("spread")
    return (
        _minutes_by_day(counts)
        .withColumns(
            {"baseline": baseline, "spread": n * sum_of_squares - baseline * baseline}
        )
        .where(
            (F.col("minute") >= F.col("day") * _DAY_MINUTES) & (total >= least_count)
        )
        .where((excess > 0) & (excess * excess > deviations**2 * scaled_variance))
        .select(
            _window_start(),
            "total_count",
            (F.col("baseline").cast("double") / n).alias("baseline_mean"),
            (F.sqrt(scaled_variance) / n).alias("baseline_stddev"),
        )
    )


def _minutes_by_day(counts: DataFrame) -> DataFrame:
    """Sum counts by ``day`` and ``minute``, copying each day's last hour into the next day.

    The overlap lets windows partitioned by day look back across midnight.
    """
    minute = period_number("time_window.start", MINUTE)
    day_bounds = (
        F.floor((minute + offset) / _DAY_MINUTES) for offset in (0, _HOUR_MINUTES)
    )
    return merge_partial_counts(counts).select(
        F.explode(F.sequence(*day_bounds)).alias("day"), minute.alias("minute"), *COUNTS
    )


def _rolling_aggregate(aggregate: Column, start: int, end: int) -> Column:
    return aggregate.over(
        Window.partitionBy("day").orderBy("minute").rangeBetween(start, end)
    )


def _window_start() -> Column:
    return period_start(F.col("minute"), MINUTE).alias("window_start")


def gender_counts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the count store and return hourly, daily and grand totals."""
    return count_rollup(load(spark, data_dir, STORED_COUNTS))


def gender_counts_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the count store and return a gap-filled minute series with running metrics."""
    return count_trend(load(spark, data_dir, STORED_COUNTS))


def signup_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the count store and find minutes where sign-ups spike relative to the preceding hour."""
    return count_spikes(load(spark, data_dir, STORED_COUNTS))
