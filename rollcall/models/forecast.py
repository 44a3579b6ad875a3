"""Forecast a day's hourly arrivals from previous days.

The hour-of-day mean is a reasonable baseline, but is noisy with only a few days of history. It is
shrunk toward a harmonic fit of the daily seasonality, by the fraction of residual variance that
day-to-day noise explains. Each adjustment is capped below half of that hour's standard error. This
preserves sharp recurring patterns and dampens one-off spikes without distorting stable hours.
"""

from math import tau

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.times import HOUR, period_number, period_start
from rollcall.layouts import COUNTS, MESSAGES
from rollcall.operators.counts import gender_counts
from rollcall.operators.payloads import parse_messages
from rollcall.sources.datasets import load_repartitioned
from rollcall.workspace import materialize_measured

_HOURS_PER_DAY = 24
_HARMONICS = (1, 2)
_MAX_STANDARD_ERRORS = 0.4


def forecast_last_day(messages: DataFrame) -> DataFrame:
    """Forecast hourly male, female and total arrivals for the topic's last day.

    Trains only on earlier days. Returns the forecast with the actual count and the baseline
    hourly mean. The result is empty if the topic covers a single day.
    """
    hour = period_number("msg_timestamp", HOUR).alias("hour")
    counts = parse_messages(messages, ["gender"]).groupBy(hour).agg(*gender_counts())
    hourly_counts, metrics = materialize_measured(
        counts, first=F.min("hour"), last=F.max("hour")
    )
    first_day, test_day = (
        (metrics[bound] or 0) // _HOURS_PER_DAY for bound in ("first", "last")
    )
    training_days = test_day - first_day
    profile = _build_daily_profile(hourly_counts, test_day, max(training_days, 1))
    return (
        _smooth_profile(profile)
        .where(F.lit(training_days > 0))
        .select(
            "series",
            period_start(F.col("hour_of_day") + test_day * _HOURS_PER_DAY, HOUR).alias(
                "hour_start"
            ),
            "actual_count",
            "baseline_count",
            "forecast_count",
        )
    )


def _build_daily_profile(
    hourly_counts: DataFrame, test_day: int, training_days: int
) -> DataFrame:
    """Compute the test-day count, the training mean and its variance per series and hour of day."""
    test_hours = hourly_counts.sparkSession.range(
        test_day * _HOURS_PER_DAY, (test_day + 1) * _HOURS_PER_DAY, 1, 1
    )
    count = F.coalesce("count", F.lit(0))
    is_training = F.col("hour") < test_day * _HOURS_PER_DAY
    training_count = F.when(is_training, count).otherwise(0).cast("double")
    mean = F.sum(training_count) / training_days
    return (
        hourly_counts.unionByName(test_hours.toDF("hour"), allowMissingColumns=True)
        .unpivot("hour", list(COUNTS), "series", "count")
        .groupBy(
            F.substring_index("series", "_", 1).alias("series"),
            F.pmod("hour", F.lit(_HOURS_PER_DAY)).alias("hour_of_day"),
        )
        .agg(
            F.sum(F.when(~is_training, count)).alias("actual_count"),
            mean.alias("baseline_count"),
            (
                (F.sum(training_count * training_count) / training_days - mean * mean)
                / max(training_days - 1, 1)
            ).alias("noise"),
        )
    )


def _smooth_profile(profile: DataFrame) -> DataFrame:
    series_window = Window.partitionBy("series")
    mean = F.col("baseline_count")
    seasonal_fit = F.avg(mean).over(series_window)
    for harmonic in _HARMONICS:
        angle = F.col("hour_of_day") * (harmonic * tau / _HOURS_PER_DAY)
        for basis in (F.cos(angle), F.sin(angle)):
            seasonal_fit += 2 * F.avg(mean * basis).over(series_window) * basis
    residual = mean - F.col("wave")
    noise_ratio = F.try_divide(
        F.sum("noise").over(series_window), F.sum(residual**2).over(series_window)
    )
    max_adjustment = _MAX_STANDARD_ERRORS * F.sqrt(F.abs("noise"))
    adjustment = F.least(
        F.least(noise_ratio, F.lit(1.0)) * F.abs(residual), max_adjustment
    )
    forecast = mean - F.signum(residual) * adjustment
    return profile.withColumn("wave", seasonal_fit).withColumn(
        "forecast_count", forecast
    )


def forecast_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly arrivals for the last day of the topic in ``data_dir``."""
    return forecast_last_day(load_repartitioned(spark, data_dir, MESSAGES))
