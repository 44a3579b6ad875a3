"""User counts by gender over event-time windows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.people import has_gender
from rollcall.functions.times import utc_date, format_utc_hour
from rollcall.layouts import COUNTS

ONE_MINUTE = "1 minute"
PREVIEW_ROWS = 20


def gender_counts() -> list[Column]:
    """Return male, female and total count aggregates. Other and null genders add to the total only."""
    return [
        F.count_if(has_gender("male")).alias("male_count"),
        F.count_if(has_gender("female")).alias("female_count"),
        F.count("*").alias("total_count"),
    ]


def sums(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, keeping its name and treating null as 0."""
    return [F.coalesce(F.sum(column), F.lit(0)).alias(column) for column in columns]


def event_window(width: str = ONE_MINUTE, slide: str | None = None) -> Column:
    """Return the event-time window as ``time_window``. Rows with a null event time are excluded."""
    return F.window("event_time", width, slide).alias("time_window")


def count_by_window(
    users: DataFrame, width: str = ONE_MINUTE, slide: str | None = None
) -> DataFrame:
    """Count users by gender per non-empty window, for batch or streaming input.

    Partial aggregation runs before the shuffle, so a hot window shuffles only one row per task.
    """
    return users.groupBy(event_window(width, slide)).agg(*gender_counts())


def merge_partial_counts(counts: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Merge the count store's partial counts into one row per minute, dropping null window starts."""
    timestamped = counts.withColumn("event_time", F.col("time_window.start")).drop(
        "time_window"
    )
    return timestamped.groupBy(event_window()).agg(*sums(*COUNTS), *extra_aggregates)


def flatten_window(counts: DataFrame) -> DataFrame:
    """Flatten ``time_window`` into leading ``window_start`` and ``window_end`` columns."""
    return counts.select(
        F.col("time_window.start").alias("window_start"),
        F.col("time_window.end").alias("window_end"),
        "*",
    ).drop("time_window")


def earliest_windows(counts: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the earliest ``num_rows`` windows in order, without a full sort."""
    return counts.orderBy("time_window").limit(num_rows)


def roll_up_hours(hourly_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate rows with an ``hour_start`` per UTC hour, per UTC day and overall.

    Rows are labelled by ``grain`` and ``period``. The grand total is returned even for empty input.
    """
    periods = F.create_map(
        F.lit("hour"),
        format_utc_hour("hour_start"),
        F.lit("day"),
        utc_date("hour_start").cast("string"),
        F.lit("all"),
        F.lit("all"),
    )
    placeholder = hourly_df.sparkSession.range(1).select(
        F.lit(None).cast("timestamp").alias("hour_start")
    )
    return (
        hourly_df.unionByName(placeholder, allowMissingColumns=True)
        .select("*", F.explode(periods).alias("grain", "period"))
        .dropna(subset="period")
        .groupBy("grain", "period")
        .agg(*aggregates)
    )
