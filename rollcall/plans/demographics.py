"""Demographic reports on stored users by location, age and registration cohort."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.people import age_in_years, place
from rollcall.functions.times import parse_date_prefix, utc_date
from rollcall.layouts import STORED_USERS
from rollcall.operators.accounts import get_current_accounts, with_account
from rollcall.operators.counts import gender_counts
from rollcall.sources.datasets import load

UNKNOWN = "unknown"
_BAND_YEARS = 10
_OLDEST_BAND = 90


def region_counts(users: DataFrame) -> DataFrame:
    """Count accounts by gender and current state, with each state's share of its country."""
    # The window input is small: it is already aggregated to one row per state.
    country_total = F.sum("total_count").over(Window.partitionBy("country"))
    return (
        get_current_accounts(users, place("country"), place("state"), "gender")
        .fillna(UNKNOWN, ["country", "state"])
        .groupBy("country", "state")
        .agg(*gender_counts())
        .withColumn("country_total", country_total)
        .withColumn("country_share", F.col("total_count") / F.col("country_total"))
    )


def top_cities(users: DataFrame, places: int = 5) -> DataFrame:
    """Return each country's top cities by account count. Users who moved count in both cities."""
    rank_window = Window.partitionBy("country").orderBy(
        F.desc("account_count"), "city", "state"
    )
    return (
        with_account(users)
        .select("account", place("country"), place("state"), place("city"))
        .where(F.col("city") != "")
        .groupBy("country", "state", "city")
        .agg(F.count_distinct("account").alias("account_count"))
        .withColumn("city_rank", F.row_number().over(rank_window))
        .where(F.col("city_rank") <= places)
        .select("country", "city_rank", "state", "city", "account_count")
    )


def age_bands(users: DataFrame) -> DataFrame:
    """Count accounts by gender and ten-year age band, using the age at their latest event."""
    age = F.col("age")
    band_start = age - age % _BAND_YEARS
    band = (
        F.when(age >= _OLDEST_BAND, f"{_OLDEST_BAND}+")
        .when(
            age.isNotNull(), F.concat_ws("-", band_start, band_start + _BAND_YEARS - 1)
        )
        .otherwise(UNKNOWN)
    )
    return (
        get_current_accounts(users, "dob", "event_time", "gender")
        .withColumn("birth_date", parse_date_prefix("dob"))
        .withColumn("age", age_in_years(F.col("birth_date"), utc_date("event_time")))
        .groupBy(band.alias("age_band"))
        .agg(*gender_counts(), F.avg(age).alias("mean_age"))
    )


def cohorts(users: DataFrame) -> DataFrame:
    """Count accounts by first registration month, and how many had events on multiple days."""
    first_registered = F.min(parse_date_prefix("registered_date"))
    returned = utc_date(F.min("event_time")) < utc_date(F.max("event_time"))
    # An unpartitioned window is safe here because the input has one row per month.
    cumulative_window = Window.orderBy("cohort_month")
    return (
        with_account(users)
        .groupBy("account")
        .agg(
            F.trunc(first_registered, "month").alias("cohort_month"),
            returned.alias("returned"),
        )
        .dropna(subset="cohort_month")
        .groupBy("cohort_month")
        .agg(
            F.count("*").alias("account_count"),
            F.count_if("returned").alias("returning_count"),
        )
        .withColumn(
            "returning_share", F.col("returning_count") / F.col("account_count")
        )
        .withColumn("cumulative_count", F.sum("account_count").over(cumulative_window))
    )


def users_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user store and count accounts by gender, state and country."""
    return region_counts(load(spark, data_dir, STORED_USERS))


def top_cities_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user store and return each country's top five cities by account count."""
    return top_cities(load(spark, data_dir, STORED_USERS))


def age_gender_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user store and count accounts by age band and gender."""
    return age_bands(load(spark, data_dir, STORED_USERS))


def registration_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user store and report growth and returning accounts by monthly cohort."""
    return cohorts(load(spark, data_dir, STORED_USERS))
