"""Account-level transformations of user store documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.people import account_key


def with_account(df: DataFrame) -> DataFrame:
    """Add the ``account`` key and drop rows with a null or blank email."""
    return df.select("*", account_key()).where(F.trim("email") != "")


def latest_record(*columns: Column | str) -> Column:
    """Aggregate to a struct of ``columns`` from the document with the latest event time.

    Null event times sort as oldest, and ties are broken by the highest ``doc_id``.
    """
    return F.max_by(F.struct(*columns), F.struct("event_time", "doc_id"))


def latest_non_null(field: str, *order_by: str) -> Column:
    """Aggregate to the last non-null value of ``field``, ordered by the ``order_by`` columns."""
    return F.max(F.when(F.isnotnull(field), F.struct(*order_by, field)))[field].alias(
        field
    )


def get_current_accounts(users: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per account, with ``columns`` from its latest document.

    Partial aggregation keeps one candidate per account per task, so hot accounts cause no skew.
    """
    return (
        with_account(users)
        .groupBy("account")
        .agg(latest_record(*columns).alias("document"))
        .select("account", "document.*")
    )


def filter_requests_by_kind(requests: DataFrame, kind: str) -> DataFrame:
    """Return the distinct ``request_id`` and ``account`` pairs for requests of the given kind."""
    return (
        requests.where(F.col("request_kind") == kind)
        .select("request_id", account_key())
        .distinct()
    )
