"""Normalize emails, names, phone numbers and addresses for matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEPARATOR = ", "
# Position of each address component, counted from the end.
_ADDRESS_PART_POSITIONS = {"city": 3, "state": 2, "country": 1}


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text, returning null if the result is empty."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", F.lower(trimmed))


def account_key() -> Column:
    """Return the normalized ``email`` as the account key."""
    return normalize_text("email").alias("account")


def full_name() -> Column:
    """Concatenate the normalized first and last name; null if either is missing."""
    return F.concat(
        normalize_text("first_name"), F.lit(" "), normalize_text("last_name")
    ).alias("name")


def phone_digits() -> Column:
    """Extract the digits from ``phone``; null for placeholders such as ``n/a`` and ``000-000``."""
    phone = F.col("phone")
    return F.when(phone.rlike("[1-9]"), F.regexp_replace(phone, "[^0-9]+", "")).alias(
        "phone_digits"
    )


def has_gender(gender: str) -> Column:
    """Check for an exact match on ``gender``. ``Male`` and ``male `` do not match ``male``."""
    return F.col("gender") == gender


def join_address(
    number: Column, street: Column, city: Column, state: Column, country: Column
) -> Column:
    """Format an address as ``<number> <street>, <city>, <state>, <country>``.

    Null components are written as ``None`` to preserve each component's position.
    """
    number, street, *location_parts = (
        F.coalesce(part, F.lit("None"))
        for part in (number, street, city, state, country)
    )
    return F.concat_ws(_SEPARATOR, F.concat_ws(" ", number, street), *location_parts)


def place(name: str) -> Column:
    """Extract ``city``, ``state`` or ``country`` from ``address``; null if it is incomplete.

    Components are counted from the end because street names may contain commas.
    """
    address = F.col("address")
    is_complete = (
        F.substring_index(address, _SEPARATOR, -len(_ADDRESS_PART_POSITIONS)) != address
    )
    suffix = F.substring_index(address, _SEPARATOR, -_ADDRESS_PART_POSITIONS[name])
    return F.when(is_complete, F.substring_index(suffix, _SEPARATOR, 1)).alias(name)


def age_in_years(birth_date: Column, as_of_date: Column) -> Column:
    """Compute age on a date, null before birth. 29 February counts as 1 March in non-leap years."""

    def to_yyyymmdd(date: Column) -> Column:
        return (
            F.year(date).cast("bigint") * 10_000
            + F.month(date) * 100
            + F.dayofmonth(date)
        )

    return F.when(
        birth_date <= as_of_date,
        F.floor((to_yyyymmdd(as_of_date) - to_yyyymmdd(birth_date)) / 10_000),
    )
