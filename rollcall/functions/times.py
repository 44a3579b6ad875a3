"""Event time parsing, formatting and UTC calendar arithmetic.

Spark's calendar functions use the session time zone. These helpers use epoch time instead, so
results are the same in any session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS = 1_000_000

_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_ZONE = r"(?:Z|[+-]\d{2}:\d{2})"
_ISO_TIME = rf"\A{_DATE}T\d{{2}}:\d{{2}}:\d{{2}}(?:\.\d{{1,6}})?{_ZONE}?\z"


def has_timezone(text: Column) -> Column:
    """Check whether an ISO-8601 string ends in ``Z`` or a UTC offset."""
    return text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")


def parse_iso_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.ffffff][zone]``, defaulting to UTC. Other input returns null.

    A plain cast would also accept invalid event times such as ``2025`` and ``10:15``.
    """
    with_timezone = F.when(has_timezone(text), text).otherwise(
        F.concat(text, F.lit("Z"))
    )
    return F.when(text.rlike(_ISO_TIME), with_timezone.try_cast("timestamp"))


def format_iso_time(timestamp: Column | str) -> Column:
    """Format as ISO-8601 in UTC with no zone suffix, omitting the microseconds if zero."""
    second_of_day = F.pmod(F.unix_seconds(timestamp), F.lit(DAY))
    micros = F.pmod(F.unix_micros(timestamp), F.lit(MICROS))
    time_parts = (
        second_of_day / HOUR,
        second_of_day % HOUR / MINUTE,
        second_of_day % MINUTE,
    )
    return F.concat(
        utc_date(timestamp).cast("string"),
        F.lit("T"),
        F.concat_ws(":", *(_zero_pad(part, 2) for part in time_parts)),
        F.when(micros > 0, F.concat(F.lit("."), _zero_pad(micros, 6))).otherwise(""),
    )


def parse_date_prefix(text: Column | str) -> Column:
    """Parse the leading ``yyyy-MM-dd`` of a date or timestamp string; null if there is none."""
    prefix = F.substring(text, 1, 10)
    return F.when(prefix.rlike(_DATE), prefix.try_cast("date"))


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of length ``seconds`` since the epoch."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def period_start(period_index: Column, seconds: int) -> Column:
    """Return the start timestamp of a period; the inverse of `period_number`."""
    return F.timestamp_seconds(period_index * seconds)


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Truncate a timestamp to the start of its UTC minute, hour or day."""
    return period_start(period_number(timestamp, seconds), seconds)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def format_utc_hour(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH`` in UTC."""
    hour = F.pmod(period_number(timestamp, HOUR), F.lit(24))
    return F.concat(utc_date(timestamp).cast("string"), F.lit(" "), _zero_pad(hour, 2))


def _zero_pad(number: Column, width: int) -> Column:
    return F.lpad(number.cast("int").cast("string"), width, "0")
