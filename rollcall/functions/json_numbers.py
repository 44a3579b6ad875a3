"""Preserve the original text of JSON numbers through parsing.

Spark's parsers each reformat decimals, exponents and long integers differently: ``10115.0`` may
become ``10115``, and ``12345678.5`` may become ``1.23456785E7``. Such numbers are escaped before
parsing as strings wrapped in an unguessable random marker, which is stripped afterwards.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_MARKER = f"~{secrets.token_hex(8)}~"
_VALUE_TERMINATOR = r"\s*+[,\]}]"
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?+\d++)?+"
_SAFE_INTEGER = r"-?+\d{1,18}+(?![\d.eE])"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_UNSAFE_NUMBER_PATTERN = (
    rf'\G((?:{_STRING}|[^"\d-]++|{_SAFE_INTEGER})*+)({_NUMBER})(?={_VALUE_TERMINATOR})'
)
# Several times faster than the full pattern because it doesn't track string boundaries.
_UNSAFE_NUMBER_PREFILTER = (
    rf"[:,\[]\s*-?\d(?:\d*+[.eE]|\d{{18}})[-+.\deE]*+{_VALUE_TERMINATOR}"
)


def escape_numbers(json_text: Column) -> Column:
    """Escape numbers that a JSON parser could reformat. Malformed JSON stays malformed."""
    escaped = F.regexp_replace(
        json_text, _UNSAFE_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"'
    )
    return F.when(json_text.rlike(_UNSAFE_NUMBER_PREFILTER), escaped).otherwise(
        json_text
    )


def unescape_numbers(text: Column) -> Column:
    """Reverse `escape_numbers` on an extracted value, or on JSON built from such values."""
    for marker in f'"{_NUMBER_MARKER}', f'{_NUMBER_MARKER}"', _NUMBER_MARKER:
        text = F.replace(text, F.lit(marker))
    return text


def is_escaped_number(json_text: Column) -> Column:
    """Check whether a value's JSON text is an escaped number."""
    return json_text.startswith(f'"{_NUMBER_MARKER}')
