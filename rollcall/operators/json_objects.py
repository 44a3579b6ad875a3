"""Strict parsing of text that should be exactly one JSON object.

Spark's parsers stop after the first value, so they accept ``{"a": 1} junk`` and ``{...}{...}`` as
valid objects. Here the text is parsed as the first element of an array whose second element is a
random sentinel that producers cannot guess. The text is a single value only if the sentinel is
parsed as the second element. Numbers stay escaped by `escape_numbers` until `unescape_numbers` is
applied to a value's text.
"""

import secrets
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from rollcall.functions.json_numbers import escape_numbers
from rollcall.session import session_settings

_SENTINEL_KEY = f"__end_of_text_{secrets.token_hex(8)}"
_ALLOW_DUPLICATE_KEYS = {"spark.sql.variant.allowDuplicateKeys": "true"}
_PAIR = "__pair"
_CORRUPT_RECORD_COLUMN = "__malformed"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def with_pushdown_barrier(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns through a generator to block predicate pushdown on them.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    re-parse the payload for every predicate. It cannot do so through a generator.
    """
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return df.select("*", F.inline(F.array(F.struct(*aliased_columns))))


def with_text_fields(
    df: DataFrame, output_col: str, text: Column, keys: Sequence[str]
) -> DataFrame:
    """Add a struct of the top-level ``keys`` as strings, or null if ``text`` is not a JSON object.

    The parser skips all other keys, so this is efficient when only a few are needed.
    """
    object_schema = StructType(
        [StructField(key, StringType()) for key in (*keys, _SENTINEL_KEY)]
    )
    schema = (
        StructType()
        .add(_PAIR, ArrayType(object_schema))
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )
    wrapped = F.concat(F.lit(f'{{"{_PAIR}":'), _wrap_with_sentinel(text), F.lit("}"))
    pair = F.col(output_col)[_PAIR]
    has_sentinel = F.get(pair, 1)[_SENTINEL_KEY].isNotNull()
    is_valid = (
        F.col(output_col)[_CORRUPT_RECORD_COLUMN].isNull()
        & (F.size(pair) == 2)
        & has_sentinel
    )
    parsed = df.withColumn(
        output_col, F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)
    )
    return parsed.withColumn(output_col, F.when(is_valid, F.get(pair, 0)))


def with_variant(
    df: DataFrame, output_col: str, text: Column, path: str = ""
) -> DataFrame:
    """Add an ``is_object`` flag and the parsed object, or its value at ``path``, as a variant.

    A variant preserves value types and distinguishes missing keys from nulls. For duplicate keys
    the last value is kept, as in `with_text_fields`.
    """
    starts_with_brace = text.rlike(r"\A\s*\{")
    is_valid = F.try_variant_get(_PAIR, f"$[1].{_SENTINEL_KEY}", "string").isNotNull()
    value = F.try_variant_get(_PAIR, f"$[0].{path}" if path else "$[0]", "variant")
    parsed = df.withColumn(
        _PAIR, F.when(starts_with_brace, _try_parse_json(df, _wrap_with_sentinel(text)))
    )
    return with_pushdown_barrier(
        parsed, {"is_object": is_valid, output_col: F.when(is_valid, value)}
    ).drop(_PAIR)


def _try_parse_json(df: DataFrame, text: Column) -> Column:
    """Build a ``try_parse_json`` call that allows duplicate keys regardless of the session config.

    The function has no such option, but its resolved expression captures the config as a literal.
    Reusing that expression leaves the caller's session config unchanged.
    """
    spark = df.sparkSession
    with session_settings(spark, _ALLOW_DUPLICATE_KEYS):
        analyzed_exprs = (
            df.select(F.try_parse_json(text))
            ._jdf.queryExecution()
            .analyzed()
            .expressions()
        )
        parse_expr = analyzed_exprs.head().child().replacement()
    return Column(
        getattr(spark._jvm, "org.apache.spark.sql.classic.ExpressionUtils").column(
            parse_expr
        )
    )


def _wrap_with_sentinel(text: Column) -> Column:
    return F.concat(
        F.lit("["), escape_numbers(text), F.lit(f',{{"{_SENTINEL_KEY}":""}}]')
    )
