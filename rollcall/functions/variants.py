"""Helpers for inspecting JSON values stored as Spark variants."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.functions.json_numbers import unescape_numbers, is_escaped_number

# Maps Spark type name prefixes to the non-numeric JSON types.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def child(value: Column | str, path: str) -> Column:
    """Extract the variant at a dotted path: SQL null if missing, variant null if JSON null."""
    return F.try_variant_get(value, f"$.{path}", "variant")


def get_text_at_path(value: Column | str, path: str) -> Column:
    """Extract the string at a dotted path (JSON text for other types); null if null or missing."""
    return unescape_numbers(F.try_variant_get(value, f"$.{path}", "string"))


def json_type(value: Column | str) -> Column:
    """Return the type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    type_map = F.create_map(
        *(F.lit(name) for pair in _JSON_TYPES.items() for name in pair)
    )
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    type_name = F.when(
        ~is_escaped_number(F.to_json(value)), F.try_element_at(type_map, spark_type)
    )
    return F.when(F.isnotnull(value), F.coalesce(type_name, F.lit("number")))
