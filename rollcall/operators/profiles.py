"""Validate the profile service's nested responses and flatten them into user events."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.identifiers import event_id
from rollcall.functions.people import join_address
from rollcall.functions.variants import child, get_text_at_path
from rollcall.layouts import RESPONSES, Layout
from rollcall.operators.json_objects import with_pushdown_barrier, with_variant

# Maps each event field to its source leaf paths in the profile.
FIELD_LEAF_PATHS = {
    "first_name": ("name.first",),
    "last_name": ("name.last",),
    "gender": ("gender",),
    "address": (
        "location.street.number",
        "location.street.name",
        "location.city",
        "location.state",
        "location.country",
    ),
    "post_code": ("location.postcode",),
    "email": ("email",),
    "username": ("login.username",),
    "dob": ("dob.date",),
    "registered_date": ("registered.date",),
    "phone": ("phone",),
    "picture": ("picture.medium",),
}
LEAF_PATHS = tuple(
    leaf for leaf_paths in FIELD_LEAF_PATHS.values() for leaf in leaf_paths
)

REJECTS = Layout(
    "UserData.RejectedResponses",
    RESPONSES.columns | {"reason": "string", "field_path": "string"},
    RESPONSES.keys,
)


def with_first_result(responses: DataFrame) -> DataFrame:
    """Parse the body, adding an ``is_object`` flag and its first result as a ``profile`` variant."""
    return with_variant(responses, "profile", F.col("body"), "results[0]")


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add each response's first ``profile``, its ``leaves`` as strings and any validation error.

    ``reason`` is the first failed check among ``unparseable``, ``no_result``, ``missing_field``
    and ``null_field``, or null for a valid profile. ``field_path`` is the first leaf that failed it.
    """
    missing_path = _first_invalid_leaf(
        lambda leaf: _is_leaf_null(leaf) & child("profile", leaf).isNull()
    )
    null_path = _first_invalid_leaf(_is_leaf_null)
    has_result = F.isnotnull("profile") & ~F.is_variant_null("profile")
    reason = (
        F.when(~F.col("is_object"), "unparseable")
        .when(~has_result, "no_result")
        .when(missing_path.isNotNull(), "missing_field")
        .when(null_path.isNotNull(), "null_field")
    )
    error_columns = {
        "reason": reason,
        "field_path": F.when(has_result, F.coalesce(missing_path, null_path)),
    }
    return with_pushdown_barrier(
        _with_leaves(with_first_result(responses)), error_columns
    )


def is_publishable() -> Column:
    """Check if a validated response can be published. Leaves may be null but not missing."""
    return F.isnull("reason") | (F.col("reason") == "null_field")


def profile_fields() -> list[Column]:
    """Return the event columns derived from the ``leaves`` struct."""
    return [
        _field_from_leaves(leaf_paths).alias(field)
        for field, leaf_paths in FIELD_LEAF_PATHS.items()
    ]


def with_event_fields(validated_responses: DataFrame, secret: str) -> DataFrame:
    """Add an event ID, the profile fields and ``event_time`` (the fetch time) to each response.

    ``post_code`` is a variant so that numeric postcodes are serialized as numbers.
    """
    return validated_responses.select(
        "*",
        event_id(secret, F.col("response_id")).alias("id"),
        *profile_fields(),
        F.col("fetched_at").alias("event_time"),
    ).withColumn("post_code", child("profile", *FIELD_LEAF_PATHS["post_code"]))


def complete_profiles(responses: DataFrame) -> DataFrame:
    """Flatten every result that has no missing or null leaves, keeping its array index.

    Responses are deduplicated after flattening, when the rows are narrowest.
    """
    results = F.col("results").try_cast("array<variant>")
    profiles = with_variant(responses, "results", F.col("body"), "results").select(
        "response_id", F.posexplode(results).alias("result_index", "profile")
    )
    return (
        _with_leaves(profiles)
        .where(_first_invalid_leaf(_is_leaf_null).isNull())
        .select("response_id", "result_index", *profile_fields())
        .distinct()
    )


def _with_leaves(profiles: DataFrame) -> DataFrame:
    leaves = F.struct(
        *(get_text_at_path("profile", leaf).alias(leaf) for leaf in LEAF_PATHS)
    )
    return with_pushdown_barrier(profiles, {"leaves": leaves})


def _is_leaf_null(leaf: str) -> Column:
    return F.isnull(f"leaves.`{leaf}`")


def _first_invalid_leaf(is_invalid: Callable[[str], Column]) -> Column:
    return F.coalesce(*(F.when(is_invalid(leaf), leaf) for leaf in LEAF_PATHS))


def _field_from_leaves(leaf_paths: tuple[str, ...]) -> Column:
    values = [F.col("leaves")[leaf] for leaf in leaf_paths]
    return values[0] if len(values) == 1 else join_address(*values)
