"""Debug views of each pipeline stage, from API response to windowed count.

When a stored value looks wrong, use these views to inspect each stage's output for a data
directory. They call the same operators as the jobs, and keep the response id or message position
for tracing.
"""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.functions.people import has_gender
from rollcall.functions.times import format_iso_time
from rollcall.functions.variants import child, json_type
from rollcall.layouts import EVENT_SCHEMA, MESSAGES, POSITION, RESPONSES
from rollcall.operators.counts import (
    count_by_window,
    event_window,
    flatten_window,
    gender_counts,
)
from rollcall.operators.payloads import (
    encode_event,
    parse_declared,
    parse_messages,
    parse_untyped,
)
from rollcall.operators.profiles import (
    FIELD_LEAF_PATHS,
    validate_responses,
    with_first_result,
    profile_fields,
    is_publishable,
    with_event_fields,
)
from rollcall.sources.datasets import load_repartitioned


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    validated = validate_responses(load_repartitioned(spark, data_dir, RESPONSES))
    return with_event_fields(validated.where(is_publishable()), secrets.token_hex())


def _load_users(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return parse_messages(load_repartitioned(spark, data_dir, MESSAGES), fields)


def scan_profile_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each response is a JSON object, and its first result's JSON type, if any."""
    results = with_first_result(load_repartitioned(spark, data_dir, RESPONSES))
    result_type = json_type("profile").alias("result_type")
    return results.select(
        "response_id", "http_status", "is_object", result_type
    ).distinct()


def flatten_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened fields that the producer extracts from each publishable response."""
    return (
        _load_events(spark, data_dir)
        .select("response_id", *profile_fields())
        .distinct()
    )


def format_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's formatted address and its five source fields."""
    names = ("street_number", "street_name", "city", "state", "country")
    leaf_paths = dict(zip(names, FIELD_LEAF_PATHS["address"]))
    address_cols = (
        F.col("leaves")[path].alias(name) for name, path in leaf_paths.items()
    )
    return (
        _load_events(spark, data_dir)
        .select("response_id", *address_cols, "address")
        .distinct()
    )


def assign_user_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id that a new producer run assigns to each event."""
    return _load_events(spark, data_dir).select("response_id", "id").distinct()


def stamp_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetch time and the ISO timestamp string sent for it."""
    iso_time = format_iso_time("event_time").alias("timestamp_text")
    return (
        _load_events(spark, data_dir)
        .select("response_id", "event_time", iso_time)
        .distinct()
    )


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON payload that a new producer run sends for each response."""
    payload = encode_event().alias("payload")
    return _load_events(spark, data_dir).select("response_id", payload).distinct()


def parse_user_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each payload into a ``data`` struct using the event schema."""
    messages = load_repartitioned(spark, data_dir, MESSAGES)
    return parse_declared(messages, StructType.fromDDL(EVENT_SCHEMA)).select(
        *POSITION, "data"
    )


def expand_user_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each parsed payload into 13 columns."""
    return parse_user_json(spark, data_dir).select(*POSITION, "data.*")


def coerce_post_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original JSON type and parsed string value of each JSON object's post code."""
    source_type = json_type(child("payload", "post_code")).alias("sent_as")
    json_objects = parse_untyped(_load_users(spark, data_dir, "post_code"))
    return json_objects.select(*POSITION, source_type, "post_code")


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's raw timestamp string and parsed event time."""
    users = _load_users(spark, data_dir, "timestamp", "event_time")
    return users.select(
        *POSITION, F.col("timestamp").alias("timestamp_text"), "event_time"
    )


def gender_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each message contributes to the male or female count."""
    flags = (
        F.when(has_gender(gender), 1).alias(f"{gender}_flag")
        for gender in ("male", "female")
    )
    return _load_users(spark, data_dir, "gender").select(*POSITION, "gender", *flags)


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each message with an event time to its one-minute tumbling window."""
    users = _load_users(spark, data_dir, "event_time")
    return flatten_window(users.select(event_window(), *POSITION, "event_time"))


def conditional_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the male, female and total counts per producer."""
    return (
        _load_users(spark, data_dir, "gender")
        .groupBy("producer_id")
        .agg(*gender_counts())
    )


def total_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by raw gender value, including null."""
    by_gender = _load_users(spark, data_dir, "gender").groupBy("gender")
    return by_gender.agg(F.count("*").alias("total_count"))


def sort_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute gender counts ordered by window start."""
    counts = count_by_window(_load_users(spark, data_dir, "gender", "event_time"))
    return flatten_window(counts).orderBy("window_start")


STAGES = (
    scan_profile_responses,
    flatten_profiles,
    format_address,
    assign_user_id,
    stamp_event_time,
    encode_json,
    parse_user_json,
    expand_user_struct,
    coerce_post_code,
    parse_event_time,
    gender_flags,
    tumbling_window,
    conditional_counts,
    total_count,
    sort_by_window,
)


def inspect_stage(spark: SparkSession, data_dir: str, stage: str) -> DataFrame:
    """Return the output of one stage, such as ``parse_event_time``, for a data directory."""
    views = {view.__name__: view for view in STAGES}
    if stage not in views:
        raise ValueError(f"the stages are: {', '.join(views)}")
    return views[stage](spark, data_dir)
