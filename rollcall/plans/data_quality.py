"""Data quality reports for producer payloads and stored user fields."""

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.people import place
from rollcall.functions.times import utc_date
from rollcall.functions.variants import child, get_text_at_path, json_type
from rollcall.layouts import EVENT_KEYS, MESSAGES, POSITION, STORED_USERS, TEXT_FIELDS
from rollcall.operators.payloads import parse_untyped, payload_text
from rollcall.operators.skew import skew_aware_join
from rollcall.sources.datasets import load, load_repartitioned
from rollcall.workspace import materialize_measured


def payload_texts(messages: DataFrame) -> DataFrame:
    """Decode each payload as text for inspection. Invalid UTF-8 is flagged, not replaced."""
    return messages.select(
        *POSITION,
        F.length("msg_value").alias("byte_count"),
        F.is_valid_utf8(F.col("msg_value").cast("string")).alias("valid_utf8"),
        payload_text().alias("payload_text"),
    ).withColumn("char_count", F.length("payload_text"))


def schema_drift(messages: DataFrame) -> DataFrame:
    """Report payload keys and their JSON types by arrival date.

    ``share`` is a fraction of that day's JSON objects. Ingestion drops keys not ``declared``.
    """
    shares = _with_share(
        key_counts(messages), "arrival_date", "objects", ["field_name"]
    )
    is_declared = F.col("field_name").isin(*EVENT_KEYS)
    return (
        shares.dropna(subset="field_name")
        .withColumn("declared", is_declared)
        .drop("objects")
    )


def key_counts(messages: DataFrame) -> DataFrame:
    # Each object, even an empty one, has exactly one first row, so this pass also counts objects.
    is_first_row = F.coalesce("pos", F.lit(0)) == 0
    return (
        parse_untyped(messages)
        .select(utc_date("msg_timestamp").alias("arrival_date"), "payload")
        .select(
            "arrival_date",
            F.posexplode_outer(F.col("payload").cast("map<string,variant>")),
        )
        .withColumns({"field_name": F.col("key"), "json_type": json_type("value")})
        .groupBy("arrival_date", "field_name", "json_type")
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(is_first_row).alias("objects"),
        )
    )


def post_code_formats(messages: DataFrame) -> DataFrame:
    """Count post codes by country and format (e.g. ``AA9 9AA``), and how many were JSON numbers.

    A post code sent as a number loses its leading zeros.
    """
    return _with_share(shape_counts(messages), "country", "message_count", ["shape"])


def shape_counts(messages: DataFrame) -> DataFrame:
    mask_chars = "9" * len(string.digits) + "A" * len(string.ascii_letters)
    codes = parse_untyped(messages).select(
        get_text_at_path("payload", "address").alias("address"),
        child("payload", "post_code").alias("code"),
        get_text_at_path("payload", "post_code").alias("code_text"),
    )
    pattern = F.translate("code_text", string.digits + string.ascii_letters, mask_chars)
    return (
        codes.select(
            place("country"), pattern.alias("shape"), json_type("code").alias("type")
        )
        .dropna()
        .groupBy("country", "shape")
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(F.col("type") == "number").alias("numeric_count"),
        )
    )


def _with_share(
    counts: DataFrame, group_col: str, sum_col: str, salt_cols: list[str]
) -> DataFrame:
    """Add each row's ``share`` of its group total.

    Uses a join because malformed data can make a group too large for a window partition.
    """
    counts, metrics = materialize_measured(counts)
    totals = counts.groupBy(group_col).agg(F.sum(sum_col).alias("whole"))
    joined = skew_aware_join(
        counts, totals, [group_col], salt_cols, row_count=metrics["rows"]
    )
    return joined.withColumn("share", F.try_divide("message_count", "whole")).drop(
        "whole"
    )


def field_quality(users: DataFrame) -> DataFrame:
    """Profile each user text field: nulls, blanks, cardinality, maximum length and top value."""
    value, frequency = F.col("value"), F.col("count")
    unpivoted = users.unpivot([], list(TEXT_FIELDS), "field_name", "value")
    # Add a zero-count row per field so every field is reported even when the store is empty.
    placeholder_rows = users.sparkSession.range(1).select(
        F.explode(F.lit(list(TEXT_FIELDS))).alias("field_name"), F.lit(0).alias("count")
    )
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-frequency).alias("rarity"), value))
    )
    return (
        unpivoted.groupBy("field_name", "value")
        .count()
        .unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            F.sum(frequency).alias("doc_count"),
            F.sum(F.when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
            F.sum(F.when(F.trim(value) == "", frequency).otherwise(0)).alias(
                "blank_count"
            ),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.coalesce(-most_frequent["rarity"], F.lit(0)).alias("top_count"),
        )
    )


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic and decode its payloads as text, flagging invalid UTF-8."""
    return payload_texts(load(spark, data_dir, MESSAGES))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic and report the payload keys and value types sent each day."""
    return schema_drift(load_repartitioned(spark, data_dir, MESSAGES))


def post_code_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic and report post code formats by country."""
    return post_code_formats(load_repartitioned(spark, data_dir, MESSAGES))


def stored_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user store and profile each text field's nulls, blanks, cardinality and length."""
    return field_quality(load(spark, data_dir, STORED_USERS))
