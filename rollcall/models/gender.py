"""Predict gender from the first name for events with no recorded gender.

The model is a table of labelled counts per name and per name suffix. An estimate starts from the
overall proportion and is updated with progressively longer suffixes and finally the full name,
each weighted by its sample size. Unseen names therefore back off to their suffixes.
"""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.people import has_gender, normalize_text
from rollcall.layouts import MESSAGES, STORED_USERS, Layout
from rollcall.operators.counts import sums
from rollcall.operators.payloads import parse_messages
from rollcall.operators.skew import skew_aware_join
from rollcall.sources.datasets import load, load_repartitioned
from rollcall.sources.stores import Store, create_scratch_store
from rollcall.workspace import materialize_measured

GENDER_MODEL = Layout(
    "UserData.GenderModel",
    {"level": "int", "spelling": "string", "females": "bigint", "labelled": "bigint"},
    ("level", "spelling"),
)

# Per level: the suffix length (None for the full name) and the prior's weight as a pseudocount.
# With a weight below 1, used for the last letter and the full name, the level's majority class
# always overrides the prior. Longer suffixes are sparser, so they require more evidence.
_LEVELS = ((0, 2.0), (1, 0.9), (2, 30.0), (3, 30.0), (None, 0.9))


def train_gender_model(users: DataFrame, store: Store) -> DataFrame:
    """Train on documents whose gender is exactly male or female, and save the model."""
    name_counts = _group_by_first_name(
        users.where(has_gender("male") | has_gender("female"))
    ).agg(
        F.count_if(has_gender("female")).alias("females"),
        F.count("*").alias("labelled"),
    )
    suffix_groups = name_counts.select("*", _explode_name_suffixes()).groupBy(
        *GENDER_MODEL.keys
    )
    return store.table(GENDER_MODEL).replace(
        suffix_groups.agg(*sums("females", "labelled"))
    )


def score_names(messages: DataFrame, store: Store) -> DataFrame:
    """Apply the saved gender model to every distinct first name in the messages."""
    name_counts = _group_by_first_name(parse_messages(messages, ["first_name"])).count()
    names, metrics = materialize_measured(
        name_counts.withColumnRenamed("count", "message_count")
    )
    suffixes = names.select("*", _explode_name_suffixes())
    model = store.table(GENDER_MODEL).read()
    suffix_counts = skew_aware_join(
        suffixes, model, GENDER_MODEL.keys, ["name"], "left", metrics["rows"]
    )
    prediction = F.when(F.col("female_probability") >= 0.5, "female").otherwise("male")
    return (
        suffix_counts.groupBy("name", "message_count")
        .agg(
            _count_at_level(len(_LEVELS) - 1, "labelled").alias("training_count"),
            _female_probability().alias("female_probability"),
        )
        .withColumn("predicted_gender", prediction)
    )


def _female_probability() -> Column:
    estimate = F.lit(0.5)
    for level, (_, prior_weight) in enumerate(_LEVELS):
        female_count = _count_at_level(level, "females")
        labelled_count = _count_at_level(level, "labelled")
        estimate = (female_count + prior_weight * estimate) / (
            labelled_count + prior_weight
        )
    return estimate


def _count_at_level(level: int, count_column: str) -> Column:
    return F.zeroifnull(F.max(F.when(F.col("level") == level, F.col(count_column))))


def _group_by_first_name(df: DataFrame) -> GroupedData:
    return (
        df.withColumn("name", normalize_text("first_name"))
        .dropna(subset="name")
        .groupBy("name")
    )


def _explode_name_suffixes() -> Column:
    name = F.col("name")
    suffixes = (
        name if length is None else F.right(name, F.lit(length))
        for length, _ in _LEVELS
    )
    return F.posexplode(F.array(*suffixes)).alias("level", "spelling")


def predict_gender_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the user store in ``data_dir`` and score the names in its topic."""
    store = create_scratch_store(spark)
    train_gender_model(load(spark, data_dir, STORED_USERS), store)
    return score_names(load_repartitioned(spark, data_dir, MESSAGES), store)
