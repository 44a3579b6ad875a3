"""Test that skew handling preserves results and distributes hot keys across partitions."""

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rollcall.operators.ordered import OrderedGroups
from rollcall.operators.skew import HotKeys, skew_aware_join
from rollcall.session import session_settings
from tests.compare import row_multiset

SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture(scope="module")
def rows(spark):
    rng = Random(3)
    keys = [rng.choice(["hot", None, f"k{rng.randrange(150)}"]) for _ in range(900)]
    values = [rng.choice([None, rng.randrange(1000)]) for _ in keys]
    return spark.createDataFrame(
        pa.table({"key": keys, "place": range(900), "value": values})
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, easily_hot, how):
    lookup_df = spark.createDataFrame(
        pa.table({"key": ["hot", "hot", None, "k1"], "n": range(4)})
    )
    salted_df = skew_aware_join(rows, lookup_df, ["key"], ["place"], how)
    assert row_multiset(salted_df) == row_multiset(rows.join(lookup_df, "key", how))


def test_salted_join_matches_int_and_bigint_keys(spark, easily_hot):
    df = spark.range(20).selectExpr("id", "id % 2 AS key")
    lookup_df = spark.range(2).selectExpr("int(id) AS key")
    assert skew_aware_join(df, lookup_df, ["key"], ["id"]).count() == 20


def test_hot_keys_are_split_across_partitions(spark, rows):
    hot_keys = HotKeys.find(rows, ["key"], limit=100)
    assert len(hot_keys.parts) == 2
    with session_settings(spark, SHUFFLE_JOIN_SETTINGS):
        joined_df = hot_keys.join(rows, rows.groupBy("key").count(), ["place"], "left")
        partition_sizes = row_multiset(
            joined_df.withColumn("task", F.spark_partition_id()), "task"
        )
    assert max(partition_sizes.values()) < 900 / 4


def test_sliced_windows_match_native_window_functions(rows, easily_hot):
    rows = rows.dropna(subset="key")
    groups = OrderedGroups.of(rows, ["key"], ["place"])
    assert groups.whole.count() > 0 and groups.sliced.count() > 0
    window = Window.partitionBy("key").orderBy("place")
    for sliced_result, native_expr in [
        (groups.previous("x", "value"), F.lag(F.struct("value")).over(window)),
        (groups.following("x", "value"), F.lead(F.struct("value")).over(window)),
        (groups.running_sum("x", F.col("place")), F.sum("place").over(window)),
        (groups.running_max("x", F.col("value")), F.max("value").over(window)),
        (groups.size("x"), F.count("*").over(Window.partitionBy("key"))),
    ]:
        assert row_multiset(sliced_result.rows()) == row_multiset(
            rows.withColumn("x", native_expr)
        )
