"""Streaming leaderboard of the countries with the most new users."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions.people import place
from rollcall.functions.times import HOUR, floor_time
from rollcall.layouts import COUNT_COLUMNS, COUNTS, Layout
from rollcall.operators.counts import gender_counts
from rollcall.operators.payloads import parse_messages
from rollcall.sources.stores import Store
from rollcall.sources.topics import Topic
from rollcall.streaming.replay import replay
from rollcall.streaming.runner import Run, start_stateful

LEADERBOARD = Layout(
    "UserData.TopCountries",
    {"hour_start": "timestamp", "country_rank": "int", "country": "string"}
    | COUNT_COLUMNS,
    ("hour_start", "country_rank"),
    updatable=True,
)


def start_country_board(
    topic: Topic, store: Store, run: Run, places: int = 3
) -> StreamingQuery:
    """Maintain the top ``places`` countries per event-time hour, with their gender counts.

    Counts only increase, so a country can rank only if it is already on the leaderboard or was
    updated by the batch. No other countries are read or ranked.
    """
    leaderboard = store.table(LEADERBOARD).journaled(run.checkpoint)

    def upsert_rankings(updated_counts: DataFrame, batch_id: str) -> None:
        existing = leaderboard.read(
            without=batch_id, matching=updated_counts.select("hour_start")
        )
        rank_window = Window.partitionBy("hour_start").orderBy(
            F.desc("total_count"), "country"
        )
        ranked = (
            updated_counts.unionByName(existing.drop("country_rank"))
            .groupBy("hour_start", "country")
            .agg(*(F.max(name).alias(name) for name in COUNTS))
            .withColumn("country_rank", F.row_number().over(rank_window))
        )
        leaderboard.upsert(ranked.where(F.col("country_rank") <= places), batch_id)

    counts = (
        parse_messages(topic.stream(), ["address", "gender", "event_time"])
        .select(
            floor_time("event_time", HOUR).alias("hour_start"),
            place("country"),
            "gender",
        )
        .dropna(subset=["hour_start", "country"])
        .groupBy("hour_start", "country")
        .agg(*gender_counts())
    )
    return start_stateful(counts, upsert_rankings, run.for_window_counts())


def stream_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in ``data_dir`` and return the resulting leaderboard."""
    return replay(spark, data_dir, start_country_board).table(LEADERBOARD).read()
