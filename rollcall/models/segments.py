"""User segmentation by age and tenure (time since registration).

Uses k-means, initialized from age quantile buckets. No iteration can increase the cost, so the
result is deterministic and fits at least as well as the initial buckets. MLlib's k-means only
supports random initialization. Each iteration is one aggregation returning a row per segment. It
runs on distinct (age, tenure) pairs, whose cardinality is bounded by the date range regardless of
the number of documents.
"""

from math import dist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.times import parse_date_prefix, utc_date
from rollcall.layouts import STORED_USERS
from rollcall.session import cached
from rollcall.sources.datasets import load
from rollcall.workspace import materialize

Centroid = tuple[float, float]

_FEATURE_COLUMNS = ("age_years", "tenure_years")
_DAYS_PER_YEAR = 365.25


def segment_users(
    users: DataFrame, segments: int = 4, tolerance_years: float = 0.2
) -> DataFrame:
    """Assign each document with valid birth and registration dates to its nearest segment.

    Segments are numbered by age. Training converges when every centroid is within
    ``tolerance_years`` of the mean of its assigned points.
    """
    points = materialize(_extract_features(users))
    initial_centroids = _compute_centroids(
        points.withColumn("count", F.lit(1)), _age_group(points, segments)
    )
    with cached(points.groupBy(*_FEATURE_COLUMNS).count()) as weighted_points:
        centroids = _fit_kmeans(
            weighted_points, initial_centroids, segments, tolerance_years
        )
    return points.withColumn(
        "nearest", _nearest_centroid(centroids or [(0.0, 0.0)])
    ).select(
        "doc_id",
        *_FEATURE_COLUMNS,
        "nearest.segment",
        "nearest.centre_age",
        "nearest.centre_tenure",
    )


def _extract_features(users: DataFrame) -> DataFrame:
    age, tenure = (
        (
            F.datediff(utc_date("event_time"), parse_date_prefix(field))
            / _DAYS_PER_YEAR
        ).alias(feature)
        for field, feature in zip(("dob", "registered_date"), _FEATURE_COLUMNS)
    )
    points = users.select("doc_id", age, tenure)
    return points.where((F.col("age_years") >= 0) & (F.col("tenure_years") >= 0))


def _fit_kmeans(
    points: DataFrame,
    initial_centroids: list[Centroid],
    segments: int,
    tolerance: float,
) -> list[Centroid]:
    centroids = sorted(initial_centroids)
    while centroids:
        means = _compute_centroids(points, _nearest_centroid(centroids)["segment"])
        if len(means) < segments and (outlier := _find_farthest_point(points, means)):
            centroids = sorted([*means, outlier])
        elif (
            len(means) == len(centroids)
            and max(map(dist, means, centroids)) <= tolerance
        ):
            break
        else:
            centroids = sorted(means)
    return centroids


def _age_group(points: DataFrame, num_buckets: int) -> Column:
    """Return the age quantile bucket, using a small deterministic jitter to break ties."""
    jitter = F.pmod(F.xxhash64("doc_id"), F.lit(1_000)) * 1e-12
    sort_key = F.col("age_years") + F.col("tenure_years") * 1e-6 + jitter
    quantiles = [i / num_buckets for i in range(1, num_buckets + 1)]
    boundaries = points.agg(F.percentile_approx(sort_key, quantiles)).first()[0] or []
    return sum(
        ((sort_key > boundary).cast("int") for boundary in boundaries[:-1]), F.lit(0)
    )


def _compute_centroids(points: DataFrame, cluster_id: Column) -> list[Centroid]:
    """Return the weighted mean of each non-empty cluster, ordered by cluster ID."""
    means = (
        F.sum(F.col(feature) * F.col("count")) / F.sum("count")
        for feature in _FEATURE_COLUMNS
    )
    rows = points.groupBy(cluster_id.alias("group")).agg(*means).collect()
    return [(age, tenure) for _, age, tenure in sorted(rows)]


def _find_farthest_point(
    points: DataFrame, centroids: list[Centroid]
) -> Centroid | None:
    """Return the farthest point to reseed an empty cluster, or None if all points are centroids."""
    distance = _nearest_centroid(centroids)["distance"]
    candidates = points.where(distance > (0.01 / _DAYS_PER_YEAR) ** 2)
    point = (
        candidates.orderBy(distance.desc(), *_FEATURE_COLUMNS)
        .select(*_FEATURE_COLUMNS)
        .first()
    )
    return point and tuple(point)


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    def build_candidate(segment: int, centroid: Centroid) -> Column:
        age_diff, tenure_diff = (
            F.col(feature) - value for feature, value in zip(_FEATURE_COLUMNS, centroid)
        )
        return F.struct(
            (age_diff * age_diff + tenure_diff * tenure_diff).alias("distance"),
            F.lit(segment).alias("segment"),
            F.lit(centroid[0]).alias("centre_age"),
            F.lit(centroid[1]).alias("centre_tenure"),
        )

    return F.array_min(
        F.array(*(build_candidate(*entry) for entry in enumerate(centroids, 1)))
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user store from ``data_dir`` and cluster its documents into four segments."""
    return segment_users(load(spark, data_dir, STORED_USERS))
