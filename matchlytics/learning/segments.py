"""Behavioral segmentation of players."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.outcomes import match_count_aggregates, win_ratio
from matchlytics.reports.players import session_totals
from matchlytics.sources.scratch import materialize

log = logging.getLogger(__name__)

_POINTS_PER_TASK = 100_000
_MAX_STEPS = 100
# Round means and centroids for reproducibility: distributed floating-point sums vary slightly between runs.
_DECIMALS = 6


def segment_players(
    sessions: DataFrame, user_matches: DataFrame, num_segments: int = 5
) -> DataFrame:
    """Cluster players with k-means on session count, playtime, match count and win ratio.

    Only players with a session are included. Counts and playtime are log-transformed, and all four
    features are standardized for equal weight. Segments are numbered by ascending playtime.
    """
    match_stats = user_matches.groupBy("user_id").agg(*match_count_aggregates())
    players = materialize(
        session_totals(sessions, ["user_id"])
        .join(
            match_stats.withColumn("win_ratio", win_ratio()).drop("win_cnt"),
            "user_id",
            "left",
        )
        .fillna({"match_cnt": 0, "win_ratio": 0.0})
    )
    num_players = players.count()
    if num_players == 0:
        return players.withColumn("segment", F.lit(0).cast("long"))

    log_features = [
        F.log1p(name) for name in ("total_playtime", "session_cnt", "match_cnt")
    ]
    features = _standardize_features(players, [*log_features, F.col("win_ratio")])
    distances = F.array(
        *(
            sum(
                (feature - coord) * (feature - coord)
                for feature, coord in zip(features, centroid)
            )
            for centroid in _fit_centroids(
                players,
                features,
                num_segments,
                tasks=1 + num_players // _POINTS_PER_TASK,
            )
        )
    )
    return players.withColumn(
        "segment", F.array_position(distances, F.array_min(distances)) - 1
    )


def _standardize_features(df: DataFrame, features: list[Column]) -> list[Column]:
    stats = df.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    return [
        (feature - round(mean, _DECIMALS)) / (round(stddev, _DECIMALS) or 1.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]


def _fit_centroids(
    players: DataFrame, features: list[Column], k: int, tasks: int
) -> list[list[float]]:
    # Seeded initialization depends on partitioning and row order, so make both deterministic.
    partitioned = players.repartition(tasks, "user_id").sortWithinPartitions("user_id")
    vectors = partitioned.select(array_to_vector(F.array(*features)).alias("features"))
    model = KMeans(k=k, seed=0, maxIter=_MAX_STEPS, tol=2e-3, solver="row").fit(vectors)
    if model.summary.numIter >= _MAX_STEPS:
        log.warning(
            "The segments were still moving after %d steps of k-means", _MAX_STEPS
        )
    return sorted(
        centroid.round(_DECIMALS).tolist() for centroid in model.clusterCenters()
    )
