"""Recommendations of maps that a player has not played."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlytics.functions.dates import start_of_day_epoch
from matchlytics.operators.catalog import attach_map_names, map_names
from matchlytics.operators.skew import lookup
from matchlytics.sources.scratch import materialize

# Pseudo-count of average players per cohort, which shrinks small cohorts toward global popularity.
_PRIOR_PLAYERS = 100


def recommend_maps(
    user_matches: DataFrame, maps: DataFrame, cutoff: dt.date, top_n: int = 3
) -> DataFrame:
    """Recommend ``top_n`` unplayed maps to each player who played a catalog map before the cutoff.

    Players with the same most played map form a cohort (``circle``). A candidate's ``score`` is the
    smoothed share of the cohort that plays it. The catalog is ranked once per cohort, not per player.
    """
    history = user_matches.filter(F.col("finish_time") < start_of_day_epoch(cutoff))
    preferences = materialize(
        attach_map_names(history, maps, "left_semi")
        .groupBy("user_id", "map_id")
        .count()
        .groupBy("user_id")
        .agg(
            F.collect_list("map_id").alias("tried"),
            F.max_by("map_id", F.struct("count", "map_id")).alias("circle"),
        )
    )
    unplayed = F.filter(
        "ranking", lambda candidate: ~F.array_contains("tried", candidate.map_id)
    )
    return (
        lookup(preferences, _rank_maps(preferences, maps), ["circle"])
        .select(
            "user_id",
            F.posexplode(F.slice(unplayed, 1, top_n)).alias("position", "pick"),
        )
        .selectExpr("user_id", "position + 1L AS place", "pick.map_id", "pick.score")
    )


def _rank_maps(preferences: DataFrame, maps: DataFrame) -> DataFrame:
    """Return a ``ranking`` of the full catalog, including unplayed maps, per cohort (``circle``)."""
    played = preferences.select("circle", F.explode("tried").alias("map_id"))
    player_counts = materialize(
        played.groupBy("circle", "map_id").agg(F.count("*").alias("players"))
    )
    catalog = map_names(maps).agg(F.collect_list("map_id")).scalar()
    candidates = (
        player_counts.filter("circle = map_id")
        .select("circle", F.col("players").alias("members"), catalog.alias("catalog"))
        .select("circle", "members", F.explode("catalog").alias("map_id"))
        .join(player_counts, ["circle", "map_id"], "left")
        .fillna({"players": 0})
    )
    map_window = Window.partitionBy("map_id")
    popularity = F.sum("players").over(map_window) / F.sum("members").over(map_window)
    score = (F.col("players") + _PRIOR_PLAYERS * popularity) / (
        F.col("members") + _PRIOR_PLAYERS
    )
    sort_key = F.struct(-F.col("score"), "map_id", "score")
    return (
        candidates.withColumn("score", score)
        .groupBy("circle")
        .agg(F.sort_array(F.collect_list(sort_key)).alias("ranking"))
    )
