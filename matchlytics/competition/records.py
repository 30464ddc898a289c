"""Match aggregates by country, by player pair, and by every combination of dimensions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlytics.functions.outcomes import (
    match_count_aggregates,
    safe_divide,
    win_ratio,
)
from matchlytics.operators.matches import match_duration
from matchlytics.operators.repair import PLAYER_PAIR_KEY
from matchlytics.operators.sessions import attach_sessions
from matchlytics.operators.skew import lookup
from matchlytics.operators.users import get_first_registrations
from matchlytics.schemas import LOSS, WIN
from matchlytics.sources.scratch import materialize


def country_leaderboards(
    users: DataFrame, user_matches: DataFrame, top_n: int = 10, min_matches: int = 10
) -> DataFrame:
    """Return the ``top_n`` players per country, ranked by win ratio, then match count, then id.

    Spark also applies the limit before the shuffle, so no task gets all rows of a large country.
    """
    rank_window = Window.partitionBy("country").orderBy(
        F.desc("win_ratio"), F.desc("match_cnt"), "user_id"
    )
    return (
        user_matches.groupBy("user_id")
        .agg(*match_count_aggregates())
        .filter(F.col("match_cnt") >= min_matches)
        .join(get_first_registrations(users, "username", "country"), "user_id")
        .withColumn("win_ratio", win_ratio())
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .withColumn("place", F.col("place").cast("long"))
        .select("country", "place", "user_id", "username", "match_cnt", "win_ratio")
    )


def head_to_head(matches: DataFrame) -> DataFrame:
    """Compute each pair's head-to-head record and its share of each player's total matches."""
    a_wins, b_wins = (
        F.count_if(F.col("outcome") == outcome) for outcome in (WIN, LOSS)
    )
    pairs = materialize(
        matches.groupBy(*PLAYER_PAIR_KEY).agg(
            F.count("*").alias("match_cnt"),
            a_wins.alias("a_wins"),
            b_wins.alias("b_wins"),
            (F.count("*") - a_wins - b_wins).alias("draws"),
            F.count_distinct("map_id").alias("map_cnt"),
            F.avg("duration").alias("avg_duration"),
            F.max("finish_time").alias("last_finish_time"),
        )
    )
    player_totals = (
        pairs.select(F.explode(F.array(*PLAYER_PAIR_KEY)).alias("player"), "match_cnt")
        .groupBy("player")
        .agg(F.sum("match_cnt"))
    )
    for id_col, share_col in zip(PLAYER_PAIR_KEY, ("a_share", "b_share")):
        with_total = lookup(pairs, player_totals.toDF(id_col, "total"), [id_col])
        pairs = with_total.withColumn(
            share_col, safe_divide("match_cnt", "total")
        ).drop("total")
    return pairs


def match_cube(
    users: DataFrame, sessions: DataFrame, user_matches: DataFrame
) -> DataFrame:
    """Aggregate match metrics over all eight grouping sets of country, OS and map.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: country (4), OS (2) and map (1). The
    cube is computed per player first, which turns the distinct player count into a plain count.
    A single shuffle by ``user_id`` serves both the country join and all per-player subtotals.
    """
    metric_cols = ("match_cnt", "win_cnt", "seconds")
    sums = [F.sum(name).alias(name) for name in metric_cols]
    group_cols = ["level", "device_os", "map_id"]
    per_player = (
        attach_sessions(user_matches, sessions, "finish_time", "left")
        .groupBy("user_id", "device_os", "map_id")
        .agg(*match_count_aggregates(), F.sum(match_duration()).alias("seconds"))
        .repartition("user_id")
        .join(get_first_registrations(users, "country"), "user_id", "left")
        .withColumn("level", F.expr("explode(sequence(0L, 3L))"))
        .withColumn("device_os", F.expr("if(level & 2 = 0, device_os, NULL)"))
        .withColumn("map_id", F.expr("if(level & 1 = 0, map_id, NULL)"))
        .groupBy("user_id", "country", *group_cols)
        .agg(*sums)
    )
    return (
        per_player.groupingSets(
            [["country", *group_cols], group_cols], "country", *group_cols
        )
        .agg(
            F.grouping("country").alias("all_countries"),
            F.count("*").alias("player_cnt"),
            *sums
        )
        .select(
            (F.col("all_countries") * 4 + F.col("level")).alias("rollup_level"),
            "country",
            "device_os",
            "map_id",
            F.col("match_cnt").alias("play_cnt"),
            "player_cnt",
            win_ratio().alias("win_ratio"),
            safe_divide("seconds", "match_cnt").alias("avg_duration"),
        )
    )
