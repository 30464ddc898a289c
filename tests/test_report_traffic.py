"""Tests for report shuffle volume, using synthetic players and matches."""

import pytest

from matchlytics.competition.records import match_cube
from matchlytics.plans.queries import MAP_OVERVIEW
from matchlytics.reports.players import rank_by_playtime
from tests.comparison import assert_same_rows
from tests.traffic import shuffled

PLAYERS, MAPS = 200, 20
NUM_PLAYS = PLAYERS * MAPS


@pytest.fixture
def plays(spark):
    """Return one win per player and map, in a SparkSession with auto-broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session.range(NUM_PLAYS).selectExpr(
        f"string(id div {MAPS}) AS user_id",
        f"string(id % {MAPS}) AS map_id",
        "0L AS start_time",
        "60L AS finish_time",
        "1D AS outcome",
    )


def test_map_overview_shuffles_players_and_sessions_once_across_maps(spark, plays):
    players = plays.filter("map_id = '0'")
    maps = plays.filter("user_id = '0'")
    relations = {
        "maps": maps.selectExpr("map_id", "map_id AS map_name"),
        "matches": plays,
        "users": players.union(players).select("user_id").filter("user_id != '0'"),
        "user_matches": plays.union(plays),
        "sessions": players.selectExpr("user_id AS session_id", "90L AS duration"),
        "user_match_sessions": plays.union(plays).selectExpr(
            "map_id", "user_id AS session_id"
        ),
        "user_stats_all": maps.selectExpr("map_id AS fav_map"),
        "map_stats": maps.selectExpr(
            "map_id", "1 AS date", "'ana' AS best_player_username"
        ),
    }
    for name, df in relations.items():
        df.createOrReplaceTempView(name)
    with shuffled(spark) as shuffle_metrics:
        overview = plays.sparkSession.sql(MAP_OVERVIEW).collect()
    measures = (PLAYERS, PLAYERS - 1, PLAYERS, 90 * PLAYERS, 1, "ana")
    assert_same_rows(overview, [(str(n), str(n), *measures) for n in range(MAPS)])
    assert shuffle_metrics["rows"] < NUM_PLAYS


def test_ranking_does_not_shuffle_profiles(spark, plays):
    profiles = plays.selectExpr(
        "user_id", "nullif(bigint(map_id), 0) AS total_playtime"
    )
    with shuffled(spark) as shuffle_metrics:
        ranked = (
            rank_by_playtime(profiles)
            .select("total_playtime", "playtime_rank")
            .collect()
        )
    expected_ranks = [(n or None, 1 + (MAPS - 1 - n) * PLAYERS) for n in range(MAPS)]
    assert_same_rows(ranked, expected_ranks * PLAYERS)
    assert shuffle_metrics["rows"] < NUM_PLAYS / 2


def test_match_cube_does_not_shuffle_player_subtotals(spark, plays):
    players = plays.filter("map_id = '0'")
    users = players.selectExpr("user_id", "0L AS ts", "0L AS id", "'USA' AS country")
    sessions = players.selectExpr(
        "user_id", "'iOS' AS device_os", "0L AS session_start", "90L AS session_end"
    )
    with shuffled(spark) as shuffle_metrics:
        cube = match_cube(users, sessions, plays).collect()
    map_groups = [(0, str(n), PLAYERS) for n in range(MAPS)] + [(1, None, NUM_PLAYS)]
    country_os_groups = [
        (0, "USA", "iOS"),
        (2, "USA", None),
        (4, None, "iOS"),
        (6, None, None),
    ]
    expected = [
        (
            grouping_id + map_grouping_bit,
            country,
            device_os,
            map_id,
            play_cnt,
            PLAYERS,
            1.0,
            60.0,
        )
        for grouping_id, country, device_os in country_os_groups
        for map_grouping_bit, map_id, play_cnt in map_groups
    ]
    assert_same_rows(cube, expected)
    assert shuffle_metrics["rows"] < 4 * NUM_PLAYS
