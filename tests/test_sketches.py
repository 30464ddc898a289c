"""Compare sketch estimates with exact results on inputs large enough to force approximation."""

from bisect import bisect_left, bisect_right

import pytest

from matchlytics.schemas import USERS
from matchlytics.sketches import audiences, frequencies
from tests.events import DAY, T0, day, make_df


def close_to(expected, scale=None):
    return pytest.approx(expected, abs=max(2, 0.05 * (scale or expected)))


def test_active_players(spark):
    days = (0, 1, 6, 7, 27, 28, 90)
    daily_players = 20_000
    daily_id_offset = 500
    pings = (
        spark.range(daily_players)
        .selectExpr("id", f"explode(array{days}) AS day")
        .selectExpr(
            f"string(id + {daily_id_offset} * day) AS user_id",
            f"{T0}L + {DAY} * day AS ts",
        )
        .union(spark.createDataFrame([("", T0), ("", T0)]))
    )
    users = make_df(spark, [(1, "", "kit", "SRB", "iOS", T0, day(0))], USERS)
    estimates = audiences.approx_active_players(
        audiences.daily_player_sketches(pings, users)
    )

    def count_active_players(end_day, window_days):
        days_in_window = (d for d in days if end_day - window_days < d <= end_day)
        return len(
            {
                n + daily_id_offset * d
                for d in days_in_window
                for n in range(daily_players)
            }
        )

    assert {row[:2]: row[2:] for row in estimates.collect()} == {
        (day(0), "SRB"): (1, 1, 1),
        **{
            (day(d), None): tuple(
                close_to(count_active_players(d, n)) for n in (1, 7, 28)
            )
            for d in days
        },
    }


def test_audience_overlap(spark):
    players = {
        "a": range(60_000),
        "b": range(40_000, 90_000),
        "c": range(89_999, 90_003),
    }
    plays = spark.createDataFrame(
        [(m, r.start, r.stop - 1) for m, r in players.items()]
    )
    plays = plays.selectExpr("_1 AS map_id", "explode(sequence(_2, _3)) AS user_id")
    estimates = audiences.approx_map_audience_overlap(plays.union(plays)).collect()
    assert sorted(row[:2] for row in estimates) == [("a", "b"), ("a", "c"), ("b", "c")]
    for map_a, map_b, approx_union, approx_intersection in estimates:
        exact_union = len({*players[map_a], *players[map_b]})
        assert approx_union == close_to(exact_union)
        assert approx_intersection == close_to(
            len(players[map_a]) + len(players[map_b]) - exact_union, exact_union
        )


def test_duration_percentiles(spark):
    durations = sorted(n * n % 100_003 for n in range(70_000))
    matches = spark.range(70_000).selectExpr(
        "'m1' AS map_id",
        "date_add('2026-03-30', int(id % 7)) AS date",
        "id * id % 100003 AS duration",
    )
    (row,) = frequencies.approx_duration_percentiles(matches).collect()
    assert (row.week_start, row.match_cnt, row.max_duration) == (
        day(-2),
        70_000,
        durations[-1],
    )
    for percentile in (50, 90, 99):
        value = row[f"p{percentile}_duration"]
        assert value in durations
        assert bisect_left(durations, value) / 70_000 <= percentile / 100 + 0.005
        assert bisect_right(durations, value) / 70_000 >= percentile / 100 - 0.005


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    num_events = 1_000_000
    user_id_expr = """CASE WHEN id % 4 = 0 THEN 'house' WHEN id % 1000 = 1 THEN 'just in'
                     WHEN id % 1252 = 2 THEN 'just out' ELSE string(id) END"""
    raw_df = spark.range(num_events + 5000).selectExpr(
        f"if(id < {num_events}, {user_id_expr}, NULL) AS user_id"
    )
    assert sorted(map(tuple, frequencies.approx_heavy_reporters(raw_df).collect())) == [
        ("house", pytest.approx(250_000, abs=200), num_events),
        ("just in", pytest.approx(1000, abs=200), num_events),
    ]
