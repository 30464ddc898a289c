"""Compare the reports with manually calculated results."""

import pytest

from matchlytics.operators.catalog import UnknownMapError
from matchlytics.operators.matches import explode_matches_by_player
from matchlytics.plans.model import Model
from matchlytics.reports import maps, players
from matchlytics.schemas import PING
from tests import scenario
from tests.comparison import assert_same_rows
from tests.events import (
    DAY,
    day,
    make_df,
    make_maps_df,
    match,
    make_matches_df,
    registration,
)


@pytest.fixture(scope="module")
def model(spark):
    raw_df = make_df(spark, scenario.EVENTS)
    return Model.from_raw(raw_df, make_maps_df(spark)).storing(
        "users", "sessions", "matches"
    )


def test_overall_profiles(model):
    assert_same_rows(players.query_user_stats(model), scenario.USER_STATS)


def test_profiles_by_os_count_only_matches_within_sessions_on_that_os(model):
    stats = players.user_stats_os(
        model.users, model.sessions, model.session_matches, model.maps
    )
    assert_same_rows(
        stats.drop("user_id", "country", "registration_date"),
        [
            ("iOS", "ana", "Harbour", 1.0, 200, 0.5, 2.0),
            ("Android", "ana", "Harbour", 0.0, 100, 0.0, 0.5),
            ("Android", "bob", "Harbour", 0.0, 110, 0.0, 1.0),
            ("iOS", "cy", None, None, 30, None, 0.0),
            (None, "dee", None, None, None, None, None),
        ],
    )


@pytest.mark.parametrize(
    ("countries", "oss", "expected"),
    [
        (" USA ,DEU,", " , ", [("bob", 110), ("cy", 30), ("dee", None)]),
        (None, "iOS, Android", [("ana", 200), ("bob", 110), ("ana", 100), ("cy", 30)]),
        (["SRB", "usa"], ["iOS"], [("ana", 200)]),
    ],
)
def test_filters_and_order(model, countries, oss, expected):
    sorted_df = players.sort_by_playtime(
        players.query_user_stats(model, countries, oss)
    )
    assert [
        (row.username, row.total_playtime) for row in sorted_df.collect()
    ] == expected


def test_duplicate_registration_doubles_matches_per_session_only_in_overall_stats(
    spark, model
):
    model_with_duplicate = Model.from_raw(
        make_df(spark, [*scenario.EVENTS, registration(6, 0, "u1", "ana", "SRB")]),
        model.maps,
    )
    assert (
        players.query_user_stats(model_with_duplicate, "SRB")
        .first()
        .avg_matches_per_session
        == 2 * 1.0
    )
    assert (
        players.query_user_stats(model_with_duplicate, "SRB", "Android")
        .first()
        .avg_matches_per_session
        == 0.5
    )


def test_favourite_map_is_selected_by_win_ratio_not_match_count(spark):
    matches = [
        match("a", "b", map_id="m2"),
        *(match("a", "b", 1, s, map_id="m3") for s in (1, 2)),
    ]
    totals = players.compute_match_totals(
        explode_matches_by_player(make_matches_df(spark, matches)), ["user_id"]
    )
    assert_same_rows(totals, [("a", 3, 1.0, "m2", 1.0), ("b", 3, 0.0, "m2", 0.0)])


def test_daily_map_stats(model):
    assert_same_rows(maps.map_stats(model.matches, model.users), scenario.MAP_STATS)


def test_date_filter_does_not_truncate_leader_history(model):
    daily_stats = maps.query_map_stats(model, "Harbour", "2026-04-02", day(1))
    assert_same_rows(daily_stats, [(day(1), 160.0, "ana", 1)])


def test_known_map_without_matches_returns_empty_stats(model):
    assert maps.query_map_stats(model, "Quarry", "", "").isEmpty()


def test_invalid_arguments_raise(model):
    with pytest.raises(UnknownMapError, match="harbour"):
        maps.query_map_stats(model, "harbour")
    with pytest.raises(ValueError, match="tomorrow"):
        maps.query_map_stats(model, "Harbour", date_to="tomorrow")


def test_inactive_player_becomes_leader_when_leader_win_ratio_drops(spark):
    matches = [match("u1", "u2"), match("u3", "u4"), match("u2", "u1", second=DAY)]
    leaders = maps.build_map_days_with_leaders(make_matches_df(spark, matches))
    assert_same_rows(
        leaders.select("date", "user_id"), [(day(0), "u1"), (day(1), "u3")]
    )


def test_chart_ends_at_latest_date_in_data(model):
    records = maps.build_chart_records(
        maps.recent_map_counts(model.matches, model.maps)
    )
    assert records.collect() == [("Harbour", day(1), 1), ("Harbour", day(7), 1)]


def test_series_are_zero_filled_only_for_observed_dates(spark):
    matches = make_matches_df(
        spark, [match("a", "b", map_id="m2"), match("a", "b", second=2 * DAY)]
    )
    dates = [day(0), day(2)]
    assert_same_rows(
        maps.build_dense_map_series(
            maps.recent_map_counts(matches, make_maps_df(spark))
        ),
        [("Harbour", dates, [1, 0]), ("Meadow", dates, [0, 1])],
    )


def test_model_raises_when_required_event_types_are_not_loaded(spark):
    with pytest.raises(ValueError, match="match_start"):
        Model.from_raw(make_df(spark, scenario.EVENTS), None, [PING]).storing("matches")
