"""Tests for match event repair and pairing. Cases share one run, each with its own player pair."""

import pytest

from matchlytics.operators.matches import explode_matches_by_player
from matchlytics.plans.model import Model
from tests.comparison import assert_same_rows
from tests.events import (
    T0,
    finish,
    make_df,
    make_maps_df,
    match,
    make_matches_df,
    start,
)

A = "by the first player"
B = "by the second player"

# Events are (builder, second, sender, payload...); expected matches are (map, start, finish, outcome).
CASES = {
    "both players report": (
        [(start, 10, A), (start, 10, B), (finish, 30, A, 0), (finish, 30, B, 1)],
        [("m1", 10, 30, 0.0)],
    ),
    "a mirror supplies map and outcome": (
        [
            (start, 10, A, None),
            (start, 10, B),
            (finish, 30, A, 7, "x"),
            (finish, 30, B, 0.5),
        ],
        [("m1", 10, 30, 0.5)],
    ),
    "of two claims to the win the lower id counts": (
        [(start, 10, A), (finish, 30, B, 1), (finish, 30, A, 1)],
        [("m1", 10, 30, 0.0)],
    ),
    "a repaired report lends its lower id": (
        [(start, 10, A), (finish, 30, A, None), (finish, 30, A, 1), (finish, 30, B, 1)],
        [("m1", 10, 30, 0.0)],
    ),
    "a second of clock skew doubles the match": (
        [(start, 10, A), (start, 11, B), (finish, 30, A, 1), (finish, 31, B, 0)],
        [("m1", 10, 30, 1.0), ("m1", 11, 31, 1.0)],
    ),
    "an orphan finish rejects later finishes": (
        [
            (finish, 10, A),
            (start, 20, A),
            (finish, 30, A),
            (start, 40, A),
            (finish, 50, A),
        ],
        [],
    ),
    "a spare start makes up for an orphan": (
        [(finish, 10, A), (start, 20, A), (start, 25, A), (finish, 30, A)],
        [("m1", 20, 30, 1.0)],
    ),
    "an abandoned start takes the next finish": (
        [(start, 10, A), (start, 100, A), (finish, 150, A)],
        [("m1", 10, 150, 1.0)],
    ),
    "a match may have no length": (
        [(finish, 10, A), (start, 10, A)],
        [("m1", 10, 10, 1.0)],
    ),
    "reports on different maps do not pair": (
        [(start, 10, A, "m2"), (finish, 30, A)],
        [],
    ),
    "an unknown map gets through with several mirrors": (
        [(start, 10, side, map_id) for side in (A, B) for map_id in ("m1", "x")]
        + [
            (finish, 30, side, 0.5, map_id) for side in (A, B) for map_id in ("m1", "x")
        ],
        [("m1", 10, 30, 0.5), ("x", 10, 30, 0.5)],
    ),
}


@pytest.fixture(scope="module")
def matches(spark):
    rows = []
    for case, (events, _) in CASES.items():
        # User IDs sort lexicographically, so "10" comes before "9".
        pair = (f"{case} 10", f"{case} 9")
        for builder, second, sender, *payload in events:
            rows.append(
                builder(
                    len(rows), second, *(pair if sender == A else pair[::-1]), *payload
                )
            )
    return Model.from_raw(make_df(spark, rows), make_maps_df(spark)).matches.collect()


@pytest.mark.parametrize("case", CASES)
def test_pairing(matches, case):
    actual = [
        (row.map_id, row.start_time - T0, row.finish_time - T0, row.outcome)
        for row in matches
        if row.player_a == f"{case} 10"
    ]
    assert_same_rows(actual, CASES[case][1])


def test_invalid_outcome_defaults_to_draw_for_second_player(spark):
    outcomes = [1.0, 0.0, 0.5, -6.0, None]
    matches_df = make_matches_df(
        spark, [match("a", "b", outcome, i) for i, outcome in enumerate(outcomes)]
    )
    actual = (
        explode_matches_by_player(matches_df).orderBy("user_id", "start_time").collect()
    )
    assert [row.outcome for row in actual] == [*outcomes, 0.0, 1.0, 0.5, 0.5, 0.5]
