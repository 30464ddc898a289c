"""Tests for sessionization, session numbering and session lookup."""

import random

from matchlytics.operators.cleaning import valid_events
from matchlytics.operators.sessions import (
    attach_sessions,
    build_sessions,
    number_sessions,
)
from matchlytics.schemas import LONG, SESSIONS, TEXT, build_schema
from tests import scenario
from tests.comparison import assert_same_rows
from tests.events import DAY, T0, make_df, ping


def make_sessions(spark, rows, **options):
    return build_sessions(valid_events(make_df(spark, rows)), **options)


def test_builds_and_numbers_scenario_sessions(spark):
    assert_same_rows(
        number_sessions(make_sessions(spark, scenario.EVENTS)),
        [
            (1, "u1", "iOS", T0 + 100, T0 + 300, 200),
            (2, "u1", "Android", T0 + 421, T0 + 421, 0),
            (3, "u1", "Android", T0 + DAY + 100, T0 + DAY + 200, 100),
            (4, "u2", "Android", T0 + 150, T0 + 260, 110),
            (5, "u3", "iOS", T0 + 500, T0 + 530, 30),
        ],
    )


def test_sessions_match_sequential_reference_across_unix_epoch(spark):
    rng, gap = random.Random(0), 30
    timestamps = [-20_000]
    expected_spans = [[-20_000, -20_000]]
    for _ in range(2000):
        step = rng.choice([0, 1, gap - 1, gap, gap + 1, 2 * gap])
        timestamps.append(timestamps[-1] + step)
        if step > gap:
            expected_spans.append([timestamps[-1], None])
        expected_spans[-1][1] = timestamps[-1]
    rows = [ping(event_id, ts - T0, "u") for event_id, ts in enumerate(timestamps)]
    sessions = make_sessions(spark, rows, gap=gap)
    assert_same_rows(sessions.select("session_start", "session_end"), expected_spans)


def test_multi_hour_session_lookup_uses_inclusive_bounds(spark):
    sessions = make_df(spark, [("u", "iOS", 3599, 18000, 14401)], SESSIONS)
    events = [("u", ts) for ts in (3598, 3599, 3600, 9000, 18000, 18001)] + [
        ("other", 9000)
    ]
    matched_df = attach_sessions(
        make_df(spark, events, build_schema(user_id=TEXT, ts=LONG)), sessions, "ts"
    )
    assert sorted(row.ts for row in matched_df.collect()) == [3599, 3600, 9000, 18000]
