"""Test cheat detection on synthetic data with known cheaters among honest players."""

import random
from itertools import count

from matchlytics.fairplay.anomalies import detect_anomalous_players
from matchlytics.fairplay.rings import detect_win_trading_rings
from matchlytics.plans.model import Model
from tests.comparison import assert_same_rows
from tests.events import (
    finish,
    make_df,
    make_maps_df,
    match,
    make_matches_df,
    ping,
    start,
)

HONEST_PLAYERS = [f"p{n}" for n in range(200)]


def test_flags_only_cheaters_with_expected_signals(spark):
    rng = random.Random(0)
    event_ids = count()
    start_times = count(0, 300)
    events = []

    def add_match_events(
        user, opponent, start_time, outcome, claimed_outcome=None, duration=100
    ):
        reports = (
            (user, opponent, claimed_outcome or outcome),
            (opponent, user, 1 - outcome),
        )
        for reporter, other_player, reported_outcome in reports:
            events.append(start(next(event_ids), start_time, reporter, other_player))
            events.append(
                finish(
                    next(event_ids),
                    start_time + duration,
                    reporter,
                    other_player,
                    reported_outcome,
                )
            )

    for user in [*HONEST_PLAYERS, "script"]:
        for minute in range(60):
            jitter = 0 if user == "script" else rng.choice([-1, 0, 0, 1])
            events.append(ping(next(event_ids), 5 + 60 * minute + jitter, user))
    for _ in range(2000):
        add_match_events(
            *rng.sample(HONEST_PLAYERS, 2), next(start_times), rng.randrange(2)
        )
    for i, opponent in enumerate(HONEST_PLAYERS[:40]):
        add_match_events(
            "liar",
            opponent,
            next(start_times),
            int(i < 10),
            claimed_outcome=int(i < 22),
        )
        add_match_events("octopus", opponent, -5000 + i, i % 2)
        add_match_events("sprinter", opponent, -7198, i % 2, duration=50)
        add_match_events("stayer", opponent, -20_000, i % 2, duration=1200)
        add_match_events("invincible", opponent, next(start_times), 1)
    add_match_events("p1", "quitter", -30_000, 1, duration=10**6)
    for opponent in HONEST_PLAYERS[:3]:
        add_match_events("lucky beginner", opponent, next(start_times), 1)

    model = Model.from_raw(make_df(spark, events), make_maps_df(spark)).storing(
        "matches"
    )
    scores = detect_anomalous_players(model).collect()
    assert len(scores) == len(HONEST_PLAYERS) + 8
    assert {row.user_id: row.main_signal for row in scores if row.flagged} == {
        "script": "steady_pings",
        "liar": "disputed_wins",
        "octopus": "parallel_matches",
        "sprinter": "parallel_matches",
        "stayer": "parallel_matches",
        "invincible": "wins",
    }


def test_ping_intervals_are_compared_across_hour_boundary(spark, slicing):
    events = [
        ping(n, second, "a") for n, second in enumerate([3480, 3540, 3600, 3660, 3721])
    ]
    model = Model.from_raw(make_df(spark, events), make_maps_df(spark)).storing(
        "matches"
    )
    assert detect_anomalous_players(model).first().steady_pings_ratio == 2 / 3


def test_distinguishes_win_trading_from_rivalry_and_skill_mismatch(spark):
    rng, start_times = random.Random(0), count()

    def make_wins(winner, loser, num_matches, duration):
        return [
            match(winner, loser, 1.0, next(start_times), duration)
            for _ in range(num_matches)
        ]

    rows = [
        match(*rng.sample(HONEST_PLAYERS, 2), 1.0, 0, rng.randrange(60, 240))
        for _ in range(500)
    ]
    rows += make_wins("boss", "mule 1", 9, 12) + make_wins("boss", "mule 2", 6, 15)
    rows += make_wins("p1", "boss", 5, 150) + make_wins("mule 1", "p2", 1, 10)
    rows += make_wins("quick 1", "quick 2", 8, 12) + make_wins(
        "quick 2", "quick 1", 7, 12
    )
    rows += make_wins("master", "pupil", 20, 140)
    assert_same_rows(
        detect_win_trading_rings(make_matches_df(spark, rows)),
        [
            ("boss", 3, 15, "boss", "beneficiary", 15, 0, 20, 0.75, 0.0),
            ("boss", 3, 15, "mule 1", "feeder", 0, 9, 10, 0.1, 1.0),
            ("boss", 3, 15, "mule 2", "feeder", 0, 6, 6, 0.0, None),
        ],
    )
