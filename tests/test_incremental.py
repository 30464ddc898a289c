"""Test incremental table updates with late, duplicate and interrupted batches."""

from dataclasses import replace

import pytest

from matchlytics.incremental.model import CLEAN_EVENTS, MATCHES, SESSIONS
from matchlytics.incremental.reports import MAP_STATS, USER_STATS
from matchlytics.incremental.store import EVENTS, MAPS, Store
from matchlytics.operators.cleaning import validate_events
from matchlytics.operators.sessions import build_sessions
from matchlytics.plans.model import Model
from matchlytics.sources.changelog import ChangeTable
from matchlytics.sources.tables import MissingTableError
from tests import scenario
from tests.comparison import assert_same_rows
from tests.events import (
    DAY,
    generate_dense_events,
    day,
    finish,
    make_df,
    make_maps_df,
    ping,
    registration,
    start,
)

PINGS = [
    ping(1, 0, "a"),
    ping(2, 240, "a"),
    *(ping(n, 100 * n, "b") for n in (3, 4, 5)),
]
PINGS.append(ping(6, 0, "idle"))
# The first ping merges a's two sessions. The second, an earlier invalid duplicate, splits b's.
LATE_PINGS = [ping(7, 120, "a", "Android"), ping(4, 399, "b", state="paused")]
EXPECTED_SESSIONS = [
    ("a", "Android", 240),
    ("b", "iOS", 0),
    ("b", "iOS", 0),
    ("idle", "iOS", 0),
]


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def ingest_and_refresh(store, rows, *tables):
    store.merge_events(make_df(store.spark, rows))
    store.refresh(*tables)


def read_sessions(store):
    return store.read(SESSIONS).select("user_id", "device_os", "duration")


def test_late_pings_merge_and_split_sessions_and_replay_is_idempotent(store):
    ingest_and_refresh(store, PINGS, SESSIONS)
    ingest_and_refresh(store, LATE_PINGS, SESSIONS)
    assert_same_rows(read_sessions(store), EXPECTED_SESSIONS)
    assert store.changes(SESSIONS, since=1).filter("user_id = 'idle'").isEmpty()

    ingest_and_refresh(store, LATE_PINGS + PINGS, SESSIONS)
    assert store.changes(EVENTS, since=2).isEmpty()
    assert store.changes(SESSIONS, since=2).isEmpty()


def test_refresh_catches_up_on_missed_batches(store):
    def interrupt_update(*_):
        raise InterruptedError

    ingest_and_refresh(store, PINGS[:4], SESSIONS)
    with pytest.raises(InterruptedError):
        ingest_and_refresh(
            store,
            [*PINGS[4:], ping(7, 5000, "a")],
            replace(SESSIONS, update=interrupt_update),
        )
    ingest_and_refresh(store, LATE_PINGS, SESSIONS)
    assert_same_rows(read_sessions(store), EXPECTED_SESSIONS)


def test_table_older_than_its_source_is_rebuilt(store):
    without_ping_table = replace(
        SESSIONS,
        sources=[EVENTS],
        build=lambda s: build_sessions(validate_events(s.read(EVENTS))),
    )
    ingest_and_refresh(store, PINGS, without_ping_table)
    ingest_and_refresh(store, LATE_PINGS, SESSIONS)
    assert_same_rows(read_sessions(store), EXPECTED_SESSIONS)


def test_invalid_match_event_is_retained_only_while_opponent_event_exists(spark, store):
    def ingest_and_get_clean_ids(rows):
        ingest_and_refresh(store, rows, CLEAN_EVENTS)
        return sorted(row.id for row in store.read(CLEAN_EVENTS).collect())

    store.merge_maps(make_maps_df(spark))
    assert ingest_and_get_clean_ids([start(1, 10, "a", "b", None)]) == []
    assert ingest_and_get_clean_ids([start(2, 10, "b", "a")]) == [1, 2]
    assert ingest_and_get_clean_ids([ping(2, 5, "c")]) == [2]


def test_reports_reflect_late_events_and_map_catalog_updates(spark, store):
    store.merge_maps(make_maps_df(spark))
    new_map_events = [
        start(50, 0, "u6", "u7", "m9"),
        finish(51, 40, "u6", "u7", 1, "m9"),
    ]
    ingest_and_refresh(store, scenario.EVENTS + new_map_events, USER_STATS, MAP_STATS)
    assert_same_rows(store.read(USER_STATS), scenario.USER_STATS)

    # The last day's top player registers, and a duplicate ID supersedes the only finish on m1.
    store.merge_maps(make_maps_df(spark, [("m2", "Port"), ("m9", None)]))
    late_events = [registration(60, 8 * DAY, "u5", "eve"), ping(35, 0, "u8")]
    ingest_and_refresh(store, late_events, USER_STATS, MAP_STATS)
    assert_same_rows(
        store.read(MAP_STATS).drop("user_id"),
        [
            ("m2", day(7), 60.0, "eve", 1),
            *scenario.MAP_STATS[1:3],
            ("m9", day(0), 40.0, None, 1),
        ],
    )
    assert_same_rows(
        store.read(USER_STATS),
        [
            ("u1", "ana", "SRB", "Port", 0.5, 300, 0.5, 2 / 3, day(0)),
            ("u2", "bob", "USA", "Port", 1 / 3, 110, 1 / 3, 3.0, day(0)),
            *scenario.USER_STATS[2:],
            ("u5", "eve", "USA", "Port", 1.0, None, 1.0, None, day(8)),
        ],
    )


def test_building_matches_without_map_catalog_raises(store):
    with pytest.raises(MissingTableError, match="maps"):
        ingest_and_refresh(store, PINGS, MATCHES)


def test_merge_maps_is_idempotent(spark, store):
    updates_df = make_maps_df(
        spark, [("m1", None), ("m9", "Delta"), ("m9", "Cove"), (None, "Abyss")]
    )
    for maps_df in (make_maps_df(spark), updates_df, updates_df):
        store.merge_maps(maps_df)
    assert store.revision() == 2
    assert_same_rows(store.read(MAPS), [*make_maps_df(spark).collect(), ("m9", "Cove")])


def test_pending_starts_and_orphans_carry_over_to_later_batches(spark, store):
    events = sorted(
        generate_dense_events(seed=4, size=1200), key=lambda row: row[1] or 0
    )
    events = [(n, *row[1:]) for n, row in enumerate(events)]
    store.merge_maps(make_maps_df(spark))
    for batch in (
        events[:500],
        events[500:700] + events[750:900],
        events[700:750] + events[900:],
    ):
        ingest_and_refresh(store, batch, MATCHES)
    rebuilt_df = Model.from_raw(make_df(spark, events), make_maps_df(spark)).matches
    assert_same_rows(store.read(MATCHES), rebuilt_df)


def test_rows_read_per_batch_do_not_grow_with_history(spark, tmp_path, monkeypatch):
    def make_daily_events(n):
        """Return a ping and a match for day n, always using the same two players."""
        first_id, offset = 10_000 * n, n * DAY
        initial_events = [
            ping(first_id, offset, "a"),
            start(first_id + 1, offset, "a", "b"),
        ]
        return [*initial_events, finish(first_id + 2, offset + 60, "a", "b", n % 2)]

    def count_rows_read(days_of_history):
        store = Store(spark, f"{tmp_path}/{days_of_history}")
        row_counts = []
        original_read = ChangeTable.read
        store.merge_maps(make_maps_df(spark))
        history = [
            row for n in range(-days_of_history, 0) for row in make_daily_events(n)
        ]
        ingest_and_refresh(
            store, [registration(5, 0, "a", "ana"), *history], USER_STATS, MAP_STATS
        )

        def read_and_count(table, only=None, within=None):
            row_counts.append(original_read(table, within=within).count())
            return original_read(table, only, within)

        # Alongside the new day, ingest an earlier duplicate of a recent ping and one very old ping.
        late_events = [
            ping(-20_000, -2 * DAY - 5, "a"),
            ping(-(10**9), -9000 * DAY, "a"),
        ]
        with monkeypatch.context() as patch:
            patch.setattr(ChangeTable, "read", read_and_count)
            ingest_and_refresh(
                store, make_daily_events(0) + late_events, USER_STATS, MAP_STATS
            )
        assert store.read(MAP_STATS).count() == days_of_history + 1
        return sum(row_counts)

    assert count_rows_read(1000) == count_rows_read(4) < 40
