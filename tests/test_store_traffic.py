"""Tests for the shuffle volume of incremental store updates. Players and events are synthetic."""

import pytest

from matchlytics.incremental import model
from matchlytics.incremental.store import EVENTS, Store
from matchlytics.operators import sieve
from matchlytics.operators.sessions import build_sessions
from tests.comparison import assert_same_rows
from tests.conftest import settings
from tests.events import T0, finish, make_df, make_maps_df, match, ping, start
from tests.traffic import shuffled

NUM_PLAYERS = 1000


@pytest.fixture
def store(spark, tmp_path):
    """Yield a store with the maps table loaded and automatic broadcast joins disabled."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        store = Store(spark, str(tmp_path))
        store.merge_maps(make_maps_df(spark))
        yield store


def test_changed_pairs_are_selected_without_shuffling_their_reports(spark, store):
    store.merge_events(
        make_df(spark, [start(n, 0, f"a{n}", f"b{n}") for n in range(NUM_PLAYERS)])
    )
    store.refresh(model.MATCHES)
    finish_events = [
        finish(NUM_PLAYERS + n, 100, f"a{n}", f"b{n}") for n in range(NUM_PLAYERS)
    ]
    store.merge_events(make_df(spark, finish_events))
    with shuffled(spark) as metrics:
        store.refresh(model.MATCHES)
    assert_same_rows(
        store.read(model.MATCHES), [match(f"a{n}", f"b{n}") for n in range(NUM_PLAYERS)]
    )
    # Lookup, pairing and diffing shuffle seven rows per match; a join would add four more.
    assert metrics["rows"] < 7.5 * NUM_PLAYERS


def test_merge_avoids_shuffle_join_when_few_ids_conflict(spark, store):
    retained_event = ping(1, -5, "a")
    store.merge_events(
        make_df(spark, [ping(0, 5, "a"), retained_event, ping(None, 5, "a")])
    )
    batch = [ping(n, 0, f"p{n}") for n in [1, 0, None, *range(2, NUM_PLAYERS)]]
    with shuffled(spark) as metrics:
        store.merge_events(make_df(spark, batch))
    assert_same_rows(store.read(EVENTS).drop("batch_no"), [retained_event, *batch[1:]])
    assert metrics["rows"] < 2.5 * NUM_PLAYERS


def test_reports_on_new_map_are_revalidated_without_timestamp_join(spark, store):
    store.merge_events(
        make_df(spark, [start(n, n, f"a{n}", "b", "m9") for n in range(NUM_PLAYERS)])
    )
    store.refresh(model.CLEAN_EVENTS)
    store.merge_maps(make_maps_df(spark, [("m9", "Delta")]))
    with shuffled(spark) as metrics:
        store.refresh(model.CLEAN_EVENTS)
    assert_same_rows(
        store.read(model.CLEAN_EVENTS).select("id"), spark.range(NUM_PLAYERS)
    )
    assert metrics["rows"] < 4.5 * NUM_PLAYERS


def test_bloom_filter_false_positives_do_not_affect_unchanged_events(
    spark, store, monkeypatch
):
    monkeypatch.setattr(sieve, "_WORD_NO_BITS", 1)
    map_ids = ("m1", "m9", "unlisted")
    events = [start(n, n // 3, f"a{n}", "b", map_ids[n % 3]) for n in range(600)]
    opponent_reports = [start(600 + n, n // 3, "b", f"a{n}") for n in range(2, 600, 6)]
    store.merge_events(make_df(spark, events + opponent_reports))
    store.refresh(model.CLEAN_EVENTS)
    store.merge_maps(make_maps_df(spark, [("m9", "Delta")]))
    store.refresh(model.CLEAN_EVENTS)
    expected_events = [row for row in events if row[0] % 6 != 5] + opponent_reports
    assert_same_rows(
        store.read(model.CLEAN_EVENTS).select("id"),
        [row[:1] for row in expected_events],
    )


def test_only_sessions_near_time_bucket_boundary_are_shuffled_twice(spark, store):
    bucket_boundary = -T0 % 2**14
    pings = [
        (bucket_boundary + 5000 + offset, f"p{n}")
        for n in range(NUM_PLAYERS)
        for offset in (0, 60)
    ]
    for boundary in (bucket_boundary, -T0):
        for before, after in [(-120, 0), (-121, 0), (-1, 119), (-1, 120), (-60, 60)]:
            pings += [
                (boundary + offset, f"from {before} to {after}")
                for offset in (before, after)
            ]
    store.merge_events(make_df(spark, [ping(n, *row) for n, row in enumerate(pings)]))
    with shuffled(spark) as metrics:
        store.refresh(model.SESSIONS)
    assert store.read(model.SESSIONS).count() == NUM_PLAYERS + 14
    assert_same_rows(
        store.read(model.SESSIONS), build_sessions(store.read(model.PINGS))
    )
    assert metrics["rows"] < 1.5 * NUM_PLAYERS
