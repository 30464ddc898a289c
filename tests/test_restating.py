"""Tests for recomputing daily map stats from per-player running totals, using synthetic data."""

import re

import pytest

from matchlytics.functions.dates import DAY
from matchlytics.incremental.reports import MAP_STATS
from matchlytics.incremental.store import Store
from tests.comparison import assert_same_rows, get_executed_plan
from tests.events import day, finish, make_df, make_maps_df, ping, start


def played(event_id, day_offset, winner, loser, map_id="m1"):
    start_event = start(event_id, day_offset * DAY, winner, loser, map_id)
    return [
        start_event,
        finish(event_id + 1, day_offset * DAY + 60, winner, loser, 1, map_id),
    ]


def read_map_leaders(store):
    return store.read(MAP_STATS).select("date", "user_id", "match_cnt")


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.merge_maps(make_maps_df(spark))
    events = played(10, 0, "a", "b") + played(20, 1, "d", "b") + played(30, 2, "b", "c")
    store.merge_events(make_df(spark, events))
    store.refresh(MAP_STATS)
    return store


def test_running_totals_are_sorted_once_and_not_reaggregated(spark, store):
    previous_revision = store.revision()
    store.merge_events(make_df(spark, played(40, 1, "c", "a")))
    store.refresh(*MAP_STATS.sources)
    plan = get_executed_plan(MAP_STATS.update(store, previous_revision))
    assert len(re.findall(r"Sort \[map_id#\d+ ASC NULLS FIRST, user_id#", plan)) == 1
    assert "partial_sum(match_cnt" not in plan


def test_leaders_are_correct_after_late_duplicate_and_empty_batches(spark, store):
    def ingest_batch(rows):
        store.merge_events(make_df(spark, rows))
        store.refresh(MAP_STATS)

    ingest_batch(
        2 * played(40, 1, "c", "a")
        + played(50, 1, "a", "d", None)
        + [ping(None, 0, "a")]
    )
    ingest_batch([])
    assert_same_rows(
        read_map_leaders(store), [(day(0), "a", 1), (day(1), "c", 2), (day(2), "d", 1)]
    )

    # Add a loss for the latest leader and supersede the first day's only finish event (ID 11).
    ingest_batch(played(60, 1, "c", "d") + [ping(11, -5, "a")])
    assert_same_rows(read_map_leaders(store), [(day(1), "c", 3), (day(2), "c", 1)])
