"""Tests that jobs avoid needless shuffles of the full event log. Players and events are synthetic."""

import hashlib

import pytest

from matchlytics.operators.sieve import SMALL_TABLE_SETTING
from matchlytics.registry import get_named_queries
from tests.conftest import settings
from tests.events import MAPS, finish, ping, registration, start, write_tables
from tests.traffic import shuffled

PLAYER_IDS = [hashlib.md5(bytes([n])).hexdigest() for n in range(40)]
NUM_PINGS = 40_000
# Treat the event log as large, and disable automatic broadcast joins so they cannot hide a shuffle.
LARGE_LOG_SETTINGS = {
    SMALL_TABLE_SETTING: "50000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
JOBS = [
    "merge_event_batches",
    "upsert_user_stats",
    "restate_map_stats",
    "erase_players",
    "publish_reports",
    "update_matches",
    "update_sessions",
    "backfill_new_maps",
    "query_stored_model",
    "stream_clean_events",
    "build_model",
    "stream_sessions",
    "answer_user_requests",
    "match_cube",
    "stream_matches",
    "user_stats_os",
    "map_transitions",
]


@pytest.fixture(scope="module")
def long_log(tmp_path_factory):
    """Write 200-ping sessions and a late batch with earlier duplicates of the first and last ping."""
    offsets = (n + n // 8000 * 20_000 for n in range(NUM_PINGS))
    events = [ping(n, offset, PLAYER_IDS[n % 40]) for n, offset in enumerate(offsets)]
    late_batch = [(1, row[0], row[1] - 1, *row[2:]) for row in (events[0], events[-1])]
    for n, player in enumerate(PLAYER_IDS):
        first_id = NUM_PINGS + 3 * n
        opponent = PLAYER_IDS[n - 1]
        events.append(
            registration(first_id, 0, player, f"name{n}", "USA" if n else "DEU")
        )
        events.append(start(first_id + 1, 50, player, opponent))
        events.append(finish(first_id + 2, 99, player, opponent))
    return write_tables(
        tmp_path_factory.mktemp("long_log"),
        raw_events=events,
        event_batches=late_batch,
        raw_maps=MAPS,
        map_lines=[(1, '{"id": "m9", "name": "Delta"}')],
        report_requests=[(1, "user_stats", None, None, None, None, None)],
    )


def count_shuffled_rows(spark, query_name, data_dir):
    with settings(spark, LARGE_LOG_SETTINGS), shuffled(spark) as metrics:
        get_named_queries()[query_name](spark, data_dir).write.format("noop").mode(
            "overwrite"
        ).save()
    return metrics["rows"]


@pytest.mark.parametrize("name", JOBS)
def test_job_shuffles_less_than_half_of_events(spark, long_log, name):
    assert 0 < count_shuffled_rows(spark, name, long_log) < NUM_PINGS / 2


def test_compaction_shuffles_rows_for_writing_but_not_for_counting(spark, tmp_path):
    events = [ping(n, n, PLAYER_IDS[n % 40]) for n in range(NUM_PINGS)]
    data_dir = write_tables(
        tmp_path, raw_events=events, event_batches=[(1, *ping(0, -1, "a"))]
    )
    assert (
        NUM_PINGS
        < count_shuffled_rows(spark, "compact_raw_events", data_dir)
        < 1.1 * NUM_PINGS
    )


def test_anomaly_detection_shuffles_ping_timestamps_once(spark, long_log):
    assert (
        NUM_PINGS
        < count_shuffled_rows(spark, "detect_anomalous_players", long_log)
        < 1.5 * NUM_PINGS
    )
