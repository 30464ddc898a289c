"""Client timestamps are not validated, so queries must handle both ends of the 64-bit range."""

import pytest

from matchlytics.engagement.queries import daily_playtime, peak_concurrent_sessions
from matchlytics.functions.dates import EARLIEST, HOUR, LATEST
from matchlytics.quality.queries import reporter_clock_skew
from matchlytics.reports.queries import user_stats_os
from tests.comparison import assert_same_rows
from tests.events import MAPS, T0, day, finish, ping, registration, start, write_tables


@pytest.fixture
def extremes(tmp_path):
    events = [registration(0, 0, "a", "ana"), finish(0, LATEST - T0, "a", "b")]
    for offset in (EARLIEST - T0, 0, LATEST - T0 - 2):
        events += [
            ping(0, offset, "a"),
            ping(0, offset + 2, "a"),
            ping(0, offset + 2, "b"),
        ]
        events += [start(0, offset, "a", "b"), start(0, offset + 2, "b", "a")]
    events_with_ids = [(n, *row[1:]) for n, row in enumerate(events)]
    return write_tables(tmp_path, raw_events=events_with_ids, raw_maps=MAPS)


def test_clock_skew(spark, extremes):
    assert_same_rows(
        reporter_clock_skew(spark, extremes), [("a", 3, 3, -2.0), ("b", 3, 3, 2.0)]
    )


def test_peak_concurrent_sessions(spark, extremes):
    assert_same_rows(
        peak_concurrent_sessions(spark, extremes),
        [
            (EARLIEST, 2, EARLIEST + 2),
            (T0, 2, T0 + 2),
            (LATEST - LATEST % HOUR, 2, LATEST),
        ],
    )


def test_playtime_outside_supported_date_range_is_counted_under_null_date(
    spark, extremes
):
    assert_same_rows(
        daily_playtime(spark, extremes),
        [(day(0), "USA", "iOS", 2, 1, 1), (day(0), None, "iOS", 0, 1, 1)]
        + [(None, "USA", "iOS", 4, 2, 1), (None, None, "iOS", 0, 2, 1)],
    )


def test_match_with_extreme_duration_is_attributed_to_its_session(spark, extremes):
    (profile,) = user_stats_os(spark, extremes).collect()
    assert (profile.total_playtime, profile.total_win_ratio) == (6, 1.0)
