"""Test cleaning rules on individual edge cases. The malformed payloads are synthetic."""

from matchlytics.operators import cleaning
from tests import scenario
from tests.comparison import assert_same_rows
from tests.events import T0, finish, make_df, make_maps_df, ping, registration, start


def clean(spark, rows):
    return cleaning.drop_unrecoverable(
        cleaning.valid_events(make_df(spark, rows)), make_maps_df(spark)
    )


def ids(events_df):
    return sorted(row.id for row in events_df.collect())


def test_row_counts_after_each_stage(spark):
    raw_df = make_df(spark, scenario.EVENTS)
    stages = (cleaning.filter_envelope, cleaning.dedup_events, cleaning.valid_events)
    assert [stage(raw_df).count() for stage in stages] == [30, 29, 26]
    assert clean(spark, scenario.EVENTS).count() == 25


def test_row_order_and_exact_duplicates_do_not_affect_result(spark):
    reordered_rows = [*reversed(scenario.EVENTS), *scenario.EVENTS[::3]]
    assert_same_rows(clean(spark, reordered_rows), clean(spark, scenario.EVENTS))


def test_deduplication_precedence_for_duplicate_ids(spark):
    rows = [
        (1, T0 + 1, "session_ping", "bad payload first", "null"),
        ping(1, 2, "bad payload first"),
        (2, T0 + 1, "level_up", "unknown type first", "{}"),
        ping(2, 2, "unknown type first"),
        start(3, 5, "other type first", "x"),
        ping(3, 5, "other type first"),
        *(ping(None, second, "no id") for second in (9, 7, 8)),
    ]
    pings_df = cleaning.valid_events(make_df(spark, rows), ["session_ping"])
    assert_same_rows(
        pings_df.select("user_id", "ts"),
        [("unknown type first", T0 + 2), ("no id", T0 + 7)],
    )


def test_drops_invalid_registrations(spark):
    rows = [
        registration(1, 0, "u", "kit", country=""),
        registration(2, 0, "u", "\t"),
        registration(3, 0, "u", 1234),
        registration(4, 0, "u", "kit", system="ios"),
        registration(5, 0, "u", "   "),
        registration(6, 0, "u", "kit", country=None),
    ]
    usernames_df = clean(spark, rows).select("id", "username")
    assert_same_rows(usernames_df, [(1, "kit"), (2, "\t"), (3, "1234")])


def test_payload_must_be_a_single_valid_json_object(spark):
    valid_json = '{"state": "ended", "device_os": "iOS"}'
    payloads = [
        valid_json,
        ' {"device_os":"\\u0069OS", "client": {"state": "x"}, "state":"ended"}\n',
        valid_json + " junk",
        valid_json + valid_json,
        valid_json[:-1],
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
        valid_json.replace("state", "State"),
        '"' + valid_json.replace('"', '\\"') + '"',
    ]
    rows = [(i, T0, "session_ping", "u", payload) for i, payload in enumerate(payloads)]
    assert ids(clean(spark, rows)) == [0, 1]


def test_outcomes_are_parsed_by_json_type(spark):
    outcomes = [1.0, True, False, 7, "1", "true", None, [1]]
    rows = [finish(i, i, "a", "b", outcome) for i, outcome in enumerate(outcomes)]
    rows.append(
        (
            8,
            T0,
            "match_finish",
            "a",
            '{"outcome": {"x": 1, "x": 2}, "opponent_id": "b"}',
        )
    )
    parsed_rows = cleaning.valid_events(make_df(spark, rows)).orderBy("id").collect()
    assert [row.outcome for row in parsed_rows] == [
        1.0,
        1.0,
        0.0,
        7.0,
        None,
        None,
        None,
        None,
        None,
    ]


def test_invalid_match_event_requires_fully_valid_opponent_event_in_same_second(spark):
    rows = [
        finish(1, 10, "a", "b", 1, "nowhere"),
        finish(2, 10, "b", "a", 7),
        start(3, 20, "a", "b", None),
        start(4, 21, "b", "a"),
        finish(5, 30, "a", "b", None, None),
        finish(6, 30, "b", "a", 0),
        start(7, 30, "a", "b", None),
    ]
    assert ids(clean(spark, rows)) == [4, 5, 6]


def test_event_with_null_id_is_never_dropped_as_unrecoverable(spark):
    assert ids(clean(spark, [start(None, 0, "a", "b", "nowhere")])) == [None]
