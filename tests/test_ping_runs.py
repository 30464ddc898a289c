"""Check that sessionization is independent of the time bucket boundaries used to group pings."""

import pytest

from matchlytics.operators.sessions import build_sessions, merge_spans, build_ping_spans
from matchlytics.schemas import ANDROID, IOS, LONG, PING, TEXT, build_schema
from tests.comparison import assert_same_rows
from tests.events import make_df


@pytest.mark.parametrize("gap", [0, 120, 20_000])
def test_build_sessions_matches_merged_ping_spans(spark, gap):
    boundaries = (-(2**63) + 241, -(2**14), 0, 2**14, 2**63 - 242)
    rows = [
        (PING, "a", boundary + offset, ANDROID if (boundary + offset) % 7 == 0 else IOS)
        for boundary in boundaries
        for offset in (-241, -120, -1, 0, 0, 120, 241)
    ]
    pings = make_df(
        spark,
        rows,
        build_schema(event_type=TEXT, user_id=TEXT, ts=LONG, device_os=TEXT),
    )
    assert_same_rows(
        build_sessions(pings, gap), merge_spans(build_ping_spans(pings, gap), gap)
    )
