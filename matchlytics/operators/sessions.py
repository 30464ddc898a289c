"""Sessionization: group each player's pings into sessions separated by inactivity gaps.

These functions operate on *spans*: rows of ``user_id``, ``session_start``, ``session_end`` and
``device_os`` that are known to lie within one session. Both pings and stored sessions are spans,
so the same code can merge late-arriving pings into stored sessions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.dates import HOUR, period_index, overlapping_periods
from matchlytics.operators.cleaning import has_event_type
from matchlytics.operators.timeline import number_rows
from matchlytics.schemas import ANDROID, IOS, PING

# Maximum inactivity gap within a session, in seconds.
SESSION_GAP = 120
SESSION_KEY = ("user_id", "session_start")
# An offset into a bucket of 2**14 seconds (about 4.5 hours) plus a flag bit fits in two bytes.
_TIME_BUCKET_BITS = 14


def build_sessions(
    events: DataFrame, gap: int = SESSION_GAP, by_player: bool = True
) -> DataFrame:
    """Return one row per session. Ping states and device OS changes never split a session.

    ``by_player`` co-locates each player's sessions. Without it, only partial sessions within
    ``gap`` of a time bucket boundary are shuffled again, as the rest are already complete.
    """
    partial_sessions = build_partial_sessions(events, gap)
    if by_player:
        return merge_spans(partial_sessions, gap)
    bucket_seconds = 2**_TIME_BUCKET_BITS
    start_offset, end_offset = (
        f"pmod({column}, {bucket_seconds})"
        for column in ("session_start", "session_end")
    )
    is_complete = F.expr(
        f"({start_offset} >= {gap} AND {end_offset} < {bucket_seconds - gap}) IS TRUE"
    )
    complete = partial_sessions.filter(is_complete).selectExpr(
        "*", "session_end - session_start AS duration"
    )
    return complete.unionByName(merge_spans(partial_sessions.filter(~is_complete), gap))


def build_partial_sessions(events: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Aggregate pings into one span per session and time bucket.

    A player's id is shuffled once per bucket and task, rather than once per ping.
    """
    same_session_sql = (
        f"shiftright(get(marks, n), 1) - shiftright(marks[n - 1], 1) <= {gap}"
    )
    end_indices_sql = (
        f"filter(sequence(1, size(marks)), n -> ({same_session_sql}) IS NOT TRUE)"
    )
    prev_end_sql = "coalesce(get(ends, i - 1), 0)"
    runs_sql = f"transform(ends, (n, i) -> slice(marks, {prev_end_sql} + 1, n - {prev_end_sql}))"
    return (
        _bucket_pings(events.filter(has_event_type(PING)), f"device_os = '{ANDROID}'")
        .selectExpr("*", f"{end_indices_sql} AS ends")
        .selectExpr("user_id", "stretch", f"explode({runs_sql}) AS run")
        .selectExpr(
            "user_id",
            f"if(exists(run, mark -> mark % 2 = 1), '{ANDROID}', '{IOS}') AS device_os",
            f"{_decode_timestamp_sql('array_min(run)')} AS session_start",
            f"{_decode_timestamp_sql('array_max(run)')} AS session_end",
        )
    )


def get_distinct_ping_times(pings: DataFrame) -> DataFrame:
    """Return distinct ``user_id`` and ``ts`` pairs, co-located by player and time bucket."""
    encoded_pings = _bucket_pings(pings).selectExpr(
        "user_id", "stretch", "explode(marks) AS mark"
    )
    return encoded_pings.selectExpr("user_id", f"{_decode_timestamp_sql('mark')} AS ts")


def _bucket_pings(pings: DataFrame, flag_sql: str = "false") -> DataFrame:
    """Collect sorted, encoded pings (``marks``) per player and time bucket (``stretch``).

    Each ping is encoded as ``2 * offset + flag``, with the offset in seconds into the bucket.
    The sets are partially aggregated before the shuffle and never exceed 64 KB at any ping volume.
    """
    encoded_ping = (
        f"smallint(pmod(ts, {2**_TIME_BUCKET_BITS}) * 2 + if({flag_sql}, 1, 0))"
    )
    buckets = pings.groupBy(
        "user_id", F.shiftright("ts", _TIME_BUCKET_BITS).alias("stretch")
    )
    return buckets.agg(F.expr(f"sort_array(collect_set({encoded_ping})) AS marks"))


def _decode_timestamp_sql(encoded_ping: str) -> str:
    return f"shiftleft(stretch, {_TIME_BUCKET_BITS}) + shiftright({encoded_ping}, 1)"


def build_ping_spans(
    events: DataFrame, gap: int = SESSION_GAP, extra: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate pings into one span per player and bucket of ``gap + 1`` seconds.

    A bucket is too short to contain a session break. Partial aggregation runs before the shuffle,
    and even the busiest account yields only about 700 rows a day, which keeps the window in
    ``merge_spans`` safe from skew.
    """
    buckets = events.filter(has_event_type(PING)).groupBy(
        "user_id", period_index("ts", gap + 1).alias("cell")
    )
    return buckets.agg(*_build_span_aggregates("ts", "ts"), *extra).drop("cell")


def merge_spans(
    spans: DataFrame,
    gap: int | str = SESSION_GAP,
    extra: Sequence[Column] = (),
    keys: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Merge spans that overlap or lie at most ``gap`` seconds apart; ``gap`` may name a column."""
    window_prefix = (
        f"PARTITION BY {', '.join(keys)} ORDER BY session_start, session_end "
        "ROWS BETWEEN UNBOUNDED PRECEDING"
    )
    idle_seconds = f"try_subtract(session_start, max(session_end) OVER ({window_prefix} AND 1 PRECEDING))"
    return (
        spans.selectExpr("*", f"({idle_seconds} <= {gap}) IS NOT TRUE AS opens")
        .selectExpr(
            "*", f"count_if(opens) OVER ({window_prefix} AND CURRENT ROW) AS session_no"
        )
        .groupBy(*keys, "session_no")
        .agg(*_build_span_aggregates("session_start", "session_end"), *extra)
        .selectExpr("* EXCEPT (session_no)", "session_end - session_start AS duration")
    )


def _build_span_aggregates(start_col: str, end_col: str) -> list[Column]:
    # A mixed-OS session counts as Android. Aggregating a boolean keeps this a hash aggregation.
    return [
        F.expr(f"if(any(device_os = '{ANDROID}'), '{ANDROID}', '{IOS}') AS device_os"),
        F.expr(f"min({start_col}) AS session_start"),
        F.expr(f"max({end_col}) AS session_end"),
    ]


def number_sessions(sessions: DataFrame) -> DataFrame:
    """Add a consecutive ``session_id`` starting at 1, ordered by player and start time."""
    return number_rows(sessions, SESSION_KEY, "session_id")


def attach_sessions(
    df: DataFrame, sessions: DataFrame, ts_col: str, how: str = "inner"
) -> DataFrame:
    """Join each row to the session of its ``user_id`` that contains ``ts_col``, bounds inclusive.

    The range join is keyed on player and clock hour, so each row is compared only with the few
    sessions in its hour, and a busy account is spread over as many tasks as it has hours.
    """
    hourly_sessions = sessions.withColumn(
        "hour", F.explode(overlapping_periods("session_start", "session_end", HOUR))
    ).withColumnRenamed("user_id", "session_user")
    join_condition = (
        (F.col("user_id") == F.col("session_user"))
        & (period_index(ts_col, HOUR) == F.col("hour"))
        & F.col(ts_col).between(F.col("session_start"), F.col("session_end"))
    )
    return df.join(hourly_sessions, join_condition, how).drop("session_user", "hour")


def attribute_sessions(
    user_matches: DataFrame, numbered_sessions: DataFrame
) -> DataFrame:
    """Return each player's matches that finished within a session, with its id and device OS."""
    return attach_sessions(user_matches, numbered_sessions, "finish_time").select(
        *user_matches.drop("date").columns, "session_id", "device_os"
    )
