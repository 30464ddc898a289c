"""Daily playtime, hourly peak concurrency, and session statistics by inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlytics.functions.dates import (
    DAY,
    HOUR,
    epoch_date,
    period_index,
    period_start,
    overlapping_periods,
)
from matchlytics.operators.sessions import build_sessions, merge_spans
from matchlytics.operators.users import get_first_registrations


def _split_sessions_by_period(sessions: DataFrame, period_seconds: int) -> DataFrame:
    """Return one row per session and overlapping ``period``; ``since`` is the segment start."""
    df = sessions.withColumn(
        "period",
        F.explode(overlapping_periods("session_start", "session_end", period_seconds)),
    )
    return df.withColumn(
        "since", F.greatest("session_start", period_start("period", period_seconds))
    )


def daily_playtime(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate playtime, sessions and players by date, country and OS, splitting at midnight."""
    seconds = F.least("session_end", period_start(F.col("period") + 1, DAY)) - F.col(
        "since"
    )
    per_player = (
        _split_sessions_by_period(sessions, DAY)
        .groupBy("user_id", epoch_date("since").alias("date"), "device_os")
        .agg(F.sum(seconds).alias("playtime"), F.count("*").alias("session_cnt"))
    )
    return (
        per_player.join(get_first_registrations(users, "country"), "user_id", "left")
        .groupBy("date", "country", "device_os")
        .agg(
            F.sum("playtime").alias("playtime"),
            F.sum("session_cnt").alias("session_cnt"),
            F.count("*").alias("player_cnt"),
        )
    )


def peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Return peak concurrent sessions per clock hour and the first timestamp at that peak.

    Sessions are split at hour boundaries, so each hour is an independent window partition with
    at most 3600 deltas to sum.
    """
    closed_at = F.try_add("session_end", F.lit(1))
    boundary_events = F.stack(F.lit(2), "since", F.lit(1), closed_at, F.lit(-1))
    deltas = (
        _split_sessions_by_period(sessions, HOUR)
        .select("period", boundary_events.alias("ts", "change"))
        .filter(period_index("ts", HOUR) == F.col("period"))
        .groupBy(period_start("period", HOUR).alias("hour_start"), "ts")
        .agg(F.sum("change").alias("change"))
    )
    open_session_cnt = F.sum("change").over(
        Window.partitionBy("hour_start").orderBy("ts")
    )
    return (
        deltas.withColumn("open", open_session_cnt)
        .groupBy("hour_start")
        .agg(
            F.max("open").alias("peak_sessions"),
            F.min_by("ts", F.struct(-F.col("open"), "ts")).alias("peak_ts"),
        )
    )


def session_gap_sweep(
    pings: DataFrame, gaps: Sequence[int] = (60, 120, 300, 900, 1800)
) -> DataFrame:
    """Compute session counts and duration statistics for each inactivity gap.

    Pings are read once: longer gaps merge the sessions built with the shortest gap. Percentiles are
    exact and come from a histogram with at most one row per gap and duration in seconds.
    """
    base_df = build_sessions(pings, min(gaps))
    per_gap = base_df.withColumn(
        "gap_seconds", F.explode(F.lit(list(gaps)).cast("array<long>"))
    )
    duration = F.col("duration")
    session_cnt = F.col("sessions")
    gap_window = Window.partitionBy("gap_seconds")
    histogram = (
        merge_spans(per_gap, "gap_seconds", keys=("user_id", "gap_seconds"))
        .groupBy("gap_seconds", "duration")
        .agg(F.count("*").alias("sessions"))
        .withColumn("up_to", F.sum(session_cnt).over(gap_window.orderBy(duration)))
        .withColumn("total", F.sum(session_cnt).over(gap_window))
    )

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("up_to") * 100 >= F.col("total") * percent, duration))

    return histogram.groupBy("gap_seconds").agg(
        F.sum(session_cnt).alias("session_cnt"),
        F.sum(F.when(duration == 0, session_cnt).otherwise(0)).alias("zero_length_cnt"),
        F.sum(duration * session_cnt).alias("total_playtime"),
        percentile(50).alias("median_duration"),
        percentile(95).alias("p95_duration"),
        F.max(duration).alias("max_duration"),
    )
