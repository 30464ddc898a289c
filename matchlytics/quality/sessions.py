"""Validation of gap-based sessions against device-reported states and matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.outcomes import safe_divide
from matchlytics.operators.sessions import (
    attach_sessions,
    merge_spans,
    build_ping_spans,
)
from matchlytics.schemas import ANDROID, IOS


def audit_session_states(pings: DataFrame) -> DataFrame:
    """Count total, mixed-OS and restarted sessions by OS and first and last reported state."""
    ping = F.struct("ts", "id", "state")
    spans = build_ping_spans(
        pings,
        extra=[
            F.min(ping).alias("first"),
            F.max(ping).alias("last"),
            F.count("*").alias("pings"),
            F.count_if(F.col("state") == "started").alias("started"),
            F.count_if(F.col("device_os") == IOS).alias("on_ios"),
        ],
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("pings", "started", "on_ios")]
    sessions = merge_spans(
        spans,
        extra=[F.min("first").alias("first"), F.max("last").alias("last"), *sum_exprs],
    )
    initial_start_count = (F.col("first.state") == "started").cast("int")
    return sessions.groupBy(
        "device_os",
        F.col("first.state").alias("first_state"),
        F.col("last.state").alias("last_state"),
    ).agg(
        F.count("*").alias("session_cnt"),
        F.sum("pings").alias("ping_cnt"),
        F.count_if((F.col("device_os") == ANDROID) & (F.col("on_ios") > 0)).alias(
            "mixed_os_cnt"
        ),
        F.count_if(F.col("started") > initial_start_count).alias("restarted_cnt"),
    )


def compute_session_coverage(user_matches: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count player matches per date that are within a session, only finish in one, or are outside.

    Matches outside sessions are included in overall profiles but not in per-OS profiles.
    """
    session_start = F.col("session_start")
    return (
        attach_sessions(user_matches, sessions, "finish_time", "left")
        .groupBy("date")
        .agg(
            F.count("*").alias("play_cnt"),
            F.count_if(session_start <= F.col("start_time")).alias("inside_cnt"),
            F.count_if(session_start > F.col("start_time")).alias("finish_only_cnt"),
            F.count_if(session_start.isNull()).alias("outside_cnt"),
        )
        .withColumn("outside_ratio", safe_divide("outside_cnt", "play_cnt"))
    )
