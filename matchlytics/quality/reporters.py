"""Audits of start/finish pairing and of consistency between both players' match reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlytics.functions.dates import (
    MINUTE,
    period_index,
    overlapping_periods,
    saturating_add_seconds,
)
from matchlytics.functions.outcomes import player_a_outcome, safe_divide
from matchlytics.operators.cleaning import flag_self_contained_reports, has_event_type
from matchlytics.operators.matches import SERIES_KEY, assign_match_numbers
from matchlytics.operators.repair import PLAYER_PAIR_KEY, normalize_player_pairs
from matchlytics.operators.timeline import Timeline
from matchlytics.schemas import FINISH, LOSS, START, WIN


def find_unpaired_reports(timeline: Timeline) -> DataFrame:
    """Return deduplicated start and finish events that belong to no match, with the ``reason``."""
    # Give each orphan finish a unique key, so no window partition has more than two rows.
    match_window = Window.partitionBy(
        *SERIES_KEY, F.coalesce("match_no", -F.col("finishes"))
    )
    reason = (
        F.when(F.col("map_id").isNull(), "no_map")
        .when(F.col("match_no").isNull(), "orphan_finish")
        .when(F.count("*").over(match_window) == 1, "unfinished_start")
    )
    return (
        assign_match_numbers(timeline)
        .select(
            "event_type", *SERIES_KEY, "ts", "outcome", "id", reason.alias("reason")
        )
        .filter(F.col("reason").isNotNull())
    )


def build_nearest_start_matches(
    timeline: Timeline, max_duration: int = 3600
) -> DataFrame:
    """Pair each start with the finish directly after it, if within ``max_duration`` seconds.

    ``in_model`` indicates whether FIFO pairing assigns the same finish time to that start.
    """
    is_finish, ts = F.col("is_finish"), F.col("ts")
    is_fifo_finish = is_finish & (F.col("match_no") == F.col("starts"))
    candidate_matches = (
        assign_match_numbers(timeline)
        .filter(F.col("map_id").isNotNull())
        .groupBy(*SERIES_KEY, "starts")
        .agg(
            F.max(F.when(~is_finish, ts)).alias("start_time"),
            F.min(F.when(is_finish, F.struct("ts", "id", "outcome"))).alias("finish"),
            F.max(F.when(is_fifo_finish, ts)).alias("model_finish_time"),
        )
    )
    return candidate_matches.filter(
        F.col("finish.ts") - F.col("start_time") <= max_duration
    ).select(
        *SERIES_KEY,
        "start_time",
        F.col("finish.ts").alias("finish_time"),
        "finish.outcome",
        F.col("finish.ts").eqNullSafe(F.col("model_finish_time")).alias("in_model"),
    )


def count_disputed_results(events: DataFrame, maps: DataFrame) -> DataFrame:
    """Count each player's self-contained finish reports as confirmed, disputed or one-sided."""
    finishes = flag_self_contained_reports(
        normalize_player_pairs(events.filter(has_event_type(FINISH))), maps
    ).filter("sound")
    # Each player pair and timestamp has at most three outcome variants per catalogued map.
    variants = finishes.groupBy(
        *PLAYER_PAIR_KEY, "ts", "map_id", player_a_outcome().alias("outcome")
    ).agg(
        F.count_if("by_a").alias("from_a"), F.count_if(~F.col("by_a")).alias("from_b")
    )
    pair_ts_window = Window.partitionBy(*PLAYER_PAIR_KEY, "ts")

    def build_player_result(
        player_col: str,
        own_count_col: str,
        opponent_count_col: str,
        winning_outcome: float,
    ) -> Column:
        status = (
            F.when(F.col(opponent_count_col) > 0, "confirmed")
            .when(F.max(opponent_count_col).over(pair_ts_window) > 0, "disputed")
            .otherwise("one_sided")
        )
        return F.struct(
            F.col(player_col).alias("user_id"),
            F.col(own_count_col).alias("reports"),
            status.alias("verdict"),
            (F.col("outcome") == winning_outcome).alias("won"),
        )

    def count_reports(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("reports")).otherwise(0))

    is_confirmed = F.col("verdict") == "confirmed"
    is_disputed = F.col("verdict") == "disputed"
    player_results = F.array(
        build_player_result("player_a", "from_a", "from_b", WIN),
        build_player_result("player_b", "from_b", "from_a", LOSS),
    )
    return (
        variants.select(player_results.alias("sides"))
        .select(F.inline("sides"))
        .filter(F.col("reports") > 0)
        .groupBy("user_id")
        .agg(
            F.sum("reports").alias("finish_cnt"),
            count_reports(is_confirmed).alias("confirmed_cnt"),
            count_reports(is_disputed).alias("disputed_cnt"),
            count_reports(~is_confirmed & ~is_disputed).alias("one_sided_cnt"),
            count_reports(is_disputed & F.col("won")).alias("disputed_win_cnt"),
            safe_divide(
                count_reports(is_disputed), count_reports(is_confirmed | is_disputed)
            ).alias("dispute_ratio"),
        )
    )


def estimate_reporter_clock_skew(events: DataFrame, tolerance: int = 5) -> DataFrame:
    """Estimate each player's clock skew from the nearest opponent start within ``tolerance`` seconds.

    The join key is the player pair and minute, so each key holds about a minute of distinct timestamps at most.
    """
    ts, start_count = F.col("ts"), F.col("starts")
    starts_per_second = (
        events.filter(has_event_type(START))
        .groupBy("user_id", "opponent_id", "ts")
        .agg(F.count("*").alias("starts"))
    )
    join_keys = ["user_id", "opponent_id", "minute"]
    minute_buckets = overlapping_periods(
        saturating_add_seconds(ts, -tolerance),
        saturating_add_seconds(ts, tolerance),
        MINUTE,
    )
    opponent_starts = (
        starts_per_second.select(
            F.col("opponent_id").alias("user_id"),
            F.col("user_id").alias("opponent_id"),
            F.explode(minute_buckets).alias("minute"),
            "ts",
        )
        .groupBy(*join_keys)
        .agg(F.collect_list("ts").alias("others"))
    )
    nearest_start = F.array_min(
        F.transform(
            "others",
            lambda opponent_ts: F.struct(
                F.abs(ts - opponent_ts).alias("distance"), opponent_ts.alias("at")
            ),
        )
    )
    return (
        starts_per_second.withColumn("minute", period_index(ts, MINUTE))
        .join(opponent_starts, join_keys)
        .withColumn("offset", ts - nearest_start["at"])
        .filter(F.abs("offset") <= tolerance)
        .groupBy("user_id")
        .agg(
            F.sum(start_count).alias("compared_cnt"),
            F.sum(F.when(F.col("offset") != 0, start_count).otherwise(0)).alias(
                "skewed_cnt"
            ),
            F.percentile("offset", 0.5, start_count).alias("median_offset"),
        )
    )
