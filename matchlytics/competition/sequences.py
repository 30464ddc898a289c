"""Streak and overlap detection in each player's match history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.operators.matches import PLAY_ORDER
from matchlytics.operators.timeline import Timeline
from matchlytics.schemas import LOSS, WIN
from matchlytics.sources.scratch import materialize


def win_streaks(user_matches: DataFrame) -> DataFrame:
    """Compute each player's longest win and loss streaks and current win streak.

    Uses gaps and islands: wins in a streak share the same running count of non-wins, which is the
    streak key. ``user_matches`` is scanned more than once, so derive it from a materialized table.
    """
    won, lost = (F.col("outcome").eqNullSafe(outcome) for outcome in (WIN, LOSS))
    streaks = (
        Timeline.of(user_matches, ["user_id"], PLAY_ORDER)
        .running_totals(not_won=(~won).cast("long"), not_lost=(~lost).cast("long"))
        .rows.withColumn(
            "run", F.when(won, F.col("not_won")).when(lost, F.col("not_lost"))
        )
        .groupBy("user_id", "outcome", "run")
        .agg(F.count("*").alias("length"))
    )

    def length_if(condition: Column) -> Column:
        return F.when(condition, F.col("length")).otherwise(0)

    streak_id = F.when(won, F.col("run"))
    is_ongoing = F.max(streak_id) == F.sum(length_if(~won))
    return streaks.groupBy("user_id").agg(
        F.sum("length").alias("match_cnt"),
        F.max(length_if(won)).alias("longest_win_streak"),
        F.max(length_if(lost)).alias("longest_loss_streak"),
        F.when(is_ongoing, F.max_by("length", streak_id))
        .otherwise(0)
        .alias("current_win_streak"),
    )


def overlapping_matches(user_matches: DataFrame) -> DataFrame:
    """Return overlap count, peak concurrency and overlap time for players with concurrent matches.

    Avoids pairwise comparison of matches. A single sweep-line pass over each player's start and
    finish timestamps gives the number of active matches between consecutive boundaries.
    """
    ts = F.col("ts")
    starts = F.col("starts")
    ends = F.col("ends")
    boundaries = (
        user_matches.filter(F.col("finish_time") > F.col("start_time"))
        .select(
            "user_id",
            F.posexplode(F.array("start_time", "finish_time")).alias("is_end", "ts"),
        )
        .groupBy("user_id", "ts")
        .agg(F.sum(1 - F.col("is_end")).alias("starts"), F.sum("is_end").alias("ends"))
    )
    sweep = (
        Timeline.of(materialize(boundaries), ["user_id"], ["ts"])
        .running_totals(running=starts - ends)
        .previous("ts", "starts")
    )
    prev_active_cnt = F.col("running") - starts + ends
    has_no_overlap = (
        (prev_active_cnt == 1) & (F.col("previous.starts") == 1) & (ends == 1)
    )
    return (
        sweep.rows.groupBy("user_id")
        .agg(
            F.sum(starts).alias("match_cnt"),
            (F.sum(starts) - F.count_if(has_no_overlap)).alias("overlapping_cnt"),
            F.max("running").alias("max_parallel"),
            F.sum(F.when(prev_active_cnt > 1, ts - F.col("previous.ts"))).alias(
                "overlap_seconds"
            ),
        )
        .filter(F.col("max_parallel") > 1)
    )
