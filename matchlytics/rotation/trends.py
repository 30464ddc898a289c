"""Per-map time series. Window functions here operate on one row per map and date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlytics.functions.outcomes import safe_divide
from matchlytics.operators.catalog import map_names
from matchlytics.reports.maps import (
    attach_usernames,
    compute_daily_map_activity,
    build_map_days_with_leaders,
)
from matchlytics.sources.scratch import materialize


def fill_calendar(
    activity: DataFrame, maps: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """Return zero-filled ``match_cnt`` for every catalog map and date in the inclusive range."""
    date_ranges = map_names(maps).select(
        "map_id", start_date.alias("first"), end_date.alias("last")
    )
    return (
        date_ranges.select(
            "map_id", F.explode(F.sequence(F.unix_date("first"), F.unix_date("last")))
        )
        .select("map_id", F.date_from_unix_date("col").alias("date"))
        .join(
            activity.select("map_id", "date", "match_cnt"), ["map_id", "date"], "left"
        )
        .fillna({"match_cnt": 0})
    )


def map_trends(matches: DataFrame, maps: DataFrame) -> DataFrame:
    """Build a dense daily series per map with moving average, weekly change and daily share."""
    activity = materialize(compute_daily_map_activity(matches).drop("avg_playtime"))
    start_date, end_date = (
        activity.agg(agg_fn("date")).scalar() for agg_fn in (F.min, F.max)
    )
    count = F.col("match_cnt")
    map_window = Window.partitionBy("map_id").orderBy("date")
    return fill_calendar(activity, maps, start_date, end_date).withColumns(
        {
            "avg_7d": F.avg(count).over(map_window.rowsBetween(-6, Window.currentRow)),
            "week_change": count - F.lag(count, 7).over(map_window),
            "share": safe_divide(count, F.sum(count).over(Window.partitionBy("date"))),
        }
    )


def find_map_leader_streaks(matches: DataFrame, users: DataFrame) -> DataFrame:
    """Find streaks of consecutive active dates on which a map had the same best player to date."""
    map_window = Window.partitionBy("map_id").orderBy("date")
    leader_changed = ~F.col("user_id").eqNullSafe(F.lag("user_id").over(map_window))
    streaks = (
        build_map_days_with_leaders(matches)
        .withColumn("takes_over", leader_changed)
        .withColumn("reign_no", F.count_if("takes_over").over(map_window))
        .groupBy("map_id", "reign_no", "user_id")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("day_cnt"),
        )
    )
    return attach_usernames(streaks, users).select(
        "map_id",
        "reign_no",
        "user_id",
        "username",
        "first_date",
        "last_date",
        "day_cnt",
    )
