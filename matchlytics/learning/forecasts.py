"""Daily match count forecasts per map."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.dates import DAY, start_of_day_epoch
from matchlytics.functions.outcomes import safe_divide
from matchlytics.reports.maps import compute_daily_map_activity
from matchlytics.rotation.trends import fill_calendar
from matchlytics.sources.scratch import materialize


def forecast_map_matches(
    matches: DataFrame,
    maps: DataFrame,
    cutoff: dt.date,
    days: int = 7,
    decay: float = 0.35,
) -> DataFrame:
    """Return ``forecast_cnt`` and the actual ``match_cnt`` per catalog map and day from the cutoff.

    The forecast is the map's weekly level times the day-of-week share. The level is an exponentially
    weighted average over all history, with each week weighted ``decay`` times the following one.
    Weeks with no matches on any map are excluded. Day-of-week shares are pooled across maps because
    per-map shares are mostly noise.
    """
    activity = materialize(compute_daily_map_activity(matches).drop("avg_playtime"))
    days_ago = start_of_day_epoch(cutoff) // DAY - F.unix_date("date").cast("long")
    history = activity.filter(days_ago > 0).withColumns(
        {
            "weight": F.pow(decay, F.floor((days_ago - 1) / 7)),
            "weekday": F.weekday("date"),
        }
    )
    total_weight = history.agg(F.sum_distinct("weight")).scalar()
    total_matches = history.agg(F.sum("match_cnt")).scalar()
    levels = history.groupBy("map_id").agg(
        F.expr("sum(match_cnt * weight) AS weighted_cnt")
    )
    weekday_counts = history.groupBy("weekday").agg(
        F.sum("match_cnt").alias("weekday_cnt")
    )

    forecast = safe_divide("weighted_cnt", total_weight) * safe_divide(
        "weekday_cnt", total_matches
    )
    actuals = fill_calendar(
        activity, maps, F.lit(cutoff), F.lit(cutoff + dt.timedelta(days=days - 1))
    )
    return (
        actuals.join(levels, "map_id", "left")
        .join(weekday_counts, F.weekday("date") == F.col("weekday"), "left")
        .select(
            *actuals.columns,
            F.round(F.coalesce(forecast, F.lit(0.0)), 6).alias("forecast_cnt")
        )
    )
