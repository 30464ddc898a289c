"""Active players, retention and onboarding.

Pings are first deduplicated to one row per player and day or week, so each player's window
partition is bounded by the number of calendar periods.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlytics.functions.dates import HOUR, epoch_date, period_index, week_start
from matchlytics.functions.outcomes import safe_divide
from matchlytics.operators.users import get_first_registrations
from matchlytics.schemas import WIN
from matchlytics.sources.scratch import materialize

# Lookback window, in days, for each active-player metric.
AUDIENCE_PERIODS = {"daily_players": 1, "weekly_players": 7, "monthly_players": 28}


def active_days(pings: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` and ``date`` pairs in the pings."""
    return pings.select("user_id", epoch_date("ts").alias("date")).distinct()


def active_players(pings: DataFrame) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active player counts for each date with activity.

    On any date, a player is counted through their latest visit. Visits are aggregated by date and
    days until the next visit, which avoids exploding each player to 28 dates for a distinct count.
    """
    max_lookback = max(AUDIENCE_PERIODS.values())
    next_visit = F.lead("date").over(Window.partitionBy("user_id").orderBy("date"))
    visits = (
        active_days(pings)
        .withColumn(
            "stands_for", F.least(F.datediff(next_visit, "date"), F.lit(max_lookback))
        )
        .groupBy("date", "stands_for")
        .agg(F.count("*").alias("players"))
    )
    player_count_aggs = [
        F.sum(F.when(F.col("age") < days, F.col("players"))).alias(name)
        for name, days in AUDIENCE_PERIODS.items()
    ]
    return (
        visits.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("stands_for") - 1))
        )
        .groupBy(F.date_add("date", "age").alias("date"))
        .agg(*player_count_aggs)
        .filter(F.col("daily_players").isNotNull())
        .withColumn("stickiness", safe_divide("daily_players", "monthly_players"))
    )


def weekly_player_lifecycle(pings: DataFrame) -> DataFrame:
    """Count new, retained and returned players per week, and those lapsed since the prior week."""
    week = F.col("week_start")
    status = F.col("status")
    user_window = Window.partitionBy("user_id").orderBy("week_start")
    prev_active = F.lag(week).over(user_window)
    next_active = F.lead(week).over(user_window)
    next_week = F.date_add(week, 7)
    active_status = (
        F.when(prev_active.isNull(), "new")
        .when(prev_active == F.date_sub(week, 7), "retained")
        .otherwise("returned")
    )
    lapsed_status = F.when(~next_active.eqNullSafe(next_week), "lapsed")
    unpivoted_statuses = F.stack(F.lit(2), week, "arrival", next_week, "departure")
    weekly_counts = materialize(
        pings.select("user_id", week_start(epoch_date("ts")).alias("week_start"))
        .distinct()
        .select(week, active_status.alias("arrival"), lapsed_status.alias("departure"))
        .select(unpivoted_statuses.alias("week_start", "status"))
        .filter(status.isNotNull())
        .groupBy(week)
        .agg(
            F.count_if(status != "lapsed").alias("active_cnt"),
            *(
                F.count_if(status == name).alias(f"{name}_cnt")
                for name in ("new", "retained", "returned", "lapsed")
            ),
        )
    )
    # Drop the final week: it is past the end of the data, so every player appears to have lapsed.
    return weekly_counts.filter(week < weekly_counts.agg(F.max(week)).scalar())


def cohort_retention(
    users: DataFrame,
    pings: DataFrame,
    last_observed: dt.date,
    days: Sequence[int] = (1, 7, 14, 28),
) -> DataFrame:
    """Compute exact day-N retention per registration date and OS, for each N in ``days``."""
    retention_dates = (
        get_first_registrations(users, "registration_date", "device_os")
        .withColumn("day_no", F.explode(F.lit(list(days))))
        .withColumn("date", F.date_add("registration_date", "day_no"))
        .filter(F.col("date") <= last_observed)
    )
    return (
        retention_dates.join(
            active_days(pings).withColumn("seen", F.lit(True)),
            ["user_id", "date"],
            "left",
        )
        .groupBy(
            F.col("registration_date").alias("cohort_date"),
            "device_os",
            F.col("day_no").cast("long").alias("day_no"),
        )
        .agg(F.count("*").alias("cohort_size"), F.count("seen").alias("retained_cnt"))
        .withColumn("retention", safe_divide("retained_cnt", "cohort_size"))
    )


def onboarding_funnel(
    users: DataFrame, pings: DataFrame, user_matches: DataFrame
) -> DataFrame:
    """Count players per country at each ordered funnel step: registration, ping, match and win."""
    win_start_time = F.when(F.col("outcome") == WIN, F.col("start_time"))
    hourly_pings = _collect_event_times_by_hour(pings, "ts")
    hourly_matches = _collect_event_times_by_hour(
        user_matches, "start_time", F.max(win_start_time).alias("won")
    )

    players = get_first_registrations(users, "ts", "country").withColumnRenamed(
        "ts", "registered"
    )
    players = _add_funnel_steps(
        players, hourly_pings, _first_event_time_since("registered").alias("pinged")
    )
    players = _add_funnel_steps(
        players,
        hourly_matches,
        _first_event_time_since("pinged").alias("played"),
        (F.max("won") >= F.col("pinged")).alias("won"),
    )
    return players.groupBy("country").agg(
        *(
            F.count(step).alias(f"{step}_cnt")
            for step in ("registered", "pinged", "played")
        ),
        F.count_if("won").alias("won_cnt"),
        F.avg(F.col("played") - F.col("registered")).alias("avg_seconds_to_match"),
    )


def _collect_event_times_by_hour(
    events: DataFrame, ts_col: str, *extra_aggs: Column
) -> DataFrame:
    """Collect distinct timestamps (at most 3600) per player and hour to limit join skew."""
    grouped = events.groupBy("user_id", period_index(ts_col, HOUR))
    return grouped.agg(F.collect_set(ts_col).alias("seconds"), *extra_aggs)


def _first_event_time_since(step_col: str) -> Column:
    return F.min(F.array_min(F.filter("seconds", lambda ts: ts >= F.col(step_col))))


def _add_funnel_steps(
    players: DataFrame, hourly_events: DataFrame, *steps: Column
) -> DataFrame:
    return (
        players.join(hourly_events, "user_id", "left")
        .groupBy(*players.columns)
        .agg(*steps)
    )
