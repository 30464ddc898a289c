"""Engagement metrics, computed from the tables in ``data_dir``."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from matchlytics.engagement import activity, playtime, profiles
from matchlytics.plans.model import Model
from matchlytics.schemas import PING, REGISTRATION


def active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active player counts."""
    return activity.active_players(Model.load(spark, data_dir, PING).pings)


def weekly_player_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returned and lapsed players per week."""
    return activity.weekly_player_lifecycle(Model.load(spark, data_dir, PING).pings)


def cohort_retention(
    spark: SparkSession, data_dir: str, last_observed: str = "2026-04-12"
) -> DataFrame:
    """Compute day 1, 7, 14 and 28 retention per registration cohort and operating system."""
    model = Model.load(spark, data_dir, REGISTRATION, PING)
    return activity.cohort_retention(
        model.users, model.pings, dt.date.fromisoformat(last_observed)
    )


def onboarding_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel from registration to first ping, first match and first win, by country."""
    model = Model.load(spark, data_dir)
    return activity.onboarding_funnel(model.users, model.pings, model.user_matches)


def daily_playtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate playtime by day, country and operating system."""
    model = Model.load(spark, data_dir, REGISTRATION, PING)
    return playtime.daily_playtime(model.sessions, model.users)


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent sessions per hour, for capacity planning."""
    return playtime.peak_concurrent_sessions(Model.load(spark, data_dir, PING).sessions)


def session_gap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session counts and durations for five inactivity gaps to assess the 120s timeout."""
    return playtime.session_gap_sweep(Model.load(spark, data_dir, PING).pings)


def player_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each player's name, country and operating system."""
    model = Model.load(spark, data_dir, REGISTRATION).storing("users")
    return profiles.player_profile_history(model.users)
