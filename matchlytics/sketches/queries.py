"""Approximate queries over the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from matchlytics.plans.model import Model
from matchlytics.schemas import PING, REGISTRATION, REPORT_TYPES
from matchlytics.sketches import audiences, frequencies
from matchlytics.sources.tables import Tables


def approx_active_players(
    spark: SparkSession, data_dir: str, sketch_dir: str | None = None
) -> DataFrame:
    """Estimate daily, 7-day and 28-day active players by country from stored daily sketches.

    Sketches are written to ``sketch_dir``, or to scratch space if it is not set.
    """
    model = Model.load(spark, data_dir, REGISTRATION, PING)
    sketches = audiences.daily_player_sketches(model.pings, model.users)
    stored = Tables.or_scratch(spark, sketch_dir).replace(
        "daily_player_sketches", sketches
    )
    return audiences.approx_active_players(stored)


def approx_map_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the player overlap for each pair of maps."""
    model = Model.load(spark, data_dir, *REPORT_TYPES)
    return audiences.approx_map_audience_overlap(model.user_matches)


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate match duration percentiles per map and week, since long outliers skew the mean."""
    model = Model.load(spark, data_dir, *REPORT_TYPES)
    return frequencies.approx_duration_percentiles(model.matches)


def approx_heavy_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which users account for at least 0.1% of raw events."""
    return frequencies.approx_heavy_reporters(
        Tables(spark, data_dir).read("raw_events")
    )
