"""Map rotation queries over the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from matchlytics.plans.model import Model
from matchlytics.rotation import choices, trends
from matchlytics.schemas import PING, REGISTRATION, REPORT_TYPES


def map_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each map's full daily time series with moving average and share of matches."""
    model = Model.load(spark, data_dir, *REPORT_TYPES)
    return trends.map_trends(model.matches, model.maps)


def map_leader_reigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each map's leaders with the first and last date of each streak."""
    model = Model.load(spark, data_dir, REGISTRATION, *REPORT_TYPES).storing("matches")
    return trends.find_map_leader_streaks(model.matches, model.users)


def quit_after_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session quit rates by map, OS and match result."""
    model = Model.load(spark, data_dir, PING, *REPORT_TYPES)
    return choices.compute_quit_rates(model.session_matches)


def map_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count map-to-map transitions within player sessions."""
    model = Model.load(spark, data_dir, PING, *REPORT_TYPES)
    return choices.map_transitions(model.session_matches)


def frequent_map_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of maps that players often play on the same day."""
    return choices.find_frequent_map_sets(
        Model.load(spark, data_dir, *REPORT_TYPES).user_matches
    )
