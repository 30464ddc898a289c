"""Jobs that train models on the tables in ``data_dir``. ``cutoff`` is a UTC date, YYYY-MM-DD."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from matchlytics.learning import churn, forecasts, recommendations, segments, winners
from matchlytics.plans.model import Model
from matchlytics.schemas import PING, REPORT_TYPES

DEFAULT_CUTOFF_DATE = "2026-04-06"


def predict_churn(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF_DATE
) -> DataFrame:
    """Predict each recently active player's churn probability for the week from the cutoff."""
    return churn.predict_churn(
        Model.load(spark, data_dir, PING).pings, date.fromisoformat(cutoff)
    )


def predict_match_winner(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF_DATE
) -> DataFrame:
    """Predict win probabilities for matches after the cutoff, to support fair matchmaking."""
    model = Model.load(spark, data_dir, *REPORT_TYPES).storing("matches")
    return winners.predict_match_winner(model.matches, date.fromisoformat(cutoff))


def segment_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into five segments by activity and performance."""
    model = Model.load(spark, data_dir, PING, *REPORT_TYPES)
    return segments.segment_players(model.sessions, model.user_matches)


def recommend_maps(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF_DATE
) -> DataFrame:
    """Recommend three maps per player that they had not played before the cutoff."""
    model = Model.load(spark, data_dir, *REPORT_TYPES)
    return recommendations.recommend_maps(
        model.user_matches, model.maps, date.fromisoformat(cutoff)
    )


def forecast_map_matches(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF_DATE
) -> DataFrame:
    """Return each map's forecast and actual daily match counts for the week from the cutoff."""
    model = Model.load(spark, data_dir, *REPORT_TYPES)
    return forecasts.forecast_map_matches(
        model.matches, model.maps, date.fromisoformat(cutoff)
    )
