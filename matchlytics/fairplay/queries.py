"""Entry points that run the fair-play checks on the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from matchlytics.fairplay import anomalies, rings
from matchlytics.plans.model import Model
from matchlytics.schemas import PING, REPORT_TYPES


def detect_anomalous_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score players by ping regularity, concurrent matches, disputed results and win ratio."""
    model = Model.load(spark, data_dir, PING, *REPORT_TYPES).storing("matches")
    return anomalies.detect_anomalous_players(model)


def detect_win_trading_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts that inflate a player's win ratio with quick, one-sided matches."""
    model = Model.load(spark, data_dir, *REPORT_TYPES).storing("matches")
    return rings.detect_win_trading_rings(model.matches)
