"""Competition metrics, computed from the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from matchlytics.competition import ratings, records, sequences
from matchlytics.plans.model import Model
from matchlytics.schemas import REGISTRATION, REPORT_TYPES


def country_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players per country by win ratio, requiring at least ten matches."""
    model = Model.load(spark, data_dir, REGISTRATION, *REPORT_TYPES)
    return records.country_leaderboards(model.users, model.user_matches)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's record and share of each player's matches to find frequent opponents."""
    return records.head_to_head(Model.load(spark, data_dir, *REPORT_TYPES).matches)


def match_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate match metrics for every combination of country, OS and map, with subtotals."""
    model = Model.load(spark, data_dir)
    return records.match_cube(model.users, model.sessions, model.user_matches)


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's longest win and loss streaks and current win streak."""
    model = Model.load(spark, data_dir, *REPORT_TYPES).storing("matches")
    return sequences.win_streaks(model.user_matches)


def overlapping_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with concurrent matches, a sign of bots, sharing or incorrect pairings."""
    return sequences.overlapping_matches(
        Model.load(spark, data_dir, *REPORT_TYPES).user_matches
    )


def daily_skill_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily Elo ratings, which account for opponent strength, unlike win ratios."""
    return ratings.daily_skill_ratings(
        Model.load(spark, data_dir, *REPORT_TYPES).matches
    )
