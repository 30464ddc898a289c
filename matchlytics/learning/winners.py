"""Win probability prediction for matches."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.dates import DAY, start_of_day_epoch
from matchlytics.graph.links import join_node_attribute
from matchlytics.learning.logistic import fit_probability
from matchlytics.operators.matches import MATCH_KEY, explode_matches_by_player
from matchlytics.schemas import LOSS, WIN

# Pseudo-count added to both wins and losses, which keeps players with few matches near average.
_PRIOR_RESULTS = 3


def predict_match_winner(
    matches: DataFrame, cutoff: dt.date, calibration_days: int = 7
) -> DataFrame:
    """Predict whether ``player_a`` wins each decisive match starting at or after the cutoff.

    A player's strength is their smoothed log-odds of winning before the cutoff, or 0 with no history.
    The mapping from strength difference to win probability is fit on the last ``calibration_days``
    before the cutoff, using strengths from before that window. There is no intercept because the
    order of the two player ids is arbitrary.
    """
    decisive_matches = matches.filter(F.col("outcome").isin(WIN, LOSS))
    cutoff_ts = start_of_day_epoch(cutoff)
    history = decisive_matches.filter(F.col("finish_time") < cutoff_ts)
    calibration_set = _compute_strength_diffs_after(
        history, cutoff_ts - calibration_days * DAY
    )
    probability = fit_probability(
        calibration_set, "a_won", {"lead": 1.0}, intercept=False
    )
    return _compute_strength_diffs_after(decisive_matches, cutoff_ts).select(
        *MATCH_KEY, "a_won", probability.alias("a_win_probability")
    )


def _compute_strength_diffs_after(
    decisive_matches: DataFrame, cutoff_ts: int
) -> DataFrame:
    """Return matches from ``cutoff_ts`` on, with ``player_a``'s strength ``lead`` as of the cutoff."""
    wins, losses = (
        F.count_if(F.col("outcome") == r) + _PRIOR_RESULTS for r in (WIN, LOSS)
    )
    strengths = (
        explode_matches_by_player(
            decisive_matches.filter(F.col("finish_time") < cutoff_ts)
        )
        .groupBy(F.col("user_id").alias("node"))
        .agg(F.log(wins / losses).alias("strength"))
    )
    upcoming = decisive_matches.filter(F.col("start_time") >= cutoff_ts)
    upcoming = join_node_attribute(upcoming, strengths, "strength", "left")
    return upcoming.fillna({"strength_a": 0.0, "strength_b": 0.0}).withColumns(
        {
            "lead": F.col("strength_a") - F.col("strength_b"),
            "a_won": F.col("outcome") == WIN,
        }
    )
