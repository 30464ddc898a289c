"""Churn prediction for recently active players."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.dates import DAY, start_of_day_epoch, period_index
from matchlytics.learning.logistic import fit_probability
from matchlytics.sources.scratch import materialize

_PRIOR_WEIGHTS = {
    "absence": 1.0,
    "recent_days": -1.0,
    "latest_days": 0.0,
    "recent_pings": 0.0,
    "tenure": 0.0,
}


def predict_churn(
    pings: DataFrame,
    cutoff: dt.date,
    lookback: int = 14,
    horizon: int = 7,
    num_training_cutoffs: int = 2,
) -> DataFrame:
    """Predict churn probability for players active in the ``lookback`` days before the cutoff.

    Churn means no activity for ``horizon`` days. The model trains on earlier cutoffs, one horizon
    apart, whose label windows all precede ``cutoff``. ``churned`` is the actual outcome.
    """
    cutoff_ts = start_of_day_epoch(cutoff)
    cutoffs = [cutoff_ts - i * horizon * DAY for i in range(num_training_cutoffs + 1)]
    examples = materialize(_build_labeled_examples(pings, cutoffs, lookback, horizon))
    probability = fit_probability(
        examples.filter(F.col("cut") < cutoff_ts), "churned", _PRIOR_WEIGHTS
    )
    return examples.filter(F.col("cut") == cutoff_ts).select(
        "user_id", "churned", probability.alias("churn_probability")
    )


def _build_labeled_examples(
    pings: DataFrame, cutoffs: list[int], lookback: int, horizon: int
) -> DataFrame:
    """Build pre-cutoff features and a post-cutoff label per cutoff and recently active player."""
    daily_activity = pings.groupBy("user_id", period_index("ts", DAY).alias("day")).agg(
        F.count("*").alias("pings"), F.max("ts").alias("last_ts")
    )
    days_ago = period_index("cut", DAY) - F.col("day")
    in_lookback = days_ago.between(1, lookback)
    features = {
        "absence": F.min(F.when(in_lookback, F.col("cut") - F.col("last_ts"))) / DAY,
        "recent_days": F.count_if(in_lookback),
        "latest_days": F.count_if(days_ago.between(1, horizon)),
        "recent_pings": F.sum(F.when(in_lookback, F.col("pings"))),
        "tenure": F.max(days_ago),
    }
    return (
        daily_activity.withColumn("cut", F.explode(F.lit(cutoffs)))
        .groupBy("user_id", "cut")
        .agg(
            *(F.log1p(feature).alias(name) for name, feature in features.items()),
            (F.count_if(days_ago.between(1 - horizon, 0)) == 0).alias("churned"),
        )
        .filter(F.col("recent_days") > 0)
    )
