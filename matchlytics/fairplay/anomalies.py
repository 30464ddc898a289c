"""Anomaly scoring of players by how far their behaviour deviates from the population.

Every signal is a rate: ``hits`` out of ``trials``. Rates are standardized using both between-player
variance and sampling variance, so small samples such as three wins out of three are not flagged.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.outcomes import match_count_aggregates, safe_divide
from matchlytics.operators.sessions import SESSION_GAP, get_distinct_ping_times
from matchlytics.operators.timeline import Timeline
from matchlytics.plans.model import Model
from matchlytics.quality.reporters import count_disputed_results
from matchlytics.sources.scratch import COMPACT_CODEC, materialize

SIGNALS = ("steady_pings", "parallel_matches", "disputed_wins", "wins")


def detect_anomalous_players(model: Model, threshold: float = 4.0) -> DataFrame:
    """Return each player's signal rates, ``anomaly_score`` and top contributor, ``main_signal``.

    The score is the Euclidean norm of the per-signal z-scores, with negative z-scores clipped to 0.
    Players scoring above ``threshold`` are ``flagged``.
    """
    rates = materialize(_compute_signal_rates(model))
    signal, excess = F.col("signal"), F.col("excess")
    score = F.round(F.sqrt(F.sum(excess * excess)), 6)
    return (
        rates.withColumn("excess", F.greatest(_rate_z_score(rates), F.lit(0.0)))
        .groupBy("user_id")
        .agg(
            *(
                F.max(F.when(signal == name, safe_divide("hits", "trials"))).alias(
                    f"{name}_ratio"
                )
                for name in SIGNALS
            ),
            score.alias("anomaly_score"),
            F.when(score > 0, F.max(F.struct(excess, signal))["signal"]).alias(
                "main_signal"
            ),
            (score > threshold).alias("flagged"),
        )
    )


def _compute_signal_rates(model: Model) -> DataFrame:
    match_counts = model.user_matches.groupBy("user_id").agg(*match_count_aggregates())
    disputes = count_disputed_results(model.reports, model.maps)
    signal_counts = (
        _count_regular_ping_intervals(model.pings),
        _count_concurrent_matches(model.user_matches),
        disputes.select("user_id", "disputed_win_cnt", "finish_cnt"),
        match_counts.select("user_id", "win_cnt", "match_cnt"),
    )
    labelled_counts = (
        df.toDF("user_id", "hits", "trials").withColumn("signal", F.lit(name))
        for name, df in zip(SIGNALS, signal_counts)
    )
    return reduce(DataFrame.unionByName, labelled_counts)


def _count_regular_ping_intervals(pings: DataFrame) -> DataFrame:
    """Count, per player, how often two consecutive ping intervals within a session are equal.

    Real networks jitter by a second or so, and scripts do not.
    """
    ping_times = materialize(get_distinct_ping_times(pings), codec=COMPACT_CODEC)
    lagged = (
        Timeline.of(ping_times, ["user_id"], ["ts"])
        .previous("ts")
        .previous("ts", "previous")
    )
    previous_gap = F.try_subtract("previous.ts", "previous.previous.ts")
    current_gap = F.try_subtract("ts", "previous.ts")
    return (
        lagged.rows.filter((previous_gap <= SESSION_GAP) & (current_gap <= SESSION_GAP))
        .groupBy("user_id")
        .agg(F.count_if(previous_gap == current_gap), F.count("*"))
    )


def _count_concurrent_matches(user_matches: DataFrame) -> DataFrame:
    """Count each player's matches that overlap the previous one and have a different opponent.

    An abandoned start paired with a much later finish overlaps every match in between, so comparing
    only with the previous match counts it once. Overlapping matches against the same opponent are
    usually duplicates caused by clock skew.
    """
    order = ("start_time", "finish_time", "opponent_id", "map_id")
    lagged = Timeline.of(user_matches, ["user_id"], order).previous(
        "finish_time", "opponent_id"
    )
    concurrent = F.expr(
        "start_time < previous.finish_time AND opponent_id != previous.opponent_id"
    )
    return lagged.rows.groupBy("user_id").agg(F.count_if(concurrent), F.count("*"))


def _rate_z_score(rates: DataFrame) -> Column:
    """Return the z-score of each rate relative to the weighted mean for its signal.

    After the arcsine transform, sampling variance is 1 / trials regardless of the rate. Subtracting
    it from the observed variance estimates the true between-player variance.
    """
    # Apply a continuity correction of half a hit so that small, perfect samples are not overrated.
    arcsine = F.expr("2 * asin(sqrt(greatest(hits - 0.5D, 0) / trials))")
    sampling_var = 1 / F.col("trials")
    # Weight by sample size, capped so that no single account dominates the baseline.
    weight = F.least("trials", F.lit(50))

    def mean(value: Column) -> Column:
        return F.sum(value * weight) / F.sum(weight)

    player_var = F.greatest(
        mean(arcsine * arcsine) - mean(arcsine) ** 2 - mean(sampling_var), F.lit(0.01)
    )
    baselines = (
        rates.groupBy("signal")
        .agg(F.round(mean(arcsine), 6), F.round(player_var, 6))
        .collect()
    )
    z_scores = [
        F.when(
            F.col("signal") == name,
            (arcsine - signal_mean) / F.sqrt(signal_var + sampling_var),
        )
        for name, signal_mean, signal_var in baselines
    ]
    return F.coalesce(*z_scores, F.lit(0.0))
