"""Detection of win trading between accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.outcomes import (
    match_count_aggregates,
    safe_divide,
    win_ratio,
)
from matchlytics.graph.components import opponent_components
from matchlytics.operators.matches import explode_matches_by_player
from matchlytics.operators.repair import PLAYER_PAIR_KEY
from matchlytics.schemas import LOSS, WIN
from matchlytics.sources.scratch import materialize


def find_win_trading_pairs(
    matches: DataFrame,
    max_duration_ratio: float = 1 / 3,
    min_wins: int = 2,
    min_win_share: float = 0.9,
) -> DataFrame:
    """Find pairs in which one player repeatedly loses quick matches to the other.

    A quick match lasts at most ``max_duration_ratio`` times the median. A pair qualifies if at
    least half of its matches are quick and one player won at least ``min_wins`` and
    ``min_win_share`` of those. ``a_wins`` and ``b_wins`` count quick wins, and ``match_cnt`` is
    their sum.
    """
    median_duration = matches.agg(F.percentile_approx("duration", 0.5)).scalar()
    is_quick = F.col("duration").between(1, median_duration * max_duration_ratio)
    a_wins, b_wins = (
        F.count_if(F.col("quick") & (F.col("outcome") == r)) for r in (WIN, LOSS)
    )
    top_wins = F.greatest("a_wins", "b_wins")
    total_wins = F.col("match_cnt")
    return (
        matches.withColumn("quick", is_quick)
        .groupBy(*PLAYER_PAIR_KEY)
        .agg(
            a_wins.alias("a_wins"),
            b_wins.alias("b_wins"),
            F.count("*").alias("meetings"),
        )
        .withColumn("match_cnt", F.col("a_wins") + F.col("b_wins"))
        .filter(
            (top_wins >= min_wins)
            & (top_wins >= min_win_share * total_wins)
            & (2 * total_wins >= F.col("meetings"))
        )
        .drop("meetings")
    )


def detect_win_trading_rings(
    matches: DataFrame, min_traded_matches: int = 4
) -> DataFrame:
    """Return one row per member of each win-trading ring.

    A ring is a connected component of win-trading pairs totalling at least ``min_traded_matches``.
    A ``beneficiary`` received more traded wins than they gave; the others are ``feeder`` accounts.
    ``honest_win_ratio`` excludes traded matches and is null if no other matches remain.
    """
    edges = materialize(find_win_trading_pairs(matches))
    unpivoted = F.stack(
        F.lit(2), "player_a", "a_wins", "b_wins", "player_b", "b_wins", "a_wins"
    )
    trade_counts = (
        edges.select(unpivoted.alias("user_id", "received", "given"))
        .groupBy("user_id")
        .agg(
            F.sum("received").alias("wins_received"), F.sum("given").alias("wins_given")
        )
    )
    match_counts = (
        explode_matches_by_player(matches)
        .groupBy("user_id")
        .agg(*match_count_aggregates())
    )
    rings = opponent_components(edges).toDF(
        "user_id", "ring_id", "ring_size", "ring_traded_cnt"
    )
    received = F.col("wins_received")
    given = F.col("wins_given")
    honest_ratio = safe_divide(
        F.col("win_cnt") - received, F.col("match_cnt") - received - given
    )
    return (
        rings.filter(F.col("ring_traded_cnt") >= min_traded_matches)
        .join(trade_counts, "user_id")
        .join(match_counts, "user_id")
        .select(
            "ring_id",
            "ring_size",
            "ring_traded_cnt",
            "user_id",
            F.when(received > given, "beneficiary").otherwise("feeder").alias("role"),
            received,
            given,
            "match_cnt",
            win_ratio().alias("win_ratio"),
            honest_ratio.alias("honest_win_ratio"),
        )
    )
