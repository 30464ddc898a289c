"""Match reconstruction from start and finish reports, per player pair and map."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.dates import epoch_date
from matchlytics.operators.cleaning import has_event_type
from matchlytics.operators.repair import (
    PLAYER_PAIR_KEY,
    collapse_reports,
    drop_resends,
    normalize_player_pairs,
)
from matchlytics.operators.skew import build_skew_condition
from matchlytics.operators.timeline import Timeline
from matchlytics.schemas import DRAW, FINISH, LOSS, WIN

SERIES_KEY = (*PLAYER_PAIR_KEY, "map_id")
MATCH_KEY = (*SERIES_KEY, "start_time")
# Sort order for a player's matches.
PLAY_ORDER = ("finish_time", "start_time", "opponent_id", "map_id")


def build_report_timeline(
    events: DataFrame, maps: DataFrame, previous_df: DataFrame | None = None
) -> Timeline:
    """Build a timeline of collapsed reports per player pair and map from materialized ``events``.

    Non-skewed pairs are shuffled once: repair, merging and pairing all reuse that partitioning.
    Skewed pairs have their resends deduplicated first, then are repaired per second and sliced.
    ``previous_df`` is a materialized table of additional reports that are already collapsed.
    """
    reports_df = normalize_player_pairs(events)
    pairs_df = (
        reports_df
        if previous_df is None
        else reports_df.select(*PLAYER_PAIR_KEY).union(
            previous_df.select(*PLAYER_PAIR_KEY)
        )
    )

    def collapse_subset(
        condition: Column, preprocess: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        collapsed_df = collapse_reports(preprocess(reports_df.filter(condition)), maps)
        if previous_df is not None:
            collapsed_df = collapsed_df.unionByName(
                previous_df.filter(condition), allowMissingColumns=True
            )
        return collapsed_df.withColumn("is_finish", has_event_type(FINISH))

    is_skewed = build_skew_condition(pairs_df, PLAYER_PAIR_KEY)
    return Timeline.from_parts(
        collapse_subset(
            F.lit(True) if is_skewed is None else ~is_skewed,
            lambda df: df.repartition(*PLAYER_PAIR_KEY),
        ),
        None if is_skewed is None else collapse_subset(is_skewed, drop_resends),
        keys=SERIES_KEY,
        order=("ts", "is_finish", "id", "outcome"),
    )


def assign_match_numbers(timeline: Timeline) -> DataFrame:
    """Add running counts of ``starts`` and ``finishes``, and each report's ``match_no``.

    The n-th start and n-th valid finish of a series get match number n. A finish is valid unless
    finishes outnumber starts at that point. Rejected finishes remain in the running count, so one
    orphan also invalidates later finishes until an extra start offsets it.
    """
    is_valid_finish = "is_finish AND finishes <= starts"
    with_counts = timeline.running_totals(
        starts=F.expr("bigint(NOT is_finish)"), finishes=F.expr("bigint(is_finish)")
    ).running_totals(survivors=F.expr(f"bigint({is_valid_finish})"))
    return with_counts.rows.selectExpr(
        "* EXCEPT (survivors)",
        f"CASE WHEN NOT is_finish THEN starts WHEN {is_valid_finish} THEN survivors END AS match_no",
    )


def drop_orphans(numbered_df: DataFrame) -> DataFrame:
    """Drop orphan finishes and reports without a map, since neither can be part of a match."""
    return numbered_df.filter("map_id IS NOT NULL AND match_no IS NOT NULL")


def pair_reports(timeline: Timeline) -> DataFrame:
    """Pair starts with finishes in FIFO order, with no time limit.

    An abandoned start is therefore paired with the next finish. An unmatched start has a null
    ``finish_time``, and an orphan finish has a null ``start_time``.
    """
    return (
        assign_match_numbers(timeline)
        .filter("map_id IS NOT NULL")
        .groupBy(*SERIES_KEY, F.expr("coalesce(match_no, -finishes) AS pairing"))
        .agg(
            F.expr("max(if(is_finish, NULL, ts)) AS start_time"),
            F.expr("max(if(is_finish, ts, NULL)) AS finish_time"),
            F.expr("max(outcome) AS outcome"),
        )
        .drop("pairing")
    )


def completed_matches(pairings: DataFrame) -> DataFrame:
    """Keep pairings with both a start and a finish, adding the finish ``date`` and ``duration``."""
    completed_df = pairings.filter("start_time IS NOT NULL AND finish_time IS NOT NULL")
    return completed_df.withColumns(
        {"date": epoch_date("finish_time"), "duration": match_duration()}
    )


def build_matches(events: DataFrame, maps: DataFrame) -> DataFrame:
    """Build matches from a materialized table of validated or clean events."""
    return completed_matches(pair_reports(build_report_timeline(events, maps)))


def match_duration() -> Column:
    """Return the match duration in seconds, or null on 64-bit overflow."""
    return F.try_subtract("finish_time", "start_time")


def explode_matches_by_player(matches: DataFrame) -> DataFrame:
    """Explode each match into one row per player, in a single scan.

    Any outcome other than a win or loss for ``player_a`` is a draw for ``player_b``.
    """
    player_b_outcome = f"if(outcome IN ({WIN}, {LOSS}), 1 - outcome, {DRAW})"
    stack_expr = (
        f"stack(2, player_a, player_b, outcome, player_b, player_a, {player_b_outcome})"
    )
    shared_columns = ("map_id", "start_time", "finish_time")
    exploded_df = matches.selectExpr(
        f"{stack_expr} AS (user_id, opponent_id, outcome)", *shared_columns, "date"
    )
    return exploded_df.selectExpr(
        "user_id", "opponent_id", *shared_columns, "outcome", "date"
    )
