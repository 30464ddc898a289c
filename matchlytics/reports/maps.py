"""Map statistics: daily activity, the best player to date and the seven-day chart."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlytics.functions.outcomes import match_count_aggregates, win_ratio
from matchlytics.operators.catalog import attach_map_names, resolve_map_name
from matchlytics.operators.matches import explode_matches_by_player
from matchlytics.operators.users import get_first_registrations
from matchlytics.plans.model import Model
from matchlytics.sources.scratch import materialize

MAP_DAY_COLUMNS = ("date", "avg_playtime", "best_player_username", "match_cnt")
CHART_ORDER = ("date", "map_name", "map_id")
CHART_DAYS = 7

DateArgument = dt.date | str | None


def compute_daily_map_activity(matches: DataFrame) -> DataFrame:
    """Compute the match count and mean duration per map and date."""
    return matches.groupBy("map_id", "date").agg(
        F.avg("duration").alias("avg_playtime"), F.count("*").alias("match_cnt")
    )


def compute_cumulative_win_ratios(user_matches: DataFrame) -> DataFrame:
    """Compute cumulative win ratios per map, player and date, valid until the next date played."""
    return accumulate_win_ratios(
        user_matches.groupBy("map_id", "user_id", "date").agg(*match_count_aggregates())
    )


def accumulate_win_ratios(daily_counts: DataFrame) -> DataFrame:
    """Compute cumulative win ratios from ``match_cnt`` and ``win_cnt`` per map, player and date."""
    history_window = Window.partitionBy("map_id", "user_id").orderBy("date")
    cumulative_window = history_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_counts.select(
        "map_id",
        "user_id",
        "date",
        F.lead("date").over(history_window).alias("valid_to"),
        F.sum("match_cnt").over(cumulative_window).alias("match_cnt"),
        F.sum("win_cnt").over(cumulative_window).alias("win_cnt"),
    ).withColumn("win_ratio", win_ratio())


def attach_best_player_to_date(
    daily_activity: DataFrame, cumulative_ratios: DataFrame
) -> DataFrame:
    """Add the ``user_id`` with the best cumulative win ratio per map and date; lowest id on ties.

    Inactive players stay eligible and ratios can decrease, so a running maximum would be wrong.
    Instead, keep the best player per validity interval and prune intervals outranked by a longer
    one with the same start. The candidate count is bounded by the date range, not the player count.
    """
    rank_key = F.struct((-F.col("win_ratio")).alias("rank"), "user_id")
    interval_window = Window.partitionBy("map_id", "since").orderBy(
        F.desc_nulls_first("valid_to")
    )
    candidates = (
        cumulative_ratios.groupBy("map_id", F.col("date").alias("since"), "valid_to")
        .agg(F.min(rank_key).alias("standing"))
        .withColumn("to_beat", F.min("standing").over(interval_window))
        .filter(F.col("standing") == F.col("to_beat"))
    )
    date, valid_to = F.col("date"), F.col("valid_to")
    return (
        daily_activity.join(candidates, "map_id")
        .filter((F.col("since") <= date) & (valid_to.isNull() | (date < valid_to)))
        .groupBy(*daily_activity.columns)
        .agg(F.min("standing")["user_id"].alias("user_id"))
    )


def build_map_days_with_leaders(matches: DataFrame) -> DataFrame:
    """Return daily map activity with the ``user_id`` of the best player to date."""
    cumulative_ratios = compute_cumulative_win_ratios(
        explode_matches_by_player(matches)
    )
    return attach_best_player_to_date(
        compute_daily_map_activity(matches), cumulative_ratios
    )


def attach_usernames(
    df: DataFrame, users: DataFrame, output_col: str = "username"
) -> DataFrame:
    """Add the username from each user's first registration, or null if unregistered."""
    usernames = get_first_registrations(users, "username").withColumnRenamed(
        "username", output_col
    )
    return df.join(usernames, "user_id", "left")


def map_stats(matches: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the match count, mean duration and best player to date per map and date played."""
    stats = attach_usernames(
        build_map_days_with_leaders(matches), users, "best_player_username"
    )
    return stats.select("map_id", *MAP_DAY_COLUMNS)


def query_map_stats(
    model: Model,
    map_name: str,
    date_from: DateArgument = None,
    date_to: DateArgument = None,
) -> DataFrame:
    """Return one map's daily statistics within an inclusive date range, newest first.

    Empty bounds are ignored. The best player reflects all history, including before ``date_from``.
    """
    start_date = _parse_date(date_from)
    end_date = _parse_date(date_to)
    predicate = F.col("map_id") == resolve_map_name(model.maps, map_name)
    if end_date:
        predicate &= F.col("date") <= end_date
    stats = map_stats(materialize(model.matches.filter(predicate)), model.users)
    if start_date:
        stats = stats.filter(F.col("date") >= start_date)
    return stats.select(*MAP_DAY_COLUMNS).orderBy(F.desc("date"))


def _parse_date(value: DateArgument) -> dt.date | None:
    if isinstance(value, str):
        return dt.date.fromisoformat(value) if value else None
    return value


def recent_map_counts(
    matches: DataFrame, maps: DataFrame, days: int = CHART_DAYS
) -> DataFrame:
    """Count matches per catalogued map and date over the last ``days`` days of the dataset."""
    activity = materialize(compute_daily_map_activity(matches).drop("avg_playtime"))
    latest_date = activity.agg(F.max("date")).scalar()
    recent_activity = activity.filter(F.datediff(latest_date, "date") < days)
    return attach_map_names(recent_activity, maps).select(
        "map_id", "map_name", "date", "match_cnt"
    )


def build_chart_records(counts: DataFrame) -> DataFrame:
    """Select the public columns of ``recent_map_counts``, sorted by date and map name."""
    return counts.orderBy(*CHART_ORDER).select("map_name", "date", "match_cnt")


def build_dense_map_series(counts: DataFrame) -> DataFrame:
    """Build a zero-filled series per map name over the dates present in ``recent_map_counts``.

    If several maps share a name, each date uses the count of the map with the lowest id.
    """
    dates = counts.agg(F.sort_array(F.collect_set("date"))).scalar()
    zero_fill_expr = "transform(dates, day -> coalesce(try_element_at(by_date, day), 0)) AS match_cnts"
    return (
        counts.groupBy("map_name", "date")
        .agg(F.min_by("match_cnt", "map_id").alias("match_cnt"))
        .groupBy("map_name")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("date", "match_cnt"))).alias(
                "by_date"
            )
        )
        .withColumn("dates", dates)
        .selectExpr("map_name", "dates", zero_fill_expr)
    )
