"""Player profiles: playtime, win ratios, favourite map and matches per session."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlytics.functions.outcomes import (
    match_count_aggregates,
    safe_divide,
    win_ratio,
)
from matchlytics.functions.text import parse_items
from matchlytics.operators.catalog import attach_map_names
from matchlytics.operators.sessions import attach_sessions
from matchlytics.operators.skew import broadcast_if_small, lookup
from matchlytics.operators.timeline import add_global_running_total
from matchlytics.operators.users import get_first_registrations
from matchlytics.plans.model import Model
from matchlytics.session import run_concurrently
from matchlytics.sources.scratch import materialize

PROFILE_COLUMNS = (
    "username",
    "country",
    "fav_map",
    "fav_map_win_ratio",
    "total_playtime",
    "total_win_ratio",
    "avg_matches_per_session",
    "registration_date",
)

ListArgument = str | Iterable[str] | None


def map_tallies(user_matches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``match_cnt`` and ``win_cnt`` grouped by ``keys`` and map."""
    return user_matches.groupBy(*keys, "map_id").agg(*match_count_aggregates())


def compute_match_totals(user_matches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the match count, win ratio and favourite map grouped by ``keys``.

    The favourite is the map with the best win ratio, not the most played; the lowest id wins ties.
    """
    return _aggregate_match_counts(map_tallies(user_matches, keys), keys)


def _aggregate_match_counts(map_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    fav_map_expr = (
        "min(struct(-win_cnt / match_cnt, map_id, win_cnt / match_cnt AS win_ratio))"
    )
    return map_counts.groupBy(*keys).agg(
        F.expr("sum(match_cnt) AS match_cnt"),
        F.expr("sum(win_cnt) / sum(match_cnt) AS total_win_ratio"),
        F.expr(f"{fav_map_expr}.map_id AS map_id"),
        F.expr(f"{fav_map_expr}.win_ratio AS fav_map_win_ratio"),
    )


def session_totals(sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the session count and total duration grouped by ``keys``."""
    return sessions.groupBy(*keys).agg(
        F.expr("count(*) AS session_cnt"), F.expr("sum(duration) AS total_playtime")
    )


def user_stats_all(
    users: DataFrame, sessions: DataFrame, user_matches: DataFrame, maps: DataFrame
) -> DataFrame:
    """Build one profile per distinct registered combination of user id, username and country.

    Matches outside sessions are included. ``avg_matches_per_session`` counts every match once per
    registration, so it doubles for a player who registered twice.
    """
    keys = ["user_id"]
    map_counts = map_tallies(user_matches, keys)
    return build_profiles_from_totals(
        users, session_totals(sessions, keys), map_counts, maps
    )


def build_profiles_from_totals(
    users: DataFrame, session_stats: DataFrame, map_counts: DataFrame, maps: DataFrame
) -> DataFrame:
    """Build ``user_stats_all`` from pre-aggregated ``session_totals`` and ``map_tallies``."""
    profiles = users.groupBy("user_id", "username", "country").agg(
        F.min("registration_date").alias("registration_date")
    )
    totals = (
        users.groupBy("user_id")
        .agg(F.count("*").alias("registration_cnt"))
        .join(session_stats, "user_id", "left")
        .join(_aggregate_match_counts(map_counts, ["user_id"]), "user_id", "left")
        .fillna({"match_cnt": 0, "total_win_ratio": 0.0})
        .withColumn("match_cnt", F.col("match_cnt") * F.col("registration_cnt"))
    )
    return _finalize_profiles(lookup(profiles, totals, ["user_id"]), maps, ["user_id"])


def user_stats_os(
    users: DataFrame, sessions: DataFrame, session_matches: DataFrame, maps: DataFrame
) -> DataFrame:
    """Build one profile per registered player and session OS.

    Only matches that finished in a session on that OS are counted. A player without sessions has
    one row with a null OS and null metrics.
    """
    keys = ["user_id", "device_os"]
    totals = session_totals(sessions, keys).join(
        compute_match_totals(session_matches, keys), keys, "left"
    )
    profiles = get_first_registrations(
        users, "username", "country", "registration_date"
    )
    joined = profiles.join(totals, "user_id", "left").fillna({"match_cnt": 0})
    return _finalize_profiles(joined, maps, keys)


def _finalize_profiles(
    totals: DataFrame, maps: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return (
        attach_map_names(totals, maps, "left")
        .withColumnRenamed("map_name", "fav_map")
        .withColumn("avg_matches_per_session", safe_divide("match_cnt", "session_cnt"))
        .select(*keys, *PROFILE_COLUMNS)
    )


def rank_maps_by_win_ratio(
    users: DataFrame, sessions: DataFrame, user_matches: DataFrame
) -> DataFrame:
    """Rank each registered player's maps by win ratio, overall and per OS."""
    os_scopes = F.array(F.lit("all"), F.col("device_os"))
    scoped_matches = (
        attach_sessions(user_matches, sessions, "finish_time", "left")
        .withColumn("os_scope", F.explode(os_scopes))
        .filter(F.col("os_scope").isNotNull())
    )
    rank_window = Window.partitionBy("user_id", "os_scope").orderBy(
        F.desc("win_ratio"), "map_id"
    )
    return (
        map_tallies(scoped_matches, ["user_id", "os_scope"])
        .join(users.select("user_id").distinct(), "user_id", "left_semi")
        .withColumn("win_ratio", win_ratio())
        .withColumn("map_rank", F.row_number().over(rank_window).cast("long"))
    )


def query_user_stats(
    model: Model, countries: ListArgument = None, oss: ListArgument = None
) -> DataFrame:
    """Return profiles for the given countries: per OS if ``oss`` is given, otherwise overall.

    Lists may be comma-separated strings. An empty list disables that filter.
    """
    countries = parse_items(countries)
    oss = parse_items(oss)
    model, user_matches = (
        _filter_by_countries(model, countries)
        if countries
        else (model, model.user_matches)
    )
    if oss:
        sessions = materialize(model.sessions)
        session_matches = attach_sessions(user_matches, sessions, "finish_time")
        stats = user_stats_os(model.users, sessions, session_matches, model.maps)
        stats = stats.filter(F.col("device_os").isin(oss))
    else:
        stats = user_stats_all(model.users, model.sessions, user_matches, model.maps)
    return stats.filter(F.col("country").isin(countries)) if countries else stats


def _filter_by_countries(
    model: Model, countries: Sequence[str]
) -> tuple[Model, DataFrame]:
    """Return the model with sessions limited to players in ``countries``, and their ``user_matches``."""
    user_ids = (
        model.users.filter(F.col("country").isin(countries))
        .select("user_id")
        .distinct()
    )
    user_matches, user_lookup = run_concurrently(
        user_ids.sparkSession,
        lambda: model.user_matches,
        lambda: broadcast_if_small(materialize(user_ids)),
    )
    return model.with_sessions_of(user_lookup), lookup(
        user_matches, user_lookup, ["user_id"], "left_semi"
    )


def sort_by_playtime(stats: DataFrame) -> DataFrame:
    """Select the public profile columns, sorted by descending playtime with nulls last."""
    sorted_stats = stats.orderBy(
        F.desc_nulls_last("total_playtime"), "username", "user_id"
    )
    return sorted_stats.select(*PROFILE_COLUMNS)


def rank_by_playtime(stats: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``playtime_rank`` per ``keys`` to materialized profiles; equal playtimes share a rank.

    Only the playtime histogram is sorted, so any number of ties reduces to one row. If it is small
    enough, it is broadcast to avoid shuffling the profiles.
    """
    join_keys = [*keys, "total_playtime"]
    histogram = (
        stats.groupBy(*join_keys)
        .agg(F.count("*").alias("tied"))
        .withColumn("longest_first", F.coalesce(-F.col("total_playtime"), F.lit(1)))
    )
    ranks = add_global_running_total(
        histogram, ["longest_first"], "so_far", F.col("tied"), keys
    )
    ranks = ranks.select(
        *join_keys, (F.col("so_far") - F.col("tied") + 1).alias("playtime_rank")
    )
    ranked = lookup(stats, broadcast_if_small(materialize(ranks)), join_keys)
    return ranked.select(*keys, "playtime_rank", *stats.drop(*keys).columns)
