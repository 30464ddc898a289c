"""Incremental updates of the player and map reports from user, session and match changes.

The reports are built on per-player running totals, to which changes are applied as deltas. A
player's earlier sessions and matches are therefore never reread.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchlytics.functions.dates import DAY
from matchlytics.incremental.model import MATCHES, SESSIONS, USERS
from matchlytics.incremental.store import MAPS, Store, Stored
from matchlytics.operators.matches import explode_matches_by_player
from matchlytics.reports import maps, players
from matchlytics.schemas import DATE, DOUBLE, LONG, TEXT, build_schema
from matchlytics.sources.changelog import RowFilter, compute_changes, build_key_filter
from matchlytics.sources.scratch import COMPACT_CODEC, materialize

# Matches with a timestamp outside the supported date range sort before all others.
_MIN_EPOCH_DAY = -(2**31)


def _compute_net_totals(
    key: Sequence[str], additions: Sequence[DataFrame], removals: DataFrame
) -> DataFrame:
    """Sum additions minus removals per key. Drop keys whose row count (the first measure) is 0."""
    measure_cols = [name for name in removals.columns if name not in key]
    negated = removals.withColumns({name: -F.col(name) for name in measure_cols})
    deltas = reduce(DataFrame.unionByName, additions, negated)
    sums = deltas.groupBy(*key).agg(*(F.sum(name).alias(name) for name in measure_cols))
    return sums.filter(F.col(measure_cols[0]) > 0)


def _define_totals_table(
    name: str,
    schema: StructType,
    key: Sequence[str],
    source: Stored,
    aggregate: Callable[[DataFrame], DataFrame],
) -> Stored:
    """Define an aggregate table over ``source`` that is updated from the source's changes alone."""

    def update(store: Store, since: int) -> DataFrame:
        changes = store.changes(source, since)
        old = materialize(
            store.read(table, build_key_filter(aggregate(changes).select(*key))),
            codec=COMPACT_CODEC,
        )
        additions = aggregate(changes.filter("added"))
        removals = aggregate(changes.filter("NOT added"))
        return compute_changes(
            old, _compute_net_totals(key, [old, additions], removals)
        )

    def build(store: Store) -> DataFrame:
        return aggregate(store.read(source))

    table = Stored(name, schema, key, sources=[source], build=build, update=update)
    return table


def _build_profiles(store: Store, only: RowFilter | None = None) -> DataFrame:
    inputs = (store.read(table, only) for table in (USERS, SESSION_TOTALS, MAP_TALLIES))
    return players.build_profiles_from_totals(*inputs, store.read(MAPS))


def _update_profiles(store: Store, since: int) -> DataFrame:
    """Recompute profiles only for players with a changed registration, total or map name."""
    changed = [
        store.changes(table, since) for table in (USERS, SESSION_TOTALS, MAP_TALLIES)
    ]
    if store.has_changed(MAPS, since):
        map_filter = build_key_filter(store.changes(MAPS, since).select("map_id"))
        changed.append(store.read(MAP_TALLIES, map_filter))
    user_ids = reduce(DataFrame.union, (df.select("user_id") for df in changed))
    user_filter = build_key_filter(materialize(user_ids.distinct()))
    return compute_changes(
        store.read(USER_STATS, user_filter), _build_profiles(store, user_filter)
    )


def _attach_best_player_names(store: Store, map_days: DataFrame) -> DataFrame:
    return maps.attach_usernames(map_days, store.read(USERS), "best_player_username")


def _recompute_map_days(store: Store, cutoffs: DataFrame) -> DataFrame:
    """Recompute each map's daily stats and best players from its ``first_changed`` date onward.

    A player's cumulative counts on that date are their totals minus the counts from later days.
    """
    earliest = cutoffs.agg(
        F.min(F.unix_date("first_changed")).cast(LONG) * DAY
    ).first()[0]
    recent = store.read(MATCHES, within=F.col("finish_time") >= F.lit(earliest))
    recent = recent.join(cutoffs, "map_id").filter("date >= first_changed")
    recent = materialize(recent, codec=COMPACT_CODEC)
    later_matches = explode_matches_by_player(recent.filter("date > first_changed"))
    daily_counts = players.map_tallies(later_matches, ["user_id", "date"])
    totals = store.read(MAP_TALLIES).join(cutoffs.toDF("map_id", "date"), "map_id")
    unbounded_window = (
        "PARTITION BY map_id, user_id ORDER BY date "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )

    def subtract_later_counts(name: str) -> Column:
        later_sum = f"sum(if(is_total, 0, {name})) OVER ({unbounded_window})"
        return F.expr(f"{name} - if(is_total, {later_sum}, 0)")

    # Each player has at most one row per day. These sums share a shuffle and sort with the running sums.
    counts = (
        totals.withColumn("is_total", F.lit(True))
        .unionByName(daily_counts.withColumn("is_total", F.lit(False)))
        .withColumns(
            {name: subtract_later_counts(name) for name in ("match_cnt", "win_cnt")}
        )
        .filter("match_cnt > 0")
    )
    return maps.attach_best_player_to_date(
        maps.compute_daily_map_activity(recent), maps.accumulate_win_ratios(counts)
    )


def _update_map_days(store: Store, since: int) -> DataFrame:
    """Restate each map from its earliest changed date. Before that, only usernames can change."""
    date = F.col("date")
    first_changed = F.col("first_changed")
    earliest = F.min(F.coalesce(date, F.date_from_unix_date(F.lit(_MIN_EPOCH_DAY))))
    changes = store.changes(MATCHES, since)
    cutoffs = materialize(
        changes.groupBy("map_id").agg(earliest.alias("first_changed"))
    )
    restated = _recompute_map_days(store, cutoffs)

    registrations = store.changes(USERS, since)
    earliest_date = cutoffs.agg(F.min(first_changed)).scalar()
    scan_predicate = date >= earliest_date if registrations.isEmpty() else None
    stored = store.read(MAP_STATS, within=scan_predicate).join(
        cutoffs, "map_id", "left"
    )
    is_stale = F.coalesce(date >= first_changed, F.lit(False))
    user_filter = build_key_filter(registrations.select("user_id"))
    renamed = user_filter(stored.filter(~is_stale)).drop("first_changed")
    old = stored.filter(is_stale).drop("first_changed").unionByName(renamed)
    new = restated.unionByName(renamed.drop("best_player_username"))
    return compute_changes(old, _attach_best_player_names(store, new))


SESSION_TOTALS = _define_totals_table(
    "session_totals",
    build_schema(user_id=TEXT, session_cnt=LONG, total_playtime=LONG),
    ["user_id"],
    SESSIONS,
    lambda sessions: players.session_totals(sessions, ["user_id"]),
)
MAP_TALLIES = _define_totals_table(
    "map_tallies",
    build_schema(user_id=TEXT, map_id=TEXT, match_cnt=LONG, win_cnt=LONG),
    ["user_id", "map_id"],
    MATCHES,
    lambda matches: players.map_tallies(
        explode_matches_by_player(matches), ["user_id"]
    ),
)
USER_STATS = Stored(
    "user_stats_all",
    build_schema(
        user_id=TEXT,
        username=TEXT,
        country=TEXT,
        fav_map=TEXT,
        fav_map_win_ratio=DOUBLE,
        total_playtime=LONG,
        total_win_ratio=DOUBLE,
        avg_matches_per_session=DOUBLE,
        registration_date=DATE,
    ),
    key=["user_id", "username", "country"],
    sources=[USERS, SESSION_TOTALS, MAP_TALLIES, MAPS],
    build=_build_profiles,
    update=_update_profiles,
)
# Also store the best player's user_id, so that a late-arriving registration can be matched to its rows.
MAP_STATS = Stored(
    "map_stats",
    build_schema(
        map_id=TEXT,
        date=DATE,
        avg_playtime=DOUBLE,
        best_player_username=TEXT,
        match_cnt=LONG,
        user_id=TEXT,
    ),
    key=["map_id", "date"],
    sources=[USERS, MATCHES, MAP_TALLIES],
    build=lambda store: _attach_best_player_names(
        store, maps.build_map_days_with_leaders(store.read(MATCHES))
    ),
    update=_update_map_days,
)
