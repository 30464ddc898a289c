"""Incremental updates of clean events, users, sessions and matches from event and catalog changes.

Each update finds the affected keys and time ranges, recomputes them with the batch operators and
logs the diff against the stored rows. The tables are sorted by time, so history outside a batch's
time range is skipped.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics import schemas
from matchlytics.functions.dates import (
    HOUR,
    LATEST,
    period_index,
    overlapping_periods,
    saturating_add_seconds,
)
from matchlytics.functions.outcomes import ordered_pair
from matchlytics.incremental.store import EVENTS, MAPS, Store, Stored
from matchlytics.operators.cleaning import (
    drop_unrecoverable,
    has_event_type,
    validate_events,
)
from matchlytics.operators.matches import (
    MATCH_KEY,
    SERIES_KEY,
    completed_matches,
    pair_reports,
    build_report_timeline,
)
from matchlytics.operators.repair import MIRROR_JOIN_KEY, PLAYER_PAIR_KEY
from matchlytics.operators.sessions import (
    SESSION_GAP,
    SESSION_KEY,
    attach_sessions,
    build_sessions,
    merge_spans,
    build_partial_sessions,
)
from matchlytics.operators.sieve import (
    candidates,
    is_small,
    build_bloom_filter,
    split_by_bloom_filter,
    sparse_lookup,
)
from matchlytics.operators.skew import broadcast_if_small, lookup
from matchlytics.operators.timeline import Timeline
from matchlytics.operators.users import extract_users
from matchlytics.schemas import FINISH, PING, REGISTRATION, REPORT_TYPES, START
from matchlytics.session import run_concurrently
from matchlytics.sources.changelog import compute_changes, build_key_filter
from matchlytics.sources.ranges import compute_covering_ranges, overlaps_ranges
from matchlytics.sources.scratch import COMPACT_CODEC, materialize


def _extract_valid_users(events: DataFrame) -> DataFrame:
    return extract_users(validate_events(events, [REGISTRATION]))


def _update_sessions(store: Store, since: int) -> DataFrame:
    """Merge new pings into adjacent stored sessions and return the changes.

    Stored pings are reread only where a session's ping was replaced by an earlier duplicate.
    """
    changed_pings = store.changes(PINGS, since)
    old = materialize(
        _find_affected_sessions(store, changed_pings), codec=COMPACT_CODEC
    )
    invalidated = old.filter("broken").select(*SESSION_KEY, "session_end")
    remaining_pings = store.read(
        PINGS,
        lambda pings: _get_session_pings(invalidated, pings),
        overlaps_ranges(
            compute_covering_ranges(invalidated, "session_start", "session_end"), "ts"
        ),
    )
    pings = changed_pings.filter("added").drop("added").unionByName(remaining_pings)
    spans = (
        old.filter("NOT broken")
        .drop("broken", "duration")
        .unionByName(build_partial_sessions(pings))
    )
    return compute_changes(old.drop("broken"), merge_spans(spans))


def _get_session_pings(sessions: DataFrame, pings: DataFrame) -> DataFrame:
    """Return the pings in a small set of sessions, prefiltering by player and hour before the shuffle."""
    hours = F.explode(overlapping_periods("session_start", "session_end", HOUR)).alias(
        "hour"
    )
    pings_with_hour = pings.withColumn("hour", period_index("ts", HOUR))
    candidate_pings = candidates(
        pings_with_hour, sessions.select("user_id", hours)
    ).drop("hour")
    return attach_sessions(candidate_pings, sessions, "ts", "left_semi")


def _find_affected_sessions(store: Store, changed_pings: DataFrame) -> DataFrame:
    """Return the sessions that may gain or lose a changed ping.

    Each player's sessions from the first to the last that lost a ping are flagged as ``broken``.
    """
    earliest = saturating_add_seconds("ts", -SESSION_GAP)
    latest = saturating_add_seconds("ts", SESSION_GAP)
    time_ranges = compute_covering_ranges(changed_pings, earliest, latest)
    user_bounds = changed_pings.groupBy("user_id").agg(
        F.min(earliest).alias("reach"),
        F.expr("min(if(added, NULL, ts)) AS first_lost"),
        F.expr("max(if(added, NULL, ts)) AS last_lost"),
    )
    user_filter = partial(candidates, keys=changed_pings.select("user_id"))
    return (
        store.read(
            SESSIONS,
            user_filter,
            overlaps_ranges(time_ranges, "session_start", "session_end"),
        )
        .join(user_bounds, "user_id")
        .filter("session_end >= reach")
        .selectExpr(
            *schemas.SESSIONS.names,
            "(session_end >= first_lost AND session_start <= last_lost) IS TRUE AS broken",
        )
    )


def _get_changed_reports(store: Store, since: int) -> DataFrame:
    """Return added or removed reports and those on new maps, with their ordered player pair."""
    changed = store.changes(REPORTS, since).drop("added")
    if store.has_changed(MAPS, since):
        new_maps = store.table(MAPS).versions_since(since).filter(F.col("old").isNull())
        changed = changed.unionByName(
            store.read(REPORTS, build_key_filter(new_maps.select("map_id")))
        )
    return changed.withColumns(ordered_pair())


def _build_clean_events(store: Store) -> DataFrame:
    reports = drop_unrecoverable(store.read(REPORTS), store.read(MAPS))
    other_events = validate_events(store.read(EVENTS), [REGISTRATION, PING])
    return reports.unionByName(other_events.drop("batch_no"))


def _update_clean_events(store: Store, since: int) -> DataFrame:
    """Return clean event changes, revalidating reports that share a changed report's mirror key.

    A report's validity depends on its mirrors in the same second. One Bloom filter selects the keys
    from both tables without a join. A false positive selects all rows of an unchanged key in both,
    so it cancels out in the diff.
    """
    key_hash = F.xxhash64(*MIRROR_JOIN_KEY).alias("moment")
    changed_keys = materialize(
        _get_changed_reports(store, since).select("ts", key_hash), codec=COMPACT_CODEC
    )
    bloom_filter = materialize(
        build_bloom_filter(changed_keys.select("moment")), codec=COMPACT_CODEC
    )
    scan_predicate = store.table(REPORTS).near(changed_keys) & has_event_type(
        *REPORT_TYPES
    )

    def filter_affected(reports: DataFrame) -> DataFrame:
        return split_by_bloom_filter(
            reports.withColumns(ordered_pair()).select("*", key_hash),
            ["moment"],
            bloom_filter,
        )[0]

    old = store.read(CLEAN_EVENTS, filter_affected, scan_predicate)
    reports = materialize(
        store.read(REPORTS, filter_affected, scan_predicate), codec=COMPACT_CODEC
    )
    new = drop_unrecoverable(reports, store.read(MAPS))
    other_events = validate_events(store.changes(EVENTS, since), [REGISTRATION, PING])
    return compute_changes(old, new).unionByName(other_events.drop("batch_no"))


def _build_pairings(timeline: Timeline) -> DataFrame:
    """Pair reports and add ``settled_at``, after which a pairing cannot affect later reports.

    This is the match's finish time. Unmatched starts and orphan finishes never settle.
    """
    completed_at = F.when(F.col("start_time").isNotNull(), F.col("finish_time"))
    return pair_reports(timeline).withColumn(
        "settled_at", F.coalesce(completed_at, F.lit(LATEST))
    )


def _update_pairings(store: Store, since: int) -> DataFrame:
    """Recompute each player pair's pairings from the timestamp of its first changed report.

    Earlier starts and finishes are needed only if they were still unsettled at that time.
    Pairs are selected by hash. A collision causes extra recomputation but gives the same result.
    """
    pair_hash = F.xxhash64(*PLAYER_PAIR_KEY).alias("pair")
    first_change_ts = F.min("ts").alias("redo_from")
    cutoffs = materialize(
        _get_changed_reports(store, since).groupBy(pair_hash).agg(first_change_ts)
    )
    earliest = F.lit(cutoffs.agg(F.min("redo_from")).first()[0])

    def filter_from_cutoff(df: DataFrame, time_col: str) -> DataFrame:
        join = lookup if is_small(cutoffs) else sparse_lookup
        affected = join(
            df.select("*", pair_hash), broadcast_if_small(cutoffs), ["pair"]
        )
        return materialize(
            affected.filter(f"{time_col} >= redo_from").drop("pair"),
            codec=COMPACT_CODEC,
        )

    pairings = store.read(PAIRINGS, within=F.col("settled_at") >= earliest)
    reports = store.read(REPORTS, within=F.col("ts") >= earliest).withColumns(
        ordered_pair()
    )
    old, reports = run_concurrently(
        store.spark,
        lambda: filter_from_cutoff(pairings, "settled_at"),
        lambda: filter_from_cutoff(reports, "ts"),
    )
    unsettled = old.filter("coalesce(start_time, finish_time) < redo_from").selectExpr(
        *SERIES_KEY,
        f"if(start_time IS NULL, '{FINISH}', '{START}') AS event_type",
        "coalesce(start_time, finish_time) AS ts",
        "if(start_time IS NULL, outcome, NULL) AS outcome",
    )
    new = _build_pairings(build_report_timeline(reports, store.read(MAPS), unsettled))
    return compute_changes(old.drop("redo_from"), new)


USERS = Stored(
    "users",
    schemas.USERS,
    key=["id"],
    sources=[EVENTS],
    build=lambda store: _extract_valid_users(store.read(EVENTS)),
    update=lambda store, since: _extract_valid_users(store.changes(EVENTS, since)),
)
PINGS = Stored(
    "pings",
    schemas.build_schema(schemas.ENVELOPE, device_os=schemas.TEXT),
    key=["id"],
    order="ts",
    sources=[EVENTS],
    build=lambda store: validate_events(store.read(EVENTS), [PING]),
    update=lambda store, since: validate_events(store.changes(EVENTS, since), [PING]),
)
# Keep unrecoverable reports, because a late-arriving mirror or a new map may make them recoverable.
REPORTS = Stored(
    "reports",
    schemas.CLEAN_EVENTS,
    key=["id"],
    order="ts",
    sources=[EVENTS],
    build=lambda store: validate_events(store.read(EVENTS), REPORT_TYPES),
    update=lambda store, since: validate_events(
        store.changes(EVENTS, since), REPORT_TYPES
    ),
)
CLEAN_EVENTS = Stored(
    "clean_events",
    schemas.CLEAN_EVENTS,
    key=["id"],
    order="ts",
    sources=[EVENTS, REPORTS, MAPS],
    build=_build_clean_events,
    update=_update_clean_events,
)
SESSIONS = Stored(
    "sessions",
    schemas.SESSIONS,
    key=SESSION_KEY,
    order="session_end",
    sources=[PINGS],
    build=lambda store: build_sessions(store.read(PINGS), by_player=False),
    update=_update_sessions,
)
PAIRINGS = Stored(
    "pairings",
    schemas.build_schema(schemas.PAIRINGS, settled_at=schemas.LONG),
    key=schemas.PAIRINGS.names,
    order="settled_at",
    sources=[REPORTS, MAPS],
    build=lambda store: _build_pairings(
        build_report_timeline(store.read(REPORTS), store.read(MAPS))
    ),
    update=_update_pairings,
)
MATCHES = Stored(
    "matches",
    schemas.MATCHES,
    key=MATCH_KEY,
    order="finish_time",
    sources=[PAIRINGS],
    build=lambda store: completed_matches(store.read(PAIRINGS)),
    update=lambda store, since: completed_matches(store.changes(PAIRINGS, since)),
)
