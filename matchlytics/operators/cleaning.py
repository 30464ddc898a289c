"""Event cleaning: check envelopes, deduplicate, validate payloads, drop unrecoverable reports.

Stage order matters. Deduplication runs before payload validation, so an earlier duplicate with an
invalid payload takes precedence over a later valid one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.json import parse_flat_object, json_number, with_json_object
from matchlytics.operators.catalog import flag_known_maps
from matchlytics.operators.sieve import (
    is_small,
    build_bloom_filter,
    split_by_bloom_filter,
)
from matchlytics.operators.skew import lookup
from matchlytics.schemas import (
    EVENT_TYPES,
    OPERATING_SYSTEMS,
    OUTCOMES,
    PAYLOAD,
    PAYLOAD_KEYS,
    PING,
    PING_STATES,
    REGISTRATION,
    REPORT_TYPES,
    START,
    TEXT,
    build_schema,
)
from matchlytics.sources.scratch import materialize

# Deduplication keeps the first row per event id in this sort order.
DEDUP_ORDER = ("ts", "event_type", "user_id", "event_data")
# A report's mirror is the opponent's report with the same event type and timestamp.
MIRROR_KEY = ("event_type", "ts", "user_id", "opponent_id")

_NUMERIC_KEYS = ("outcome",)
# Reports are dropped by id, so the single null-id event is kept even if it is not self-contained.
_NEEDS_MIRROR = f"event_type IN {REPORT_TYPES} AND NOT sound AND id IS NOT NULL"


def has_event_type(*event_types: str) -> Column:
    """Return a predicate matching any of the given event types."""
    return F.expr(_event_type_filter_sql(event_types))


def _event_type_filter_sql(event_types: Sequence[str]) -> str:
    return f"event_type IN ({', '.join(map(repr, event_types))})"


def has_required_fields() -> Column:
    """Check for a non-null timestamp, user id and payload; the JSON text ``null`` is accepted."""
    return F.expr("ts IS NOT NULL AND user_id IS NOT NULL AND event_data IS NOT NULL")


def filter_envelope(raw: DataFrame) -> DataFrame:
    """Keep events of a known type that have a timestamp, a user id and a payload."""
    return raw.filter(has_event_type(*EVENT_TYPES) & has_required_fields())


def dedup_earliest(events: DataFrame) -> DataFrame:
    """Keep the earliest event per id. All events with a null id are treated as duplicates.

    Partial aggregation means each task emits one candidate per id, however often the id repeats.
    """
    earliest = F.expr(f"min(struct({', '.join(DEDUP_ORDER)})) AS copy")
    return events.groupBy("id").agg(earliest).selectExpr("id", "copy.*")


def find_candidate_duplicate_ids(events: DataFrame) -> DataFrame:
    """Return every duplicated ``id``, possibly with false positives from the same block.

    Ids are tracked in bitmaps, in blocks of 16. If a block's row count shows that no id occurs more
    than twice, its duplicates are the ids with an even count. Otherwise all its ids are returned.
    """
    bitmask = "shiftleft(1L, int(coalesce(id, 0) & 15))"
    blocks_df = events.groupBy(F.shiftright("id", 4).alias("block")).agg(
        F.expr(f"bit_or({bitmask}) AS seen"),
        F.expr(f"bit_or({bitmask}) ^ bit_xor({bitmask}) AS even"),
        F.expr("count(*) AS row_cnt"),
    )
    return (
        blocks_df.filter("row_cnt > bit_count(seen)")
        .selectExpr("*", "explode(sequence(0, 15)) AS place")
        .filter(
            "getbit(if(row_cnt = bit_count(seen) + bit_count(even), even, seen), place) = 1"
        )
        .selectExpr("shiftleft(block, 4) + place AS id")
    )


def _dedup_candidates(events: DataFrame) -> DataFrame:
    """Deduplicate like ``dedup_earliest``, but shuffle only the candidate duplicates."""
    candidates_df, unique_df = split_by_bloom_filter(
        events,
        ["id"],
        materialize(build_bloom_filter(find_candidate_duplicate_ids(events))),
    )
    return unique_df.select("id", *DEDUP_ORDER).unionByName(
        dedup_earliest(candidates_df)
    )


def dedup_events(raw: DataFrame, event_types: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """Return deduplicated, well-formed events of the requested types.

    Events of other types still take precedence over later duplicates, but are compared only by
    timestamp and type and are shuffled without user id or payload. A large log is scanned three
    times to avoid a full shuffle, so pass a materialized table.
    """
    dedup = dedup_earliest if is_small(raw) else _dedup_candidates
    if set(event_types) == set(EVENT_TYPES):
        return dedup(filter_envelope(raw))
    type_filter = _event_type_filter_sql(event_types)
    masked_columns = {
        name: F.expr(f"if({type_filter}, {name}, NULL)")
        for name in ("user_id", "event_data")
    }
    return dedup(filter_envelope(raw).withColumns(masked_columns)).filter(type_filter)


def parse_payloads(
    events: DataFrame, event_types: Sequence[str] = EVENT_TYPES
) -> DataFrame:
    """Add a typed column per payload key, populated for the event types that define the key."""
    fields, columns = {}, {}
    for key in PAYLOAD.names:
        types_with_key = [
            event_type for event_type in event_types if key in PAYLOAD_KEYS[event_type]
        ]
        if not types_with_key:
            columns[key] = F.expr(
                f"CAST(NULL AS {PAYLOAD[key].dataType.simpleString()})"
            )
            continue
        value = F.expr(
            f"if({_event_type_filter_sql(types_with_key)}, coalesce(_flat.{key}, _parsed.{key}), NULL)"
        )
        fields[key], columns[key] = TEXT, (
            json_number(value) if key in _NUMERIC_KEYS else value
        )
    events = events.withColumn(
        "_flat", parse_flat_object("event_data", list(fields), _NUMERIC_KEYS)
    )
    fallback_json = F.expr("if(_flat IS NULL, event_data, NULL)")
    parsed_df = with_json_object(
        events, "_parsed", fallback_json, build_schema(**fields), _NUMERIC_KEYS
    )
    return parsed_df.withColumns(columns).drop("_parsed", "_flat")


def has_valid_payload() -> Column:
    """Return a non-null predicate checking that a parsed payload is valid for its event type.

    An empty country and a tab-only username are both valid. A report's map and outcome are not
    required here, because they may be recovered from its mirror.
    """
    is_known_os = f"device_os IN {OPERATING_SYSTEMS}"
    return F.expr(f"""
        CASE event_type
            WHEN '{PING}' THEN {is_known_os} AND state IN {PING_STATES}
            WHEN '{REGISTRATION}' THEN {is_known_os} AND country IS NOT NULL AND trim(username) != ''
            ELSE opponent_id != user_id
        END IS TRUE
    """)


def validate_events(
    events: DataFrame, event_types: Sequence[str] = EVENT_TYPES
) -> DataFrame:
    """Return valid events of the requested types, replacing the payload with typed columns."""
    parsed_df = parse_payloads(events.filter(has_event_type(*event_types)), event_types)
    return parsed_df.filter(has_valid_payload()).drop("event_data")


def valid_events(raw: DataFrame, event_types: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """Deduplicate and validate the raw log, parsing each payload once."""
    return validate_events(dedup_events(raw, event_types), event_types)


def flag_self_contained_reports(reports: DataFrame, maps: DataFrame) -> DataFrame:
    """Add ``known_map`` and ``sound``; the latter marks reports usable without their mirror."""
    is_self_contained = (
        f"known_map AND (event_type = '{START}' OR (outcome IN {OUTCOMES}) IS TRUE)"
    )
    return flag_known_maps(reports, maps).withColumn("sound", F.expr(is_self_contained))


def flag_needs_mirror(events: DataFrame, maps: DataFrame) -> DataFrame:
    """Add ``needs_mirror``, marking validated events that require a self-contained mirror."""
    flagged_df = flag_self_contained_reports(events, maps)
    return flagged_df.withColumn("needs_mirror", F.expr(_NEEDS_MIRROR)).drop(
        "known_map", "sound"
    )


def find_unrecoverable_reports(events: DataFrame, maps: DataFrame) -> DataFrame:
    """Return validated reports that need repair but have no self-contained mirror."""
    return _join_recoverable_keys(events, maps, "left_anti").drop("known_map", "sound")


def drop_unrecoverable(events: DataFrame, maps: DataFrame) -> DataFrame:
    """Return clean events: validated events excluding those from ``find_unrecoverable_reports``.

    Only incomplete reports and the join keys of their mirrors need to be shuffled.
    """
    valid_df = flag_self_contained_reports(events, maps).filter(
        f"NOT ({_NEEDS_MIRROR})"
    )
    return valid_df.unionByName(_join_recoverable_keys(events, maps, "left_semi")).drop(
        "known_map", "sound"
    )


def _join_recoverable_keys(events: DataFrame, maps: DataFrame, how: str) -> DataFrame:
    """Join incomplete reports to the small subset of their keys with a self-contained mirror."""
    flagged_df = flag_self_contained_reports(events, maps)
    incomplete_df = flagged_df.filter(_NEEDS_MIRROR)
    keys_df = flagged_df.filter(has_event_type(*REPORT_TYPES)).selectExpr(
        "event_type",
        "ts",
        "if(sound, opponent_id, user_id) AS user_id",
        "if(sound, user_id, opponent_id) AS opponent_id",
        "sound",
    )
    if not is_small(events):
        keys_df, _ = split_by_bloom_filter(
            keys_df, MIRROR_KEY, build_bloom_filter(incomplete_df.select(*MIRROR_KEY))
        )
    key_status_df = keys_df.groupBy(*MIRROR_KEY).agg(
        F.expr("any(sound) AND any(NOT sound) AS meet")
    )
    return lookup(incomplete_df, key_status_df.filter("meet"), MIRROR_KEY, how)
