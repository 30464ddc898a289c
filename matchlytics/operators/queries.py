"""Standalone queries for each step from raw events to the model, using tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from matchlytics.operators import cleaning, matches, repair, sessions
from matchlytics.plans.model import Model
from matchlytics.schemas import PAYLOAD, PAYLOAD_KEYS, PING, REGISTRATION, REPORT_TYPES
from matchlytics.sources.scratch import materialize
from matchlytics.sources.tables import Tables


def filter_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw events of a known type that have a timestamp, a user id and a payload."""
    return cleaning.filter_envelope(Tables(spark, data_dir).read("raw_events"))


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events by id, keeping the earliest well-formed record."""
    return cleaning.dedup_events(Tables(spark, data_dir).read("raw_events"))


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated events that are valid for their type, with typed payload columns."""
    return cleaning.valid_events(Tables(spark, data_dir).read("raw_events"))


def validate_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registrations with a country, a known device OS and a username."""
    return _get_valid_events(spark, data_dir, REGISTRATION)


def validate_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pings with a known state and a known device OS."""
    return _get_valid_events(spark, data_dir, PING)


def validate_match_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match start and finish events that have an opponent other than the sender."""
    return _get_valid_events(spark, data_dir, *REPORT_TYPES)


def flag_sound_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each valid match report has a known map and whether it needs repair."""
    maps = Tables(spark, data_dir).read("raw_maps")
    return cleaning.flag_self_contained_reports(
        validate_match_events(spark, data_dir), maps
    )


def unrecoverable_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match reports that need repair but have no mirror report to repair them from."""
    maps = Tables(spark, data_dir).read("raw_maps")
    return cleaning.find_unrecoverable_reports(
        materialize(validate_match_events(spark, data_dir)), maps
    )


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid registration."""
    return Model.load(spark, data_dir, REGISTRATION).users


def build_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build numbered play sessions, split at inactivity gaps of more than two minutes."""
    return sessions.number_sessions(Model.load(spark, data_dir, PING).sessions)


def repair_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing or invalid values in match reports from the opponent's report."""
    model = Model.load(spark, data_dir, *REPORT_TYPES)
    clean_reports = materialize(cleaning.drop_unrecoverable(model.reports, model.maps))
    return repair.repair_reports(clean_reports, model.maps)


def collapse_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate matching reports into one row per match start or finish."""
    model = Model.load(spark, data_dir, *REPORT_TYPES)
    return matches.build_report_timeline(model.reports, model.maps).rows.drop(
        "is_finish"
    )


def numbered_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the starts and non-orphaned finishes of each player pair and map in pairing order."""
    model = Model.load(spark, data_dir, *REPORT_TYPES)
    numbered = matches.assign_match_numbers(
        matches.build_report_timeline(model.reports, model.maps)
    )
    return matches.drop_orphans(numbered).drop("is_finish", "starts", "finishes")


def build_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build matches by pairing starts and finishes in FIFO order."""
    return Model.load(spark, data_dir, *REPORT_TYPES).matches


def build_user_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per match and player."""
    return Model.load(spark, data_dir, *REPORT_TYPES).user_matches


def attribute_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each player's matches to the session they finished in and its device OS."""
    model = Model.load(spark, data_dir, PING, *REPORT_TYPES)
    return sessions.attribute_sessions(
        model.user_matches, sessions.number_sessions(model.sessions)
    )


def _get_valid_events(
    spark: SparkSession, data_dir: str, *event_types: str
) -> DataFrame:
    """Return valid events of the given types, dropping payload columns they do not use."""
    events = cleaning.valid_events(
        Tables(spark, data_dir).read("raw_events"), event_types
    )
    payload_keys = {
        key for event_type in event_types for key in PAYLOAD_KEYS[event_type]
    }
    return events.drop(*(key for key in PAYLOAD.names if key not in payload_keys))
