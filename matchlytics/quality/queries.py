"""Data quality audits computed from the tables in ``data_dir``.

Quarantine tables are written to ``quarantine_dir`` if given, otherwise to scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from matchlytics.operators.cleaning import drop_unrecoverable, valid_events
from matchlytics.operators.matches import build_report_timeline
from matchlytics.plans.model import Model
from matchlytics.quality import deliveries, rejections, reporters, sessions
from matchlytics.schemas import FINISH, PING, REPORT_TYPES, START
from matchlytics.sources.tables import Tables


def check_event_files(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Report which incoming files can be loaded, and quarantine malformed lines."""
    lines = Tables(spark, data_dir).read("event_lines")
    return deliveries.check_event_files(lines, Tables.or_scratch(spark, quarantine_dir))


def rejected_events(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Quarantine and return every raw event dropped by cleaning, with its rejection reason."""
    tables = Tables(spark, data_dir)
    rejected = rejections.rejected_events(
        tables.read("raw_events"), tables.read("raw_maps")
    )
    return Tables.or_scratch(spark, quarantine_dir).replace("rejected_events", rejected)


def daily_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events remaining after each cleaning stage, per date and event type."""
    tables = Tables(spark, data_dir)
    raw_events = tables.read("raw_events")
    maps = tables.read("raw_maps")
    return rejections.build_daily_cleaning_funnel(
        raw_events, rejections.rejected_events(raw_events, maps)
    )


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event ids, distinguishing harmless resends from conflicting records."""
    return deliveries.find_duplicate_id_conflicts(
        Tables(spark, data_dir).read("raw_events")
    )


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys and JSON types per event type over time to detect schema drift."""
    return deliveries.profile_payload_keys(Tables(spark, data_dir).read("raw_events"))


def unregistered_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unregistered senders and opponents, who are missing from the player reports."""
    model = Model.load(spark, data_dir)
    raw_events = Tables(spark, data_dir).read("raw_events")
    return rejections.find_unregistered_players(
        drop_unrecoverable(model.events, model.maps), raw_events
    )


def unpaired_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return start and finish events that were not paired into a match, with the reason."""
    model = Model.load(spark, data_dir, *REPORT_TYPES)
    return reporters.find_unpaired_reports(
        build_report_timeline(model.reports, model.maps)
    )


def nearest_start_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair finishes with the nearest start to show where FIFO pairing drops or lengthens matches."""
    model = Model.load(spark, data_dir, *REPORT_TYPES)
    return reporters.build_nearest_start_matches(
        build_report_timeline(model.reports, model.maps)
    )


def disputed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each player's reported results are confirmed or disputed by the opponent."""
    tables = Tables(spark, data_dir)
    finishes = valid_events(tables.read("raw_events"), [FINISH])
    return reporters.count_disputed_results(finishes, tables.read("raw_maps"))


def reporter_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's clock skew against opponents; a one-second skew duplicates a match."""
    starts = valid_events(Tables(spark, data_dir).read("raw_events"), [START])
    return reporters.estimate_reporter_clock_skew(starts)


def session_state_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gap-based sessions with device-reported states and operating systems."""
    return sessions.audit_session_states(Model.load(spark, data_dir, PING).pings)


def session_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of matches outside sessions, which per-OS profiles exclude."""
    model = Model.load(spark, data_dir, PING, *REPORT_TYPES)
    return sessions.compute_session_coverage(model.user_matches, model.sessions)
