"""Audits of events rejected during cleaning and of players missing from the reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlytics.functions.dates import epoch_date
from matchlytics.operators import cleaning
from matchlytics.operators.cleaning import has_event_type
from matchlytics.operators.skew import split_skewed_groups
from matchlytics.quality.deliveries import build_time_range_aggregates
from matchlytics.schemas import EVENT_TYPES, RAW_EVENTS, REGISTRATION, REPORT_TYPES
from matchlytics.sources.scratch import materialize

# Rejection reasons for each cleaning stage, in pipeline order.
STAGE_REASONS = {
    "well_formed": ("unknown_type", "missing_field"),
    "deduplicated": ("duplicate_id",),
    "validated": ("self_match", "bad_payload"),
    "clean": ("unrecoverable",),
}


def rejected_events(raw_events: DataFrame, maps: DataFrame) -> DataFrame:
    """Return every raw event rejected by cleaning, with the first ``reason`` that applies."""
    reason = F.col("reason")
    columns = [*RAW_EVENTS.names, "reason"]
    envelope_error = F.when(
        ~has_event_type(*EVENT_TYPES) | F.col("event_type").isNull(), "unknown_type"
    ).when(~cleaning.has_required_fields(), "missing_field")
    content_error = (
        F.when(F.col("duplicate"), "duplicate_id")
        .when(F.col("opponent_id") == F.col("user_id"), "self_match")
        .when(~cleaning.has_valid_payload(), "bad_payload")
    )
    classified_events = materialize(
        cleaning.parse_payloads(_flag_duplicates(raw_events))
        .withColumn("reason", content_error)
        .filter(reason.isNotNull() | has_event_type(*REPORT_TYPES))
    )
    unrecoverable = cleaning.find_unrecoverable_reports(
        classified_events.filter(reason.isNull()), maps
    )
    return (
        raw_events.withColumn("reason", envelope_error)
        .select(*columns)
        .unionByName(classified_events.select(*columns))
        .unionByName(
            unrecoverable.withColumn("reason", F.lit("unrecoverable")).select(*columns)
        )
        .filter(reason.isNotNull())
    )


def _flag_duplicates(raw_events: DataFrame) -> DataFrame:
    """Return well-formed rows with a ``duplicate`` flag, set on all but the retained row per id.

    Skewed ids are salted with the input partition id (``heat``) and ranked per salt first. Local
    duplicates keep their salt, so only each partition's top row is shuffled to a single task.
    """
    is_duplicate = (
        F.row_number().over(
            Window.partitionBy("id", "heat").orderBy(*cleaning.DEDUP_ORDER)
        )
        > 1
    )
    non_skewed, skewed = split_skewed_groups(raw_events, ["id"])
    events = cleaning.filter_envelope(non_skewed).withColumn(
        "heat", F.lit(None).cast("int")
    )
    if skewed is not None:
        salted = cleaning.filter_envelope(skewed).withColumn(
            "heat", F.spark_partition_id()
        )
        events = events.unionByName(
            salted.withColumn("heat", F.when(is_duplicate, F.col("heat")))
        )
    return events.withColumn(
        "duplicate", F.col("heat").isNotNull() | is_duplicate
    ).drop("heat")


def build_daily_cleaning_funnel(
    raw_events: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Count the rows remaining after each cleaning stage, per date and event type."""
    is_raw = F.col("reason").isNull()
    remaining_count = F.count_if(is_raw)
    stage_counts = [remaining_count.alias("raw_cnt")]
    for stage, reasons in STAGE_REASONS.items():
        remaining_count = remaining_count - F.count_if(F.col("reason").isin(*reasons))
        stage_counts.append(remaining_count.alias(f"{stage}_cnt"))
    event_type = F.when(has_event_type(*EVENT_TYPES), F.col("event_type")).otherwise(
        "other"
    )
    return (
        raw_events.unionByName(rejected, allowMissingColumns=True)
        .groupBy(epoch_date("ts").alias("date"), event_type.alias("event_type"))
        .agg(*stage_counts)
    )


def find_unregistered_players(
    clean_events: DataFrame, raw_events: DataFrame
) -> DataFrame:
    """Find players who send events or appear as opponents but have no valid registration."""
    is_sender = F.col("role") == 0
    participants = clean_events.select(
        "ts",
        "event_type",
        F.posexplode(F.array("user_id", "opponent_id")).alias("role", "user_id"),
    )
    registration_attempts = (
        raw_events.filter(has_event_type(REGISTRATION)).select("user_id").distinct()
    )
    return (
        participants.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count_if(is_sender).alias("sent_cnt"),
            F.count_if(~is_sender).alias("named_cnt"),
            *build_time_range_aggregates(),
            F.bool_or(has_event_type(REGISTRATION)).alias("registered"),
        )
        .filter(~F.col("registered"))
        .drop("registered")
        .join(
            registration_attempts.withColumn("registration_rejected", F.lit(True)),
            "user_id",
            "left",
        )
        .fillna({"registration_rejected": False})
    )
