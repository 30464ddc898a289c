"""Data quality checks for incoming files and the raw event log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.json import explode_key_types
from matchlytics.functions.text import parse_long
from matchlytics.operators.skew import lookup
from matchlytics.schemas import TEXT, build_schema
from matchlytics.sources.jsonl import classify_lines
from matchlytics.sources.scratch import materialize
from matchlytics.sources.tables import Tables


def build_time_range_aggregates() -> list[Column]:
    """Return aggregate expressions for ``first_ts`` and ``last_ts``."""
    return [F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")]


def check_event_files(numbered_lines: DataFrame, target: Tables) -> DataFrame:
    """Summarise each file and write malformed lines, which block loading, to ``quarantined_lines``."""
    is_malformed = F.col("malformed")

    def is_invalid_number(key: str) -> Column:
        return (
            F.col("record")[key].isNotNull() & parse_long(F.col("record")[key]).isNull()
        )

    line_stats = materialize(
        classify_lines(numbered_lines, build_schema(id=TEXT, timestamp=TEXT))
        .groupBy(
            "file_name",
            "malformed",
            F.when(is_malformed, F.col("line_no")).alias("line_no"),
            F.when(is_malformed, F.col("line_text")).alias("line_text"),
        )
        .agg(
            F.count("*").alias("line_cnt"),
            F.count_if("blank").alias("blank_cnt"),
            F.count_if(is_invalid_number("id") | is_invalid_number("timestamp")).alias(
                "bad_number_cnt"
            ),
        )
    )
    quarantined = line_stats.filter(is_malformed).select(
        "file_name", "line_no", "line_text"
    )
    target.replace("quarantined_lines", quarantined)
    return line_stats.groupBy("file_name").agg(
        F.sum("line_cnt").alias("line_cnt"),
        F.sum("blank_cnt").alias("blank_cnt"),
        F.sum(F.when(is_malformed, F.col("line_cnt")).otherwise(0)).alias(
            "malformed_cnt"
        ),
        F.min("line_no").alias("first_malformed_line"),
        F.sum("bad_number_cnt").alias("bad_number_cnt"),
        F.bool_and(~is_malformed).alias("loadable"),
    )


def find_duplicate_id_conflicts(raw_events: DataFrame) -> DataFrame:
    """Find duplicate event ids and classify each as ``exact``, ``retimed`` or ``conflict``.

    Duplicates are detected from the id column alone, and only their rows are compared in full.
    """
    events_with_id = raw_events.filter(F.col("id").isNotNull())
    duplicate_ids = events_with_id.groupBy("id").count().filter(F.col("count") > 1)
    variants = (
        lookup(events_with_id, duplicate_ids, ["id"], "left_semi")
        .groupBy(
            "id", "ts", F.struct("event_type", "user_id", "event_data").alias("content")
        )
        .agg(F.count("*").alias("copies"))
    )
    return variants.groupBy("id").agg(
        F.sum("copies").alias("copy_cnt"),
        F.count("*").alias("variant_cnt"),
        *build_time_range_aggregates(),
        F.when(F.count("*") == 1, "exact")
        .when(F.min("content") == F.max("content"), "retimed")
        .otherwise("conflict")
        .alias("kind"),
    )


def profile_payload_keys(raw_events: DataFrame) -> DataFrame:
    """Return the row count and time range per event type, payload key and JSON type.

    Most payloads are exact duplicates, so each distinct payload is parsed only once.
    """
    distinct_payloads = raw_events.groupBy("event_type", "event_data").agg(
        F.count("*").alias("rows"), *build_time_range_aggregates()
    )
    return (
        explode_key_types(distinct_payloads, F.col("event_data"))
        .groupBy("event_type", F.col("json_key").alias("payload_key"), "json_type")
        .agg(
            F.sum("rows").alias("row_cnt"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )
