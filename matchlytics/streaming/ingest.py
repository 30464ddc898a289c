"""Streaming ingestion into the raw event log, the model tables and the hourly counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchlytics.functions.dates import HOUR, period_index, period_start
from matchlytics.incremental.store import Store, Stored
from matchlytics.operators.cleaning import has_event_type
from matchlytics.plans.layers import log_refused_files
from matchlytics.schemas import EVENT_TYPES, LONG, TEXT, build_schema
from matchlytics.sources import files
from matchlytics.sources.jsonl import find_hidden_files, parse_event_lines, read_lines
from matchlytics.sources.scratch import materialize
from matchlytics.sources.tables import Tables
from matchlytics.streaming.runner import Run

_HOURLY_INTAKE_SCHEMA = build_schema(
    hour_start=LONG, event_type=TEXT, on_time_cnt=LONG, late_cnt=LONG, batch_no=LONG
)


def load_event_files(landing_dir: str, target: Tables, config: Run) -> StreamingQuery:
    """Append each JSON Lines file that arrives in ``landing_dir`` to ``raw_events`` exactly once.

    Files must appear atomically. Malformed files are logged and recorded in ``refused_files``.
    Files starting with ``_`` or ``.`` may still be uploading, so they are only logged. The table
    may already contain a batch load, and other streams may also append to it.
    """
    spark = target.spark

    def append_batch(lines: DataFrame, batch_id: int) -> None:
        result = parse_event_lines(lines)
        batch_name = config.batch_name(spark, batch_id)
        log_refused_files(result.refused)
        log_refused_files(find_hidden_files(spark, landing_dir))
        target.write_part("refused_files", result.refused, load=batch_name)
        target.write_part("raw_events", result.rows, load=batch_name)

    # A multipart file must not be split across micro-batches.
    multipart_dirs = files.glob_paths(spark, f"{landing_dir}/file_name=*", folders=True)
    return config.start(
        read_lines(
            spark.readStream if multipart_dirs else config.reader(spark), landing_dir
        ),
        append_batch,
    )


def maintain_tables(
    events: DataFrame, store: Store, config: Run, *targets: Stored
) -> StreamingQuery:
    """Incrementally update ``targets`` to match a full rebuild from all events streamed so far."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.merge_events(batch_df, batch_id)
        store.refresh(*targets)

    return config.start(events, merge_batch)


def count_hourly(
    batches: DataFrame, target: Tables, config: Run, grace_hours: int = 2
) -> StreamingQuery:
    """Count events per hour for each source batch, tracking late events separately.

    An hour is closed once an earlier batch contained an event ``grace_hours`` past its end. Rows
    for a closed hour, which a watermark would drop, are counted separately and written to
    ``late_events``. Source batches must arrive in ``batch_no`` order.
    """
    hour_start = F.col("hour_start")
    is_late = F.col("late")

    def count_batch(batch_df: DataFrame, batch_id: int) -> None:
        filtered_df = batch_df.filter(
            has_event_type(*EVENT_TYPES) & F.col("ts").isNotNull()
        )
        hourly_df = filtered_df.withColumn(
            "hour_start", period_start(period_index("ts", HOUR), HOUR)
        )
        events_df = materialize(hourly_df, target.spark)
        for (batch_no,) in sorted(events_df.select("batch_no").distinct().collect()):
            prior_counts_df = _read_hourly_intake(target).filter(
                F.col("batch_no") < batch_no
            )
            latest_hour = prior_counts_df.agg(
                F.max(period_index(hour_start, HOUR))
            ).first()[0]
            is_closed = (
                period_index(hour_start, HOUR) + grace_hours < F.lit(latest_hour)
            ).eqNullSafe(True)
            source_batch_df = events_df.filter(
                F.col("batch_no") == batch_no
            ).withColumn("late", is_closed)
            counts_df = source_batch_df.groupBy(hour_start, "event_type").agg(
                F.count_if(~is_late).alias("on_time_cnt"),
                F.count_if(is_late).alias("late_cnt"),
            )
            partition_spec = {
                "batch_no": batch_no,
                "load": config.batch_name(target.spark, batch_id),
            }
            target.write_part(
                "late_events",
                source_batch_df.filter(is_late).drop("late", "batch_no"),
                **partition_spec,
            )
            target.write_part("hourly_intake", counts_df, **partition_spec)

    return config.start(batches, count_batch)


def read_hourly_counts(target: Tables) -> DataFrame:
    """Sum the counts written by ``count_hourly`` by hour and event type."""
    sums = (F.sum(name).alias(name) for name in ("on_time_cnt", "late_cnt"))
    return _read_hourly_intake(target).groupBy("hour_start", "event_type").agg(*sums)


def _read_hourly_intake(target: Tables) -> DataFrame:
    return target.read_parts("hourly_intake", _HOURLY_INTAKE_SCHEMA)
