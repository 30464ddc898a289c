"""Streaming jobs that process all available data in ``data_dir`` and then stop.

Checkpoints and results are stored under ``state_dir``. Rerunning a job with the same ``state_dir``
reads only newly added files. If it is omitted, the job starts over in a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from matchlytics.incremental.model import CLEAN_EVENTS, MATCHES, SESSIONS
from matchlytics.incremental.store import MAPS, Store, Stored
from matchlytics.sources.scratch import new_scratch_path
from matchlytics.sources.tables import Tables
from matchlytics.streaming import ingest, live
from matchlytics.streaming.runner import Run


def stream_clean_events(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Incrementally update the clean event table from the raw event stream."""
    return _run_maintenance_stream(Tables(spark, data_dir), CLEAN_EVENTS, state_dir)


def stream_sessions(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Sessionize the event stream and return all play sessions, including open ones."""
    return _run_maintenance_stream(Tables(spark, data_dir), SESSIONS, state_dir)


def stream_matches(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Reconstruct matches as both players' start and finish reports arrive."""
    return _run_maintenance_stream(Tables(spark, data_dir), MATCHES, state_dir)


def stream_confirmed_results(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Emit each result once for reward payouts, as soon as both players' reports agree."""
    return _run_live_table_stream(
        Tables(spark, data_dir), live.CONFIRMED_RESULTS, state_dir
    )


def stream_map_activity(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Compute provisional finish and player counts per map and day."""
    return _run_live_table_stream(Tables(spark, data_dir), live.MAP_ACTIVITY, state_dir)


def stream_players_online(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Count distinct players per device OS in 15-minute windows that slide every 5 minutes."""
    return _run_live_table_stream(
        Tables(spark, data_dir), live.PLAYERS_ONLINE, state_dir
    )


def stream_unknown_maps(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Track played map ids missing from the catalog, whose matches are silently dropped."""
    return _run_live_table_stream(Tables(spark, data_dir), live.UNKNOWN_MAPS, state_dir)


def stream_hourly_counts(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Count events per hour, with a separate count for those arriving after the hour closed."""
    base_dir, config = _prepare_stream(spark, state_dir, "hourly_intake")
    target = Tables(spark, base_dir)
    batches = config.read(Tables(spark, data_dir), "event_batches")
    ingest.count_hourly(batches, target, config).awaitTermination()
    return ingest.read_hourly_counts(target)


def _prepare_stream(
    spark: SparkSession, state_dir: str | None, name: str
) -> tuple[str, Run]:
    base_dir = state_dir or new_scratch_path(spark, "stream")
    return base_dir, Run(f"{base_dir}/checkpoints/{name}")


def _run_maintenance_stream(
    tables: Tables, target: Stored, state_dir: str | None
) -> DataFrame:
    base_dir, config = _prepare_stream(tables.spark, state_dir, target.name)
    store = Store(tables.spark, base_dir)
    if MAPS in target.lineage():
        store.merge_maps(tables.read("raw_maps"))
    ingest.maintain_tables(
        config.read(tables, "raw_events"), store, config, target
    ).awaitTermination()
    return store.read(target)


def _run_live_table_stream(
    tables: Tables, live_table: live.LiveTable, state_dir: str | None
) -> DataFrame:
    base_dir, config = _prepare_stream(tables.spark, state_dir, live_table.name)
    live_table.follow(tables, base_dir, config).awaitTermination()
    return live_table.at(tables.spark, base_dir).read()
