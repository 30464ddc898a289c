"""Incremental jobs that run on the tables in ``data_dir`` using a store in scratch space.

Each job builds its table from ``raw_events``, applies the later updates and compares the result
with the initial table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlytics.incremental.model import CLEAN_EVENTS, MATCHES, SESSIONS
from matchlytics.incremental.reports import MAP_STATS, USER_STATS
from matchlytics.incremental.store import EVENTS, MAPS, Store, Stored
from matchlytics.operators.matches import MATCH_KEY
from matchlytics.sources.jsonl import parse_map_lines
from matchlytics.sources.scratch import new_scratch_path
from matchlytics.sources.tables import Tables


def merge_event_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated events after all batches, with each event's source batch."""
    return _run_incremental_loads(spark, data_dir, EVENTS).select(
        "new.*", "change_kind"
    )


def update_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions that exist before or after all batches, with how late pings changed each."""
    versions = _run_incremental_loads(spark, data_dir, SESSIONS)
    return versions.withColumn("row", F.coalesce("new", "old")).select(
        "row.*", "change_kind"
    )


def update_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches that the batches added, removed or paired differently."""
    return _run_incremental_loads(spark, data_dir, MATCHES, unchanged=False).select(
        *MATCH_KEY,
        "new.finish_time",
        "new.outcome",
        F.col("old.finish_time").alias("old_finish_time"),
        F.col("old.outcome").alias("old_outcome"),
        "change_kind",
    )


def upsert_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player report after all batches, recomputing only the affected players."""
    current = _run_incremental_loads(spark, data_dir, USER_STATS).filter(
        F.col("new").isNotNull()
    )
    return current.select("new.*", F.col("old").isNull().alias("is_new"))


def restate_map_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map report after all batches, with each day's previous match count."""
    current = _run_incremental_loads(spark, data_dir, MAP_STATS).filter(
        F.col("new").isNotNull()
    )
    return current.select("new.*", F.col("old.match_cnt").alias("old_match_cnt")).drop(
        "user_id"
    )


def backfill_new_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the next catalog version and return each map with its match counts before and after."""
    tables = Tables(spark, data_dir)
    store = _init_store(tables, CLEAN_EVENTS, MATCHES)
    base_revision = store.revision()
    old_matches = store.read(MATCHES)

    file_metadata = dict.fromkeys(("file_name", "file_path"), F.lit("map_lines"))
    store.merge_maps(
        parse_map_lines(tables.read("map_lines").withColumns(file_metadata)).rows
    )
    store.refresh(CLEAN_EVENTS, MATCHES)

    catalog = (
        store.table(MAPS).versions_since(base_revision).select("new.*", "change_kind")
    )
    catalog = catalog.replace(
        {"inserted": "added", "updated": "renamed"}, subset=["change_kind"]
    )
    for name, matches in {
        "old_match_cnt": old_matches,
        "match_cnt": store.read(MATCHES),
    }.items():
        counts = matches.groupBy("map_id").agg(F.count("*").alias(name))
        catalog = catalog.join(counts, "map_id", "left").fillna({name: 0})
    return catalog


def _init_store(tables: Tables, *targets: Stored) -> Store:
    store = Store(tables.spark, new_scratch_path(tables.spark, "store"))
    if any(MAPS in table.lineage() for table in targets):
        store.merge_maps(tables.read("raw_maps"))
    store.merge_events(tables.read("raw_events"))
    store.refresh(*targets)
    return store


def _run_incremental_loads(
    spark: SparkSession, data_dir: str, target: Stored, unchanged: bool = True
) -> DataFrame:
    tables = Tables(spark, data_dir)
    store = _init_store(tables, target)
    base_revision = store.revision()
    store.apply_batches(tables.read("event_batches"), target)
    return store.table(target).versions_since(base_revision, unchanged)
