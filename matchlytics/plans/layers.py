"""Jobs that make up a full refresh: load, clean and model.

Each job reads only the persisted tables of the previous layer and overwrites all of its outputs,
so jobs can run independently and an interrupted refresh can simply be rerun. Completed tables
are marked with a build id, which is the version of the raw tables they were built from.
"""

import logging
import uuid
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.operators.cleaning import (
    drop_unrecoverable,
    flag_needs_mirror,
    valid_events,
)
from matchlytics.operators.matches import explode_matches_by_player
from matchlytics.operators.sessions import attribute_sessions, number_sessions
from matchlytics.plans.model import (
    MODEL_LAYER,
    MODEL_TABLES,
    RAW_LAYER,
    Model,
    get_model_build_id,
)
from matchlytics.reports.maps import map_stats
from matchlytics.reports.players import user_stats_all, user_stats_os
from matchlytics.session import run_concurrently
from matchlytics.sources.jsonl import LoadResult, read_events_jsonl, read_maps_jsonl
from matchlytics.sources.scratch import materialize, scratch_scope
from matchlytics.sources.tables import MissingTableError, Tables, overwrite

log = logging.getLogger(__name__)

_MAX_LOGGED_FILES = 100


def load_events(events_path: str, target: Tables) -> LoadResult:
    """Overwrite ``raw_events`` from accepted files and list rejected files in ``refused_files``."""
    with scratch_scope(target.spark):
        result = read_events_jsonl(target.spark, events_path)
        refused_files = target.replace_loads("refused_files", result.refused)
        log_refused_files(refused_files)
        return LoadResult(
            target.replace_loads("raw_events", result.rows), refused_files
        )


def load_maps(catalog_path: str, target: Tables) -> DataFrame:
    """Overwrite ``raw_maps`` from a catalog file; a malformed file leaves the table empty."""
    with scratch_scope(target.spark):
        result = read_maps_jsonl(target.spark, catalog_path)
        log_refused_files(result.refused)
        maps = target.replace("raw_maps", result.rows)
    log.info("Loaded %d maps", maps.count())
    return maps


def log_refused_files(refused_files: DataFrame) -> None:
    """Log up to ``_MAX_LOGGED_FILES`` rejected files; the ``refused_files`` table lists all."""
    rows = refused_files.take(_MAX_LOGGED_FILES + 1)
    for file_name, _, malformed_cnt in rows[:_MAX_LOGGED_FILES]:
        reason = (
            f"{malformed_cnt} malformed line(s)"
            if malformed_cnt
            else "its name hides it"
        )
        log.warning("Refused %s: %s", file_name, reason)
    if len(rows) > _MAX_LOGGED_FILES:
        log.warning(
            "Refused %d files in all: see the table refused_files",
            refused_files.count(),
        )


def clean(source: Tables, target: Tables) -> DataFrame:
    """Overwrite ``clean_events``, partitioned by event type for downstream partition pruning.

    Valid events are written directly to the table. The few events that require a mirror event
    go to a separate partition, which is then overwritten with only those that have one.
    """
    table_name = "clean_events"
    build_id = source.version(*RAW_LAYER)
    maps = source.read("raw_maps")
    with scratch_scope(target.spark):
        flagged_df = flag_needs_mirror(valid_events(source.read("raw_events")), maps)
        valid_df = target.replace(
            table_name, flagged_df, ["needs_mirror", "event_type"]
        )
        recovered_df = materialize(
            drop_unrecoverable(valid_df, maps).filter("needs_mirror")
        )
        overwrite(
            recovered_df,
            f"{target.location(table_name)}/needs_mirror=true",
            ["event_type"],
        )
    target.mark_built(build_id, table_name)
    return target.read(table_name)


def build_model(source: Tables, maps: DataFrame, target: Tables) -> DataFrame:
    """Overwrite the seven model tables and ``maps``, and register the three report views.

    Clean events are read from ``source``; ``target`` can be queried without them. Returns the
    name, kind and row count of each model table and report.
    """
    spark = target.spark
    model = Model(source.read("clean_events"), maps)
    build_id = source.build_id("clean_events") or uuid.uuid4().hex

    def store(**tables: DataFrame) -> dict[str, DataFrame]:
        write_tasks = (partial(target.replace, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(spark, *write_tasks)))

    with scratch_scope(spark):
        sessions = number_sessions(model.sessions)
        # Sort to enable data skipping when a report filters on a single map.
        matches = model.matches.sortWithinPartitions("map_id", "date")
        tables = store(users=model.users, sessions=sessions, matches=matches, maps=maps)
    user_matches = explode_matches_by_player(tables["matches"])
    store(
        dated_matches=tables["matches"].drop("start_time", "finish_time"),
        user_matches=user_matches,
        dated_user_matches=user_matches.drop("start_time", "finish_time"),
        user_match_sessions=attribute_sessions(user_matches, tables["sessions"]),
    )
    target.mark_built(build_id, *MODEL_LAYER)
    kind = F.when(F.col("relation_name").isin(*MODEL_TABLES), "table").otherwise("view")
    return count_rows(register_views(target)).select(
        "relation_name", kind.alias("kind"), "row_cnt"
    )


def register_views(model: Tables) -> dict[str, DataFrame]:
    """Register the seven model tables, ``maps`` and the three reports as temporary views.

    Reports are evaluated lazily. Returns every view except ``maps``, keyed by name.
    """
    tables, _ = _read_complete_model(model)
    users = tables["users"]
    sessions = tables["sessions"]
    maps = tables["maps"]
    relations = tables | {
        "user_stats_all": user_stats_all(users, sessions, tables["user_matches"], maps),
        "user_stats_os": user_stats_os(
            users, sessions, tables["user_match_sessions"], maps
        ),
        "map_stats": map_stats(tables["matches"], users),
    }
    for name, df in relations.items():
        df.createOrReplaceTempView(name)
    return {name: model.spark.table(name) for name in relations if name != "maps"}


def copy_model(source: Tables, target: Tables) -> None:
    """Copy a persisted model to another directory, excluding its source events."""
    tables, build_id = _read_complete_model(source)
    run_concurrently(
        target.spark, *(partial(target.replace, *table) for table in tables.items())
    )
    target.mark_built(build_id, *MODEL_LAYER)


def refresh(source: Tables, target: Tables) -> DataFrame:
    """Rebuild the clean and model layers from the raw tables and return the model summary."""
    clean(source, target)
    return build_model(target, source.read("raw_maps"), target)


def rebuild(events_path: str, catalog_path: str, target: Tables) -> DataFrame:
    """Rebuild all three layers from the input files and return the model summary."""
    load_events(events_path, target)
    load_maps(catalog_path, target)
    return refresh(target, target)


def count_rows(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per relation with its ``relation_name`` and ``row_cnt``."""
    counts = (df.agg(F.lit(name), F.count("*")) for name, df in relations.items())
    return reduce(DataFrame.union, counts).toDF("relation_name", "row_cnt")


def _read_complete_model(model: Tables) -> tuple[dict[str, DataFrame], str]:
    tables = {name: model.read(name) for name in MODEL_LAYER}
    build_id = get_model_build_id(model)
    if build_id is None:
        raise MissingTableError(
            f"The model in {model.folder} is unfinished: build it again"
        )
    return tables, build_id
