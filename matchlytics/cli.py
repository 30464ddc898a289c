"""Load game telemetry, build the model and query it."""

import argparse
import inspect
import logging
import sys
import uuid
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from matchlytics.incremental.model import CLEAN_EVENTS
from matchlytics.incremental.reports import MAP_STATS, USER_STATS
from matchlytics.incremental.store import EVENTS, Store
from matchlytics.plans import layers
from matchlytics.plans.erasure import erase_accounts
from matchlytics.plans.model import Model
from matchlytics.quality.deliveries import check_event_files
from matchlytics.registry import AREAS, get_named_queries
from matchlytics.reports import maps, players
from matchlytics.schemas import RAW_EVENTS, REGISTRATION, REPORT_TYPES
from matchlytics.session import build_session
from matchlytics.sources.archive import EventArchive
from matchlytics.sources.jsonl import (
    read_events_jsonl,
    read_maps_jsonl,
    read_numbered_lines,
)
from matchlytics.sources.scratch import scratch_scope
from matchlytics.sources.tables import MissingTableError, Tables, export_json_records
from matchlytics.streaming import ingest, live
from matchlytics.streaming.runner import Run

_STORED = {
    table.name: table
    for table in (*CLEAN_EVENTS.lineage(), *USER_STATS.lineage(), *MAP_STATS.lineage())
}
_LIVE = {table.name: table for table in live.LIVE_TABLES}


def check_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate event files and quarantine the lines that would make a load fail."""
    return check_event_files(
        read_numbered_lines(spark, args.events), Tables(spark, args.tables)
    )


def load_events(spark: SparkSession, args: Namespace) -> None:
    """Load event files into the raw event table, overwriting the previous load."""
    layers.load_events(args.events, Tables(spark, args.tables))


def load_maps(spark: SparkSession, args: Namespace) -> None:
    """Load a catalogue file into the raw map table, overwriting the previous load."""
    layers.load_maps(args.maps, Tables(spark, args.tables))


def clean(spark: SparkSession, args: Namespace) -> None:
    """Build the clean event table from the raw tables."""
    layers.clean(Tables(spark, args.tables), Tables(spark, args.into or args.tables))


def build_model(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the user, session and match tables from the clean events."""
    source = Tables(spark, args.tables)
    target = Tables(spark, args.into or args.tables)
    return layers.build_model(source, source.read("raw_maps"), target)


def rebuild(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load, clean and build the model in one run."""
    return layers.rebuild(args.events, args.maps, Tables(spark, args.tables))


def erase(spark: SparkSession, args: Namespace) -> DataFrame:
    """Erase accounts, and the events that reference them, from the raw, clean and model tables."""
    accounts = spark.read.text(args.accounts).toDF("user_id").filter("user_id != ''")
    return erase_accounts(Tables(spark, args.tables), accounts)


def archive_events(spark: SparkSession, args: Namespace) -> None:
    """Merge a numbered batch into a compacted, date-partitioned archive of raw events."""
    archive = EventArchive(spark, args.archive, args.file_bytes)
    archive.fold_in(
        _load_input_events(spark, args, f"{args.archive}/_refused"), args.batch_no
    )


def user_stats(spark: SparkSession, args: Namespace) -> DataFrame:
    """List players by playtime, optionally filtered by country and operating system."""
    stats = players.query_user_stats(
        Model.load(spark, args.tables), args.countries, args.oss
    )
    return players.sort_by_playtime(stats)


def map_stats(spark: SparkSession, args: Namespace) -> DataFrame:
    """List daily statistics for one map, newest first."""
    model = Model.load(spark, args.tables, REGISTRATION, *REPORT_TYPES)
    return maps.query_map_stats(model, args.map_name, args.date_from, args.date_to)


def chart(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count matches per map over the most recent days in the data."""
    model = Model.load(spark, args.tables, *REPORT_TYPES)
    counts = maps.recent_map_counts(model.matches, model.maps, args.days)
    return (
        maps.build_dense_map_series(counts)
        if args.series
        else maps.build_chart_records(counts)
    )


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL over the tables, the maps and the three reports of a built model."""
    layers.register_views(Tables(spark, args.tables))
    return spark.sql(args.statement)


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query; use the list command to see the available queries."""
    query = get_named_queries()[args.query]
    unknown_options = dict(args.set).keys() - set(_get_query_options(query))
    if unknown_options:
        raise ValueError(
            f"{args.query} has no option {', '.join(sorted(unknown_options))}"
        )
    return query(spark, args.tables, **dict(args.set))


def merge_events(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of events into a store and refresh the affected tables."""
    store = Store(spark, args.store)
    store.merge_events(_load_input_events(spark, args, args.store))
    store.refresh(*(_STORED[name] for name in args.keep))


def merge_maps(spark: SparkSession, args: Namespace) -> None:
    """Merge a catalogue version into a store and backfill matches on newly added maps."""
    load_result = read_maps_jsonl(spark, args.maps)
    layers.log_refused_files(load_result.refused)
    store = Store(spark, args.store)
    store.merge_maps(load_result.rows)
    if store.table(EVENTS).revision() is not None:
        store.refresh(*(_STORED[name] for name in args.keep))


def read_store(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the current rows of a table in a store."""
    if args.table in _LIVE:
        table = _LIVE[args.table].at(spark, args.store)
    else:
        table = Store(spark, args.store).table(_STORED[args.table])
    if table.revision() is None:
        raise MissingTableError(f"Nothing has been written to {table.location}")
    return table.read()


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the accumulated changes of a store's tables into new snapshots."""
    for table in _STORED.values():
        Store(spark, args.store).table(table).compact()


def follow_files(spark: SparkSession, args: Namespace) -> None:
    """Stream event files into the raw event table as they arrive in a directory."""
    config = _build_run_config(args)
    ingest.load_event_files(
        args.events, Tables(spark, args.tables), config
    ).awaitTermination()


def follow_events(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a store as rows are appended to the raw event table."""
    config = _build_run_config(args)
    events = config.read(Tables(spark, args.tables), "raw_events")
    targets = (_STORED[name] for name in args.keep)
    ingest.maintain_tables(
        events, Store(spark, args.store), config, *targets
    ).awaitTermination()


def follow_live(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a live table as rows are appended to the raw event table."""
    config = _build_run_config(args)
    _LIVE[args.result].follow(
        Tables(spark, args.tables), args.store, config
    ).awaitTermination()


def _load_input_events(
    spark: SparkSession, args: Namespace, rejects_dir: str
) -> DataFrame:
    """Read the input events, recording rejected files in a table under ``rejects_dir``."""
    if args.parquet:
        return spark.read.schema(RAW_EVENTS).parquet(args.events)
    result = read_events_jsonl(spark, args.events)
    layers.log_refused_files(result.refused)
    Tables(spark, rejects_dir).write_part(
        "refused_files", result.refused, load=str(uuid.uuid4())
    )
    return result.rows


def _build_run_config(args: Namespace) -> Run:
    return Run(args.checkpoint, args.every, args.batch_bytes)


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


_KEY_VALUE_ARG_KWARGS = {
    "type": _assignment,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}
_ARGUMENTS = {
    "map_name": {"help": "the map's exact name"},
    "query": {"choices": sorted(get_named_queries()), "metavar": "query"},
    "statement": {"help": "a Spark SQL query"},
    "table": {"choices": [*_STORED, *_LIVE]},
    "result": {"choices": list(_LIVE)},
    "--tables": {"required": True, "help": "the folder of Parquet tables"},
    "--into": {"help": "the folder to write to, if not that of --tables"},
    "--events": {
        "required": True,
        "help": "a JSON Lines file of events, or a folder of them",
    },
    "--maps": {"required": True, "help": "the JSON Lines file of the map catalogue"},
    "--countries": {"help": "comma-separated country codes"},
    "--oss": {"help": "comma-separated operating systems: iOS, Android"},
    "--date-from": {"help": "the first date, as YYYY-MM-DD"},
    "--date-to": {"help": "the last date, as YYYY-MM-DD"},
    "--days": {
        "type": int,
        "default": maps.CHART_DAYS,
        "help": "the length of the period",
    },
    "--series": {"action": "store_true", "help": "give one zero-filled series per map"},
    "--set": {**_KEY_VALUE_ARG_KWARGS, "help": "an option of the query"},
    "--store": {
        "required": True,
        "help": "the folder of incrementally maintained tables",
    },
    "--parquet": {
        "action": "store_true",
        "help": "the delivery is Parquet, not JSON Lines",
    },
    "--keep": {
        "nargs": "+",
        "choices": list(_STORED),
        "default": [USER_STATS.name, MAP_STATS.name],
        "help": "the tables to bring up to date, with those they are derived from",
    },
    "--checkpoint": {
        "required": True,
        "help": "the folder in which the stream keeps its progress",
    },
    "--every": {
        "help": "keep running and look for input this often, such as '1 minute'"
    },
    "--batch-bytes": {
        "type": int,
        "default": Run.batch_bytes,
        "help": "the size of a micro-batch",
    },
    "--accounts": {
        "required": True,
        "help": "text files with one user id on each line",
    },
    "--archive": {"required": True, "help": "the folder of the raw log by date"},
    "--batch-no": {
        "type": int,
        "required": True,
        "help": "a number that is folded in only once",
    },
    "--file-bytes": {
        "type": int,
        "default": EventArchive.file_bytes,
        "help": "the size of a file",
    },
    "--export": {"help": "write all rows as JSON Lines into this new folder"},
    "--replace": {
        "action": "store_true",
        "help": "let the export replace an earlier one",
    },
    "--show": {
        "type": int,
        "default": 20,
        "help": "how many rows to print when not exporting",
    },
}
_OUTPUT_OPTIONS = ("--export", "--replace", "--show")
_STREAMING_OPTIONS = ("--checkpoint", "--every", "--batch-bytes")
_COMMANDS: dict[Callable, Sequence[str]] = {
    check_files: ("--events", "--tables", *_OUTPUT_OPTIONS),
    load_events: ("--events", "--tables"),
    load_maps: ("--maps", "--tables"),
    clean: ("--tables", "--into"),
    build_model: ("--tables", "--into", *_OUTPUT_OPTIONS),
    rebuild: ("--events", "--maps", "--tables", *_OUTPUT_OPTIONS),
    erase: ("--accounts", "--tables", *_OUTPUT_OPTIONS),
    archive_events: (
        "--events",
        "--parquet",
        "--archive",
        "--batch-no",
        "--file-bytes",
    ),
    user_stats: ("--tables", "--countries", "--oss", *_OUTPUT_OPTIONS),
    map_stats: ("map_name", "--tables", "--date-from", "--date-to", *_OUTPUT_OPTIONS),
    chart: ("--tables", "--days", "--series", *_OUTPUT_OPTIONS),
    sql: ("statement", "--tables", *_OUTPUT_OPTIONS),
    run: ("query", "--tables", "--set", *_OUTPUT_OPTIONS),
    merge_events: ("--events", "--parquet", "--store", "--keep"),
    merge_maps: ("--maps", "--store", "--keep"),
    read_store: ("table", "--store", *_OUTPUT_OPTIONS),
    compact: ("--store",),
    follow_files: ("--events", "--tables", *_STREAMING_OPTIONS),
    follow_events: ("--tables", "--store", "--keep", *_STREAMING_OPTIONS),
    follow_live: ("result", "--tables", "--store", *_STREAMING_OPTIONS),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        _list_queries()
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("matchlytics").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    try:
        with scratch_scope(spark):
            result = args.command(spark, args)
            if result is not None and args.export:
                export_json_records(result, args.export, args.replace)
            elif result is not None:
                result.show(args.show, truncate=False)
    except (AnalysisException, MissingTableError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="matchlytics", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument("--conf", **_KEY_VALUE_ARG_KWARGS, help="a Spark setting")
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="List the queries.").set_defaults(command=None)
    for command, arguments in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _get_query_options(query: Callable) -> list[str]:
    return list(inspect.signature(query).parameters)[2:]


def _list_queries() -> None:
    for area in AREAS:
        print(area)
        for name, query in get_named_queries(area).items():
            options = "".join(f" [{option}]" for option in _get_query_options(query))
            print(f"  {name}{options}\n      {query.__doc__.splitlines()[0]}")
