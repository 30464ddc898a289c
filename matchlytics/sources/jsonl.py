"""Readers for event and map files in JSON Lines format.

Files are read as text and each line is parsed against a declared schema. Spark's JSON source
would turn an array, or two objects on one line, into rows instead of flagging it as malformed.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from matchlytics.functions.json import nested_literal, with_json_object
from matchlytics.functions.text import is_blank, parse_long
from matchlytics.operators.skew import lookup
from matchlytics.schemas import REFUSED_FILES, TEXT, build_schema
from matchlytics.sources import files
from matchlytics.sources.scratch import materialize
from matchlytics.sources.tables import create_empty_df

# Read every field as a string, since producers send quoted numbers and numeric ids.
EVENT_LINE = build_schema(
    id=TEXT, timestamp=TEXT, event_type=TEXT, user_id=TEXT, event_data=TEXT
)
MAP_LINE = build_schema(id=TEXT, name=TEXT)


@dataclass(frozen=True)
class LoadResult:
    """Rows from accepted files, plus the ``file_name`` and ``file_path`` of rejected files.

    ``malformed_cnt`` is null for files that were skipped because of their name.
    """

    rows: DataFrame
    refused: DataFrame


def read_lines(reader: DataFrameReader | DataStreamReader, location: str) -> DataFrame:
    """Read a file, directory or glob as ``file_name``, ``file_path`` and ``line_text`` rows.

    A multipart file, delivered as a ``file_name=<name>`` directory, is treated as a single file.
    """
    lines = reader.text(location, lineSep="\n")
    file_path = F.col("_metadata.file_path")
    if "file_name" in lines.columns:
        lines = reader.schema("value string, file_name string").text(
            location, lineSep="\n"
        )
        file_name = F.col("file_name")
        file_path = F.left(
            file_path, F.length(file_path) - F.length("_metadata.file_name") - 1
        )
    else:
        file_name = F.url_decode(
            F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
        )
    return lines.select(
        file_name.alias("file_name"),
        file_path.alias("file_path"),
        F.col("value").alias("line_text"),
    )


def find_hidden_files(spark: SparkSession, location: str) -> DataFrame:
    """Return the files Spark skips because of a leading ``_`` or ``.`` as rejected files."""
    hidden_files = [
        {"file_name": name, "file_path": path}
        for path in files.glob_paths(spark, f"{location}{{,/[_.]*}}")
        if (name := basename(path))[0] in "_."
        and name != "_SUCCESS"
        and not name.endswith(".crc")
    ]
    if not hidden_files:
        return create_empty_df(spark, REFUSED_FILES)
    entries = nested_literal(hidden_files, f"array<{REFUSED_FILES.simpleString()}>")
    return spark.range(1, numPartitions=1).select(F.inline(entries))


def read_numbered_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read lines with a 1-based ``line_no`` per file, even if the file is split across tasks."""
    block = F.struct("_metadata.file_path", "_metadata.file_block_start")
    indexed_df = materialize(
        read_lines(spark.read, location).withColumns(
            {"block": block, "position": F.monotonically_increasing_id()}
        )
    )
    cumulative_window = Window.partitionBy("file_path").orderBy("block")
    offsets_df = indexed_df.groupBy("file_path", "block").agg(
        (F.sum(F.count("*")).over(cumulative_window) - F.max("position")).alias("shift")
    )
    return lookup(indexed_df, offsets_df, ["file_path", "block"]).select(
        "file_name", (F.col("position") + F.col("shift")).alias("line_no"), "line_text"
    )


def classify_lines(
    lines: DataFrame, schema: StructType, as_json: Collection[str] = ()
) -> DataFrame:
    """Add the parsed ``record`` and the ``blank`` and ``malformed`` flags to each line."""
    flagged_df = lines.withColumn("blank", is_blank(F.col("line_text")))
    json_text = F.expr("if(blank, NULL, line_text)")
    parsed_df = with_json_object(flagged_df, "record", json_text, schema, as_json)
    return parsed_df.withColumn("malformed", ~F.col("blank") & F.col("record").isNull())


def parse_event_lines(lines: DataFrame) -> LoadResult:
    """Parse raw events with their ``file_name``. Payloads stay JSON text, ``null`` if missing."""
    record = F.col("record")
    return _load_whole_files(
        classify_lines(lines, EVENT_LINE, as_json=["event_data"]),
        parse_long(record["id"]).alias("id"),
        parse_long(record["timestamp"]).alias("ts"),
        record["event_type"].alias("event_type"),
        record["user_id"].alias("user_id"),
        F.coalesce(record["event_data"], F.lit("null")).alias("event_data"),
    )


def parse_map_lines(lines: DataFrame) -> LoadResult:
    """Parse map catalog rows without deduplicating them."""
    result = _load_whole_files(
        classify_lines(lines, MAP_LINE),
        F.col("record.id").alias("map_id"),
        F.col("record.name").alias("map_name"),
    )
    return LoadResult(result.rows.drop("file_name"), result.refused)


def read_events_jsonl(spark: SparkSession, location: str) -> LoadResult:
    """Read event files, rejecting any with a non-blank line that is not a single JSON object."""
    return _read_files(spark, location, parse_event_lines)


def read_maps_jsonl(spark: SparkSession, location: str) -> LoadResult:
    """Read a map catalog file, rejecting it if a non-blank line is not a single JSON object."""
    return _read_files(spark, location, parse_map_lines)


def _read_files(
    spark: SparkSession, location: str, parse: Callable[[DataFrame], LoadResult]
) -> LoadResult:
    result = parse(read_lines(spark.read, location))
    return LoadResult(
        result.rows, result.refused.unionByName(find_hidden_files(spark, location))
    )


def _load_whole_files(classified_df: DataFrame, *columns: Column) -> LoadResult:
    """Accept or reject each file as a whole, parsing lines once without shuffling them by file."""
    file_cols = ["file_name", "file_path"]
    parsed_df = materialize(
        classified_df.filter("NOT blank").select(*file_cols, *columns, "malformed")
    )
    rejected_df = (
        parsed_df.filter("malformed")
        .groupBy(*file_cols)
        .agg(F.count("*").alias("malformed_cnt"))
    )
    accepted_df = lookup(
        parsed_df, rejected_df.select("file_path"), ["file_path"], "left_anti"
    )
    return LoadResult(accepted_df.drop("file_path", "malformed"), rejected_df)
