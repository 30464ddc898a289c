"""Live tables that validate events individually, before deduplication and match reconstruction.

State is kept in streaming aggregations rather than ``dropDuplicates``, because partial aggregation
runs before the shuffle: a burst of duplicates of one event cannot overload a single task.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from matchlytics.functions.dates import epoch_date, period_index, period_start
from matchlytics.functions.outcomes import player_a_outcome
from matchlytics.operators import cleaning
from matchlytics.operators.catalog import attach_map_names, flag_known_maps
from matchlytics.operators.matches import SERIES_KEY
from matchlytics.operators.repair import PLAYER_PAIR_KEY, normalize_player_pairs
from matchlytics.schemas import (
    DATE,
    DOUBLE,
    FINISH,
    LONG,
    PING,
    REPORT_TYPES,
    TEXT,
    build_schema,
)
from matchlytics.sources.changelog import ChangeTable, compute_changes, build_key_filter
from matchlytics.sources.scratch import materialize
from matchlytics.sources.tables import Tables
from matchlytics.streaming.runner import Run


@dataclass(frozen=True)
class LiveTable:
    """A result table kept up to date by a streaming query.

    ``updates`` builds rows matching ``schema`` from the event stream and ``fixed_inputs``.
    ``measures`` maps each measure column to the aggregate function that merges its updates; the
    other columns form the key. Without measures, ``updates`` emits each row once and the table
    is append-only.
    """

    name: str
    schema: StructType
    measures: dict[str, Callable[[str], Column]]
    updates: Callable[..., DataFrame]
    fixed_inputs: Sequence[str] = ("raw_maps",)
    order: str | None = None

    def at(self, spark: SparkSession, base_dir: str) -> ChangeTable:
        """Return the ``ChangeTable`` that stores this table under ``base_dir``."""
        key_cols = [name for name in self.schema.names if name not in self.measures]
        return ChangeTable(
            spark, f"{base_dir}/{self.name}", self.schema, key_cols, self.order
        )

    def follow(self, source: Tables, base_dir: str, config: Run) -> StreamingQuery:
        """Stream ``raw_events`` into the table, using batch ids as revisions for idempotency."""
        table = self.at(source.spark, base_dir)
        static_dfs = (source.read(name) for name in self.fixed_inputs)
        update_stream = self.updates(config.read(source, "raw_events"), *static_dfs)

        def aggregate_by_key(df: DataFrame) -> DataFrame:
            measures = [
                agg_func(name).alias(name) for name, agg_func in self.measures.items()
            ]
            return df.groupBy(*table.key).agg(*measures) if measures else df

        def build_changes(updates_df: DataFrame) -> DataFrame:
            if not self.measures:
                return updates_df.withColumn("added", F.lit(True))
            existing_df = table.read(
                build_key_filter(updates_df.select(*table.key)), table.near(updates_df)
            )
            return compute_changes(
                existing_df, aggregate_by_key(existing_df.unionByName(updates_df))
            )

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Fully evaluate even a replayed batch, since that commits the streaming state.
            updates_df = materialize(
                aggregate_by_key(batch_df.select(*self.schema.names)), table.spark
            )
            current_revision = table.revision()
            if current_revision is None:
                table.write_snapshot(batch_id, updates_df)
            elif batch_id > current_revision:
                table.write_changes(batch_id, build_changes(updates_df))
            elif batch_id < current_revision:
                raise ValueError(
                    f"{table.location} was not written from {config.checkpoint}"
                )

        return config.start(update_stream, upsert_batch, "update")


def confirmed_results(events: DataFrame, maps: DataFrame) -> DataFrame:
    """Build ``CONFIRMED_RESULTS`` updates: each result once, when both players have reported it."""
    reports_df = cleaning.flag_self_contained_reports(
        normalize_player_pairs(_get_valid_events(events, FINISH)), maps
    )
    first_report_times = [
        f"min(if({side}, batch_time, NULL))" for side in ("by_a", "NOT by_a")
    ]
    both_reported = " AND ".join(
        f"{report_time} IS NOT NULL" for report_time in first_report_times
    )
    newly_confirmed = f"greatest({', '.join(first_report_times)}) = max(batch_time)"
    return (
        reports_df.filter("sound")
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(
            *SERIES_KEY,
            F.col("ts").alias("finish_time"),
            player_a_outcome().alias("outcome"),
        )
        .agg(F.expr(f"{both_reported} AND {newly_confirmed} AS confirmed"))
        .filter("confirmed")
    )


def map_activity(events: DataFrame, maps: DataFrame) -> DataFrame:
    """Build ``MAP_ACTIVITY`` updates: distinct finishes and players per map and date."""
    null_player = F.lit(None).cast(TEXT)
    null_ts = F.lit(None).cast(LONG)
    # Expand each report into three rows: one for the finish and one for each player.
    stacked = F.stack(
        F.lit(3),
        *PLAYER_PAIR_KEY,
        "ts",
        "player_a",
        null_player,
        null_ts,
        "player_b",
        null_player,
        null_ts,
    )
    activity_df = attach_map_names(
        normalize_player_pairs(_get_valid_events(events, FINISH)), maps
    ).select(
        "map_id",
        "map_name",
        epoch_date("ts").alias("date"),
        stacked.alias("a", "b", "at"),
    )
    is_finish = F.col("at").isNotNull()
    return _deduplicate_stream(activity_df).withColumns(
        {"finish_cnt": is_finish.cast(LONG), "player_cnt": (~is_finish).cast(LONG)}
    )


def players_online(
    events: DataFrame, step: int = 300, steps_per_period: int = 3
) -> DataFrame:
    """Build ``PLAYERS_ONLINE`` updates: distinct players per device OS and sliding window."""
    window_starts = (
        period_start(period_index("ts", step) - offset, step)
        for offset in range(steps_per_period)
    )
    pings_df = _get_valid_events(events, PING)
    windowed_df = pings_df.select(
        F.explode(F.array(*window_starts)).alias("period_start"), "device_os", "user_id"
    )
    return _deduplicate_stream(windowed_df).withColumn(
        "player_cnt", F.lit(1).cast(LONG)
    )


def unknown_maps(events: DataFrame, maps: DataFrame) -> DataFrame:
    """Build ``UNKNOWN_MAPS`` updates: report and reporter counts for ids not in the catalog."""
    reports_df = cleaning.filter_envelope(events).filter(
        cleaning.has_event_type(*REPORT_TYPES)
    )
    flagged_df = flag_known_maps(
        cleaning.parse_payloads(reports_df, REPORT_TYPES), maps
    )
    # State is keyed by map and reporter; the null reporter's row holds the map's running total.
    is_total = F.col("reporter").isNull()
    return (
        flagged_df.filter(F.col("map_id").isNotNull() & ~F.col("known_map"))
        .withColumn("reporter", F.explode(F.array("user_id", F.lit(None))))
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("map_id", "reporter")
        .agg(
            F.when(is_total, F.count("*")).alias("report_cnt"),
            (~is_total & _is_new()).cast(LONG).alias("reporter_cnt"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def _get_valid_events(events: DataFrame, event_type: str) -> DataFrame:
    return cleaning.validate_events(cleaning.filter_envelope(events), [event_type])


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears."""
    timestamped_df = stream_df.withColumn("batch_time", F.current_timestamp())
    return (
        timestamped_df.groupBy(*stream_df.columns)
        .agg(_is_new().alias("new"))
        .filter("new")
        .drop("new")
    )


def _is_new() -> Column:
    """Return whether a key has appeared in only one micro-batch.

    Spark assigns each micro-batch a single timestamp and reuses it when the batch is replayed.
    """
    return F.min("batch_time") == F.max("batch_time")


CONFIRMED_RESULTS = LiveTable(
    "confirmed_results",
    build_schema(
        player_a=TEXT, player_b=TEXT, map_id=TEXT, finish_time=LONG, outcome=DOUBLE
    ),
    measures={},
    updates=confirmed_results,
)
MAP_ACTIVITY = LiveTable(
    "map_activity",
    build_schema(
        map_id=TEXT, map_name=TEXT, date=DATE, finish_cnt=LONG, player_cnt=LONG
    ),
    measures={"finish_cnt": F.sum, "player_cnt": F.sum},
    updates=map_activity,
)
PLAYERS_ONLINE = LiveTable(
    "players_online",
    build_schema(period_start=LONG, device_os=TEXT, player_cnt=LONG),
    measures={"player_cnt": F.sum},
    updates=players_online,
    fixed_inputs=(),
    order="period_start",
)
UNKNOWN_MAPS = LiveTable(
    "unknown_maps",
    build_schema(
        map_id=TEXT, report_cnt=LONG, reporter_cnt=LONG, first_ts=LONG, last_ts=LONG
    ),
    measures={
        "report_cnt": F.max,
        "reporter_cnt": F.sum,
        "first_ts": F.min,
        "last_ts": F.max,
    },
    updates=unknown_maps,
)
LIVE_TABLES = (CONFIRMED_RESULTS, MAP_ACTIVITY, PLAYERS_ONLINE, UNKNOWN_MAPS)
