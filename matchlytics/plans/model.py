"""The core data model used by all reports and analyses."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlytics.operators.cleaning import has_event_type, valid_events
from matchlytics.operators.matches import build_matches, explode_matches_by_player
from matchlytics.operators.sessions import attach_sessions, build_sessions
from matchlytics.operators.skew import lookup
from matchlytics.operators.users import extract_users
from matchlytics.schemas import EVENT_TYPES, PING, REGISTRATION, REPORT_TYPES
from matchlytics.sources.scratch import COMPACT_CODEC, materialize
from matchlytics.sources.tables import MissingTableError, Tables

RAW_LAYER = ("raw_events", "raw_maps")
MODEL_TABLES = (
    "users",
    "sessions",
    "matches",
    "dated_matches",
    "user_matches",
    "dated_user_matches",
    "user_match_sessions",
)
MODEL_LAYER = (*MODEL_TABLES, "maps")
_DERIVED_TABLES = MODEL_TABLES[:3]


def get_model_build_id(tables: Tables) -> str | None:
    """Return the build id shared by all model tables in a directory, or None if there is none."""
    build_id = tables.build_id("maps")
    return (
        build_id
        if build_id and all(tables.build_id(name) == build_id for name in MODEL_TABLES)
        else None
    )


@dataclass(frozen=True)
class Model:
    """Users, sessions and matches, derived lazily from validated or clean events.

    A job declares the ``event_types`` it needs, so payloads of other types are never shuffled or
    parsed. Accessing a table that needs another type raises an error instead of returning no rows.
    """

    events: DataFrame | None
    maps: DataFrame | None
    event_types: Sequence[str] = EVENT_TYPES
    stored: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def from_raw(
        cls,
        raw_events: DataFrame,
        maps: DataFrame | None,
        event_types: Sequence[str] = EVENT_TYPES,
    ) -> "Model":
        """Build a model from raw events. ``maps`` may be None if match reports are not needed."""
        events = valid_events(raw_events, event_types)
        if _has_reports(event_types):
            # Reports are read twice (skew detection, then pairing), so materialize events sorted by
            # type. Null out ping ids, which are no longer needed and would dominate storage.
            pruned_events = events.withColumn(
                "id", F.when(~has_event_type(PING), F.col("id"))
            )
            events = materialize(
                pruned_events.sortWithinPartitions(_build_event_sort_key()),
                codec=COMPACT_CODEC,
            )
        return cls(events, maps, event_types)

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, *event_types: str) -> "Model":
        """Load the model stored in ``data_dir``.

        If it is missing or out of sync with the raw tables, derive it from those tables instead.
        """
        tables = Tables(spark, data_dir)
        event_types = event_types or EVENT_TYPES
        build_id = get_model_build_id(tables)
        if (
            not build_id
            or tables.has(*RAW_LAYER)
            and build_id != tables.version(*RAW_LAYER)
        ):
            maps = tables.read("raw_maps") if _has_reports(event_types) else None
            return cls.from_raw(tables.read("raw_events"), maps, event_types)
        events = (
            tables.read("clean_events")
            if tables.build_id("clean_events") == build_id
            else None
        )
        stored = {
            name: tables.read(name).drop("session_id") for name in _DERIVED_TABLES
        }
        return cls(events, tables.read("maps"), event_types, stored)

    def with_sessions_of(self, players: DataFrame) -> "Model":
        """Return a copy with sessions limited to ``players``, without sessionizing anyone else."""

        def filter_to_players(df: DataFrame) -> DataFrame:
            return lookup(df, players, ["user_id"], "left_semi")

        has_stored_sessions = "sessions" in self.stored
        sessions = (
            filter_to_players(self.sessions)
            if has_stored_sessions
            else build_sessions(filter_to_players(self.pings))
        )
        return replace(self, stored={**self.stored, "sessions": sessions})

    def storing(self, *table_names: str) -> "Model":
        """Return a copy with the given tables materialized, for jobs that read them repeatedly."""
        model = self
        for name in table_names:
            if name not in model.stored:
                table = materialize(getattr(model, name), codec=COMPACT_CODEC)
                model = replace(model, stored={**model.stored, name: table})
        return model

    @property
    def pings(self) -> DataFrame:
        """Valid activity pings."""
        return self._events_of(PING)

    @property
    def reports(self) -> DataFrame:
        """Valid match start and finish events before repair. Unrecoverable ones may be missing."""
        return self._events_of(*REPORT_TYPES)

    @cached_property
    def users(self) -> DataFrame:
        """One row per valid registration."""
        return self._table(
            "users", lambda: extract_users(self._events_of(REGISTRATION))
        )

    @cached_property
    def sessions(self) -> DataFrame:
        """One row per session, keyed by ``user_id`` and ``session_start``."""
        return self._table("sessions", lambda: build_sessions(self.pings))

    @cached_property
    def matches(self) -> DataFrame:
        """One row per match, with the outcome for ``player_a``."""
        return self._table("matches", lambda: build_matches(self.reports, self.maps))

    @property
    def user_matches(self) -> DataFrame:
        """Two rows per match, one for each player."""
        return explode_matches_by_player(self.matches)

    @property
    def session_matches(self) -> DataFrame:
        """The ``user_matches`` that finished within a session, joined to that session."""
        return attach_sessions(self.user_matches, self.sessions, "finish_time")

    def _table(self, name: str, build_table: Callable[[], DataFrame]) -> DataFrame:
        return self.stored[name] if name in self.stored else build_table()

    def _events_of(self, *event_types: str) -> DataFrame:
        missing = [
            event_type
            for event_type in event_types
            if event_type not in self.event_types
        ]
        if missing:
            raise ValueError(
                f"This model was loaded without {', '.join(missing)} events"
            )
        if self.events is None:
            raise MissingTableError(
                "Table clean_events is missing beside the stored model"
            )
        return self.events.filter(has_event_type(*event_types))


def _build_event_sort_key() -> Column:
    """Build a numeric sort key that clusters pings by player and reports by player pair.

    Clustered player ids compress well, both in the stored table and in downstream shuffles.
    """
    type_order = f"CASE event_type WHEN '{REGISTRATION}' THEN 0L WHEN '{PING}' THEN 1L ELSE 2L END"
    pair_hash = "hash(least(user_id, opponent_id), greatest(user_id, opponent_id))"
    return F.expr(f"shiftleft({type_order}, 32) + {pair_hash}")


def _has_reports(event_types: Sequence[str]) -> bool:
    return any(event_type in REPORT_TYPES for event_type in event_types)
