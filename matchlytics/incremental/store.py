"""A directory of tables that are updated incrementally as events and catalog versions arrive.

Merges are idempotent by content: merging a row that is already stored is a no-op. Each derived
table tracks the revision it reflects and resumes from there. To recover from an interruption at
any point, replay the last batch.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchlytics.operators.catalog import map_names, merge_catalogs
from matchlytics.operators.cleaning import DEDUP_ORDER, dedup_events
from matchlytics.operators.sieve import is_small, sparse_lookup
from matchlytics.operators.sizing import fitted_tasks, estimate_source_bytes
from matchlytics.operators.skew import broadcast_if_small, lookup
from matchlytics.schemas import LONG, RAW_EVENTS, RAW_MAPS, build_schema
from matchlytics.session import run_concurrently
from matchlytics.sources.changelog import (
    ChangeTable,
    RowFilter,
    compute_changes,
    build_key_filter,
)
from matchlytics.sources.scratch import COMPACT_CODEC, materialize, scratch_scope
from matchlytics.sources.tables import MissingTableError


@dataclass(frozen=True)
class Stored:
    """The definition of a table in a ``Store``.

    A derived table has ``sources``. ``build`` computes the full table, and ``update`` returns the
    changes between its current revision and the latest. If ``order`` is set, updates locate rows
    with range filters on that column.
    """

    name: str
    schema: StructType
    key: Sequence[str]
    order: str | None = None
    sources: Sequence["Stored"] = ()
    build: Callable[["Store"], DataFrame] | None = None
    update: Callable[["Store", int], DataFrame] | None = None

    def lineage(self) -> list["Stored"]:
        """Return all direct and transitive upstream tables, followed by this table."""
        return [table for source in self.sources for table in source.lineage()] + [self]


EVENTS = Stored("events", build_schema(RAW_EVENTS, batch_no=LONG), ["id"], order="id")
MAPS = Stored("maps", RAW_MAPS, ["map_id"])


@dataclass(frozen=True)
class Store:
    """Storage under ``folder`` for deduplicated events, the catalog and their derived tables."""

    spark: SparkSession
    folder: str

    def table(self, table_def: Stored) -> ChangeTable:
        """Return the versioned ``ChangeTable`` for a table definition."""
        location = f"{self.folder}/{table_def.name}"
        return ChangeTable(
            self.spark, location, table_def.schema, table_def.key, table_def.order
        )

    def read(
        self,
        table_def: Stored,
        only: RowFilter | None = None,
        within: Column | None = None,
    ) -> DataFrame:
        """Read a table's current rows, optionally filtered as described in ``ChangeTable.read``."""
        return self.table(table_def).read(only, within)

    def changes(self, table_def: Stored, since: int) -> DataFrame:
        """Return the rows added or removed after a revision, distinguished by the ``added`` flag."""
        return self.table(table_def).changes_since(since)

    def has_changed(self, table_def: Stored, since: int) -> bool:
        """Return whether a table was written after a revision."""
        return (self.table(table_def).revision() or 0) > since

    def revision(self) -> int:
        """Return the number of event batches and catalog versions merged so far."""
        return max(self.table(source).revision() or 0 for source in (EVENTS, MAPS))

    def merge_events(self, batch: DataFrame, batch_no: int | None = None) -> None:
        """Upsert a batch: insert new ids and replace rows for which it has an earlier duplicate."""
        events = self.table(EVENTS)
        revision = self.revision() + 1
        with scratch_scope(self.spark), fitted_tasks(
            self.spark, estimate_source_bytes(batch)
        ):
            incoming = dedup_events(batch).withColumn(
                "batch_no", F.lit(batch_no).cast(LONG)
            )
            if events.revision() is None:
                events.write_snapshot(revision, incoming)
                return
            incoming = materialize(incoming, self.spark, COMPACT_CODEC)
            events.write_changes(revision, _compute_event_changes(events, incoming))

    def merge_maps(self, new_catalog: DataFrame) -> None:
        """Upsert a catalog version, keeping any existing maps and names that it omits."""
        maps = self.table(MAPS)
        revision = self.revision() + 1
        if maps.revision() is None:
            maps.write_snapshot(revision, map_names(new_catalog))
            return
        changes = compute_changes(maps.read(), merge_catalogs(maps.read(), new_catalog))
        if not changes.isEmpty():
            maps.write_changes(revision, changes)

    def refresh(self, *targets: Stored) -> None:
        """Update the target tables and their upstream tables to the latest revision."""
        pending = {
            table.name: table for target in targets for table in target.lineage()
        }
        revisions = (
            self.table(target).revision() or 0 for target in targets if target.sources
        )
        backlog_bytes = self.table(EVENTS).bytes_since(
            min(revisions, default=self.revision())
        )
        while pending:
            ready = [
                t
                for t in pending.values()
                if all(s.name not in pending for s in t.sources)
            ]
            jobs = [partial(self._catch_up, pending.pop(t.name)) for t in ready]
            with fitted_tasks(self.spark, backlog_bytes):
                run_concurrently(self.spark, *jobs)

    def apply_batches(self, batches: DataFrame, *targets: Stored) -> None:
        """Merge the batches in ``batch_no`` order, refreshing the targets after each one."""
        for (batch_no,) in sorted(batches.select("batch_no").distinct().collect()):
            self.merge_events(batches.filter(F.col("batch_no") == batch_no), batch_no)
            self.refresh(*targets)

    def _catch_up(self, table_def: Stored) -> None:
        table = self.table(table_def)
        table_revision = table.revision()
        if not table_def.sources:
            if table_revision is None:
                raise MissingTableError(
                    f"No {table_def.name} have been merged into {self.folder}"
                )
            return
        with scratch_scope(self.spark):
            if table_revision is None:
                table.write_snapshot(self.revision(), table_def.build(self))
            elif any(
                self.table(source).began_after(table_revision)
                for source in table_def.sources
            ):
                rebuilt = table_def.build(self).select(*table_def.schema.names)
                table.write_changes(
                    self.revision(), compute_changes(table.read(), rebuilt)
                )
            elif any(
                self.has_changed(source, table_revision) for source in table_def.sources
            ):
                table.write_changes(
                    self.revision(), table_def.update(self, table_revision)
                )


def _compute_event_changes(events: ChangeTable, incoming: DataFrame) -> DataFrame:
    """Return the changes from upserting deduplicated incoming events into the stored events.

    Few incoming events match a stored id, and the rest bypass the shuffle.
    """
    stored = events.read(build_key_filter(incoming.select("id")), events.near(incoming))
    row = F.struct(*DEDUP_ORDER, "batch_no")
    duplicates = materialize(stored.select("id", row.alias("old")), codec=COMPACT_CODEC)
    join = lookup if is_small(duplicates) else sparse_lookup
    old = F.col("old")
    is_earlier = F.struct(*DEDUP_ORDER) < old.dropFields("batch_no")
    return (
        join(incoming, broadcast_if_small(duplicates), ["id"], "left")
        .filter(old.isNull() | is_earlier)
        .select(
            "id",
            F.stack(F.lit(2), row, F.lit(True), old, F.lit(False)).alias(
                "row", "added"
            ),
        )
        .filter(F.col("row").isNotNull())
        .select("id", "row.*", "added")
    )
