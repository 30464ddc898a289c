"""Merge-on-read Parquet tables backed by an append-only changelog.

Parquet files cannot be updated in place, and rewriting a table for each batch would cost as much
as rebuilding it. A ``ChangeTable`` is a ``snapshot=<revision>`` folder followed by
``changes=<revision>`` folders of added and removed rows. A folder is visible only after Spark
writes its ``_SUCCESS`` marker, so an interrupted job leaves the table unchanged. Concurrent
writers are not supported.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from matchlytics.operators.sieve import (
    is_small,
    build_bloom_filter,
    split_by_bloom_filter,
    sparse_lookup,
)
from matchlytics.schemas import LONG, build_schema
from matchlytics.sources import files
from matchlytics.sources.ranges import compute_covering_ranges, overlaps_ranges
from matchlytics.sources.scratch import COMPACT_CODEC
from matchlytics.sources.tables import create_empty_df, estimate_size_bytes

RowFilter = Callable[[DataFrame], DataFrame]

_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# Parquet compresses each page independently. With default page sizes and high event volume, a
# match's start and finish land on different pages, so their shared IDs would be stored twice.
_LARGE_PAGE_OPTIONS = {
    "parquet.page.size": 8 * 1024 * 1024,
    "parquet.page.row.count.limit": 100_000,
}


def build_key_filter(keys: DataFrame) -> RowFilter:
    """Build a filter that semi-joins its input to ``keys`` on all columns of ``keys``."""
    return lambda df: sparse_lookup(df, keys, keys.columns, "left_semi")


def compute_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compute the diff from ``old`` to ``new``; ``added`` is true for inserts, false for deletes."""
    removed = old.selectExpr("*", "false AS added")
    added = new.selectExpr("*", "true AS added")
    return _compute_net_changes(removed.unionByName(added))


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    data_cols = [name for name in changes.columns if name != "added"]
    net_counts = changes.groupBy(*data_cols).agg(
        F.expr("sum(if(added, 1, -1)) AS balance")
    )
    return net_counts.filter("balance != 0").selectExpr(
        *data_cols, "balance > 0 AS added"
    )


@dataclass(frozen=True)
class ChangeTable:
    """A merge-on-read table with one row per ``key``, using null-safe key equality.

    Each file is sorted by the integer column ``order``, so range reads can skip data using Parquet
    statistics. The table is compacted once ``max_changes`` change folders accumulate.
    """

    spark: SparkSession
    location: str
    schema: StructType
    key: Sequence[str]
    order: str | None = None
    max_changes: int = 100

    def revision(self) -> int | None:
        """Return the latest committed revision, or None if nothing has been written."""
        return max(
            self._revisions("snapshot") + self._revisions("changes"), default=None
        )

    def began_after(self, revision: int) -> bool:
        """Return whether ``revision`` predates the table, making changes since it unavailable."""
        return all(rev > revision for rev in self._revisions("snapshot"))

    def read(
        self, row_filter: RowFilter | None = None, within: Column | None = None
    ) -> DataFrame:
        """Read the current rows.

        The ``within`` predicate is pushed down to every scan. ``row_filter`` is applied next, so
        only the selected rows are anti-joined against the deletes.
        """
        within = F.lit(True) if within is None else within
        snapshot_rev = max(self._revisions("snapshot"), default=None)
        change_folders = (
            [] if snapshot_rev is None else self._changes_after(snapshot_rev)
        )
        changelog = self._scan(
            []
            if snapshot_rev is None
            else [f"snapshot={snapshot_rev}", *change_folders]
        )
        df = changelog.filter(F.col("added") & within)
        df = df if row_filter is None else row_filter(df)
        if change_folders:
            deletes = self._scan(change_folders).filter(~F.col("added") & within)
            if row_filter is None and not is_small(changelog):
                candidates, unmatched = split_by_bloom_filter(
                    df, self.key, build_bloom_filter(deletes.select(*self.key))
                )
                df = unmatched.unionByName(self._without(candidates, deletes))
            else:
                df = self._without(df, deletes)
        return df.selectExpr(*self.schema.names)

    def near(self, df: DataFrame) -> Column | None:
        """Build a ``read`` predicate covering every ``order`` value in the materialized ``df``."""
        if self.order is None:
            return None
        return overlaps_ranges(
            compute_covering_ranges(df, self.order), self.order
        ) | F.isnull(self.order)

    def changes_since(self, revision: int) -> DataFrame:
        """Return the net changes since ``revision``, reading only the change folders."""
        change_folders = self._changes_after(revision)
        changes = self._scan(change_folders).drop("revision")
        return _compute_net_changes(changes) if len(change_folders) > 1 else changes

    def bytes_since(self, revision: int) -> int:
        """Estimate the size of changes after ``revision``, or of the table if created later."""
        snapshots = (
            self._revisions("snapshot")[-1:] if self.began_after(revision) else []
        )
        folders = [f"snapshot={rev}" for rev in snapshots]
        folders += self._changes_after(max([revision, *snapshots]))
        return estimate_size_bytes(self._scan(folders)) if folders else 0

    def versions_since(
        self, revision: int, include_unchanged: bool = True
    ) -> DataFrame:
        """Return each key's ``old`` row at ``revision``, current ``new`` row and ``change_kind``."""
        row = F.struct(*self.schema.names)
        is_added = F.col("added")
        changed = (
            self.changes_since(revision)
            .groupBy(*self.key)
            .agg(
                F.any_value(F.when(~is_added, row), True).alias("old"),
                F.any_value(F.when(is_added, row), True).alias("new"),
                F.when(F.bool_and(is_added), "inserted")
                .when(F.bool_or(is_added), "updated")
                .otherwise("deleted")
                .alias("change_kind"),
            )
        )
        if not include_unchanged:
            return changed
        unchanged = sparse_lookup(
            self.read(), changed.select(*self.key), self.key, "left_anti"
        ).select(
            *self.key,
            row.alias("old"),
            row.alias("new"),
            F.lit("unchanged").alias("change_kind"),
        )
        return unchanged.unionByName(changed)

    def write_snapshot(self, revision: int, df: DataFrame) -> None:
        """Write a full snapshot at ``revision``. Every table must start with a snapshot."""
        self._write("snapshot", revision, df.withColumn("added", F.lit(True)))

    def write_changes(self, revision: int, changes: DataFrame) -> None:
        """Write a diff against the current rows (see ``compute_changes``) as a new revision."""
        self._write("changes", revision, changes)
        if (
            len(self._changes_after(self._revisions("snapshot")[-1]))
            >= self.max_changes
        ):
            self.compact()

    def compact(self) -> None:
        """Merge the changes into a new snapshot to speed up reads. Older folders are retained."""
        revision = self.revision()
        if revision is not None and revision not in self._revisions("snapshot"):
            self.write_snapshot(revision, self.read())

    def _without(self, df: DataFrame, deletes: DataFrame) -> DataFrame:
        tombstones = deletes.selectExpr(
            f"struct({', '.join(self.key)}, revision) AS gone"
        )
        keys_match = " AND ".join(f"{name} <=> gone.{name}" for name in self.key)
        return df.join(
            tombstones,
            F.expr(f"{keys_match} AND gone.revision > revision"),
            "left_anti",
        )

    def _revisions(self, kind: str) -> list[int]:
        committed_folders = files.list_completed_folders(self.spark, self.location)
        name_parts = (name.partition("=") for name in committed_folders)
        return sorted(int(rev) for prefix, _, rev in name_parts if prefix == kind)

    def _changes_after(self, revision: int) -> list[str]:
        return [
            f"changes={rev}" for rev in self._revisions("changes") if rev > revision
        ]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = build_schema(self.schema, added=BooleanType(), revision=LONG)
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.location}/{f}" for f in folders)
        )

    def _write(self, kind: str, revision: int, df: DataFrame) -> None:
        if revision in self._revisions(kind):
            raise FileExistsError(f"{self.location} already has revision {revision}")
        records = df.selectExpr(
            *self.schema.names, "added", f"bigint({revision}) AS revision"
        )
        if self.order:
            records = records.sortWithinPartitions(self.order)
        writer = (
            records.write.mode("overwrite")
            .option(_SUCCESS_MARKER_SETTING, True)
            .options(**_LARGE_PAGE_OPTIONS)
        )
        writer.parquet(f"{self.location}/{kind}={revision}", compression=COMPACT_CODEC)
