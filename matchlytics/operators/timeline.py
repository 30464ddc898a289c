"""Running totals and lag values over ordered groups of any size.

Non-skewed groups use a plain window function, which processes each group in one task. Skewed
groups are range-partitioned into slices instead: the window runs within each slice, and a summary
of one row per slice carries state across slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from matchlytics.operators.skew import (
    lookup,
    get_shuffle_partitions,
    split_skewed_groups,
)
from matchlytics.sources.scratch import COMPACT_CODEC, materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class Timeline:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be unique within a group."""

    whole: DataFrame | None
    sliced: DataFrame | None
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> "Timeline":
        """Build a timeline from a materialized table, range-partitioning its skewed groups."""
        return cls.from_parts(*split_skewed_groups(df, keys), keys, order)

    @classmethod
    def from_parts(
        cls,
        non_skewed: DataFrame | None,
        skewed: DataFrame | None,
        keys: Sequence[str],
        order: Sequence[str],
    ) -> "Timeline":
        """Build a timeline from rows already split into non-skewed and skewed groups."""
        if skewed is None:
            return cls(non_skewed, None, keys, order)
        # Range bounds are sampled, so materialize the slices to keep them stable in later steps.
        partitioned = skewed.repartitionByRange(*keys, *order)
        sliced = materialize(
            partitioned.withColumn(_SLICE, F.spark_partition_id()), codec=COMPACT_CODEC
        )
        return cls(non_skewed, sliced, keys, order)

    @property
    def rows(self) -> DataFrame:
        """All rows, with the columns added so far."""
        if self.sliced is None:
            return self.whole
        sliced = self.sliced.drop(_SLICE)
        return sliced if self.whole is None else self.whole.unionByName(sliced)

    def running_totals(self, **amounts: Column) -> "Timeline":
        """Add an inclusive cumulative sum column for each named amount, which must be non-null."""

        def build_cumulative_sums(window: WindowSpec) -> dict[str, Column]:
            running_window = window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            return {
                name: F.sum(amount).over(running_window)
                for name, amount in amounts.items()
            }

        preceding_slices = self._slice_order().rowsBetween(
            Window.unboundedPreceding, -1
        )
        return self._scan(
            build_cumulative_sums,
            carried={
                name: F.sum(F.sum(a)).over(preceding_slices)
                for name, a in amounts.items()
            },
            combine=lambda local_sum, offset: local_sum + F.coalesce(offset, F.lit(0)),
        )

    def previous(self, *columns: str) -> "Timeline":
        """Add a ``previous`` struct with the given columns of the preceding row, if any."""
        values = F.struct(*columns)
        last_in_slice = F.max_by(values, F.struct(*self.order))
        return self._scan(
            lambda window: {"previous": F.lag(values).over(window)},
            carried={"previous": F.lag(last_in_slice).over(self._slice_order())},
            combine=F.coalesce,
        )

    def _slice_order(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE)

    def _scan(
        self,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
        carried: dict[str, Column],
        combine: Callable[[Column, Column], Column],
    ) -> "Timeline":
        whole, sliced = self.whole, self.sliced
        if whole is not None:
            whole = whole.withColumns(
                build_columns(Window.partitionBy(*self.keys).orderBy(*self.order))
            )
        if sliced is not None:
            slice_key = [*self.keys, _SLICE]
            # Each boundary splits one group, so the row count is at most skewed groups plus slices.
            carried_state = sliced.groupBy(*slice_key).agg(
                F.struct(*(value.alias(name) for name, value in carried.items())).alias(
                    "_carry"
                )
            )
            local_columns = build_columns(
                Window.partitionBy(*slice_key).orderBy(*self.order)
            )
            partitioned = sliced.repartitionById(
                get_shuffle_partitions(sliced.sparkSession), _SLICE
            )
            sliced = (
                lookup(partitioned, F.broadcast(carried_state), slice_key)
                .withColumns(
                    {
                        name: combine(value, F.col("_carry")[name])
                        for name, value in local_columns.items()
                    }
                )
                .drop("_carry")
            )
        return replace(self, whole=whole, sliced=sliced)


def add_global_running_total(
    df: DataFrame,
    order: Sequence[str],
    output_col: str,
    amount: Column,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a running total over the whole table, or over a few groups that are all large."""
    single_group = df.withColumn("_all", F.lit(True))
    timeline = Timeline.from_parts(None, single_group, ["_all", *keys], order)
    return timeline.running_totals(**{output_col: amount}).rows.drop("_all")


def number_rows(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Prepend a consecutive row number starting at 1, avoiding a single-partition sort."""
    return add_global_running_total(df, order, output_col, F.lit(1)).select(
        output_col, *df.columns
    )
