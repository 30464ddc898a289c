"""Range predicates for data skipping when scanning sorted tables."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Ranges = list[tuple[int, int]]

_MAX_BUCKETS = 4096
_MAX_RANGES = 16


def compute_covering_ranges(
    df: DataFrame, start_col: Column | str, end_col: Column | str | None = None
) -> Ranges:
    """Return a few inclusive ranges covering all integers or intervals in a materialized table.

    The largest gaps are excluded, so one old outlier does not force a scan of all later data.
    """
    bounds = F.min(start_col).alias("low"), F.max(
        start_col if end_col is None else end_col
    ).alias("high")
    for bits in range(10, 64, 6):
        buckets = (
            df.groupBy(F.shiftright(start_col, bits))
            .agg(*bounds)
            .dropna()
            .take(_MAX_BUCKETS + 1)
        )
        if len(buckets) <= _MAX_BUCKETS:
            break
    if not buckets:
        return []
    buckets.sort()
    gaps, running_max = [], buckets[0].high
    for bucket in buckets[1:]:
        if bucket.low > running_max:
            gaps.append((running_max, bucket.low))
        running_max = max(running_max, bucket.high)
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    endpoints = [
        buckets[0].low,
        *(point for gap in sorted(largest_gaps) for point in gap),
        running_max,
    ]
    return list(zip(endpoints[::2], endpoints[1::2]))


def overlaps_ranges(
    ranges: Ranges, start_col: str, end_col: str | None = None
) -> Column:
    """Return whether a column, or the interval between two columns, overlaps any of the ranges."""
    predicates = (
        (F.col(start_col) <= high) & (F.col(end_col or start_col) >= low)
        for low, high in ranges
    )
    return reduce(or_, predicates, F.lit(False))
