"""Approximate percentiles and heavy hitters."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.dates import week_start

_PERCENTILES = (50, 90, 99)


def approx_duration_percentiles(
    matches: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate match duration percentiles per map and week, to within ``rank_error`` in rank."""
    quantiles = [percent / 100 for percent in _PERCENTILES]
    estimates = F.percentile_approx("duration", quantiles, math.ceil(1 / rank_error))
    return matches.groupBy("map_id", week_start("date").alias("week_start")).agg(
        F.count("*").alias("match_cnt"),
        *(
            estimates[i].alias(f"p{percent}_duration")
            for i, percent in enumerate(_PERCENTILES)
        ),
        F.max("duration").alias("max_duration"),
    )


def approx_heavy_reporters(
    raw_events: DataFrame,
    min_share: float = 0.001,
    error: float = 0.0002,
    num_buckets: int = 512,
) -> DataFrame:
    """Find all users with at least ``min_share`` of events, and none below ``min_share - error``.

    Builds frequent-items sketches in one pass over a single column, without shuffling by user.
    With k counters, the count error is at most 3.5 / k of the rows, here half of ``error``.
    Per-task sketches are merged into at most ``num_buckets`` before the final single-task merge.
    """
    threshold = min_share - error / 2
    max_candidates = F.lit(math.ceil(1 / (min_share - error)))
    num_counters = F.lit(math.ceil(7 / error))
    sketch = F.call_function("approx_top_k_accumulate", F.col("user_id"), num_counters)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("summary"), num_counters
    )
    top_k = F.call_function("approx_top_k_estimate", F.col("summary"), max_candidates)
    return (
        raw_events.filter(F.col("user_id").isNotNull())
        .select("user_id", (F.spark_partition_id() % num_buckets).alias("merger"))
        .groupBy("merger")
        .agg(sketch.alias("summary"), F.count("*").alias("row_cnt"))
        # Group by a constant so empty input yields no rows instead of an untyped sketch.
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("summary"), F.sum("row_cnt").alias("total_cnt"))
        .select(F.inline(top_k).alias("user_id", "event_cnt"), "total_cnt")
        .filter(F.col("event_cnt") >= threshold * F.col("total_cnt"))
    )
