"""Utilities for handling skewed keys, such as a house account or the null id.

Aggregations need no special handling, since Spark partially aggregates before the shuffle. Joins
use ``lookup``. Windows over unbounded groups use ``build_skew_condition`` to find groups to split.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlytics.sources.tables import estimate_size_bytes

# A group of up to this many rows is cheaper to process in one task than to split.
SMALL_GROUP_SETTING = "spark.matchlytics.smallGroupRows"
_SMALL_GROUP_ROWS = 100_000
_SAMPLED_ROWS_PER_HEAVY_GROUP = 200
_BROADCAST_BYTES = 4 * 1024 * 1024


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table's file size is within the broadcast threshold.

    Other tables are returned unchanged and use a shuffle join, unless they prove small at runtime.
    """
    return (
        F.broadcast(table) if estimate_size_bytes(table) <= _BROADCAST_BYTES else table
    )


def lookup(
    facts: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts``, which may have skewed keys, to a table with few rows per key.

    The join is null-safe. Adaptive query execution (AQE) splits a skewed join partition only if
    both sides come directly from a shuffle and no later step relies on the join's partitioning.
    A plain join next to an aggregation on the same key fails both conditions. Null-safe keys
    hash differently from plain ones, so this join always has its own shuffles for AQE to split.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return facts.join(other.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def build_skew_condition(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for groups larger than an average partition, or None if there are none.

    Skewed groups are detected by sampling, with at most about one per shuffle partition. The
    predicate only routes whole groups to one of two exact methods, so sampling errors and hash
    collisions never change a result. This scans ``df``, so pass a materialized table.
    """
    spark = df.sparkSession
    row_threshold = int(spark.conf.get(SMALL_GROUP_SETTING, str(_SMALL_GROUP_ROWS)))
    num_partitions = get_shuffle_partitions(spark)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HEAVY_GROUP / row_threshold)
    group_hash = F.xxhash64(*keys)
    # Every row also counts under the null group, so one pass gives the total as well.
    sampled = df.sample(fraction, seed=0).select(
        F.explode(F.array(group_hash, F.lit(None)))
    )
    group_counts = (
        sampled.groupBy("col").count().filter(F.col("count") > row_threshold * fraction)
    )
    largest_groups = dict(
        group_counts.orderBy(F.desc("count")).take(num_partitions + 1)
    )
    rows_per_partition = largest_groups.pop(None, 0) / num_partitions
    skewed_hashes = [
        key_hash
        for key_hash, size in largest_groups.items()
        if size > rows_per_partition
    ]
    return group_hash.isin(skewed_hashes) if skewed_hashes else None


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into non-skewed and skewed groups; the latter is None if there is no skew."""
    is_skewed = build_skew_condition(df, keys)
    return (
        (df, None)
        if is_skewed is None
        else (df.filter(~is_skewed), df.filter(is_skewed))
    )
