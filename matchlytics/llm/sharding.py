"""Uniform random shuffle into exact-size shards with a single row exchange (Gustedt, 2008).

In a uniformly random permutation, the row counts sent from each input partition to each shard
follow a multivariate hypergeometric distribution, so that matrix is sampled first. Each partition
then permutes its rows and assigns them to shards according to the matrix, and each shard permutes
the rows it receives. Rows are processed only by Spark's built-in operators.
"""

import json

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlytics.operators.skew import get_shuffle_partitions
from matchlytics.sources.scratch import materialize

# The matrix is broadcast, so input partitions are coalesced to keep it within this many cells.
_MATRIX_CELLS = 2**22
_RUNS_PER_TASK = 8
# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits.
_RANK_BITS = 33


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it.

    Shard sizes differ by at most one, with larger shards first, and every assignment with these
    sizes is equally likely. The result is deterministic for a given seed and input partitioning.

    Assignment ignores row contents, so nulls and duplicate rows get no special treatment. All
    columns are preserved, except that existing ``shard`` and ``slot`` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard, not {num_shards}")
    packed_df = df.select(F.struct("*").alias("row")).coalesce(
        max(1, _MATRIX_CELLS // num_shards)
    )
    keyed_df = packed_df.withColumn(
        "lot", F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    )
    ranked_df = keyed_df.sortWithinPartitions("lot").withColumn(
        "ticket", F.monotonically_increasing_id()
    )
    # The row ids (``ticket``) determine all later steps, so materializing makes retries consistent.
    indexed_df = materialize(ranked_df.drop("lot"))
    sharded_df = _permute_shards(
        _assign_shards(indexed_df, num_shards, seed), num_shards, seed
    )
    row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return sharded_df.select(row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``shuffle_into_shards`` to a new directory, partitioned by shard."""
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path)


def communication_matrix(
    partition_sizes: list[int], num_shards: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample the number of rows that each input partition sends to each shard."""
    base_size, remainder = divmod(sum(partition_sizes), num_shards)
    capacity = base_size + (np.arange(num_shards) < remainder)
    matrix = np.zeros((len(partition_sizes), num_shards), np.int64)
    for partition, size in enumerate(partition_sizes):
        matrix[partition] = _sample_hypergeometric(capacity, size, rng)
        capacity -= matrix[partition]
    return matrix


def _sample_hypergeometric(
    population: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``sample_size`` items without replacement and return the count per category.

    NumPy's sampler is limited to a billion items. This one supports any population size: it adds
    or removes items with equal probability until the total matches, so the sample is uniform.
    """
    sampled = np.zeros_like(population)
    while deficit := sample_size - sampled.sum():
        pool = population - sampled if deficit > 0 else sampled
        sampled += np.sign(deficit) * rng.binomial(pool, abs(deficit) / pool.sum())
    return sampled


def _assign_shards(indexed_df: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Add ``shard`` by assigning consecutive row ranges of each partition to consecutive shards."""
    indexed_df = indexed_df.withColumn("partition", F.shiftright("ticket", _RANK_BITS))
    partition_sizes = dict(sorted(indexed_df.groupBy("partition").count().collect()))
    matrix = communication_matrix(
        list(partition_sizes.values()), num_shards, np.random.default_rng(seed)
    )
    bounds_json = json.dumps(dict(zip(partition_sizes, matrix.cumsum(axis=1).tolist())))
    entries = F.explode(F.from_json(F.lit(bounds_json), "map<string, array<bigint>>"))
    bounds_df = indexed_df.sparkSession.range(1, numPartitions=1).select(entries)
    bounds_df = bounds_df.select(
        F.col("key").cast("long").alias("partition"), F.col("value").alias("bounds")
    )

    rank = F.col("ticket").bitwiseAND(2**_RANK_BITS - 1)
    shard = F.size(F.filter("bounds", lambda bound: bound <= rank))
    joined_df = indexed_df.join(F.broadcast(bounds_df), "partition")
    return joined_df.select("row", "ticket", shard.alias("shard"))


def _permute_shards(sharded_df: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Add ``slot`` by splitting each shard into random runs that tasks permute independently.

    Runs are ranges of a random sort key, so the number of runs does not affect the order. Each
    task gets an equal range of consecutive runs.
    """
    num_tasks = get_shuffle_partitions(sharded_df.sparkSession)
    run_bits = max(1, (_RUNS_PER_TASK * num_tasks // num_shards).bit_length())
    sort_key = F.xxhash64(F.lit(seed), "shard", "ticket")
    run = F.shiftrightunsigned(sort_key, 64 - run_bits)
    task = ((F.col("shard") + run / 2**run_bits) * num_tasks / num_shards).cast("int")
    sharded_df = sharded_df.withColumns({"lot": sort_key, "run": run, "task": task})

    cumulative_count = F.sum("count").over(Window.partitionBy("shard").orderBy("run"))
    run_sizes_df = sharded_df.groupBy("shard", "run").count()
    offsets_df = run_sizes_df.select(
        "shard", "run", (cumulative_count - F.col("count")).alias("first_slot")
    )
    joined_df = sharded_df.repartitionById(num_tasks, "task").join(
        F.broadcast(offsets_df), ["shard", "run"]
    )
    run_window = Window.partitionBy("task", "shard", "run").orderBy("lot", "ticket")
    return joined_df.withColumn(
        "slot", F.col("first_slot") + F.row_number().over(run_window) - 1
    )
