"""Size partitions so that each task's rows fit in memory.

Spark sizes tasks by compressed bytes. Event logs repeat ids and payloads so often that a default
128 MB split expands to gigabytes of rows, causing sorts to spill.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from matchlytics.operators.skew import get_shuffle_partitions

# File or shuffle bytes per task. The default is derived from the task's memory.
TASK_BYTES_SETTING = "spark.matchlytics.taskBytes"
# Approximate maximum ratio of in-memory to compressed size in a sort; narrow rows expand the most.
_MEMORY_EXPANSION_FACTOR = 40
_MIB = 1024 * 1024
# Matches Spark's estimated cost of opening a file, so smaller tasks are not worth the overhead.
_MIN_TASK_BYTES = 4 * _MIB
# Memory that Spark reserves in every heap.
_RESERVED_BYTES = 300 * _MIB
# The optimizer estimates sources of unknown size in exabytes.
_UNKNOWN_BYTES = 2**50

_PARTITION_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)


@contextmanager
def fitted_tasks(spark: SparkSession, input_bytes: int) -> Iterator[None]:
    """Temporarily cap partition sizes so that tasks can sort in memory.

    Shuffles start with enough partitions for ``input_bytes``, and Spark coalesces the small ones.
    Session settings that already give smaller partitions are kept; the rest are restored on exit.
    """
    default_bytes = max(
        estimate_task_memory(spark) // _MEMORY_EXPANSION_FACTOR, _MIN_TASK_BYTES
    )
    max_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(default_bytes)))
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    overrides = {
        name: max_bytes
        for name in _PARTITION_SIZE_SETTINGS
        if parse_bytes(spark.conf.get(name)) > max_bytes
    }
    num_partitions = ceil(input_bytes / max_bytes)
    if num_partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
        or get_shuffle_partitions(spark)
    ):
        overrides[_INITIAL_PARTITIONS_SETTING] = num_partitions

    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of the source tables of ``df``, ignoring those of unknown size."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(sources.apply(n).stats().sizeInBytes())) for n in range(sources.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def estimate_task_memory(spark: SparkSession) -> int:
    """Estimate the execution memory per task, in bytes, when all executor cores are busy."""
    context = spark.sparkContext._jsc.sc()
    if context.isLocal():
        heap_bytes = spark._jvm.Runtime.getRuntime().maxMemory()
        cores = context.defaultParallelism()
    else:
        # The driver is listed among the executors.
        num_executors = max(1, len(context.statusTracker().getExecutorInfos()) - 1)
        default_cores = ceil(context.defaultParallelism() / num_executors)
        heap_bytes = context.executorMemory() * _MIB
        cores = int(spark.conf.get("spark.executor.cores", None) or default_cores)
    memory_fraction = float(spark.conf.get("spark.memory.fraction", "0.6"))
    return int((heap_bytes - _RESERVED_BYTES) * memory_fraction / cores)
