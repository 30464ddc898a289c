"""Intermediate tables in the cluster's shared checkpoint directory.

Results reused by several steps are materialized once as Parquet. Unlike caching, this survives
executor loss, truncates lineage and gives the optimizer accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from matchlytics.sources import files

# For event and player tables, whose random ids compress poorly with Spark's default codec.
COMPACT_CODEC = "zstd"
_DICTIONARY_BYTES = 8 * 1024 * 1024

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[str, str] = {}


def new_scratch_path(spark: SparkSession, prefix: str = "table") -> str:
    """Return a unique path that is deleted when the enclosing scope or the application ends."""
    return f"{_current_scope.get() or get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def build_compact_writer(df: DataFrame) -> DataFrameWriter:
    """Build a Parquet writer with dictionary pages sized for about 200,000 player ids.

    The default page fills up at about 26,000 ids, then falls back to plain encoding. Timestamps,
    event ids and payloads have too high a cardinality to benefit from dictionary encoding.
    """
    high_cardinality_cols = [
        name for name, dtype in df.dtypes if dtype == "bigint" or name == "event_data"
    ]
    options = {
        f"parquet.enable.dictionary#{name}": False for name in high_cardinality_cols
    }
    options["parquet.dictionary.page.size"] = _DICTIONARY_BYTES
    return df.write.options(compression=COMPACT_CODEC, **options)


def materialize(
    df: DataFrame, spark: SparkSession | None = None, codec: str | None = None
) -> DataFrame:
    """Write ``df`` to Parquet and read it back without lineage, optionally in another session.

    ``codec`` overrides the session's Parquet codec, for data that it compresses poorly.
    """
    spark = spark or df.sparkSession
    location = new_scratch_path(spark)
    writer = build_compact_writer(df) if codec == COMPACT_CODEC else df.write
    writer.parquet(location, compression=codec)
    return spark.read.schema(df.schema).parquet(location)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, to limit storage use in long-running jobs."""
    scope_dir = new_scratch_path(spark, "scope")
    token = _current_scope.set(scope_dir)
    try:
        yield
    finally:
        _current_scope.reset(token)
        file_system, hadoop_path = files.resolve_path(spark, scope_dir)
        file_system.delete(hadoop_path, True)


def get_application_folder(spark: SparkSession) -> str:
    """Get or create the application's shared scratch directory, which is deleted on exit."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        app_dir = f"{get_checkpoint_root(spark)}/matchlytics-{uuid.uuid4().hex}"
        file_system, hadoop_path = files.resolve_path(spark, app_dir)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
        _application_folders[app_id] = app_dir
    return _application_folders[app_id]


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="matchlytics-"))
    return context.getCheckpointDir()
