"""Create a SparkSession and run independent jobs in it concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A single rebuild generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The codegen cache is keyed by source code and class loader. Disable stage IDs in class names
    # and per-session class loaders so identical stages can reuse compiled code across jobs.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # AQE sends a description of the whole plan to listeners after every stage.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the CLI; the library itself accepts any session.

    If ``master`` is omitted, the value passed to ``spark-submit`` is used.
    """
    builder = SparkSession.builder.appName("matchlytics")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run jobs concurrently to use otherwise idle cores, returning results in input order."""
    if len(jobs) < 2:
        return [job() for job in jobs]
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, make_inheritable(job)) for job in jobs
        ]
        return [future.result() for future in futures]
