"""Shared Spark session and test data fixtures."""

import os
import shutil
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from matchlytics.operators.skew import SMALL_GROUP_SETTING
from matchlytics.plans import layers
from matchlytics.schemas import TABLES
from matchlytics.session import build_session
from matchlytics.sources.tables import Tables
from tests.events import write_dense_tables

pytest.register_assert_rewrite("tests.comparison")

# The test tables are too small to benefit from the JVM's optimizing JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session config values, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def slicing(spark: SparkSession) -> Iterator[None]:
    """Force skew handling even for tiny groups, and disable partition coalescing."""
    overrides = {
        SMALL_GROUP_SETTING: "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def warehouse(spark: SparkSession, data_root: Path, tmp_path_factory) -> str:
    """The sample tables with their clean and model layers."""
    return _copy_and_build_model(
        spark, data_root / "sf0.01", tmp_path_factory.mktemp("warehouse")
    )


@pytest.fixture(scope="session")
def crowded(tmp_path_factory) -> str:
    """Dense raw tables with many key collisions, ties and invalid records."""
    return write_dense_tables(tmp_path_factory.mktemp("crowded"), seed=1)


@pytest.fixture(scope="session")
def crowded_warehouse(spark: SparkSession, crowded: str, tmp_path_factory) -> str:
    """The dense raw tables with their clean and model layers."""
    return _copy_and_build_model(
        spark, Path(crowded), tmp_path_factory.mktemp("warehouse")
    )


def _copy_and_build_model(
    spark: SparkSession, source_dir: Path, target_dir: Path
) -> str:
    for table_path in source_dir.iterdir():
        if table_path.stem in TABLES:
            copy = shutil.copytree if table_path.is_dir() else shutil.copyfile
            copy(table_path, target_dir / table_path.name)
    tables = Tables(spark, str(target_dir))
    layers.refresh(tables, tables)
    return tables.folder
