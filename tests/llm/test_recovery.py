"""Tests for recomputing results after shuffle files are lost, as in an executor failure."""

import pytest

from matchlytics.llm import queries
from tests.comparison import assert_same_rows
from tests.conftest import settings

SMALL_TASKS = {
    "spark.sql.files.maxRecordsPerFile": "100",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def lose_shuffle_files(spark):
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize("query", [queries.shuffled_shards, queries.packed_pieces])
def test_random_and_range_sorted_positions_are_stable_after_shuffle_loss(
    spark, data_root, query
):
    with settings(spark, SMALL_TASKS):
        result_df = query(spark, str(data_root / "sf0.01"))
        original_rows = result_df.collect()
        lose_shuffle_files(spark)
        assert_same_rows(result_df.collect(), original_rows)
