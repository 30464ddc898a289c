"""Tests that skewed keys are distributed across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from matchlytics.operators.cleaning import validate_events
from matchlytics.operators.matches import (
    completed_matches,
    pair_reports,
    build_report_timeline,
)
from matchlytics.operators.repair import repair_reports
from matchlytics.operators.skew import broadcast_if_small, lookup, split_skewed_groups
from matchlytics.operators.timeline import Timeline, number_rows
from matchlytics.plans.model import Model
from matchlytics.sources.scratch import materialize
from tests.comparison import assert_same_rows, get_executed_plan
from tests.conftest import settings
from tests.events import T0, finish, make_df, make_maps_df, start

NUM_ROWS = 3000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame whose keys are one third "hot", one third null and one third uniform."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 200) END AS key"
    return materialize(
        spark.range(0, NUM_ROWS, 1, 8).selectExpr(
            "id", key_expr, "id % 7 - 2 AS amount"
        )
    )


def get_max_partition_share(df):
    partition_sizes = [
        row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_small_tables_have_no_skewed_groups(skewed):
    assert split_skewed_groups(skewed, ["key"])[1] is None


def test_split_keeps_skewed_groups_intact(skewed, slicing):
    regular_df, hot_keys_df = split_skewed_groups(skewed, ["key"])
    assert_same_rows(
        hot_keys_df.groupBy("key").count(),
        [("hot", NUM_ROWS // 3), (None, NUM_ROWS // 3)],
    )
    assert regular_df.count() == NUM_ROWS // 3


def test_sliced_timeline_matches_window_functions(skewed, slicing):
    window = Window.partitionBy("key").orderBy("id")
    expected_df = (
        skewed.withColumn("total", F.sum("amount").over(window))
        .withColumn("even_totals", F.sum(1 - F.pmod("total", F.lit(2))).over(window))
        .withColumn("previous", F.lag(F.struct("id", "total")).over(window))
    )
    timeline = (
        Timeline.of(skewed, ["key"], ["id"])
        .running_totals(total=F.col("amount"))
        .running_totals(even_totals=1 - F.pmod("total", F.lit(2)))
        .previous("id", "total")
    )
    assert_same_rows(timeline.rows, expected_df)
    assert get_max_partition_share(timeline.sliced.filter("total IS NOT NULL")) < 0.25


def test_number_rows_avoids_single_partition(skewed, slicing):
    numbered_df = number_rows(skewed, ["id"], "row_no")
    assert_same_rows(
        numbered_df.select("row_no", "id"), [(n + 1, n) for n in range(NUM_ROWS)]
    )
    assert "SinglePartition" not in get_executed_plan(numbered_df)


def test_reports_of_skewed_player_pair_are_paired_across_tasks(spark, slicing):
    rows = [start(n, 10 * n, "a", "b") for n in range(400)]
    rows += [finish(1000 + n, 10 * n + 995, "b", "a") for n in range(400)]
    rows += [finish(2000 + n, 995, "a", "b", outcome=7) for n in range(400)]
    model = Model.from_raw(make_df(spark, rows), make_maps_df(spark))
    timeline = build_report_timeline(model.reports, model.maps)
    assert timeline.whole.isEmpty()
    assert_same_rows(
        completed_matches(pair_reports(timeline)).select(
            "start_time", "duration", "outcome"
        ),
        [(T0 + 10 * n, 995, 0.0) for n in range(400)],
    )


def test_lookup_between_aggregations_on_join_key_allows_aqe_skew_join(spark, skewed):
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_settings):
        counts_df = skewed.groupBy("key").count()
        totals_df = (
            lookup(skewed, counts_df, ["key"])
            .groupBy("key")
            .agg(F.sum("id"), F.max("count"))
        )
        assert_same_rows(
            totals_df, skewed.groupBy("key").agg(F.sum("id"), F.count("*"))
        )
        assert "skew=true" in get_executed_plan(totals_df)


def test_broadcast_hint_applies_only_to_known_small_tables(spark, skewed):
    large_df = spark.range(10**9)
    assert broadcast_if_small(large_df) is large_df
    assert broadcast_if_small(skewed) is not skewed


def test_report_resent_by_both_players_is_repaired_across_tasks(spark):
    resent_reports = [start(n, 0, *("ab" if n % 2 else "ba")) for n in range(4000)]
    validated_df = materialize(
        validate_events(make_df(spark, [*resent_reports, start(-1, 0, "c", "d")]))
    )
    repaired_df = repair_reports(validated_df, make_maps_df(spark))
    odd_id_sum = sum(range(1, 4000, 2))
    even_id_sum = sum(range(0, 4000, 2))
    totals = repaired_df.selectExpr(
        "count(*)", "count(mirror_id)", "sum(id * mirror_id)"
    ).first()
    assert totals == (2 * 2000**2 + 1, 2 * 2000**2, 2 * odd_id_sum * even_id_sum)
    assert get_max_partition_share(repaired_df) < 0.3
