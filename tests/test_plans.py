"""Tests for the physical plans of the core queries."""

import re

import pytest

from matchlytics.competition.queries import country_leaderboards
from matchlytics.engagement.queries import daily_playtime
from matchlytics.operators import queries as steps
from matchlytics.reports import queries as reports
from tests.comparison import get_executed_plan


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.001")


def extract_shuffle_keys(plan):
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"hashpartitioning\((.*?)\)", plan)
    ]


def test_validation_uses_one_shuffle_and_parses_each_payload_once(spark, sample):
    plan = get_executed_plan(steps.validate_events(spark, sample))
    assert extract_shuffle_keys(plan) == [["id"]]
    assert plan.count("from_json(StructField(items") == 1
    assert "partial_min" in plan
    assert re.search(r"PushedFilters: \[.*IsNotNull\(ts\)", plan)


def test_repair_and_pairing_share_one_shuffle_of_match_events(spark, sample):
    plan = get_executed_plan(steps.build_matches(spark, sample))
    assert extract_shuffle_keys(plan) == [["player_a", "player_b"], ["listed_id"]]
    assert "SortMergeJoin" not in plan


def test_sessions_are_preaggregated_by_time_bucket_before_grouping_by_player(
    spark, sample
):
    plan = get_executed_plan(reports.total_playtime(spark, sample))
    assert [len(keys) for keys in extract_shuffle_keys(plan)] == [1, 2, 1]


def test_reports_on_materialized_model_do_not_scan_raw_or_clean_events(
    spark, warehouse
):
    files = " ".join(reports.user_stats_all(spark, warehouse).inputFiles())
    assert "matches.parquet" in files
    assert "raw_events.parquet" not in files and "clean_events.parquet" not in files


def test_users_and_sessions_share_one_scan_of_raw_events(spark, sample):
    playtime = daily_playtime(spark, sample)
    playtime.collect()
    final_plan = get_executed_plan(playtime).split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1


def test_leaderboards_apply_partial_limit_before_shuffle_by_country(spark, warehouse):
    plan = get_executed_plan(country_leaderboards(spark, warehouse))
    assert re.search(r"WindowGroupLimit \[country.*10, Partial", plan)
