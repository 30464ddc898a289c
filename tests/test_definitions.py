"""Check each query against its SQL definition, or its expected schema and key if it has none."""

import pytest
from pyspark.sql import DataFrameWriter

from matchlytics.definitions import list_relation_names, get_relation_sql
from matchlytics.registry import get_named_queries
from tests.comparison import assert_matches_sql, get_executed_plan

QUERIES = get_named_queries()
MODEL_STEPS = get_named_queries("plans", "operators")
INCREMENTAL_QUERIES = get_named_queries("incremental")
STREAMING_QUERIES = get_named_queries("streaming")
ANALYSIS_QUERIES = [
    n
    for n in QUERIES
    if n in list_relation_names()
    and n not in MODEL_STEPS | INCREMENTAL_QUERIES | STREAMING_QUERIES
]
UNWANTED_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython")

# Schemas of queries that cannot be expressed in SQL, as "key columns | other columns".
EXPECTED_SCHEMAS = {
    "daily_skill_ratings": "user_id string, date date | match_cnt bigint, rating double",
    "win_graph_rank": "user_id string | score double",
    "player_communities": "user_id string | community_id string, player_cnt bigint, "
    "match_cnt bigint, inside_share double",
    "approx_active_players": "date date, country string | daily_players bigint, "
    "weekly_players bigint, monthly_players bigint",
    "approx_map_audience_overlap": "map_a string, map_b string | either_cnt bigint, "
    "both_cnt bigint",
    "approx_duration_percentiles": "map_id string, week_start date | match_cnt bigint, "
    "p50_duration bigint, p90_duration bigint, p99_duration bigint, max_duration bigint",
    "approx_heavy_reporters": "user_id string | event_cnt bigint, total_cnt bigint",
    "predict_churn": "user_id string | churned boolean, churn_probability double",
    "predict_match_winner": "player_a string, player_b string, map_id string, "
    "start_time bigint | a_won boolean, a_win_probability double",
    "segment_players": "user_id string | session_cnt bigint, total_playtime bigint, "
    "match_cnt bigint, win_ratio double, segment bigint",
    "recommend_maps": "user_id string, place bigint | map_id string, score double",
    "forecast_map_matches": "map_id string, date date | match_cnt bigint, forecast_cnt double",
    "detect_anomalous_players": "user_id string | steady_pings_ratio double, "
    "parallel_matches_ratio double, disputed_wins_ratio double, wins_ratio double, "
    "anomaly_score double, main_signal string, flagged boolean",
    "detect_win_trading_rings": "user_id string | ring_id string, ring_size bigint, "
    "ring_traded_cnt bigint, role string, wins_received bigint, wins_given bigint, "
    "match_cnt bigint, win_ratio double, honest_win_ratio double",
}


@pytest.fixture(autouse=True)
def plans(monkeypatch):
    """Check each Parquet write's plan for unwanted operators. Tests append their result's plan."""
    captured_plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        captured_plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    yield captured_plans
    assert not [
        operator
        for plan in captured_plans
        for operator in UNWANTED_OPERATORS
        if operator in plan
    ]


def check_query(spark, name, data_dir, plans):
    result_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(result_df, get_relation_sql(name), data_dir)
    plans.append(get_executed_plan(result_df))


@pytest.mark.parametrize("name", [*MODEL_STEPS, *ANALYSIS_QUERIES, *STREAMING_QUERIES])
def test_query_matches_sql_on_raw_sample(spark, data_root, name, plans):
    check_query(spark, name, str(data_root / "sf0.01"), plans)


@pytest.mark.parametrize("name", [*MODEL_STEPS, *INCREMENTAL_QUERIES])
def test_query_matches_sql_on_dense_events_with_skewed_keys(
    spark, crowded, slicing, name, plans
):
    check_query(spark, name, crowded, plans)


@pytest.mark.parametrize("name", ANALYSIS_QUERIES)
def test_query_matches_sql_on_dense_model_with_skewed_keys(
    spark, crowded_warehouse, slicing, name, plans
):
    check_query(spark, name, crowded_warehouse, plans)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in list_relation_names()]
)
def test_schema_and_key_uniqueness_on_raw_sample(spark, data_root, name, plans):
    key_fields, value_fields = (
        [tuple(c.split()) for c in ddl.split(",")]
        for ddl in EXPECTED_SCHEMAS[name].split("|")
    )
    result_df = QUERIES[name](spark, str(data_root / "sf0.001"))
    assert sorted(result_df.dtypes) == sorted(key_fields + value_fields)
    rows = result_df.collect()
    assert len({tuple(row[column] for column, _ in key_fields) for row in rows}) == len(
        rows
    )
    plans.append(get_executed_plan(result_df))
