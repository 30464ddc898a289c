"""Check that Bloom filtering preserves results with null keys, duplicates and false positives."""

import pytest

from matchlytics.operators import cleaning, sieve
from matchlytics.operators.skew import lookup
from matchlytics.schemas import LONG, TEXT, build_schema
from matchlytics.sources.changelog import ChangeTable, compute_changes
from tests.comparison import assert_same_rows
from tests.conftest import settings
from tests.events import generate_dense_events, make_df, ping


@pytest.fixture(autouse=True)
def sifting(spark):
    with settings(spark, {sieve.SMALL_TABLE_SETTING: "0"}):
        yield


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_sparse_lookup_with_saturated_bloom_filter_matches_plain_lookup(
    spark, monkeypatch, how
):
    monkeypatch.setattr(sieve, "_WORD_NO_BITS", 1)
    facts_df = spark.range(2000).selectExpr("id", "nullif(id % 500, 0) AS key")
    lookup_df = spark.range(60).selectExpr(
        "nullif(id % 50 * 7, 0) AS key", "id AS value"
    )
    joined_df = sieve.sparse_lookup(facts_df, lookup_df, ["key"], how)
    assert_same_rows(joined_df, lookup(facts_df, lookup_df, ["key"], how))


def test_ids_are_deduplicated_regardless_of_duplicate_count(spark):
    ids = [None, -1, -16, -17, -(2**63), 2**63 - 1, *range(10**6, 10**6 + 99, 9)]
    duplicates = [
        ping(n, -offset, "a")
        for i, n in enumerate(ids, 1)
        for offset in range(i % 5 + 1)
    ]
    raw_df = make_df(spark, duplicates + generate_dense_events(seed=2, size=600))
    expected_df = cleaning.dedup_earliest(cleaning.filter_envelope(raw_df))
    assert_same_rows(cleaning.dedup_events(raw_df), expected_df)


def test_change_table_with_bloom_filter_drops_superseded_and_deleted_rows(
    spark, tmp_path
):
    schema = build_schema(key=TEXT, value=LONG)
    table = ChangeTable(spark, str(tmp_path), schema, ["key"])
    table.write_snapshot(
        0, make_df(spark, [("kept", 1), ("gone", 1), (None, 1)], schema)
    )
    rows = [("kept", 1), (None, 2), ("new", 3)]
    table.write_changes(1, compute_changes(table.read(), make_df(spark, rows, schema)))
    assert_same_rows(table.read(), rows)
    assert_same_rows(
        table.versions_since(0).select("key", "change_kind"),
        [
            ("kept", "unchanged"),
            ("gone", "deleted"),
            (None, "updated"),
            ("new", "inserted"),
        ],
    )


def test_sparse_left_lookup_keeps_unmatched_fact_rows(spark, monkeypatch):
    monkeypatch.setattr(sieve, "_WORD_NO_BITS", 1)
    facts_df = spark.range(4000).selectExpr("id", "nullif(id % 2000, 0) AS key")
    lookup_df = spark.range(250).selectExpr(
        "nullif(id % 200 * 7, 0) AS key", "id AS value"
    )
    joined_df = sieve.sparse_lookup(facts_df, lookup_df, ["key"], "left")
    assert_same_rows(joined_df, lookup(facts_df, lookup_df, ["key"], "left"))


def test_bloom_filter_with_ten_million_keys_has_low_false_positive_rate(spark):
    bloom_filter = sieve.build_bloom_filter(spark.range(0, 10_000_000, numPartitions=2))
    candidates_df, _ = sieve.split_by_bloom_filter(
        spark.range(-100_000, 100_000), ["id"], bloom_filter
    )
    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(id >= 0)", "count_if(id < 0)"
    ).first()
    assert true_positives == 100_000
    assert false_positives < 1000
