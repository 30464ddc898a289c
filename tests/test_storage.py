"""Tests for change tables and scratch storage."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from matchlytics.schemas import LONG, TEXT, build_schema
from matchlytics.sources.changelog import ChangeTable, compute_changes
from matchlytics.sources.scratch import materialize, scratch_scope, get_checkpoint_root
from tests.comparison import assert_same_rows, get_executed_plan
from tests.events import make_df

SCHEMA = build_schema(key=TEXT, value=LONG)
SNAPSHOTS = [
    [("kept", 1), ("changed", 1), ("restored", 1), ("removed", 1), (None, 1)],
    [("kept", 1), ("changed", 2), ("passing", 1), (None, None)],
    [("kept", 1), ("changed", 3), ("restored", 1), ("new", 1), (None, None)],
]


@pytest.fixture
def table(spark, tmp_path):
    table = ChangeTable(spark, str(tmp_path / "table"), SCHEMA, ["key"])
    table.write_snapshot(0, make_df(spark, SNAPSHOTS[0], SCHEMA))
    for revision, rows in enumerate(SNAPSHOTS[1:], 1):
        table.write_changes(
            revision, compute_changes(table.read(), make_df(spark, rows, SCHEMA))
        )
    return table


def test_read_applies_all_changes_with_and_without_filter(table):
    assert_same_rows(table.read(), SNAPSHOTS[-1])
    filtered_df = table.read(lambda df: df.filter("value = 1"))
    assert_same_rows(filtered_df, [row for row in SNAPSHOTS[-1] if row[1] == 1])


def test_versions_since_returns_net_changes(table):
    assert_same_rows(
        table.versions_since(0).select("key", "old.value", "new.value", "change_kind"),
        [
            ("kept", 1, 1, "unchanged"),
            ("restored", 1, 1, "unchanged"),
            ("changed", 1, 3, "updated"),
            (None, 1, None, "updated"),
            ("removed", 1, None, "deleted"),
            ("new", None, 1, "inserted"),
        ],
    )


def test_uncommitted_revision_is_ignored_and_can_be_rewritten(spark, table):
    changes_df = compute_changes(
        make_df(spark, SNAPSHOTS[1], SCHEMA), make_df(spark, SNAPSHOTS[2], SCHEMA)
    )
    with pytest.raises(FileExistsError):
        table.write_changes(2, changes_df)
    Path(table.location, "changes=2", "_SUCCESS").unlink()
    assert_same_rows(table.read(), SNAPSHOTS[1])
    table.write_changes(2, changes_df)
    assert_same_rows(table.read(), SNAPSHOTS[2])


def test_compaction_keeps_rows_and_history(table):
    table.compact()
    table.compact()
    assert all("snapshot=2" in file for file in table.read().inputFiles())
    assert_same_rows(table.read(), SNAPSHOTS[-1])
    assert table.changes_since(1).count() == 5


def test_auto_compacts_when_max_changes_is_reached(spark, table):
    revert_changes_df = compute_changes(
        table.read(), make_df(spark, SNAPSHOTS[0], SCHEMA)
    )
    replace(table, max_changes=3).write_changes(3, revert_changes_df)
    assert all("snapshot=3" in file for file in table.read().inputFiles())
    assert_same_rows(table.read(), SNAPSHOTS[0])


def test_read_near_sparse_keys_pushes_down_range_filters(spark, tmp_path):
    table = ChangeTable(spark, str(tmp_path), SCHEMA, ["key"], order="value")
    unsorted_df = spark.range(10**5).selectExpr(
        "string(id) AS key", "id * 37 % 100000 AS value"
    )
    table.write_snapshot(0, unsorted_df)
    lookup_rows = [(str(value), value) for value in (3, 50_000, 50_009, 99_999)]
    nearby_df = table.read(within=table.near(make_df(spark, lookup_rows, SCHEMA)))
    assert sorted(row.value for row in nearby_df.collect()) == [
        3,
        *range(50_000, 50_010),
        99_999,
    ]
    assert "Or(Or(" in get_executed_plan(nearby_df).partition("PushedFilters")[2]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        inner_file = get_first_input_file(materialize(spark.range(3)))
        assert inner_file.exists()
    assert outer_file.exists() and not inner_file.exists()
    assert outer_file.is_relative_to(urlparse(get_checkpoint_root(spark)).path)


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:/shared/"}, sparkContext=spark_context
    )
    assert get_checkpoint_root(configured_spark) == "hdfs:/shared"
