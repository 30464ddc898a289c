"""Tests for account erasure, event archiving and model portability, including failure recovery."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from matchlytics.plans import layers
from matchlytics.plans.erasure import erase_accounts, exclude_accounts
from matchlytics.reports.queries import user_stats_all
from matchlytics.schemas import RAW_EVENTS
from matchlytics.sources.archive import EventArchive
from matchlytics.sources.tables import MissingTableError, Tables
from tests import scenario
from tests.comparison import assert_same_rows
from tests.events import DAY, MAPS, day, make_df, ping, write_tables


@pytest.fixture
def tables(spark, tmp_path):
    tables = Tables(
        spark, write_tables(tmp_path / "t", raw_events=scenario.EVENTS, raw_maps=MAPS)
    )
    layers.refresh(tables, tables)
    return tables


def accounts(spark, *user_ids):
    return spark.createDataFrame(zip(user_ids), "user_id string")


def test_exclude_accounts_matches_only_on_user_id_or_opponent_id(spark):
    excluded_payloads = [
        '{"opponent_id": "x"}',
        '{"opponent_id": 7}',
        ' "{\\"opponent_id\\": \\"x\\"}" ',
    ]
    retained_payloads = [
        '{"opponent_id": "X"}',
        '{"a": {"opponent_id": "x"}}',
        '{"opponent_id": "x"',
        '"x"',
    ]
    rows = [
        (None, None, "odd", user_id, payload)
        for user_id in ("x", "y", None)
        for payload in excluded_payloads + retained_payloads
    ]
    remaining_df = exclude_accounts(
        make_df(spark, rows * 2), accounts(spark, "x", "x", "7", None)
    )
    assert_same_rows(
        remaining_df,
        [row for row in rows * 2 if row[3] != "x" and row[4] in retained_payloads],
    )


def test_interrupted_erasure_removes_all_account_data_on_retry(
    spark, tables, monkeypatch
):
    def truncate_and_fail(self, name, df):
        self.replace(name, df.limit(0))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Tables, "replace_loads", truncate_and_fail)
        erase_accounts(tables, accounts(spark, "u2"))
    erase_accounts(tables, accounts(spark, "u2"))
    assert_same_rows(
        tables.read("raw_events"), [e for e in scenario.EVENTS if "u2" not in str(e)]
    )
    for file in Path(tables.folder).rglob("part-*.parquet"):
        assert "u2" not in str(pq.ParquetFile(file).read().to_pylist())


def test_copied_model_is_queryable_without_source_tables_regardless_of_mtimes(
    spark, tables, tmp_path
):
    ignore_sources = shutil.ignore_patterns("raw_*", "clean_*")
    copy_dir = shutil.copytree(
        tables.folder, tmp_path / "c", ignore=ignore_sources, copy_function=shutil.copy
    )
    assert_same_rows(user_stats_all(spark, str(copy_dir)), scenario.USER_STATS)
    layers.register_views(Tables(spark, str(copy_dir)))
    assert (
        spark.sql("SELECT * FROM dated_matches JOIN maps USING (map_id)").count() == 4
    )

    shutil.rmtree(copy_dir / "sessions.parquet")
    with pytest.raises(MissingTableError, match="sessions is missing"):
        layers.register_views(Tables(spark, str(copy_dir)))


def test_archive_compacts_small_files_and_leaves_others_unchanged(
    spark, tmp_path, monkeypatch
):
    def list_partition_files(day_offset):
        return set(tmp_path.glob(f"date={day(day_offset)}/*/part-*"))

    def delete_partition_and_fail(*_):
        shutil.rmtree(tmp_path / f"date={day(1)}")
        raise InterruptedError

    archive = EventArchive(spark, str(tmp_path), file_bytes=40_000)
    base_events = [ping(n, n, "a") for n in range(9000)] + [
        ping(1, DAY, "a"),
        ping(2, 2 * DAY, "a"),
    ]
    late_events = [
        ping(3, 5, "b"),
        ping(4, DAY, "b"),
        ping(4, DAY, "b"),
        ping(5, 10**15, "b"),
    ]
    archive.fold_in(make_df(spark, [*base_events, (None, None, None, None, "null")]))
    large_partition_files = list_partition_files(0)
    untouched_files = list_partition_files(2)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(EventArchive, "_publish", delete_partition_and_fail)
        archive.fold_in(make_df(spark, late_events), 1)
    for _ in range(2):
        archive.fold_in(make_df(spark, late_events), 1)

    assert_same_rows(
        archive.read().dropna(subset="id").select(*RAW_EVENTS.names),
        base_events + late_events,
    )
    assert archive.read().filter("date IS NULL").count() == 2
    assert (
        len(large_partition_files) > 2
        and len(large_partition_files - list_partition_files(0)) <= 1
    )
    assert (
        len(list_partition_files(1)) == 1 and list_partition_files(2) == untouched_files
    )
