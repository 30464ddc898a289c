"""End-to-end CLI tests, from input files to exported reports."""

import json
from itertools import count

import pytest

from matchlytics.cli import main
from matchlytics.plans.model import Model
from matchlytics.reports.players import PROFILE_COLUMNS
from tests import scenario
from tests.events import MAPS, as_line, write_lines


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("files")
    map_lines = (json.dumps({"id": map_id, "name": name}) for map_id, name in MAPS)
    return {
        "events": write_lines(
            input_dir / "events.jsonl", map(as_line, scenario.EVENTS)
        ),
        "maps": write_lines(input_dir / "maps.jsonl", map_lines),
    }


@pytest.fixture(scope="module")
def tables(spark, files, tmp_path_factory):
    tables_dir = str(tmp_path_factory.mktemp("tables"))
    assert_cli_succeeds("rebuild", **files, tables=tables_dir)
    return tables_dir


@pytest.fixture
def exported(tmp_path):
    export_dirs = (tmp_path / f"export-{index}" for index in count())

    def run_export(*args, **options):
        export_dir = next(export_dirs)
        assert_cli_succeeds(*args, **options, export=export_dir)
        lines = (
            line
            for part_file in sorted(export_dir.glob("part-*"))
            for line in part_file.open()
        )
        return [json.loads(line) for line in lines]

    return run_export


def assert_cli_succeeds(*args, **options):
    assert main([*args, *(f"--{name}={value}" for name, value in options.items())]) == 0


def test_user_stats_export_preserves_row_order_column_order_and_nulls(tables, exported):
    records = exported("user-stats", tables=tables, countries="USA,DEU")
    assert [record["total_playtime"] for record in records] == [110, 30, None]
    assert all(tuple(record) == PROFILE_COLUMNS for record in records)


def test_map_stats_export_is_sorted_by_date_descending(tables, exported):
    assert exported(
        "map-stats", "Harbour", "--date-from=2026-04-02", tables=tables
    ) == [
        {
            "date": "2026-04-08",
            "avg_playtime": 60.0,
            "best_player_username": None,
            "match_cnt": 1,
        },
        {
            "date": "2026-04-02",
            "avg_playtime": 160,
            "best_player_username": "ana",
            "match_cnt": 1,
        },
    ]


def test_chart_series(tables, exported):
    assert exported("chart", "--series", tables=tables) == [
        {
            "map_name": "Harbour",
            "dates": ["2026-04-02", "2026-04-08"],
            "match_cnts": [1, 1],
        }
    ]


def test_reports_can_be_queried_by_name(tables, exported):
    statement = "SELECT count(*) AS n FROM user_stats_os WHERE device_os = 'iOS'"
    assert exported("sql", statement, tables=tables) == [{"n": 2}]


def test_named_query_accepts_options(tables, exported):
    records = exported(
        "run", "cohort_retention", tables=tables, set="last_observed=2026-04-02"
    )
    assert {(r["device_os"], r["retention"]) for r in records} == {
        ("iOS", 0.5),
        ("Android", 0),
    }


def test_invalid_arguments_exit_with_error_message(tables, capsys):
    assert main(["map-stats", "Atlantis", "--tables", tables]) == 1
    assert main(["run", "map_trends", "--tables", tables, "--set", "colour=red"]) == 1
    stderr = capsys.readouterr().err
    assert "No map is called 'Atlantis'" in stderr and "no option colour" in stderr


def test_partial_refresh_is_not_served_and_can_be_resumed(
    spark, files, tmp_path, exported
):
    assert_cli_succeeds("rebuild", **files, tables=tmp_path)
    subset_path = write_lines(
        tmp_path / "fewer.jsonl", map(as_line, scenario.EVENTS[:1])
    )
    assert_cli_succeeds("load-events", events=subset_path, tables=tmp_path)
    assert not Model.load(spark, str(tmp_path)).stored

    assert_cli_succeeds("clean", tables=tmp_path)
    row_counts = {
        r["relation_name"]: r["row_cnt"]
        for r in exported("build-model", tables=tmp_path)
    }
    assert {name for name in row_counts if row_counts[name]} == {
        "users",
        "user_stats_all",
        "user_stats_os",
    }
    assert Model.load(spark, str(tmp_path)).stored


def test_merge_compact_and_read_store(spark, files, tmp_path, exported):
    store = tmp_path / "store"
    assert_cli_succeeds("merge-maps", maps=files["maps"], store=store)
    assert_cli_succeeds(
        "merge-events", events=files["events"], store=store, keep="matches"
    )
    assert_cli_succeeds("compact", store=store)
    assert len(exported("read-store", "matches", store=store)) == 4


def test_streams_files_into_store(spark, files, tmp_path, exported):
    landing_dir = tmp_path / "inbox"
    store = tmp_path / "store"
    for name, events in {
        "first": scenario.EVENTS[:2],
        "second": scenario.EVENTS[2:],
    }.items():
        write_lines(landing_dir / name, map(as_line, events))
        assert_cli_succeeds(
            "follow-files",
            events=landing_dir,
            tables=tmp_path,
            checkpoint=tmp_path / "loading",
        )
        assert_cli_succeeds(
            "follow-events",
            tables=tmp_path,
            store=store,
            keep="users",
            checkpoint=store / "c",
        )
    assert len(exported("read-store", "users", store=store)) == 4

    assert main(["read-store", "players_online", f"--store={store}"]) == 1
    assert_cli_succeeds(
        "follow-live",
        "players_online",
        tables=tmp_path,
        store=store,
        checkpoint=store / "p",
    )
    assert (
        max(
            r["player_cnt"]
            for r in exported("read-store", "players_online", store=store)
        )
        == 3
    )


def test_list_shows_each_query_with_its_options(capsys):
    assert_cli_succeeds("list")
    assert "predict_churn [cut]" in capsys.readouterr().out
