"""Tests for query side outputs: exports, quarantine tables and sketches."""

import json

import pytest

from matchlytics.definitions import get_relation_sql
from matchlytics.quality.queries import rejected_events
from matchlytics.reports import queries as reports
from matchlytics.reports.maps import MAP_DAY_COLUMNS
from matchlytics.reports.players import PROFILE_COLUMNS
from matchlytics.sketches import audiences
from matchlytics.sketches.queries import approx_active_players
from matchlytics.sources.tables import Tables, export_json_records
from tests.comparison import assert_matches_sql, assert_same_rows


def read_json_records(directory):
    part_files = sorted(directory.glob("part-*"))
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_bytes().splitlines()
    ]


@pytest.mark.parametrize(
    "query, columns, place, sorted_by",
    [
        (
            reports.user_stats_by_country,
            PROFILE_COLUMNS,
            "playtime_rank",
            "total_playtime",
        ),
        (reports.user_stats_by_os, PROFILE_COLUMNS, "playtime_rank", "total_playtime"),
        (reports.map_stats_by_name, MAP_DAY_COLUMNS, "row_no", "date"),
        (
            reports.recent_map_counts,
            ("map_name", "date", "match_cnt"),
            "row_no",
            "map_name",
        ),
    ],
)
def test_export_overwrites_previous_export_with_sorted_result(
    spark, warehouse, tmp_path, query, columns, place, sorted_by
):
    export_json_records(spark.range(3), str(tmp_path / "export"))
    result = query(spark, warehouse, export_to=str(tmp_path / "export"))
    expected = json.loads(
        json.dumps(result.orderBy(place).select(*columns).collect(), default=str)
    )
    records = read_json_records(tmp_path / "export")
    assert records and all(tuple(record) == columns for record in records)
    assert [r[sorted_by] for r in records] == [
        row[columns.index(sorted_by)] for row in expected
    ]
    assert_same_rows((record.values() for record in records), expected)


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(ValueError, match="not of an export"):
            export_json_records(spark.range(3), str(path), replace=True)
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_published_reports_are_sorted_and_contain_only_latest_edition(
    spark, crowded, tmp_path
):
    summary_df = reports.publish_reports(spark, crowded, str(tmp_path)).filter(
        "edition = 2"
    )
    published = {
        directory.name: read_json_records(directory) for directory in tmp_path.iterdir()
    }
    record_counts = {name: len(records) for name, records in published.items()}
    assert record_counts == dict(
        summary_df.select("report_name", "record_cnt").collect()
    )
    for name, column in [("user_stats_all", "total_playtime"), ("map_stats", "date")]:
        values = [record[column] for record in published[name]]
        assert values == sorted(values, reverse=True)
    chart_records = published["recent_map_counts"]
    assert [record["row_no"] for record in chart_records] == list(
        range(1, len(chart_records) + 1)
    )


def test_rejected_events_are_quarantined(spark, crowded, tmp_path):
    rejected_events(spark, crowded, quarantine_dir=str(tmp_path))
    quarantined_df = Tables(spark, str(tmp_path)).read("rejected_events")
    assert_matches_sql(quarantined_df, get_relation_sql("rejected_events"), crowded)


def test_stored_sketches_reproduce_estimates(spark, crowded, tmp_path):
    estimates = approx_active_players(
        spark, crowded, sketch_dir=str(tmp_path)
    ).collect()
    sketches = Tables(spark, str(tmp_path)).read("daily_player_sketches")
    assert estimates
    assert_same_rows(audiences.approx_active_players(sketches), estimates)
