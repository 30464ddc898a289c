"""Tests for reading JSON Lines files. The malformed lines are synthetic."""

import json

import pytest

from matchlytics.plans import layers
from matchlytics.quality.deliveries import check_event_files
from matchlytics.sources.jsonl import read_events_jsonl, read_numbered_lines
from matchlytics.sources.tables import MissingTableError, Tables
from tests import scenario
from tests.comparison import assert_same_rows
from tests.conftest import settings
from tests.events import as_line, write_lines


def normalize_payloads(rows):
    return [
        (*row[:-1], json.dumps(json.loads(row[-1]), sort_keys=True)) for row in rows
    ]


def test_events_round_trip_through_jsonl_file(spark, tmp_path):
    write_lines(tmp_path / "day 1+2 é.jsonl", map(as_line, scenario.EVENTS))
    loaded = read_events_jsonl(spark, str(tmp_path)).rows.collect()
    assert_same_rows(
        normalize_payloads(loaded),
        normalize_payloads(("day 1+2 é.jsonl", *row) for row in scenario.EVENTS),
    )


def test_parses_irregular_lines_and_skips_blank_lines(spark, tmp_path):
    expected_by_line = {
        ' {"id": "7", "timestamp": -5, "user_id": 1, "x": {"id": 1}}\r': (
            7,
            -5,
            None,
            "1",
            "null",
        ),
        '{"id": 1.0, "timestamp": "soon", "event_data": null}': (
            None,
            None,
            None,
            None,
            "null",
        ),
        '{"id": 1, "id": 2, "Timestamp": 3, "event_data": [1]}': (
            2,
            None,
            None,
            None,
            "[1]",
        ),
        '{"event_type": true, "event_data": "{}"}': (None, None, "true", None, '"{}"'),
        '{"event_data": "{\\"a\\": 1}"}': (None, None, None, None, '"{\\"a\\": 1}"'),
        '{"user_id": " é ", "event_data": {"a": "\\""}}': (
            None,
            None,
            None,
            " é ",
            '{"a": "\\""}',
        ),
    }
    path = write_lines(tmp_path / "events.jsonl", ["", *expected_by_line, " \t"])
    loaded = read_events_jsonl(spark, path).rows.drop("file_name").collect()
    assert_same_rows(normalize_payloads(loaded), expected_by_line.values())


def test_only_files_with_malformed_lines_are_rejected_and_logged(
    spark, tmp_path, caplog
):
    malformed_lines = {
        "cut": '{"id": 1',
        "text": "retrying",
        "array": '[{"id": 1}]',
        "two": "{}{}",
    }
    for name, line in {**malformed_lines, "good": "{}"}.items():
        write_lines(tmp_path / "inbox" / name, ['{"id": 9}', line])
    result = layers.load_events(str(tmp_path / "inbox"), Tables(spark, str(tmp_path)))
    assert_same_rows(
        result.rows.select("file_name", "id"), [("good", 9), ("good", None)]
    )
    assert_same_rows(
        result.refused.drop("file_path"), [(name, 1) for name in malformed_lines]
    )
    assert all(f"Refused {name}" in caplog.text for name in malformed_lines)


def test_files_are_rejected_by_full_path_and_hidden_files_are_reported(spark, tmp_path):
    write_lines(tmp_path / "d1" / "events.jsonl", ['{"id": 1}'])
    write_lines(tmp_path / "d1" / "_late.jsonl", ['{"id": 2}'])
    write_lines(tmp_path / "d1" / "_SUCCESS", [])
    write_lines(tmp_path / "d2" / "events.jsonl", ['{"id": 3}', "oops"])
    result = read_events_jsonl(spark, f"{tmp_path}/d*")
    assert_same_rows(result.rows.select("file_name", "id"), [("events.jsonl", 1)])
    assert_same_rows(
        result.refused.selectExpr(
            "substring_index(file_path, '/', -2)", "malformed_cnt"
        ),
        [("d1/_late.jsonl", None), ("d2/events.jsonl", 1)],
    )


def test_catalog_load_overwrites_previous_load(spark, tmp_path):
    tables = Tables(spark, str(tmp_path))
    lines = [
        '{"id": "m1", "name": " A"}',
        "",
        '{"id": "m1", "name": " A"}',
        '{"id": 5}',
    ]
    layers.load_maps(write_lines(tmp_path / "first.jsonl", lines), tables)
    assert_same_rows(tables.read("raw_maps"), [("m1", " A"), ("m1", " A"), ("5", None)])
    layers.load_maps(write_lines(tmp_path / "second.jsonl", [*lines, "oops"]), tables)
    assert tables.read("raw_maps").isEmpty()


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    for name in ("a", "b"):
        lines = (
            "broken" if n % 70 == 0 else json.dumps({"id": n}) for n in range(1, 151)
        )
        write_lines(tmp_path / "inbox" / name, lines)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        lines = read_numbered_lines(spark, str(tmp_path / "inbox"))
    tables = Tables(spark, str(tmp_path))
    summary = check_event_files(lines, tables)
    assert_same_rows(summary, [(name, 150, 0, 2, 70, 0, False) for name in "ab"])
    assert_same_rows(
        tables.read("quarantined_lines"),
        [(name, n, "broken") for name in "ab" for n in (70, 140)],
    )


def test_clean_raises_error_naming_missing_table(spark, tmp_path):
    tables = Tables(spark, str(tmp_path))
    with pytest.raises(MissingTableError, match="raw_events"):
        layers.clean(tables, tables)


def test_reading_partially_written_table_raises(spark, tmp_path):
    (tmp_path / "raw_events.parquet" / "_temporary").mkdir(parents=True)
    with pytest.raises(MissingTableError, match="unfinished"):
        Tables(spark, str(tmp_path)).read("raw_events")
