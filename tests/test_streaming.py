"""Tests that streams match batch results across incremental input, restarts and micro-batch replays."""

from pathlib import Path

import pytest

from matchlytics.definitions import get_relation_sql
from matchlytics.plans import layers
from matchlytics.plans.model import Model
from matchlytics.schemas import EVENT_BATCHES
from matchlytics.sources.changelog import ChangeTable
from matchlytics.sources.tables import Tables
from matchlytics.streaming import ingest, live, queries
from matchlytics.streaming.runner import Run
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.events import (
    MAPS,
    T0,
    as_line,
    generate_dense_events,
    ping,
    write_parquet,
    write_lines,
    write_tables,
)

HOUR = 3600


def delete_last_commit(state_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after writing a micro-batch."""
    last_commit = max(
        state_dir.glob("**/commits/[0-9]*"), key=lambda file: int(file.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "query",
    [
        queries.stream_clean_events,
        queries.stream_sessions,
        queries.stream_matches,
        queries.stream_confirmed_results,
        queries.stream_map_activity,
        queries.stream_players_online,
        queries.stream_unknown_maps,
    ],
)
def test_stream_equals_batch_result_after_restart_and_replay(spark, tmp_path, query):
    events = generate_dense_events(seed=2, size=1500)
    state_dir = tmp_path / "state"
    data_dir = write_tables(tmp_path / "data", raw_maps=MAPS)
    write_parquet(Path(data_dir, "raw_events.parquet", "first.parquet"), events[:900])
    query(spark, data_dir, str(state_dir))

    delete_last_commit(state_dir)
    write_parquet(Path(data_dir, "raw_events.parquet", "second.parquet"), events[800:])
    assert_matches_sql(
        query(spark, data_dir, str(state_dir)),
        get_relation_sql(query.__name__),
        data_dir,
    )


def test_ingest_loads_each_file_once_and_skips_malformed_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    tables = Tables(spark, str(tmp_path))

    def run_ingest():
        ingest.load_event_files(
            str(input_dir), tables, Run(str(tmp_path / "state"))
        ).awaitTermination()

    write_lines(input_dir / "first", [as_line(ping(1, 0, "a"))] * 2)
    write_lines(input_dir / "cut", [as_line(ping(2, 0, "a")), '{"id": 3'])
    run_ingest()
    delete_last_commit(tmp_path)
    write_lines(input_dir / "second", [as_line(ping(4, 0, "a"))])
    run_ingest()
    assert_same_rows(tables.read("raw_events").select("id"), [(1,), (1,), (4,)])
    assert_same_rows(tables.read("refused_files").select("file_name"), [("cut",)])


def test_streams_append_to_batch_load_and_invalidate_stored_model(spark, tmp_path):
    tables = Tables(spark, write_tables(tmp_path / "tables", raw_maps=MAPS))
    layers.load_events(
        write_lines(tmp_path / "batch", [as_line(ping(1, 0, "a"))]), tables
    )
    layers.refresh(tables, tables)
    assert Model.load(spark, tables.folder).stored
    for n in (2, 3):
        write_lines(tmp_path / f"inbox-{n}" / "events", [as_line(ping(n, 0, "a"))])
        config = Run(f"{tmp_path}/state-{n}")
        ingest.load_event_files(
            f"{tmp_path}/inbox-{n}", tables, config
        ).awaitTermination()
    assert_same_rows(tables.read("raw_events").select("id"), [(1,), (2,), (3,)])
    assert not Model.load(spark, tables.folder).stored
    with pytest.raises(ValueError, match="not stored in parts"):
        tables.write_part("users", tables.read("users"), load="more")


def test_backlog_is_confirmed_in_micro_batches_without_reading_results(
    spark, tmp_path, monkeypatch
):
    events = generate_dense_events(seed=3, size=900)
    data_dir = write_tables(tmp_path / "data", raw_maps=MAPS)
    for file_index in range(3):
        write_parquet(
            Path(data_dir, "raw_events.parquet", f"{file_index}.parquet"),
            events[200 * file_index :][:500],
        )
    with monkeypatch.context() as patch:
        patch.delattr(ChangeTable, "read")
        config = Run(f"{tmp_path}/state", batch_bytes=1)
        live.CONFIRMED_RESULTS.follow(
            Tables(spark, data_dir), str(tmp_path), config
        ).awaitTermination()
    results_table = live.CONFIRMED_RESULTS.at(spark, str(tmp_path))
    assert results_table.revision() == 2
    assert_matches_sql(
        results_table.read(), get_relation_sql("stream_confirmed_results"), data_dir
    )


def test_hourly_window_closes_two_hours_after_end_and_late_rows_are_kept(
    spark, tmp_path
):
    batches_dir = tmp_path / "event_batches.parquet"
    state_dir = tmp_path / "state"
    first_rows = [
        (1, *ping(1, 3 * HOUR - 1, "a")),
        (2, *ping(2, 0, "a")),
        (2, *ping(3, 3 * HOUR, "a")),
    ]
    write_parquet(batches_dir / "first.parquet", first_rows, EVENT_BATCHES)
    queries.stream_hourly_counts(spark, str(tmp_path), str(state_dir))

    delete_last_commit(state_dir)
    second_rows = [(3, *ping(4, HOUR - 1, "a")), (3, *ping(5, HOUR, "a"))]
    write_parquet(batches_dir / "second.parquet", second_rows, EVENT_BATCHES)
    counts_df = queries.stream_hourly_counts(spark, str(tmp_path), str(state_dir))
    assert_same_rows(
        counts_df.drop("event_type"),
        [(T0, 1, 1), *((T0 + n * HOUR, 1, 0) for n in (1, 2, 3))],
    )
    assert_same_rows(
        Tables(spark, str(state_dir)).read("late_events").select("id"), [(4,)]
    )
