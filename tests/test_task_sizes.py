"""Tests that task input sizes fit the task memory budget. Players and events are synthetic."""

import json

import pytest

from matchlytics.incremental.reports import MAP_STATS, USER_STATS
from matchlytics.incremental.store import EVENTS, Store
from matchlytics.operators.sizing import (
    TASK_BYTES_SETTING,
    fitted_tasks,
    estimate_source_bytes,
    estimate_task_memory,
)
from matchlytics.plans.model import Model
from matchlytics.reports import maps, players
from matchlytics.reports.queries import publish_reports
from matchlytics.schemas import EVENT_BATCHES
from matchlytics.sources.tables import Tables, estimate_size_bytes
from tests.comparison import assert_same_rows
from tests.conftest import settings
from tests.events import finish, make_df, make_maps_df, ping, registration, start
from tests.traffic import shuffled

NUM_PLAYERS = 2000
MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
PARTITION = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture
def cramped(spark):
    """Set a small task memory budget, with scans and shuffles defaulting to one partition."""
    single_partition_settings = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.shuffle.partitions": "1",
    }
    low_memory_settings = {
        TASK_BYTES_SETTING: "12000",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with settings(spark, single_partition_settings | low_memory_settings):
        yield


@pytest.fixture
def tables(spark, tmp_path):
    """Return tables with eight event files, in which each player registers, pings and wins a match."""
    events = []
    for n in range(NUM_PLAYERS):
        player, opponent = f"a{n}", f"b{n}"
        events += [registration(4 * n, n, player, player), ping(4 * n + 1, n, player)]
        events += [
            start(4 * n + 2, n, player, opponent),
            finish(4 * n + 3, n + 9, player, opponent),
        ]
    tables = Tables(spark, str(tmp_path / "tables"))
    tables.replace("raw_events", make_df(spark, events).repartition(8))
    tables.replace("raw_maps", make_maps_df(spark))
    return tables


def make_populated_store(tables, base_dir, *refresh_targets):
    store = Store(tables.spark, str(base_dir / "store"))
    store.merge_maps(tables.read("raw_maps"))
    store.merge_events(tables.read("raw_events"))
    store.refresh(*refresh_targets)
    return store


def test_store_splits_input_across_tasks(spark, tables, cramped, tmp_path):
    with shuffled(spark) as metrics:
        store = make_populated_store(tables, tmp_path, USER_STATS)
    assert store.read(USER_STATS).filter("total_win_ratio = 1").count() == NUM_PLAYERS
    assert 0 < metrics["most_scanned"] < NUM_PLAYERS
    assert 0 < metrics["most_fetched"] < NUM_PLAYERS


def test_publish_reports_splits_input_across_tasks(spark, tables, cramped, tmp_path):
    duplicate_event = ping(-1, 67, "a7")
    null_id_event = ping(None, 38, "a8")
    late_events = [duplicate_event, duplicate_event, null_id_event, ping(-2, 0, None)]
    tables.replace(
        "event_batches",
        make_df(spark, [(1, *row) for row in late_events], EVENT_BATCHES),
    )
    with shuffled(spark) as metrics:
        summary_df = publish_reports(spark, tables.folder, str(tmp_path / "export"))
    assert_same_rows(
        summary_df.filter("report_name = 'user_stats_all'").drop(
            "report_name", "null_cnt"
        ),
        [(1, NUM_PLAYERS, 0), (2, NUM_PLAYERS, 90)],
    )
    part_files = sorted(tmp_path.glob("export/user_stats_all/part-*"))
    user_ids = [
        json.loads(line)["user_id"]
        for file in part_files
        for line in file.read_text().splitlines()
    ]
    assert user_ids == ["a7", "a8", *sorted(user_ids[2:])]
    assert 0 < metrics["most_scanned"] < 2 * NUM_PLAYERS
    assert 0 < metrics["most_fetched"] < 2 * NUM_PLAYERS


def test_small_tasks_preserve_results_with_null_and_duplicate_ids(
    spark, crowded, slicing, tmp_path
):
    tables = Tables(spark, crowded)
    with settings(
        spark, {TASK_BYTES_SETTING: "4000", "spark.sql.shuffle.partitions": "2"}
    ):
        store = make_populated_store(tables, tmp_path, USER_STATS, MAP_STATS)
    model = Model.load(spark, crowded).storing("matches")
    assert_same_rows(store.read(USER_STATS), players.query_user_stats(model))
    map_stats_df = store.read(MAP_STATS).drop("user_id")
    assert_same_rows(map_stats_df, maps.map_stats(model.matches, model.users))


def test_empty_input_produces_empty_report(spark, tables, cramped, tmp_path):
    tables.replace("raw_events", make_df(spark, []))
    assert make_populated_store(tables, tmp_path, USER_STATS).read(USER_STATS).isEmpty()


def test_bytes_since_excludes_earlier_revisions(spark, tables, tmp_path):
    store = make_populated_store(tables, tmp_path)
    events_table = store.table(EVENTS)
    previous_revision = store.revision()
    store.merge_events(make_df(spark, [ping(-1, 0, "a0")]))
    events_table.compact()
    assert events_table.bytes_since(store.revision()) == 0
    assert (
        0
        < events_table.bytes_since(previous_revision)
        < events_table.bytes_since(0) / 4
    )


def test_joins_and_sources_of_unknown_size_do_not_inflate_size_estimate(spark, tables):
    events_df = tables.read("raw_events")
    unknown_size_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), "id long")
    assert estimate_source_bytes(
        events_df.join(unknown_size_df, "id")
    ) == estimate_size_bytes(events_df)


def test_task_sizing_keeps_stricter_settings_and_restores_others_on_failure(spark):
    def get_current_settings():
        return [
            spark.conf.get(name, None)
            for name in (
                MAX_PARTITION_BYTES_SETTING,
                PARTITION,
                INITIAL_PARTITIONS_SETTING,
            )
        ]

    with settings(spark, {MAX_PARTITION_BYTES_SETTING: "1g", PARTITION: "1k"}):
        with pytest.raises(InterruptedError), fitted_tasks(spark, 2**40):
            max_partition_bytes, advisory_size, num_partitions = get_current_settings()
            raise InterruptedError
        assert get_current_settings() == ["1g", "1k", None]
    assert int(max_partition_bytes) < estimate_task_memory(spark) / 10
    assert int(max_partition_bytes) * int(num_partitions) >= 2**40
    assert advisory_size == "1k"
