"""Test that stored tables encode repeated IDs compactly. The IDs are synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from matchlytics.sources.changelog import ChangeTable
from matchlytics.sources.scratch import COMPACT_CODEC, materialize
from matchlytics.sources.tables import Tables

NUM_PLAYERS = 60_000


@pytest.fixture
def visits(spark):
    """Return four widely spaced two-row visits per player. Each ID takes at least 16 bytes."""
    range_df = spark.range(0, 8 * NUM_PLAYERS, numPartitions=1)
    return range_df.selectExpr(f"md5(string(id div 2 % {NUM_PLAYERS})) AS user_id")


def sum_file_sizes(df):
    return sum(Path(urlparse(uri).path).stat().st_size for uri in df.inputFiles())


def test_high_cardinality_table_stores_each_id_once(spark, visits, tmp_path):
    stored_df = Tables(spark, str(tmp_path)).replace("visits", visits)
    assert stored_df.count() == 8 * NUM_PLAYERS
    assert sum_file_sizes(stored_df) < 40 * NUM_PLAYERS


def test_snapshot_compresses_payload_shared_by_distant_start_and_finish_events(
    spark, tmp_path
):
    num_concurrent, num_matches = 20_000, 100_000
    match_id_expr = (
        f"id div {2 * num_concurrent} * {num_concurrent} + id % {num_concurrent}"
    )
    payload_expr = (
        f"concat(md5(string({match_id_expr})), id div {num_concurrent}) AS event_data"
    )
    events_df = spark.range(0, 2 * num_matches, numPartitions=1).selectExpr(
        "id", payload_expr
    )
    table = ChangeTable(spark, str(tmp_path), events_df.schema, ["id"], order="id")
    table.write_snapshot(0, events_df)
    assert table.read().count() == 2 * num_matches
    assert sum_file_sizes(table.read()) < 32 * num_matches


def test_high_cardinality_scratch_table_with_compact_codec_stores_each_id_once(visits):
    stored_df = materialize(visits, codec=COMPACT_CODEC)
    assert stored_df.count() == 8 * NUM_PLAYERS
    assert sum_file_sizes(stored_df) < 40 * NUM_PLAYERS
