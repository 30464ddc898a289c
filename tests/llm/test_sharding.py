"""Tests for shuffling rows into shards: shard sizes, row integrity and shuffle uniformity."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlytics.llm.queries import shuffled_shards
from matchlytics.llm.sharding import (
    communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.comparison import assert_same_rows
from tests.conftest import settings
from tests.llm.corpus import documents, make_edge_case_texts, sample_rows, stored


def test_shards_are_balanced_and_slots_are_contiguous(spark, data_root, tmp_path):
    rows = sample_rows(data_root, "documents", "doc_id", "text") + make_edge_case_texts(
        5000
    )
    rows += [(6000, "the same row")] * 500
    actual_rows = shuffled_shards(
        spark, stored(tmp_path, documents=documents(spark, rows))
    ).collect()
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_same_rows(
        [(r.doc_id, r.size, r.text_crc32, r.law, r.grown_shard) for r in actual_rows],
        [
            (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
            for doc_id, text in encoded_rows
        ],
    )
    assert sorted(16 * row.slot + row.shard for row in actual_rows) == list(
        range(len(rows))
    )


def test_written_shards_preserve_input_rows(spark, tmp_path):
    docs_df = documents(spark, make_edge_case_texts(0))
    write_shards(
        shuffle_into_shards(docs_df.withColumn("slot", F.lit("mine")), 3),
        f"{tmp_path}/out",
    )
    written_df = spark.read.parquet(f"{tmp_path}/out")
    assert_same_rows(written_df.drop("shard", "slot"), docs_df)
    assert dict(written_df.groupBy("shard").agg(F.max("slot")).collect()) == {
        0: 4,
        1: 4,
        2: 3,
    }


def test_shuffle_is_uniform_and_deterministic_per_seed(spark):
    def get_shuffled_ids(seed):
        sharded_df = shuffle_into_shards(spark.range(8000, numPartitions=5), 4, seed)
        return np.array(
            [row.id for row in sharded_df.orderBy("shard", "slot").collect()]
        )

    ids = get_shuffled_ids(1)
    bin_counts = np.histogram2d(np.arange(8000), ids, bins=20)[0]
    assert 280 < ((bin_counts - 20) ** 2 / 20).sum() < 450
    assert np.mean(np.diff(ids) > 0) == pytest.approx(0.5, abs=0.02)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert np.array_equal(get_shuffled_ids(1), ids) and not np.array_equal(
            get_shuffled_ids(2), ids
        )


def test_communication_matrix_follows_hypergeometric_distribution():
    rng, trials = np.random.default_rng(0), 6000
    observed_counts = Counter(
        tuple(communication_matrix([2, 3, 1], 2, rng)[:, 0]) for _ in range(trials)
    )
    assert len(observed_counts) == 6
    for column, count in observed_counts.items():
        num_combinations = math.prod(map(math.comb, [2, 3, 1], column))
        assert count / trials == pytest.approx(
            num_combinations / math.comb(6, 3), abs=0.02
        )


def test_communication_matrix_is_exact_for_a_trillion_rows():
    sizes = [10**12, 0, 7, 3 * 10**11]
    matrix = communication_matrix(sizes, 16, np.random.default_rng(0))
    assert matrix.sum(axis=1).tolist() == sizes and np.ptp(matrix.sum(axis=0)) == 1


def test_empty_input_returns_no_shards(spark):
    assert shuffle_into_shards(documents(spark, []), 16).collect() == []
