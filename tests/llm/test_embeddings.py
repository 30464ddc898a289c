"""Tests for near-duplicate vector detection against all-pairs cosine similarity."""

import numpy as np
import pytest

from matchlytics.llm import embeddings as search
from matchlytics.llm.crowds import NO_CORE, assign_core_ids, find_dense_centroids
from matchlytics.llm.embeddings import near_duplicate_vectors
from matchlytics.llm.pivot_permutations import PivotIndex
from matchlytics.llm.queries import embedding_groups
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    components,
    sample_rows,
    stored,
    table,
    with_clashing_columns,
)


def embeddings(spark, rows, element_type="float"):
    return with_clashing_columns(
        table(spark, f"vec_id long, embedding array<{element_type}>", rows)
    )


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(rng, vectors, cosine):
    """Return randomly rotated unit vectors with the given cosine similarity to the inputs."""
    vectors, orthogonal = normalize_vectors(vectors), rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + (1 - cosine**2) ** 0.5 * orthogonal


def build_adjacency_matrix(vectors):
    unit_vectors = normalize_vectors(vectors.astype(float))
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)


@pytest.mark.parametrize(
    "dimensions, pairs, index",
    [
        (2, 200, None),
        (8, 1500, None),
        (64, 1500, None),
        (64, 1500, PivotIndex.by_pairs()),
    ],
)
def test_high_recall_at_threshold_without_false_positives(
    spark, tmp_path, dimensions, pairs, index
):
    rng = np.random.default_rng(dimensions)
    base_vectors = rng.standard_normal((pairs, dimensions))
    vectors = np.vstack(
        [
            base_vectors,
            rotate_vectors(rng, base_vectors, 0.9501),
            rotate_vectors(rng, base_vectors, 0.9499),
        ]
    )
    vectors = vectors.astype(np.float32)
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    if index:
        result_df = near_duplicate_vectors(embeddings_df, index=index)
    else:
        result_df = embedding_groups(spark, stored(tmp_path, embeddings=embeddings_df))
    rows = result_df.orderBy("vec_id").collect()
    actual_degrees = np.array([row.n_links for row in rows])
    expected_degrees = build_adjacency_matrix(vectors).sum(axis=1)
    assert (
        actual_degrees <= expected_degrees
    ).all() and actual_degrees.sum() >= 0.95 * expected_degrees.sum()


@pytest.mark.parametrize("tile_rows", [1024, 64])
def test_link_counts_are_exact_for_dense_duplicate_clusters(
    spark, data_root, tile_rows
):
    rng = np.random.default_rng(0)
    sample = np.array([v for (v,) in sample_rows(data_root, "embeddings", "embedding")])
    cluster = rotate_vectors(rng, np.repeat(sample[:1], 300, axis=0), 0.998)
    duplicates = np.repeat(np.vstack([cluster[:1], sample[1:2]]), 200, axis=0)
    vectors = np.vstack([sample, cluster, duplicates, 3 * sample[:20]]).astype(
        np.float32
    )
    adjacency = build_adjacency_matrix(vectors)
    groups = components(range(len(vectors)), np.argwhere(adjacency).tolist())
    result_df = near_duplicate_vectors(
        embeddings(spark, enumerate(vectors.tolist())),
        index=PivotIndex(tile_rows=tile_rows),
    )
    assert_same_rows(
        result_df,
        [(n, adjacency[n].sum(), min(groups[n]), n == min(groups[n])) for n in groups],
    )


def test_dense_cluster_skips_internal_comparisons_but_links_nearby_vectors(
    spark, monkeypatch
):
    entry_counts = []
    original_retrieve = search._retrieve

    def retrieve_spy(tiles_df, index):
        entry_counts.append(tiles_df.count())
        return original_retrieve(tiles_df, index)

    monkeypatch.setattr(search, "_retrieve", retrieve_spy)
    rng = np.random.default_rng(0)
    index = PivotIndex(tile_rows=64)
    centroid = rng.standard_normal((1, 64))
    counts_and_cosines = [(2000, 0.998), (30, 0.98), (10, 0.9)]
    vectors = np.vstack(
        [
            rotate_vectors(rng, np.repeat(centroid, n, axis=0), c)
            for n, c in counts_and_cosines
        ]
    )
    degrees = build_adjacency_matrix(vectors).sum(axis=1)
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()), "double")
    assert_same_rows(
        near_duplicate_vectors(embeddings_df, index=index).drop("kept"),
        [(n, degrees[n], 0 if degrees[n] else n) for n in range(len(vectors))],
    )
    assert entry_counts[0] < 2 * index.leading * len(vectors)


def test_all_pairs_within_core_meet_similarity_threshold():
    vectors = np.random.default_rng(0).standard_normal((3000, 3))
    core_ids = assign_core_ids(vectors, find_dense_centroids(vectors[:300], 0.95), 0.95)
    same_core = np.triu((core_ids[:, None] == core_ids) & (core_ids != NO_CORE), 1)
    assert same_core.sum() > 1000 and build_adjacency_matrix(vectors)[same_core].all()


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [-np.inf, 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [(20, [1.0, 0, 0, 0, 0]), (21, [19.0, 6, 1, 1, 1]), (22, [1.0, 0, 0, 0])]
    rows += [
        (30, [1e300, 1e300]),
        (31, [1e-300, 1e-300]),
        (None, [2.0, 2.0]),
        (None, [-1.0, 2.0]),
    ]
    rows += [(40, [5.0]), (40, [5.0]), (41, [-5.0])]
    assert_same_rows(
        near_duplicate_vectors(embeddings(spark, rows, "double")),
        [(n, 0, n, True) for n in range(14)]
        + [(20, 1, 20, True), (21, 1, 20, False), (22, 0, 22, True)]
        + [
            (30, 2, 30, True),
            (31, 2, 30, False),
            (None, 2, 30, False),
            (None, 0, None, False),
        ]
        + [(40, 1, 40, True), (40, 1, 40, True), (41, 0, 41, True)],
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_vectors(embeddings(spark, [])).collect() == []
