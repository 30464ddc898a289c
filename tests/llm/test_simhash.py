"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlytics.llm.components import (
    EDGES_PER_TASK_CONFIG_KEY,
    find_connected_components,
)
from matchlytics.llm.pivot_tables import cell_masks, hamming_groups, find_spanning_edges
from matchlytics.llm.queries import simhash_groups
from matchlytics.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.comparison import assert_same_rows, get_executed_plan
from tests.conftest import settings
from tests.llm.corpus import (
    components,
    documents,
    make_edge_case_texts,
    generate_text,
    sample_rows,
    stored,
    table,
)

# Hash shingles with Spark's built-in XXH64, which is independent of the operator's implementation.
SHINGLE_HASHES = """
    transform(array(regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), r'[^\\x20\\x09-\\x0D]+', 0)),
        words -> IF(size(words) = 0, array(), transform(sequence(1, greatest(1, size(words) - 3)),
            first -> xxhash64(array_join(slice(words, first, 4), ' ')))))[0]
"""


def compute_reference_simhash(hashes):
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def find_hamming_components(fingerprints, radius):
    pairs = combinations(set(fingerprints), 2)
    return components(
        fingerprints,
        ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius),
    )


def flip_bits(rng, value, num_bits):
    for bit in rng.sample(range(64), num_bits):
        value ^= 1 << bit
    return (value + 2**63) % 2**64 - 2**63


def generate_fingerprint_clusters(seed):
    """Generate a dense cluster with outliers, a chain, and pairs just inside and outside the radius."""
    rng = random.Random(seed)
    fingerprints = [flip_bits(rng, 12345, rng.randint(0, 6)) for _ in range(400)]
    for _ in range(60):
        fingerprints.append(flip_bits(rng, fingerprints[-1], 4))
    for distance in (4, 5) * 40:
        fingerprints.append(flip_bits(rng, 0, 32))
        fingerprints.append(flip_bits(rng, fingerprints[-1], distance))
    return sorted(set(fingerprints))


def test_simhash_groups_match_brute_force(spark, data_root, tmp_path):
    docs_df = documents(
        spark,
        sample_rows(data_root, "documents", "doc_id", "text")
        + make_edge_case_texts(5000),
    )
    fingerprints = [
        (i, compute_reference_simhash(h))
        for i, h in docs_df.selectExpr("doc_id", SHINGLE_HASHES).collect()
    ]
    groups = find_hamming_components([value for _, value in fingerprints], 4)

    def get_min_doc_id(value):
        return min(
            (i for i, v in fingerprints if v in groups[value] and i is not None),
            default=None,
        )

    assert any(len(group) > 1 for group in groups.values())
    assert_same_rows(
        simhash_groups(spark, stored(tmp_path, documents=docs_df)),
        [(i, f"{value:016x}", get_min_doc_id(value)) for i, value in fingerprints],
    )


@pytest.mark.parametrize("tile_rows", [1024, 16])
def test_dense_cells_preserve_connectivity(spark, tile_rows):
    fingerprints = generate_fingerprint_clusters(1)
    nodes_df = table(spark, "node long", zip(fingerprints))
    groups = hamming_groups(nodes_df, 4, tile_rows=tile_rows).collect()
    assert components(fingerprints, groups) == find_hamming_components(fingerprints, 4)


def test_tile_emits_at_most_one_edge_per_fingerprint():
    fingerprints = np.array(generate_fingerprint_clusters(2))
    pivots = np.random.default_rng(3).integers(0, 2**64, 32, np.uint64)
    nodes, roots = find_spanning_edges(
        np.zeros(len(fingerprints), np.int64), fingerprints, pivots, 4
    )
    assert len(set(nodes)) == len(nodes)
    edges = zip(nodes.tolist(), roots.tolist())
    assert components(fingerprints.tolist(), edges) == find_hamming_components(
        fingerprints.tolist(), 4
    )


@pytest.mark.parametrize("fingerprints", [0, 10**7, 10**9, 10**11])
def test_fingerprints_within_radius_share_a_cell_at_any_scale(fingerprints):
    masks = cell_masks(fingerprints, 4)
    rng = random.Random(4)
    for difference in (flip_bits(rng, 0, 4) for _ in range(2000)):
        assert any(difference & mask == 0 for mask in masks)


def test_components_exceeding_task_edge_limit_are_contracted_first(spark):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(-1, n) for n in range(300, 400)]
        + [(500, 501)]
    )
    with settings(spark, {EDGES_PER_TASK_CONFIG_KEY: "30"}):
        groups = find_connected_components(
            table(spark, "a long, b long", edges)
        ).collect()
    nodes = {node for edge in edges for node in edge}
    assert components(nodes, groups) == components(nodes, edges)
    assert len(groups) == len(nodes) and len({group for _, group in groups}) == 3


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(5, 2000)
    rows = [(7, text), (3, f"{text} more"), (3, f"{text} more"), (None, text.upper())]
    rows += [
        (9, None),
        (8, ""),
        (4, generate_text(6, 50)),
        (4, generate_text(7, 50)),
        (None, generate_text(8, 50)),
    ] * 2
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert get_executed_plan(deduped_df).count("hashpartitioning(name") == 2
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(deduped_df.select("doc_id", "text"), [rows[1], *rows[5:9]])
    assert deduped_df.filter(F.col("name") != "mine").isEmpty()


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
