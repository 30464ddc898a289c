"""Group 64-bit fingerprints by Hamming distance, using pivot distance tables.

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a
lower bound on their distance. Each fingerprint gets a row of pivot distances; a pair is pruned if
any coordinate differs by more than the radius, and the remaining pairs are verified exactly.

Pruning is cheap but still requires candidate pairs. Fingerprints are therefore first bucketed into
cells so that any two within the radius share at least one, and each cell has its own table.
"""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.llm.components import find_connected_components, union_sets
from matchlytics.llm.tasks import Batches, map_batches, rebatch_by_key
from matchlytics.operators.skew import broadcast_if_small, lookup
from matchlytics.sources.scratch import materialize

# Upper bound on the average number of unrelated fingerprints per cell.
_TARGET_CELL_SIZE = 64


def hamming_groups(
    nodes: DataFrame, radius: int, num_pivots: int = 32, tile_rows: int = 1024
) -> DataFrame:
    """Return the ``group`` of each ``node`` within ``radius`` bits of another. The search is exact.

    ``nodes`` is a materialized table of distinct fingerprints. Cells larger than ``tile_rows``,
    typically near-duplicate clusters, are split into slices that are searched independently. That
    connects most of a cluster, so only the nodes outside it need to be compared across slices.
    """
    references = np.random.default_rng(0).integers(0, 2**64, num_pivots, np.uint64)
    search = partial(_search_tiles, references=references, radius=radius)

    masks = cell_masks(nodes.count(), radius)
    cell_keys = (
        F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(mask)) for mask in masks
    )
    members_df = nodes.select("node", F.explode(F.array(*cell_keys)).alias("cell"))
    skewed_cells_df = materialize(
        _count_slices_per_cell(members_df, tile_rows, "slices").filter("slices > 1")
    )
    members_df = lookup(
        members_df, broadcast_if_small(skewed_cells_df), ["cell"], "left"
    )
    groups_df = find_connected_components(
        search(_build_tiles(members_df, _assign_slice("slices")))
    )
    if skewed_cells_df.isEmpty():
        return groups_df
    cross_tiles_df = _build_cross_group_tiles(
        members_df.filter("slices > 1"), groups_df, tile_rows
    )
    return find_connected_components(search(cross_tiles_df).union(groups_df))


def cell_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return signed bit masks such that fingerprints within ``radius`` match under at least one.

    With the bits partitioned into ``radius + k`` blocks, at least ``k`` blocks match exactly. A
    larger ``k`` gives more masks and smaller cells; it is chosen to meet the target cell size.
    """
    if not 0 <= radius < 32:
        raise ValueError(f"The bit distance must be from 0 to 31, not {radius}")
    num_matching = 1
    while num_fingerprints > _TARGET_CELL_SIZE * 2 ** (
        64 * num_matching / (radius + num_matching)
    ):
        num_matching += 1
    num_blocks = radius + num_matching
    blocks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, num_matching)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _count_slices_per_cell(
    members: DataFrame, tile_rows: int, output_col: str
) -> DataFrame:
    return members.groupBy("cell").agg(
        F.ceil(F.count("*") / tile_rows).alias(output_col)
    )


def _assign_slice(num_slices_col: str) -> Column:
    return F.pmod(F.xxhash64("cell", "node"), F.col(num_slices_col))


def _explode_slices(num_slices_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(num_slices_col) - 1))


def _build_tiles(members: DataFrame, *slices: Column) -> DataFrame:
    names = [f"slice_{axis}" for axis in range(len(slices))]
    sliced_df = members.select(
        "node", "cell", *(s.alias(name) for s, name in zip(slices, names))
    )
    return sliced_df.select(F.xxhash64("cell", *names).alias("tile"), "node")


def _build_cross_group_tiles(
    members: DataFrame, groups: DataFrame, tile_rows: int
) -> DataFrame:
    """Build tiles that pair every member of a cell with those outside its largest group."""
    grouped_df = members.join(groups, "node", "left").withColumn(
        "group", F.coalesce("group", "node")
    )
    grouped_df = materialize(grouped_df)
    group_sizes_df = grouped_df.groupBy("cell", "group").count()
    largest_groups_df = group_sizes_df.groupBy("cell").agg(
        F.max(F.struct("count", "group"))["group"].alias("crowd"),
        F.ceil((F.sum("count") - F.max("count")) / tile_rows).alias("outsider_slices"),
    )
    multi_group_cells_df = materialize(largest_groups_df.filter("outsider_slices > 0"))
    cell_members_df = lookup(
        grouped_df, broadcast_if_small(multi_group_cells_df), ["cell"]
    )
    remaining_df = cell_members_df.filter("group != crowd")
    return _build_tiles(
        remaining_df, _assign_slice("outsider_slices"), _explode_slices("slices")
    ).union(
        _build_tiles(
            cell_members_df, _explode_slices("outsider_slices"), _assign_slice("slices")
        )
    )


def _search_tiles(tiles: DataFrame, references: np.ndarray, radius: int) -> DataFrame:
    def search_partition(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "tile"):
            nodes, roots = find_spanning_edges(
                batch["tile"].to_numpy(), batch["node"].to_numpy(), references, radius
            )
            yield pa.record_batch({"node": nodes, "group": roots})

    sorted_df = tiles.repartition("tile").sortWithinPartitions("tile")
    return map_batches(sorted_df, search_partition, "node long, group long")


def find_spanning_edges(
    tiles: np.ndarray, nodes: np.ndarray, references: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most one edge per fingerprint, connecting all pairs within ``radius`` in each tile.

    Rows are sorted by their distance to the first pivot, and each is compared with subsequent
    rows until that distance differs by more than ``radius``.
    """
    distances = np.bitwise_count(nodes.view(np.uint64)[:, None] ^ references).view(
        np.int8
    )
    order = np.lexsort((distances[:, 0], tiles))
    tiles = tiles[order]
    nodes = nodes[order]
    distances = distances[order]
    tile_indices = np.cumsum(tiles != np.roll(tiles, 1))
    sort_keys = tile_indices * 128 + distances[:, 0]
    window_sizes = np.searchsorted(sort_keys, sort_keys + radius, "right") - np.arange(
        len(sort_keys)
    )

    unique_nodes, node_indices = np.unique(nodes, return_inverse=True)
    roots = np.arange(len(unique_nodes))
    rows = np.arange(len(nodes))
    for step in range(1, window_sizes.max(initial=0)):
        rows = rows[window_sizes[rows] > step]
        left = rows[roots[node_indices[rows]] != roots[node_indices[rows + step]]]
        left = left[
            np.abs(distances[left] - distances[left + step]).max(axis=1) <= radius
        ]
        left = left[
            np.bitwise_count((nodes[left] ^ nodes[left + step]).view(np.uint64))
            <= radius
        ]
        union_sets(roots, node_indices[left], node_indices[left + step])
    has_parent = roots != np.arange(len(unique_nodes))
    return unique_nodes[has_parent], unique_nodes[roots[has_parent]]
