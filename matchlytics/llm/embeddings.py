"""Find near-duplicate embeddings using a pivot-permutation index and exact verification.

Posting lists hold only pivot signatures, whose size is independent of the vector dimension. Full
vectors are shuffled only to the lists in which they have a candidate. Pairs in the core of a dense
near-duplicate cluster are counted rather than compared, so such clusters take linear time.
"""

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.llm.components import (
    find_connected_components,
    label_components,
    union_sets,
)
from matchlytics.llm.crowds import NO_CORE, assign_core_ids, find_dense_centroids
from matchlytics.llm.pivot_permutations import PivotIndex
from matchlytics.llm.tasks import Batches, map_batches
from matchlytics.operators.skew import broadcast_if_small, lookup
from matchlytics.sources.scratch import materialize

Rows = pa.Table | pa.RecordBatch

_POSTING_LIST_KEY = ["dimensions", "key"]
_TILE_KEY = [*_POSTING_LIST_KEY, "first", "second"]
_INDEX_COLUMNS = ["core", "pivots"]
_SAMPLES_PER_TILE = 16
_MAX_SAMPLE_ELEMENTS = 2**22


def near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.95, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Two rows are linked if the index retrieves them as a candidate pair and the double-precision
    cosine similarity of their ``embedding`` is at least ``threshold``. Each component is labeled
    with its lowest id, and rows with that id are kept. Identical vectors are always linked and are
    indexed only once.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked,
    nor are vectors of different dimensions. Each input row produces one output row, and duplicate
    rows count as links to each other. A null id is never used as a component id and is not kept.
    Other columns are ignored.
    """
    rows = embeddings.select(
        "vec_id", _valid_vector_or_null(F.col("embedding")).alias("vector")
    )
    digest = F.array(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))
    rows = rows.withColumn("digest", F.when(F.col("vector").isNotNull(), digest))
    valid_rows = rows.filter("vector IS NOT NULL")
    nodes = _build_index_nodes(valid_rows, threshold, index)

    candidates = _retrieve(_build_tiles(nodes, index), index).join(
        nodes.drop("dimensions"), "node"
    )
    vectors = valid_rows.groupBy("digest").agg(F.first("vector").alias("vector"))
    verified = _verify_candidates(candidates.join(vectors, "digest"), threshold, index)

    matches = materialize(verified.union(_summarize_core_edges(nodes)))
    link_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    labeled = label_components(
        nodes, find_connected_components(matches.select("node", "group"))
    )
    n_links = F.coalesce("partners", F.lit(0)) + F.col("copies") - 1
    results = labeled.join(link_counts, "node", "left").select(
        "digest", "component", n_links.alias("n_links")
    )
    component = F.coalesce("component", "vec_id")
    return lookup(rows.drop("vector"), results, ["digest"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def _valid_vector_or_null(vector: Column) -> Column:
    # NaN sorts above infinity, so the min and max are enough to check that all elements are finite.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    return F.when((max_abs > 0) & (max_abs < float("inf")) & has_no_nulls, vector)


def _build_index_nodes(
    rows: DataFrame, threshold: float, index: PivotIndex
) -> DataFrame:
    """Materialize one ``node`` per ``digest``, with ``copies``, ``core`` and ordered ``pivots``."""
    rows = rows.withColumn("dimensions", F.size("vector"))
    counts = dict(rows.groupBy("dimensions").count().collect())
    pivot_counts = {
        dim: index.pivot_count(n, dim, threshold) for dim, n in counts.items()
    }
    centroids = {
        dimensions: find_dense_centroids(_to_scaled_matrix(group["vector"]), threshold)
        for dimensions, group in _group_by_dimensions(
            _sample_vectors(rows, counts, index)
        )
    }

    def add_index_columns(batches: Batches) -> Batches:
        for dimensions, group in chain.from_iterable(
            map(_group_by_dimensions, batches)
        ):
            vectors = _to_scaled_matrix(group["vector"])
            core_ids = assign_core_ids(
                vectors, centroids.get(dimensions, vectors[:0]), threshold
            )
            pivots = index.describe(vectors, pivot_counts[dimensions])
            pivot_lists = pa.FixedSizeListArray.from_arrays(
                pivots.ravel(), pivots.shape[1]
            )
            entries = group.drop_columns("vector").append_column(
                "core", pa.array(core_ids)
            )
            yield entries.append_column(
                "pivots", pivot_lists.cast(pa.list_(pa.int32()))
            )

    schema = f"{rows.drop('vector').schema.toDDL()}, core int, pivots array<int>"
    by_digest = map_batches(rows, add_index_columns, schema).groupBy(
        "digest", "dimensions"
    )
    deduped = by_digest.agg(
        F.min("vec_id").alias("name"),
        F.count("*").alias("copies"),
        *(F.min(name).alias(name) for name in _INDEX_COLUMNS),
    )
    return materialize(deduped.withColumn("node", F.monotonically_increasing_id()))


def _sample_vectors(
    rows: DataFrame, counts: dict[int, int], index: PivotIndex
) -> pa.Table:
    """Sample enough rows to detect a cluster that would fill a tile, subject to size limits."""
    limit = min(index.sample_rows, _MAX_SAMPLE_ELEMENTS // max(counts, default=1))
    fraction = min(
        1.0, _SAMPLES_PER_TILE / index.tile_rows, limit / max(1, sum(counts.values()))
    )
    return (
        rows.select("dimensions", "vector")
        .sample(fraction, seed=0)
        .limit(limit)
        .toArrow()
    )


def _group_by_dimensions(rows: Rows) -> Iterator[tuple[int, Rows]]:
    for dimensions in rows["dimensions"].unique():
        yield dimensions.as_py(), rows.filter(pc.equal(rows["dimensions"], dimensions))


def _summarize_core_edges(nodes: DataFrame) -> DataFrame:
    """For each core ``node``, count the other members' rows and pick a representative ``group``."""
    members = nodes.filter(F.col("core") != NO_CORE)
    cores = members.groupBy("dimensions", "core").agg(
        F.sum("copies").alias("rows"), F.min("node").alias("group")
    )
    # Safe to broadcast: there are fewer cores than sampled vectors.
    return members.join(F.broadcast(cores), ["dimensions", "core"]).select(
        "node", (F.col("rows") - F.col("copies")).alias("partners"), "group"
    )


def _build_tiles(nodes: DataFrame, index: PivotIndex) -> DataFrame:
    """Build the posting lists and assign their entries to tiles.

    Oversized lists are split into slices, and each tile pairs a slice with itself or another slice.
    A list's largest core gets dedicated inner slices, which are paired only with the outer slices.
    """
    pivot_sets = combinations(
        [F.col("pivots")[n] for n in range(index.leading)], index.key_pivots
    )
    keys = F.array(*(F.sort_array(F.array(*pivot_set)) for pivot_set in pivot_sets))
    postings = nodes.withColumn("key", F.explode(keys))
    oversized = broadcast_if_small(
        materialize(_find_oversized_posting_lists(postings, index.tile_rows))
    )

    n_outer = F.coalesce("outer_slices", F.lit(1))
    n_inner = F.coalesce("inner_slices", F.lit(0))
    is_inner = F.col("core") == F.col("largest_core")
    salt = F.col("digest")[0]
    slice_id = F.when(is_inner, n_outer + F.pmod(salt, n_inner)).otherwise(
        F.pmod(salt, n_outer)
    )
    n_paired_slices = F.when(is_inner, n_outer).otherwise(n_outer + n_inner)
    sliced = lookup(postings, oversized, _POSTING_LIST_KEY, "left").select(
        *(*_POSTING_LIST_KEY, "node", *_INDEX_COLUMNS),
        slice_id.alias("slice"),
        F.explode(F.sequence(F.lit(0), n_paired_slices - 1)).alias("other"),
    )
    return sliced.withColumns(
        {"first": F.least("slice", "other"), "second": F.greatest("slice", "other")}
    )


def _find_oversized_posting_lists(postings: DataFrame, tile_rows: int) -> DataFrame:
    """Return lists longer than ``tile_rows``, with their ``largest_core`` and slice counts."""
    largest_core = F.max(F.when(F.col("core") != NO_CORE, F.struct("count", "core")))
    inner_rows = F.coalesce(largest_core["count"], F.lit(0))
    return (
        postings.groupBy(*_POSTING_LIST_KEY, "core")
        .count()
        .groupBy(*_POSTING_LIST_KEY)
        .agg(
            (F.sum("count") > tile_rows).alias("is_long"),
            largest_core["core"].alias("largest_core"),
            F.ceil(inner_rows / tile_rows).alias("inner_slices"),
            (1 + F.floor((F.sum("count") - inner_rows) / tile_rows)).alias(
                "outer_slices"
            ),
        )
        .filter("is_long")
    )


def _retrieve(tiles: DataFrame, index: PivotIndex) -> DataFrame:
    """Return the entries that have a candidate in their tile, without emitting the pairs."""
    entries = tiles.select(*_TILE_KEY, "slice", "node", *_INDEX_COLUMNS)

    def retrieve(tile: pa.Table) -> pa.Table:
        left, right, is_candidate = _candidates(tile, index)
        paired_rows = np.union1d(
            left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)]
        )
        return tile.drop_columns(_INDEX_COLUMNS).take(paired_rows)

    return entries.groupBy(*_TILE_KEY).applyInArrow(
        retrieve, entries.drop(*_INDEX_COLUMNS).schema
    )


def _verify_candidates(
    candidates: DataFrame, threshold: float, index: PivotIndex
) -> DataFrame:
    """Verify each tile, returning the link count and local ``group`` of every linked ``node``."""
    entries = candidates.select(
        *_TILE_KEY, "slice", "node", *_INDEX_COLUMNS, "copies", "vector"
    )

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, threshold, index)

    return entries.groupBy(*_TILE_KEY).applyInArrow(
        verify, "node long, partners long, group long"
    )


def _candidates(
    tile: pa.Table, index: PivotIndex
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two slices and a boolean matrix of candidate pairs."""
    key, first, second = (tile[name][0].as_py() for name in ("key", "first", "second"))
    slice_ids = tile["slice"].to_numpy()
    core_ids = tile["core"].to_numpy()
    left = np.flatnonzero(slice_ids == first)
    right = np.flatnonzero(slice_ids == second)
    if not (len(left) and len(right)):
        return left, right, np.zeros((len(left), len(right)), bool)
    pivots = pc.list_flatten(tile["pivots"]).to_numpy().reshape(len(tile), -1)
    is_candidate = index.candidates(pivots[left], pivots[right], max(key))
    is_candidate &= (core_ids[left, None] != core_ids[right]) | (
        core_ids[right] == NO_CORE
    )
    return left, right, np.triu(is_candidate, 1) if first == second else is_candidate


def _verify_tile(tile: pa.Table, threshold: float, index: PivotIndex) -> pa.Table:
    left, right, is_candidate = _candidates(tile, index)
    rows, columns = np.nonzero(is_candidate)
    vectors = _to_scaled_matrix(tile["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    # A single matrix multiplication is faster than gathering both vectors of each candidate pair.
    dot_products = (vectors[left] @ vectors[right].T)[rows, columns]
    left, right = left[rows], right[columns]
    is_match = dot_products / (norms[left] * norms[right]) >= threshold
    left, right = left[is_match], right[is_match]

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    union_sets(roots, left, right)
    linked = link_counts > 0
    return pa.table(
        {
            "node": nodes[linked],
            "partners": link_counts[linked],
            "group": nodes[roots[linked]],
        }
    )


def _to_scaled_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a float64 matrix, scaling rows exactly by powers of two to keep squares in range."""
    vectors = pc.list_flatten(column).to_numpy().astype(float).reshape(len(column), -1)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)
