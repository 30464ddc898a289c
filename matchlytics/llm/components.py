"""Cluster near duplicates using connected components over edges between 64-bit ``node`` ids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.graph.links import resolve_final_groups
from matchlytics.llm.tasks import Batches, map_batches
from matchlytics.operators.skew import lookup
from matchlytics.sources.scratch import materialize

# Maximum number of edges that a single task may hold in memory.
EDGES_PER_TASK_CONFIG_KEY = "spark.matchlytics.linksPerTask"
_DEFAULT_EDGES_PER_TASK = 500_000


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each index pair in place; ``roots`` holds each set's lowest index."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return a materialized mapping of each ``node`` to its component representative, ``group``.

    Each round contracts every node into the minimum of its neighbourhood under a new pseudo-random
    ordering, which shrinks any graph by a constant factor on average. Rounds continue until the
    remaining edges fit in a single task.
    """
    max_edges = int(
        edges.sparkSession.conf.get(
            EDGES_PER_TASK_CONFIG_KEY, str(_DEFAULT_EDGES_PER_TASK)
        )
    )
    edges = _materialize_distinct_edges(edges)
    levels = []
    while edges.count() > max_edges:
        levels.append(materialize(_select_min_neighbours(edges, seed=len(levels))))
        for endpoint in ("low", "high"):
            edges = lookup(
                edges, levels[-1].toDF(endpoint, f"{endpoint}_group"), [endpoint]
            )
        edges = _materialize_distinct_edges(edges.select("low_group", "high_group"))
    levels.append(
        map_batches(edges.coalesce(1), _find_local_components, "node long, group long")
    )
    return materialize(resolve_final_groups(levels))


def label_components(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``component``: the minimum ``name`` in each node's group, defaulting to its own name."""
    labels = (
        nodes.join(groups, "node")
        .groupBy("group")
        .agg(F.min("name").alias("component"))
    )
    labeled = nodes.join(
        lookup(groups, labels, ["group"]).drop("group"), "node", "left"
    )
    return labeled.withColumn("component", F.coalesce("component", "name"))


def _materialize_distinct_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.columns
    ordered = edges.select(
        F.least(*endpoints).alias("low"), F.greatest(*endpoints).alias("high")
    )
    return materialize(ordered.filter("low != high").distinct())


def _select_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("place"),
            F.col(endpoint).alias("member"),
        )
        for endpoint in ("low", "high")
    )
    candidates = edges.select(
        F.explode(F.array("low", "high")).alias("node"),
        F.least(*ranked_endpoints).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["member"].alias("group"))


def _find_local_components(batches: Batches) -> Batches:
    edges = [
        np.stack([batch["low"].to_numpy(), batch["high"].to_numpy()])
        for batch in batches
    ]
    if edges:
        nodes, endpoint_indices = np.unique(np.hstack(edges), return_inverse=True)
        roots = np.arange(len(nodes))
        union_sets(roots, *endpoint_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "group": nodes[roots]})
