"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.graph.links import (
    symmetrize_edges,
    contract_graph,
    resolve_final_groups,
)
from matchlytics.operators.skew import lookup
from matchlytics.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with an arbitrary representative of its component as ``group``.

    Each iteration draws a new pseudo-random order and assigns every node to the minimum of itself
    and its neighbours. The graph shrinks by a constant factor on average, regardless of diameter.
    """
    levels = []
    while not (levels and edges.isEmpty()):
        min_key = F.min(
            F.least(
                *(_random_sort_key(col, len(levels)) for col in ("node", "neighbour"))
            )
        )
        groups = (
            symmetrize_edges(edges)
            .groupBy("node")
            .agg(min_key["member"].alias("group"))
        )
        levels.append(materialize(groups))
        edges = materialize(
            contract_graph(edges, levels[-1]).filter("player_a != player_b")
        )
    return resolve_final_groups(levels)


def _random_sort_key(node: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(seed), node).alias("place"), F.col(node).alias("member")
    )


def opponent_components(edges: DataFrame) -> DataFrame:
    """Return each player's component, labelled by its smallest id, with player and match counts."""
    match_counts = (
        symmetrize_edges(edges).groupBy("node").agg(F.sum("match_cnt").alias("played"))
    )
    members = materialize(find_connected_components(edges).join(match_counts, "node"))
    components = members.groupBy("group").agg(
        F.min("node").alias("component_id"),
        F.count("*").alias("player_cnt"),
        F.shiftright(F.sum("played"), 1).alias("match_cnt"),
    )
    return lookup(members, components, ["group"]).select(
        F.col("node").alias("user_id"), "component_id", "player_cnt", "match_cnt"
    )
