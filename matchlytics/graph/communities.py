"""Community detection using the Louvain method (Blondel et al., 2008).

Each node moves to the neighbouring group with the highest modularity gain, and the groups are then
contracted into the nodes of a smaller graph. A final refinement pass reassigns individual players.
Modularity subtracts the matches expected under random pairing, so a hub such as a house account
does not merge all players into one community.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.outcomes import safe_divide
from matchlytics.graph.links import (
    join_node_attribute,
    symmetrize_edges,
    contract_graph,
    resolve_final_groups,
)
from matchlytics.operators.skew import lookup, split_skewed_groups
from matchlytics.operators.timeline import number_rows
from matchlytics.sources.scratch import COMPACT_CODEC, materialize

# Updates are synchronous, so only a subset of nodes may move per iteration to avoid oscillation.
_NODE_UPDATE_PERCENT = 70
_EPSILON = 1e-9
_EDGES_PER_TASK = 100_000


def player_communities(
    edges: DataFrame, resolution: float = 1.0, broadcast_nodes: int = 1_000_000
) -> DataFrame:
    """Return each player's community, labelled by its smallest id, and share of matches within it.

    A higher ``resolution`` gives smaller communities, such as friend groups rather than regions.
    Local moving and graph contraction repeat until modularity stops improving.

    Every iteration scans all edges, so player ids are first mapped to integers to shrink shuffles.
    Group assignments are broadcast once a graph has at most ``broadcast_nodes`` nodes.
    """
    user_ids = symmetrize_edges(edges).selectExpr("node AS user_id").distinct()
    id_mapping = materialize(
        number_rows(user_ids, ["user_id"], "node"), codec=COMPACT_CODEC
    )

    def coarsen(fine_edges: DataFrame, groups: DataFrame) -> _Graph:
        coarse_edges = materialize(
            contract_graph(fine_edges, groups), codec=COMPACT_CODEC
        )
        return _Graph.of(coarse_edges, id_mapping, resolution, broadcast_nodes)

    player_graph = graph = coarsen(
        edges, id_mapping.selectExpr("user_id AS node", "node AS group")
    )
    levels = [graph.singletons()]
    while (groups := graph.improved(graph.singletons())) is not None:
        levels.append(groups)
        graph = coarsen(graph.links, groups)
    groups = materialize(
        resolve_final_groups(levels).join(player_graph.nodes.drop("user_id"), "node")
    )
    refined = player_graph.improved(groups)
    return _summarize_communities(
        player_graph.links, groups if refined is None else refined, id_mapping
    )


@dataclass(frozen=True)
class _Graph:
    """A weighted graph at one level of the Louvain hierarchy.

    ``nodes`` holds each node's ``user_id`` and ``strength`` (degree weighted by matches), and
    ``total`` is the sum of the strengths. Under random pairing, the expected match count between
    two nodes is ``chance`` times the product of their strengths.

    ``ties`` holds the edges in both directions, plus one self-loop per node with a null
    ``match_cnt``. Edges of skewed nodes with too many for one task are in ``hub_ties`` instead.
    """

    links: DataFrame
    nodes: DataFrame
    ties: DataFrame
    hub_ties: DataFrame | None
    total: int
    chance: float
    has_few_nodes: bool

    @classmethod
    def of(
        cls,
        edges: DataFrame,
        id_mapping: DataFrame,
        resolution: float,
        broadcast_nodes: int,
    ) -> "_Graph":
        strengths = (
            symmetrize_edges(edges)
            .groupBy("node")
            .agg(F.expr("sum(match_cnt) AS strength"))
        )
        nodes = materialize(strengths.join(id_mapping, "node"), codec=COMPACT_CODEC)
        node_cnt, total = nodes.agg(F.count("*"), F.sum("strength")).first()
        total = total or 1
        can_broadcast = node_cnt <= broadcast_nodes
        adjacency = symmetrize_edges(edges.filter("player_a != player_b")).unionByName(
            nodes.selectExpr("node", "node AS neighbour"), allowMissingColumns=True
        )
        if not can_broadcast:
            # Each iteration shuffles the edges by neighbour, and they compress best in that order.
            adjacency = adjacency.orderBy("neighbour", "node")
        adjacency, hub_adjacency = split_skewed_groups(
            materialize(adjacency, codec=COMPACT_CODEC), ["node"]
        )
        return cls(
            edges,
            nodes,
            adjacency,
            hub_adjacency,
            total,
            resolution / total,
            can_broadcast,
        )

    def singletons(self) -> DataFrame:
        return self.nodes.selectExpr("node", "node AS group", "strength")

    def improved(self, groups: DataFrame) -> DataFrame | None:
        """Move nodes until modularity stops rising; return the best groups, or None if no gain."""
        best_groups, best_modularity = None, -math.inf
        with self._placed_ties() as adjacency:
            for iteration in count():
                updated = materialize(
                    self._move(adjacency, groups, iteration), codec=COMPACT_CODEC
                )
                modularity = (updated.agg(F.sum("merit")).first()[0] or 0) / self.total
                if modularity <= best_modularity + _EPSILON:
                    return best_groups
                best_groups, best_modularity, groups = (
                    groups if iteration else None,
                    modularity,
                    updated,
                )

    @contextmanager
    def _placed_ties(self) -> Iterator[DataFrame]:
        """Yield ``ties``, repartitioned by node and cached for reuse if groups are broadcast."""
        if not self.has_few_nodes:
            yield self.ties
            return
        by_node = self.ties.repartition(
            2 + self.ties.count() // _EDGES_PER_TASK, "node"
        ).persist()
        try:
            yield by_node
        finally:
            by_node.unpersist()

    def _move(self, adjacency: DataFrame, groups: DataFrame, seed: int) -> DataFrame:
        """Move nodes to their best group and report each node's ``merit`` in its previous group.

        Up to a constant, ``merit`` sums to the modularity before the move, times ``total``.
        A singleton only moves to a larger group, which prevents two singletons from swapping
        groups. Ties are broken by a pseudo-random group order that changes with ``seed``.
        """
        gain = (
            f"match_cnt - {self.chance:e} * strength * (volume - if(home, strength, 0))"
        )
        candidate = f"struct({gain} AS gain, home, struct(volume, lot) AS size, group)"
        is_sampled = (
            f"pmod(xxhash64(user_id, '{seed}'), 100) < {_NODE_UPDATE_PERCENT} AS moving"
        )
        should_move = "if(own.size.volume = strength, best.size > own.size, moving)"
        node_states = self.nodes.selectExpr("node", "strength", is_sampled)
        tiebreakers = self.nodes.selectExpr(
            "node AS group", f"xxhash64('{seed}', user_id) AS lot"
        )
        sizes = (
            groups.groupBy("group")
            .agg(F.expr("sum(strength) AS volume"))
            .join(tiebreakers, "group")
        )

        def select_best_group(candidates: DataFrame) -> DataFrame:
            best = f"max({candidate}) AS best"
            current = f"max(if(home, {candidate}, NULL)) AS own"
            return (
                candidates.groupBy(*node_states.columns)
                .agg(F.expr(best), F.expr(current))
                .selectExpr(
                    "node",
                    "strength",
                    f"if({should_move}, best.group, own.group) AS group",
                    "own.gain AS merit",
                )
            )

        updated = select_best_group(
            self._options(adjacency, groups, sizes, by_node=True).join(
                node_states, "node"
            )
        )
        if self.hub_ties is None:
            return updated
        hub_candidates = self._options(self.hub_ties, groups, sizes, by_node=False)
        return updated.unionByName(
            select_best_group(lookup(hub_candidates, node_states, ["node"]))
        )

    def _options(
        self, adjacency: DataFrame, groups: DataFrame, sizes: DataFrame, by_node: bool
    ) -> DataFrame:
        """Return each node's candidate groups, with their sizes and its match count against each.

        Candidates are the node's current (``home``) group and its neighbours' groups. ``by_node``
        partitions by node so that selecting the best group needs no further shuffle.
        """
        neighbour_groups = groups.selectExpr("node AS neighbour", "group")
        if self.has_few_nodes:
            joined = adjacency.join(F.broadcast(neighbour_groups), "neighbour").drop(
                "neighbour"
            )
        else:
            joined = lookup(
                adjacency, lookup(neighbour_groups, sizes, ["group"]), ["neighbour"]
            ).drop("neighbour")
            joined = joined.repartition("node") if by_node else joined
        candidates = joined.groupBy(*joined.drop("match_cnt").columns).agg(
            F.expr("coalesce(sum(match_cnt), 0) AS match_cnt"),
            F.expr("any(match_cnt IS NULL) AS home"),
        )
        return (
            candidates.join(F.broadcast(sizes), "group")
            if self.has_few_nodes
            else candidates
        )


def _summarize_communities(
    edges: DataFrame, groups: DataFrame, id_mapping: DataFrame
) -> DataFrame:
    match_counts = (
        symmetrize_edges(join_node_attribute(edges, groups, "group"))
        .groupBy("node")
        .agg(
            F.expr("sum(match_cnt) AS match_cnt"),
            F.expr("sum(if(group_a = group_b, match_cnt, 0)) AS inside"),
        )
    )
    members = groups.join(id_mapping, "node")
    communities = members.groupBy("group").agg(
        F.min("user_id").alias("community_id"), F.count("*").alias("player_cnt")
    )
    return lookup(members.join(match_counts, "node"), communities, ["group"]).select(
        "user_id",
        "community_id",
        "player_cnt",
        "match_cnt",
        safe_divide("inside", "match_cnt").alias("inside_share"),
    )
