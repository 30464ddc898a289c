"""Undirected graphs as edge lists with columns ``player_a``, ``player_b`` and ``match_cnt``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.operators.repair import PLAYER_PAIR_KEY
from matchlytics.operators.skew import lookup
from matchlytics.sources.scratch import materialize


def build_opponent_edges(matches: DataFrame) -> DataFrame:
    """Build a materialized edge list with one row per pair of opponents."""
    return materialize(
        matches.groupBy(*PLAYER_PAIR_KEY).agg(F.count("*").alias("match_cnt"))
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, as ``node`` and ``neighbour``."""
    endpoints = "stack(2, player_a, player_b, player_b, player_a) AS (node, neighbour)"
    return edges.selectExpr(endpoints, "*").drop(*PLAYER_PAIR_KEY)


def join_node_attribute(
    edges: DataFrame, nodes: DataFrame, attribute: str, how: str = "inner"
) -> DataFrame:
    """Join a column keyed by ``node`` to both endpoints as ``<attribute>_a`` and ``<attribute>_b``."""
    for endpoint, alias in zip(PLAYER_PAIR_KEY, (f"{attribute}_a", f"{attribute}_b")):
        edges = lookup(
            edges,
            nodes.select("node", attribute).toDF(endpoint, alias),
            [endpoint],
            how,
        )
    return edges


def contract_graph(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Aggregate edges by the ``group`` of each ``node``; edges within a group become a self-loop."""
    group_cols = ("group_a", "group_b")
    return (
        join_node_attribute(edges, groups, "group")
        .groupBy(
            F.least(*group_cols).alias("player_a"),
            F.greatest(*group_cols).alias("player_b"),
        )
        .agg(F.sum("match_cnt").alias("match_cnt"))
    )


def resolve_final_groups(levels: list[DataFrame]) -> DataFrame:
    """Map each original ``node`` to its final ``group`` after successive contractions.

    Levels are resolved from smallest to largest, so the largest is joined only once.
    """
    groups = levels[-1].select("node", "group")
    for level in reversed(levels[:-1]):
        joined = lookup(level, groups.toDF("group", "into"), ["group"], "left")
        groups = joined.select("node", F.coalesce("into", "group").alias("group"))
    return groups
