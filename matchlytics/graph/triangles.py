"""Triangle counts and clustering coefficients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.outcomes import safe_divide
from matchlytics.graph.links import join_node_attribute, symmetrize_edges
from matchlytics.operators.repair import PLAYER_PAIR_KEY
from matchlytics.sources.scratch import materialize


def opponent_triangles(edges: DataFrame) -> DataFrame:
    """Compute each player's triangle count and local clustering coefficient.

    Edges are oriented from the lower-degree to the higher-degree endpoint. This bounds adjacency
    lists at sqrt(2 * edge count) and keeps them shortest for the highest-degree accounts. Each
    triangle is found exactly once, by intersecting the adjacency lists of an edge's endpoints.
    """
    degrees = materialize(
        symmetrize_edges(edges).groupBy("node").agg(F.count("*").alias("degree"))
    )
    is_a_to_b = F.col("degree_a") <= F.col("degree_b")
    a, b = (F.col(endpoint) for endpoint in PLAYER_PAIR_KEY)
    adjacency_lists = (
        join_node_attribute(edges, degrees, "degree")
        .groupBy(F.when(is_a_to_b, a).otherwise(b).alias("node"))
        .agg(F.collect_list(F.when(is_a_to_b, b).otherwise(a)).alias("above"))
    )
    edge_triangles = join_node_attribute(
        edges, materialize(adjacency_lists), "above"
    ).select(
        F.concat(F.array(a, b), F.array_intersect("above_a", "above_b")).alias(
            "corners"
        )
    )
    triangle_counts = (
        edge_triangles.select((F.size("corners") - 2).alias("found"), "corners")
        .select("found", F.posexplode("corners").alias("place", "node"))
        .groupBy("node")
        .agg(
            F.sum(F.when(F.col("place") < 2, F.col("found")).otherwise(1)).alias(
                "triangle_cnt"
            )
        )
    )
    degree = F.col("degree")
    return (
        degrees.join(triangle_counts, "node", "left")
        .fillna({"triangle_cnt": 0})
        .select(
            F.col("node").alias("user_id"),
            degree.alias("opponent_cnt"),
            "triangle_cnt",
            safe_divide("triangle_cnt", degree / 2 * (degree - 1)).alias("clustering"),
        )
    )
