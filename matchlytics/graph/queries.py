"""Entry points that run the graph analyses on the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from matchlytics.graph import communities, components, rank, triangles
from matchlytics.graph.links import build_opponent_edges
from matchlytics.plans.model import Model
from matchlytics.schemas import REPORT_TYPES


def opponent_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the opponent graph, revealing isolated groups of players."""
    return components.opponent_components(_load_opponent_edges(spark, data_dir))


def opponent_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-player triangle counts and clustering coefficients, a sign of closed groups."""
    return triangles.opponent_triangles(_load_opponent_edges(spark, data_dir))


def player_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find communities of players who mostly play each other, such as regions and friend groups."""
    return communities.player_communities(_load_opponent_edges(spark, data_dir))


def win_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score players by PageRank on the loser-to-winner graph."""
    return rank.win_graph_rank(Model.load(spark, data_dir, *REPORT_TYPES).matches)


def _load_opponent_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_opponent_edges(Model.load(spark, data_dir, *REPORT_TYPES).matches)
