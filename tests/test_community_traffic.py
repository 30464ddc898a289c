"""Test the shuffle behavior of community detection on a synthetic player graph."""

import hashlib
from itertools import combinations

import pytest

from matchlytics.graph.communities import player_communities
from matchlytics.graph.links import build_opponent_edges
from tests.comparison import assert_same_rows
from tests.events import match, make_matches_df
from tests.traffic import shuffled


def make_opponent_links(spark, pairs):
    return build_opponent_edges(
        make_matches_df(spark, [match(*pair) for pair in pairs])
    )


def test_player_ids_are_not_shuffled_with_edges_in_every_iteration(spark):
    players = [hashlib.shake_128(bytes([n])).hexdigest(5000) for n in range(40)]
    pairs = [*combinations(players[:20], 2), *combinations(players[20:], 2)]
    edges_df = make_opponent_links(spark, pairs)
    with shuffled(spark) as shuffle_metrics:
        rows = player_communities(edges_df).collect()
    assert sorted(row.user_id for row in rows) == sorted(players)
    assert 0 < shuffle_metrics["bytes"] < sum(len(a + b) for a, b in pairs)


@pytest.mark.usefixtures("slicing")
def test_skewed_graph_has_same_communities_without_broadcast(spark):
    pairs = [("a", "b"), ("c", "d"), ("e", "f")] * 3 + [
        ("house", name) for name in "abcdef"
    ]
    edges_df = make_opponent_links(spark, pairs)
    assert_same_rows(
        player_communities(edges_df, broadcast_nodes=0), player_communities(edges_df)
    )
