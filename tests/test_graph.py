"""Test iterative algorithms against Python reference implementations on small synthetic graphs."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from matchlytics.competition.ratings import daily_skill_ratings
from matchlytics.functions.dates import epoch_date
from matchlytics.graph import queries
from matchlytics.graph.communities import player_communities
from matchlytics.graph.components import opponent_components
from matchlytics.graph.links import build_opponent_edges
from matchlytics.graph.rank import win_graph_rank
from matchlytics.graph.triangles import opponent_triangles
from tests.comparison import assert_same_rows
from tests.events import DAY, T0, match, make_matches_df


@pytest.fixture(scope="module")
def season():
    """Generate 25 days of matches with a hub, invalid outcomes, and unbeaten and draw-only players."""
    rng = random.Random(0)
    players = [f"p{n}" for n in range(25)]
    rows = [match("unbeaten", "p1"), match("peaceful", "p2", 0.5, 400 * DAY)]
    for _ in range(700):
        player, opponent = rng.sample(players, 2)
        outcome = rng.choice([1.0, 1.0, 0.0, 0.0, 0.5, -6.0, None])
        rows.append(
            match(
                rng.choice([player, "house"]),
                opponent,
                outcome,
                rng.randrange(25 * DAY),
            )
        )
    return rows


def make_opponent_links(spark, pairs):
    return build_opponent_edges(
        make_matches_df(spark, [match(*pair) for pair in pairs])
    )


def test_long_chain_is_one_connected_component(spark):
    chain = [(f"c{n:03}", f"c{n + 1:03}") for n in range(120)]
    components_df = opponent_components(
        make_opponent_links(spark, [*chain, ("9", "10"), ("10", "9")])
    )
    expected = [(f"c{n:03}", "c000", 121, 120) for n in range(121)]
    assert_same_rows(components_df, [*expected, ("9", "10", 2, 2), ("10", "10", 2, 2)])


def test_counts_triangles_around_hub(spark):
    pairs = [("hub", spoke) for spoke in "abcd"] + [("a", "b"), ("b", "a"), ("b", "c")]
    assert_same_rows(
        opponent_triangles(make_opponent_links(spark, pairs)),
        [
            ("hub", 4, 2, 1 / 3),
            ("a", 2, 1, 1),
            ("b", 3, 2, 2 / 3),
            ("c", 2, 1, 1),
            ("d", 1, 0, None),
        ],
    )


def test_cliques_remain_separate_communities_despite_shared_hub(spark):
    cliques = [[f"{name}{n}" for n in range(8)] for name in "abcde"]
    pairs = [pair for clique in cliques for pair in combinations(clique, 2)]
    pairs += [("house", player) for clique in cliques for player in clique]
    pairs += [("a1", "b1"), ("b2", "c2"), ("c3", "d3")]
    rows_by_user = {
        row.user_id: row
        for row in player_communities(make_opponent_links(spark, pairs)).collect()
    }
    assert all(
        rows_by_user[player].community_id == clique[0]
        for clique in cliques
        for player in clique
    )
    assert (
        rows_by_user["a1"].match_cnt == 9 and rows_by_user["a1"].inside_share >= 7 / 9
    )


def test_sample_communities_have_high_modularity(spark, warehouse):
    rows = queries.player_communities(spark, warehouse).collect()
    total_volume = sum(row.match_cnt for row in rows)
    volumes = Counter()
    for row in rows:
        volumes[row.community_id] += row.match_cnt
    intra_community_share = (
        sum(row.match_cnt * row.inside_share for row in rows) / total_volume
    )
    modularity = intra_community_share - sum(
        (volume / total_volume) ** 2 for volume in volumes.values()
    )
    assert modularity > 0.48


def test_pagerank_matches_reference_after_twenty_iterations(spark, season):
    players = {player for row in season for player in row[:2]}
    beaten_by = defaultdict(list)
    for a, b, *_, outcome, _, _ in season:
        if outcome in (0, 1):
            beaten_by[b if outcome else a].append(a if outcome else b)
    scores = dict.fromkeys(players, 1 / len(players))
    for _ in range(20):
        contributions = Counter()
        for player, score in scores.items():
            targets = beaten_by[player] or players
            for target in targets:
                contributions[target] += score / len(targets)
        scores = {
            player: 0.15 / len(players) + 0.85 * contributions[player]
            for player in players
        }
    assert_same_rows(win_graph_rank(make_matches_df(spark, season)), scores.items())


def test_pagerank_without_dangling_nodes(spark):
    ranks_df = win_graph_rank(
        make_matches_df(spark, [match("a", "b"), match("b", "a")]), steps=2
    )
    assert_same_rows(ranks_df, [("a", 0.5), ("b", 0.5)])


def test_daily_elo_ratings_match_reference(spark, season):
    # One player is inactive from the first day until a match with a millisecond finish timestamp.
    season = [*season, match("idle", "p3"), ("idle", "p4", "m1", T0, 1000 * T0, 1.0)]
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for day in sorted({row[4] // DAY for row in season}):
        residuals_by_player = defaultdict(list)
        for a, b, _, _, finish_time, outcome, *_ in season:
            if finish_time // DAY == day and outcome in (0, 0.5, 1):
                residual = outcome - 1 / (1 + 10 ** ((ratings[b] - ratings[a]) / 400))
                residuals_by_player[a].append(residual)
                residuals_by_player[b].append(-residual)
        for player, residuals in residuals_by_player.items():
            ratings[player] += 32 * sum(residuals) * min(1, 10 / len(residuals))
            expected.append((player, day, len(residuals), ratings[player]))
    assert max(row[2] for row in expected) > 10
    matches_df = make_matches_df(spark, season).withColumn(
        "date", epoch_date("finish_time")
    )
    columns = "user_id", "unix_date(date)", "match_cnt", "rating"
    assert_same_rows(daily_skill_ratings(matches_df).selectExpr(*columns), expected)
