"""PageRank on the directed graph with edges from loser to winner."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.operators.matches import explode_matches_by_player
from matchlytics.operators.skew import lookup, get_shuffle_partitions
from matchlytics.schemas import LOSS
from matchlytics.sources.scratch import materialize

# Id of the virtual node that pools the scores of all dangling nodes (unbeaten players).
_DANGLING_POOL_NODE = -1
_CHECKPOINT_INTERVAL = 5


def win_graph_rank(
    matches: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute a PageRank ``score`` per player, giving more weight to wins over strong opponents.

    Each iteration distributes a player's score to those who beat them, in proportion to the losses.
    Scores of unbeaten players are distributed uniformly across all players. Scores sum to 1.
    """
    loss_counts = materialize(
        explode_matches_by_player(matches)
        .groupBy(
            "user_id",
            F.when(F.col("outcome") == LOSS, F.col("opponent_id")).alias("winner"),
        )
        .agg(F.count_if(F.col("outcome") == LOSS).alias("lost"))
    )
    # Shuffle integer node ids instead of user ids. Materialize them so that they stay stable.
    total_losses = loss_counts.groupBy("user_id").agg(F.sum("lost").alias("losses"))
    players = materialize(
        total_losses.withColumn("node", F.monotonically_increasing_id())
    )
    player_cnt, unbeaten_cnt = players.selectExpr(
        "count(*)", "count_if(losses = 0)"
    ).first()
    # The pool links to every player, so salt its edges to avoid skew and copy its score per salt.
    salt_cnt = F.when(
        F.col("node") == _DANGLING_POOL_NODE,
        get_shuffle_partitions(matches.sparkSession),
    ).otherwise(1)
    transitions = _build_transition_weights(
        loss_counts, players, 1 / max(player_cnt, 1)
    )
    transitions = materialize(
        transitions.withColumn("salt", F.pmod(F.hash("target"), salt_cnt))
    )
    exploded_salts = F.explode(F.sequence(F.lit(0), salt_cnt - 1))

    initial_score = F.when(
        F.col("node") == _DANGLING_POOL_NODE, unbeaten_cnt
    ).otherwise(1) / max(player_cnt, 1)
    scores = (
        transitions.select(F.col("target").alias("node"))
        .distinct()
        .withColumn("score", initial_score)
    )
    new_score = (1 - damping) * initial_score + damping * F.col("received")
    for step in range(steps):
        if step and step % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
        scores = (
            lookup(
                transitions, scores.withColumn("salt", exploded_salts), ["node", "salt"]
            )
            .groupBy("target")
            .agg(F.expr("sum(score * share) AS received"))
            .withColumnRenamed("target", "node")
            .select("node", new_score.alias("score"))
        )
    return players.join(scores, "node").select("user_id", "score")


def _build_transition_weights(
    loss_counts: DataFrame, players: DataFrame, uniform_weight: float
) -> DataFrame:
    """Return the transition probability (``share``) from each ``node`` to each ``target``.

    Score received by an unbeaten player is also credited to the pool node, which redistributes it
    uniformly. This needs two edges per player instead of all pairs, and no global sum per step.
    """
    winners = players.selectExpr(
        "user_id AS winner", "node AS target", "losses = 0 AS unbeaten"
    )
    losses = lookup(loss_counts.filter("lost > 0"), players, ["user_id"])
    to_winners = lookup(losses, winners, ["winner"]).selectExpr(
        "node", "target", "lost / losses AS share", "unbeaten"
    )
    pool_node = F.lit(_DANGLING_POOL_NODE).cast("long")
    to_players = to_winners.union(
        winners.select(pool_node, "target", F.lit(uniform_weight), "unbeaten")
    )
    # Give the pool a self-loop even if no player is unbeaten, so that the join never drops it.
    to_pool = (
        to_players.filter(f"unbeaten OR node = {_DANGLING_POOL_NODE}")
        .groupBy("node")
        .agg(pool_node.alias("target"), F.expr("sum(if(unbeaten, share, 0)) AS share"))
    )
    return to_players.drop("unbeaten").unionByName(to_pool)
