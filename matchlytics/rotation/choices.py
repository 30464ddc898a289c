"""Post-match quit rates, map transitions and maps frequently played together."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from matchlytics.functions.outcomes import safe_divide
from matchlytics.operators.matches import PLAY_ORDER
from matchlytics.operators.sessions import SESSION_KEY
from matchlytics.operators.skew import get_shuffle_partitions
from matchlytics.operators.timeline import Timeline
from matchlytics.schemas import DOUBLE, LONG, LOSS, TEXT, WIN, build_schema
from matchlytics.sources.scratch import COMPACT_CODEC, materialize
from matchlytics.sources.tables import create_empty_df


def compute_quit_rates(session_matches: DataFrame) -> DataFrame:
    """Compute the share of matches that were last in their session, per map, OS and result."""
    outcome = F.col("outcome")
    result = (
        F.when(outcome == WIN, "win").when(outcome == LOSS, "loss").otherwise("draw")
    )
    group_cols = ["map_id", "device_os", "match_result"]
    plays = materialize(
        session_matches.select(
            *SESSION_KEY, *PLAY_ORDER, "device_os", result.alias("match_result")
        )
    )
    last_plays = (
        plays.groupBy(*SESSION_KEY)
        .agg(F.max_by(F.struct(*group_cols), F.struct(*PLAY_ORDER)).alias("play"))
        .select("play.*", F.lit(True).alias("last"))
    )
    return (
        plays.select(*group_cols, F.lit(False).alias("last"))
        .unionByName(last_plays)
        .groupBy(*group_cols)
        .agg(
            F.count_if(~F.col("last")).alias("play_cnt"),
            F.count_if("last").alias("last_cnt"),
        )
        .withColumn("quit_ratio", safe_divide("last_cnt", "play_cnt"))
    )


def map_transitions(session_matches: DataFrame) -> DataFrame:
    """Count map-to-map transitions within player sessions, including repeats of the same map."""
    plays = materialize(
        session_matches.select(*SESSION_KEY, *PLAY_ORDER), codec=COMPACT_CODEC
    )
    outgoing_total = F.sum("transition_cnt").over(Window.partitionBy("from_map_id"))
    return (
        Timeline.of(plays, SESSION_KEY, PLAY_ORDER)
        .previous("map_id")
        .rows.filter(F.col("previous").isNotNull())
        .groupBy(
            F.col("previous.map_id").alias("from_map_id"),
            F.col("map_id").alias("to_map_id"),
        )
        .agg(
            F.count("*").alias("transition_cnt"),
            F.count_distinct("user_id").alias("player_cnt"),
        )
        .withColumn("share", safe_divide("transition_cnt", outgoing_total))
    )


def find_frequent_map_sets(
    user_matches: DataFrame, min_support: float = 0.005, min_baskets: int = 5
) -> DataFrame:
    """Find frequent itemsets of two or more maps, using one basket per player and day."""
    daily_maps = user_matches.groupBy("user_id", "date").agg(
        F.collect_set("map_id").alias("items")
    )
    baskets = materialize(daily_maps.select("items"))
    total_baskets = baskets.count()
    min_count = max(
        min_baskets, math.ceil(Fraction(str(min_support)) * total_baskets), 1
    )
    if min_count > total_baskets:
        schema = build_schema(map_ids=ArrayType(TEXT), basket_cnt=LONG, support=DOUBLE)
        return create_empty_df(baskets.sparkSession, schema)
    # FPGrowth rounds its threshold up to a whole count; subtract 0.5 to absorb float error.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / total_baskets,
        numPartitions=get_shuffle_partitions(baskets.sparkSession),
    )
    return (
        fp_growth.fit(baskets)
        .freqItemsets.filter(F.size("items") > 1)
        .select(
            F.sort_array("items").alias("map_ids"),
            F.col("freq").alias("basket_cnt"),
            (F.col("freq") / total_baskets).alias("support"),
        )
    )
