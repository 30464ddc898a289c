"""Approximate distinct player counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.engagement.activity import AUDIENCE_PERIODS, active_days
from matchlytics.operators.users import get_first_registrations
from matchlytics.sources.scratch import materialize

# Sketches with 2 ** 14 entries have a standard error of about 0.8%.
_PRECISION = 14


def daily_player_sketches(pings: DataFrame, users: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` (about 8 KB) of active players per date and country."""
    return (
        active_days(pings)
        .join(get_first_registrations(users, "country"), "user_id", "left")
        .groupBy("date", "country")
        .agg(F.hll_sketch_agg(_hash_user_id(), _PRECISION).alias("sketch"))
    )


def approx_active_players(sketches: DataFrame) -> DataFrame:
    """Estimate rolling 1-, 7- and 28-day active players per date and country from daily sketches."""

    def estimate_players(days: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg(F.when(F.col("age") < days, F.col("sketch")))
        )

    day_offsets = F.sequence(F.lit(0), F.lit(max(AUDIENCE_PERIODS.values()) - 1))
    return (
        sketches.withColumn("age", F.explode(day_offsets))
        .groupBy(F.date_add("date", "age").alias("date"), "country")
        .agg(
            *(
                estimate_players(days).alias(name)
                for name, days in AUDIENCE_PERIODS.items()
            )
        )
        .filter(F.col("daily_players") > 0)
    )


def approx_map_audience_overlap(user_matches: DataFrame) -> DataFrame:
    """For each pair of maps, estimate how many players played either and how many played both.

    The self-join uses one Theta sketch per map rather than player-level rows.
    """
    sketch = F.theta_sketch_agg(_hash_user_id(), _PRECISION).alias("sketch")
    map_sketches = materialize(user_matches.groupBy("map_id").agg(sketch))
    all_map_ids = map_sketches.agg(F.collect_list("map_id")).scalar()
    union_count = F.theta_sketch_estimate(F.theta_union("of_a", "of_b", _PRECISION))
    overlap_count = F.theta_sketch_estimate(F.theta_intersection("of_a", "of_b"))
    return (
        map_sketches.toDF("map_a", "of_a")
        .withColumn("maps", all_map_ids)
        .selectExpr(
            "map_a", "of_a", "explode(filter(maps, other -> other > map_a)) AS map_b"
        )
        .join(map_sketches.toDF("map_b", "of_b"), "map_b")
        .withColumns(
            {"either_cnt": union_count, "both_cnt": F.least(overlap_count, union_count)}
        )
        .select("map_a", "map_b", "either_cnt", "both_cnt")
    )


def _hash_user_id() -> Column:
    """Hash ``user_id``, because sketches ignore the empty string, which is a possible ID."""
    return F.xxhash64("user_id")
