"""Repair match reports from the opponent's mirror report and deduplicate across both players."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.outcomes import ordered_pair, player_a_outcome
from matchlytics.operators.cleaning import (
    MIRROR_KEY,
    flag_self_contained_reports,
    has_event_type,
)
from matchlytics.operators.skew import (
    broadcast_if_small,
    lookup,
    get_shuffle_partitions,
)
from matchlytics.schemas import OUTCOMES, REPORT_TYPES
from matchlytics.sources.scratch import materialize

PLAYER_PAIR_KEY = ("player_a", "player_b")
# Reports that share this key and come from different players mirror each other.
MIRROR_JOIN_KEY = (*PLAYER_PAIR_KEY, "ts", "event_type")


def repair_reports(
    clean_events: DataFrame, maps: DataFrame, pairs_per_task: int = 250_000
) -> DataFrame:
    """Return one row per clean report and mirror, replacing invalid values with the mirror's.

    The mirror's values are not revalidated. This is the audit trail of the repair;
    ``collapse_reports`` produces the same values without enumerating every report-mirror pair.

    When resends produce more than ``pairs_per_task`` rows for one join key, its reports are salted
    and its mirrors are replicated to each salt. Adaptive query execution (AQE) would not detect
    this skew, because the key's input is small.
    """
    reports = clean_events.filter(has_event_type(*REPORT_TYPES))
    mirrors = reports.selectExpr(
        "event_type",
        "ts",
        "opponent_id AS user_id",
        "user_id AS opponent_id",
        "struct(id, map_id, outcome) AS mirror",
    )
    skewed_keys = broadcast_if_small(
        materialize(_compute_salt_counts(reports, pairs_per_task))
    )
    num_salts = F.coalesce("salts", F.lit(1))
    join_key = [*MIRROR_KEY, "salt"]

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = (
            lookup(df, skewed_keys, MIRROR_KEY, "left")
            .withColumn("salt", salt)
            .drop("salts")
        )
        return salted.repartition(get_shuffle_partitions(df.sparkSession), *join_key)

    return (
        salt_and_repartition(
            _with_valid_fields(reports, maps), F.pmod(F.xxhash64("id"), num_salts)
        )
        .join(
            salt_and_repartition(
                mirrors, F.explode(F.sequence(F.lit(0), num_salts - 1))
            ),
            join_key,
            "left",
        )
        .selectExpr(
            "id",
            "mirror.id AS mirror_id",
            "event_type",
            "user_id",
            "opponent_id",
            "ts",
            "coalesce(valid_map, mirror.map_id) AS map_id",
            "coalesce(valid_outcome, 1 - mirror.outcome) AS outcome",
        )
    )


def _compute_salt_counts(reports: DataFrame, pairs_per_task: int) -> DataFrame:
    """Return the number of ``salts`` for each mirror key with too many report-mirror pairs."""
    pair_count = F.count_if("by_a") * F.count_if(~F.col("by_a"))
    both_directions_sql = (
        "stack(2, player_a, player_b, player_b, player_a) AS (user_id, opponent_id)"
    )
    return (
        normalize_player_pairs(reports)
        .groupBy(*MIRROR_JOIN_KEY)
        .agg(F.ceil(pair_count / pairs_per_task).alias("salts"))
        .filter("salts > 1")
        .selectExpr("event_type", "ts", both_directions_sql, "salts")
    )


def normalize_player_pairs(events: DataFrame) -> DataFrame:
    """Select the match reports and key them by their ordered player pair."""
    reports = events.filter(has_event_type(*REPORT_TYPES)).withColumns(ordered_pair())
    return reports.selectExpr(*MIRROR_JOIN_KEY, "by_a", "map_id", "outcome", "id")


def drop_resends(reports: DataFrame) -> DataFrame:
    """Deduplicate normalized reports differing only by id; keep the lowest id and any null id."""
    dedup_columns = reports.drop("id").columns
    groups = reports.groupBy(*dedup_columns, F.col("id").isNull().alias("anonymous"))
    return groups.agg(F.min("id").alias("id")).drop("anonymous")


def collapse_reports(reports: DataFrame, maps: DataFrame) -> DataFrame:
    """Repair and deduplicate normalized reports, with outcomes relative to ``player_a``.

    Reports that differ in map, outcome or timestamp remain separate rows. Unrecoverable reports
    are dropped, so the input may be either validated or clean.
    """
    return (
        _repair_distinct_reports(_with_valid_fields(reports, maps))
        .withColumn("outcome", player_a_outcome())
        .groupBy("event_type", *PLAYER_PAIR_KEY, "map_id", "ts", "outcome")
        .agg(F.expr("min(id) AS id"))
    )


def _with_valid_fields(reports: DataFrame, maps: DataFrame) -> DataFrame:
    return flag_self_contained_reports(reports, maps).selectExpr(
        "*",
        "if(known_map, map_id, NULL) AS valid_map",
        f"if(outcome IN {OUTCOMES}, outcome, NULL) AS valid_outcome",
    )


def _repair_distinct_reports(reports: DataFrame) -> DataFrame:
    """Compute every distinct repaired report with a single sort and no self-join.

    Each report is reduced to a ``fragment``: its valid fields and the lowest id with those values.
    An incomplete (``unsound``) fragment lacks the map or the outcome, so the size of the map
    catalogue bounds their number per window partition. Each report emits its own fragment if it
    is self-contained or has no mirror, and fills in the opponent's incomplete fragments with the
    values that it reported.
    """
    partition_clause = f"PARTITION BY {', '.join(MIRROR_JOIN_KEY)}"

    def has_mirror_sql(condition: str) -> str:
        any_from_a = f"any({condition} AND by_a) OVER ({partition_clause})"
        any_from_b = f"any({condition} AND NOT by_a) OVER ({partition_clause})"
        return f"if(by_a, {any_from_b}, {any_from_a})"

    flagged = reports.selectExpr(
        "*",
        f"min(id) OVER ({partition_clause}, by_a, valid_map, valid_outcome) AS lowest_id",
    ).selectExpr("*", f"sound OR {has_mirror_sql('sound')} AS recoverable")
    fragment_sql = (
        "struct(by_a, valid_map, valid_outcome, if(recoverable, lowest_id, NULL) AS id)"
    )
    return (
        flagged.filter("recoverable OR id IS NULL")
        .selectExpr(
            "*",
            f"collect_set(if(sound, NULL, {fragment_sql})) OVER ({partition_clause}) AS unsound",
            f"{has_mirror_sql('true')} AS mirrored",
        )
        .selectExpr(
            "*",
            f"posexplode(concat(array({fragment_sql}), unsound)) AS (place, fragment)",
        )
        .filter("if(place = 0, sound OR NOT mirrored, fragment.by_a != by_a)")
        .selectExpr(
            *MIRROR_JOIN_KEY,
            "fragment.by_a",
            "fragment.id",
            "coalesce(fragment.valid_map, if(place > 0, map_id, NULL)) AS map_id",
            "coalesce(fragment.valid_outcome, if(place > 0, 1 - outcome, NULL)) AS outcome",
        )
    )
