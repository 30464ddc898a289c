"""Lookups and upserts for the map catalog, which has no enforced primary key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.operators.skew import broadcast_if_small


class UnknownMapError(ValueError):
    """Raised when no map in the catalog has the requested name."""


def map_names(maps: DataFrame) -> DataFrame:
    """Return one row per ``map_id``, with its minimum non-null ``map_name``."""
    valid_df = maps.filter("map_id IS NOT NULL")
    return valid_df.groupBy("map_id").agg(F.expr("min(map_name) AS map_name"))


def map_ids_by_name(maps: DataFrame) -> DataFrame:
    """Return one row per ``map_name``, with its minimum ``map_id``."""
    return maps.dropna().groupBy("map_name").agg(F.min("map_id").alias("map_id"))


def first_map_name(maps: DataFrame) -> str:
    """Return the first name in sort order that ``resolve_map_name`` accepts."""
    name = map_ids_by_name(maps).agg(F.min("map_name")).first()[0]
    if name is None:
        raise UnknownMapError("The catalogue has no map with a name")
    return name


def resolve_map_name(maps: DataFrame, name: str) -> str:
    """Look up a map id by exact name."""
    row = map_ids_by_name(maps).filter(F.col("map_name") == name).first()
    if row is None:
        raise UnknownMapError(f"No map is called {name!r}")
    return row.map_id


def attach_map_names(df: DataFrame, maps: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``map_name`` by joining on ``map_id``; an inner join drops rows with unknown maps."""
    return df.join(broadcast_if_small(map_names(maps)), "map_id", how)


def flag_known_maps(df: DataFrame, maps: DataFrame) -> DataFrame:
    """Add a non-null ``known_map`` flag indicating whether ``map_id`` is in the catalog."""
    map_ids_df = maps.selectExpr("map_id AS listed_id").distinct()
    joined_df = df.join(
        broadcast_if_small(map_ids_df), F.expr("map_id = listed_id"), "left"
    )
    return joined_df.selectExpr(
        "* EXCEPT (listed_id)", "listed_id IS NOT NULL AS known_map"
    )


def merge_catalogs(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert catalog updates. Maps are never deleted, and a null name keeps the existing one."""
    old_names_df = map_names(existing_df).withColumnRenamed("map_name", "old_name")
    merged_df = old_names_df.join(map_names(updates_df), "map_id", "full")
    return merged_df.selectExpr("map_id", "coalesce(map_name, old_name) AS map_name")
