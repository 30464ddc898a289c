"""Process a table of saved report requests in a single pass over each report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.text import split_list_items
from matchlytics.operators.catalog import map_ids_by_name
from matchlytics.operators.skew import broadcast_if_small, lookup
from matchlytics.reports.maps import MAP_DAY_COLUMNS
from matchlytics.reports.players import PROFILE_COLUMNS, rank_by_playtime
from matchlytics.sources.scratch import COMPACT_CODEC, materialize


def answer_user_requests(
    requests: DataFrame, overall_stats: DataFrame, os_stats: DataFrame
) -> DataFrame:
    """Return the ranked player profiles matching each ``user_stats`` request.

    Each request is exploded into one join key per country and OS pair, with null for an empty
    list. Each profile is keyed by both its country and null, so one equi-join applies all filters.
    """
    request_keys = (
        requests.filter(F.col("report_name") == "user_stats")
        .withColumn(
            "wanted_country", F.explode_outer(split_list_items(F.col("countries")))
        )
        .withColumn("device_os", F.explode_outer(split_list_items(F.col("oss"))))
        .select("request_id", "wanted_country", "device_os")
    )
    known_os_stats = os_stats.filter(F.col("device_os").isNotNull())
    profiles = materialize(
        known_os_stats.unionByName(overall_stats, allowMissingColumns=True),
        codec=COMPACT_CODEC,
    )
    keyed_profiles = profiles.withColumn(
        "wanted_country", F.explode(F.array("country", F.lit(None)))
    )
    matched = lookup(
        keyed_profiles,
        broadcast_if_small(request_keys),
        ["wanted_country", "device_os"],
    )
    return rank_by_playtime(
        matched.select("request_id", "user_id", "device_os", *PROFILE_COLUMNS),
        ["request_id"],
    )


def answer_map_requests(
    requests: DataFrame, stats: DataFrame, maps: DataFrame
) -> DataFrame:
    """Return the daily stats for each ``map_stats`` request, or one row flagging an unknown map.

    Date bounds are compared as strings without validation, so a malformed request cannot fail
    the job.
    """
    date_str = F.col("date").cast("string")

    def is_unbounded(bound_col: str) -> Column:
        return F.coalesce(F.col(bound_col), F.lit("")) == ""

    in_range = (is_unbounded("date_from") | (date_str >= F.col("date_from"))) & (
        is_unbounded("date_to") | (date_str <= F.col("date_to"))
    )
    return (
        requests.filter(F.col("report_name") == "map_stats")
        .join(map_ids_by_name(maps), "map_name", "left")
        .join(stats, "map_id", "left")
        .withColumn("map_found", F.col("map_id").isNotNull())
        .filter(~F.col("map_found") | (date_str.isNotNull() & in_range))
        .select("request_id", "map_found", *MAP_DAY_COLUMNS)
    )
