"""Player profile history as a type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.operators.timeline import Timeline

_PROFILE_COLUMNS = ("username", "country", "device_os")


def player_profile_history(users: DataFrame) -> DataFrame:
    """Merge a player's consecutive registrations with the same name, country and OS into a version.

    A version is valid from its first registration until the next version starts. ``users`` is
    scanned more than once, so pass a materialized table.
    """
    has_changed = ~F.struct(*_PROFILE_COLUMNS).eqNullSafe(F.col("previous"))
    versions = (
        Timeline.of(users, ["user_id"], ["ts", "id"])
        .previous(*_PROFILE_COLUMNS)
        .running_totals(version_no=has_changed.cast("long"))
        .rows.groupBy("user_id", "version_no", *_PROFILE_COLUMNS)
        .agg(F.min("ts").alias("valid_from"), F.count("*").alias("registration_cnt"))
    )
    end_times = versions.selectExpr(
        "user_id", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    return versions.join(end_times, ["user_id", "version_no"], "left").select(
        "user_id",
        "version_no",
        *_PROFILE_COLUMNS,
        "valid_from",
        "valid_to",
        "registration_cnt"
    )
