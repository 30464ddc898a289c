"""Publish the reports as JSON, overwriting the previous export."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.operators.timeline import number_rows
from matchlytics.plans.model import Model
from matchlytics.reports import maps, players
from matchlytics.schemas import TEXT, build_schema
from matchlytics.session import run_concurrently
from matchlytics.sources.scratch import materialize, scratch_scope
from matchlytics.sources.tables import export_json_records


def export_reports(model: Model, location: str) -> DataFrame:
    """Export four reports to ``<location>/<report_name>``, overwriting previous exports.

    Returns an audit summary computed from the written files: the record count, null count and
    sum of playtime or match count for each ``report_name``.
    """
    spark = model.maps.sparkSession
    with scratch_scope(spark):
        reports = _build_sorted_reports(model.storing("sessions", "matches"))
        export = partial(export_json_records, replace=True)
        run_concurrently(
            spark, *(partial(export, reports[n], f"{location}/{n}") for n in reports)
        )

    def summarize_export(name: str) -> DataFrame:
        columns = reports[name].columns
        records = spark.read.json(
            f"{location}/{name}", build_schema(**dict.fromkeys(columns, TEXT))
        )
        null_count = sum(F.isnull(column).cast("long") for column in columns)
        measure = F.col(
            "total_playtime" if "total_playtime" in columns else "match_cnt"
        )
        return records.agg(
            F.lit(name).alias("report_name"),
            F.count("*").alias("record_cnt"),
            F.sum(null_count).alias("null_cnt"),
            F.sum(measure.cast("long")).alias("measure_sum"),
        )

    return materialize(
        reduce(DataFrame.union, map(summarize_export, reports)).fillna(0)
    )


def _build_sorted_reports(model: Model) -> dict[str, DataFrame]:
    users, sessions = model.users, model.sessions
    overall_stats = players.user_stats_all(
        users, sessions, model.user_matches, model.maps
    )
    os_stats = players.user_stats_os(users, sessions, model.session_matches, model.maps)
    map_counts = maps.recent_map_counts(model.matches, model.maps)
    playtime_order = F.desc_nulls_last("total_playtime"), "user_id"
    return {
        "user_stats_all": overall_stats.orderBy(*playtime_order),
        "user_stats_os": os_stats.orderBy(*playtime_order),
        "map_stats": maps.map_stats(model.matches, users).orderBy(
            F.desc("date"), "map_id"
        ),
        "recent_map_counts": number_rows(
            map_counts, maps.CHART_ORDER, "row_no"
        ).orderBy("row_no"),
    }
