"""Report queries over the tables in ``data_dir``.

Reports with a JSON export write it to ``export_to``, overwriting any previous export. If
``export_to`` is not set, they write to scratch space.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlytics.operators.catalog import first_map_name
from matchlytics.operators.sizing import fitted_tasks, estimate_source_bytes
from matchlytics.operators.timeline import number_rows
from matchlytics.plans.model import Model
from matchlytics.reports import maps, players, publishing, requests
from matchlytics.schemas import PING, REGISTRATION, REPORT_TYPES
from matchlytics.session import run_concurrently
from matchlytics.sources.scratch import materialize, new_scratch_path
from matchlytics.sources.tables import Tables, export_json_records


def user_stats_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return playtime, win ratio, favourite map and matches per session by registered player."""
    return players.query_user_stats(Model.load(spark, data_dir))


def user_stats_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered player's profile for every OS they played on."""
    model = Model.load(spark, data_dir).storing("sessions")
    return players.user_stats_os(
        model.users, model.sessions, model.session_matches, model.maps
    )


def total_playtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session count and playtime per player and OS, including unregistered players."""
    sessions = Model.load(spark, data_dir, PING).sessions
    return players.session_totals(sessions, ["user_id", "device_os"])


def favorite_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match count, win ratio and best map per player, including unregistered players."""
    user_matches = Model.load(spark, data_dir, *REPORT_TYPES).user_matches
    return players.compute_match_totals(user_matches, ["user_id"])


def map_win_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each registered player's maps by win ratio, overall and per OS."""
    model = Model.load(spark, data_dir)
    return players.rank_maps_by_win_ratio(
        model.users, model.sessions, model.user_matches
    )


def user_stats_by_country(
    spark: SparkSession,
    data_dir: str,
    countries: str = "SRB,USA",
    export_to: str | None = None,
) -> DataFrame:
    """Rank players from the given countries by playtime and export them in that order."""
    return user_stats_by_os(spark, data_dir, "", countries, export_to)


def user_stats_by_os(
    spark: SparkSession,
    data_dir: str,
    oss: str = "iOS",
    countries: str = "SRB,USA",
    export_to: str | None = None,
) -> DataFrame:
    """Filter player stats by OS and country, rank by playtime and export in that order."""
    stats = materialize(
        players.query_user_stats(Model.load(spark, data_dir), countries, oss)
    )
    records = players.sort_by_playtime(stats)
    return _export_and_build_report(
        records, export_to, lambda: players.rank_by_playtime(stats)
    )


def map_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each map's daily match count, mean match duration and best player to date."""
    model = Model.load(spark, data_dir, REGISTRATION, *REPORT_TYPES).storing("matches")
    return maps.map_stats(model.matches, model.users)


def daily_map_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily match count and mean duration per map, skipping the costly best-player step."""
    return maps.compute_daily_map_activity(
        Model.load(spark, data_dir, *REPORT_TYPES).matches
    )


def best_player_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID of each map's best player as of each date, including unregistered players."""
    model = Model.load(spark, data_dir, *REPORT_TYPES).storing("matches")
    return maps.build_map_days_with_leaders(model.matches).select(
        "map_id", "date", "user_id"
    )


def cumulative_win_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's cumulative win ratio per map for every date they played it."""
    return maps.compute_cumulative_win_ratios(
        Model.load(spark, data_dir, *REPORT_TYPES).user_matches
    )


def map_stats_by_name(
    spark: SparkSession,
    data_dir: str,
    map_name: str | None = None,
    date_from: str = "2026-03-16",
    date_to: str = "2026-04-06",
    export_to: str | None = None,
) -> DataFrame:
    """Export and return a map's daily stats, newest first. Defaults to the first map by name."""
    model = Model.load(spark, data_dir, REGISTRATION, *REPORT_TYPES)
    if map_name is None:
        map_name = first_map_name(model.maps)
    stats = materialize(maps.query_map_stats(model, map_name, date_from, date_to))
    records = stats.orderBy(F.desc("date"))
    with_age = stats.withColumn("age", -F.unix_date("date"))
    numbered = _export_and_build_report(
        records, export_to, lambda: number_rows(with_age, ["age"], "row_no")
    )
    return numbered.drop("age")


def recent_map_counts(
    spark: SparkSession, data_dir: str, export_to: str | None = None
) -> DataFrame:
    """Count matches per map for the last seven days of data and export them for the chart."""
    model = Model.load(spark, data_dir, *REPORT_TYPES)
    counts = materialize(maps.recent_map_counts(model.matches, model.maps))
    records = maps.build_chart_records(counts)
    order = maps.CHART_ORDER
    return _export_and_build_report(
        records, export_to, lambda: number_rows(counts, order, "row_no")
    )


def recent_map_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last seven days of match counts as one zero-filled chart series per map name."""
    model = Model.load(spark, data_dir, *REPORT_TYPES)
    return maps.build_dense_map_series(
        maps.recent_map_counts(model.matches, model.maps)
    )


def answer_user_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all saved player-report requests."""
    model = Model.load(spark, data_dir).storing("sessions", "matches")
    return requests.answer_user_requests(
        Tables(spark, data_dir).read("report_requests"),
        players.user_stats_all(
            model.users, model.sessions, model.user_matches, model.maps
        ),
        players.user_stats_os(
            model.users, model.sessions, model.session_matches, model.maps
        ),
    )


def answer_map_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all saved map-report requests, flagging unknown maps."""
    tables = Tables(spark, data_dir)
    return requests.answer_map_requests(
        tables.read("report_requests"),
        map_stats(spark, data_dir),
        tables.read("raw_maps"),
    )


def publish_reports(
    spark: SparkSession, data_dir: str, export_to: str | None = None
) -> DataFrame:
    """Publish four reports from the raw log, then overwrite them with all batches included."""
    tables = Tables(spark, data_dir)
    location = export_to or new_scratch_path(spark, "export")
    raw_events = tables.read("raw_events")
    all_events = raw_events.unionByName(tables.read("event_batches").drop("batch_no"))

    def publish(edition: int, events: DataFrame) -> DataFrame:
        model = Model.from_raw(events, tables.read("raw_maps"))
        return publishing.export_reports(model, location).selectExpr(
            f"{edition}L AS edition", "*"
        )

    with fitted_tasks(spark, estimate_source_bytes(all_events)):
        return publish(1, raw_events).union(publish(2, all_events))


def _export_and_build_report(
    records: DataFrame, location: str | None, build_report: Callable[[], DataFrame]
) -> DataFrame:
    """Export the records and build the report concurrently, since the jobs are independent."""
    spark = records.sparkSession
    export_path = location or new_scratch_path(spark, "export")
    return run_concurrently(
        spark, build_report, lambda: export_json_records(records, export_path, True)
    )[0]
