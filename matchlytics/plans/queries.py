"""Layer jobs that read the raw tables in ``data_dir`` without modifying them.

Output is written to scratch space unless a directory is specified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlytics.plans import layers
from matchlytics.plans.erasure import erase_accounts
from matchlytics.quality.deliveries import build_time_range_aggregates
from matchlytics.sources.archive import EventArchive
from matchlytics.sources.scratch import materialize, new_scratch_path
from matchlytics.sources.tables import Tables

# Example analyst query on the stored model: activity and player metrics per catalogued map.
MAP_OVERVIEW = """
WITH catalog AS (
    SELECT map_id, min(map_name) AS map_name FROM maps WHERE map_id IS NOT NULL GROUP BY map_id
), played AS (
    SELECT map_id, count(*) AS match_cnt FROM matches GROUP BY map_id
), maps_of_players AS (
    SELECT user_id, collect_set(map_id) AS map_ids FROM user_matches GROUP BY user_id
), audiences AS (
    SELECT map_id, count(*) AS registered_cnt
    FROM (
        SELECT explode(map_ids) AS map_id FROM maps_of_players LEFT SEMI JOIN users USING (user_id)
    )
    GROUP BY map_id
), maps_of_sessions AS (
    SELECT session_id, collect_set(map_id) AS map_ids FROM user_match_sessions GROUP BY session_id
), visits AS (
    SELECT map_id, count(*) AS session_cnt, sum(duration) AS session_playtime
    FROM (
        SELECT explode(map_ids) AS map_id, duration
        FROM maps_of_sessions JOIN sessions USING (session_id)
    )
    GROUP BY map_id
), fans AS (
    SELECT fav_map AS map_name, count(*) AS favourite_cnt FROM user_stats_all GROUP BY fav_map
), leaders AS (
    SELECT map_id, max_by(best_player_username, date) AS best_player_username
    FROM map_stats
    GROUP BY map_id
)
SELECT map_id, map_name, coalesce(match_cnt, 0) AS match_cnt,
       coalesce(registered_cnt, 0) AS registered_cnt, coalesce(session_cnt, 0) AS session_cnt,
       coalesce(session_playtime, 0) AS session_playtime,
       coalesce(favourite_cnt, 0) AS favourite_cnt, best_player_username
FROM catalog
LEFT JOIN played USING (map_id)
LEFT JOIN audiences USING (map_id)
LEFT JOIN visits USING (map_id)
LEFT JOIN leaders USING (map_id)
LEFT JOIN fans USING (map_name)
"""


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event log and drop invalid events and unrecoverable match reports."""
    return layers.clean(Tables(spark, data_dir), Tables.scratch(spark))


def build_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model tables and report views, and return their row counts."""
    return layers.refresh(Tables(spark, data_dir), Tables.scratch(spark))


def query_stored_model(
    spark: SparkSession,
    data_dir: str,
    statement: str = MAP_OVERVIEW,
    copy_to: str | None = None,
) -> DataFrame:
    """Build the model, copy it without the event tables, and run a SQL query on the copy."""
    staging = Tables.scratch(spark)
    target = Tables.or_scratch(spark, copy_to)
    layers.refresh(Tables(spark, data_dir), staging)
    layers.copy_model(staging, target)
    layers.register_views(target)
    return spark.sql(statement)


def erase_players(
    spark: SparkSession,
    data_dir: str,
    country: str = "DEU",
    store_dir: str | None = None,
) -> DataFrame:
    """Build all layers, erase a country's accounts, and return row counts before and after."""
    source = Tables(spark, data_dir)
    target = Tables.or_scratch(spark, store_dir)
    target.replace_loads("raw_events", source.read("raw_events"))
    target.replace("raw_maps", source.read("raw_maps"))

    def add_event_counts(model_counts: DataFrame) -> DataFrame:
        event_tables = {
            name: target.read(name) for name in ("raw_events", "clean_events")
        }
        return layers.count_rows(event_tables).unionByName(model_counts.drop("kind"))

    counts_before = materialize(add_event_counts(layers.refresh(target, target)))
    accounts = target.read("users").filter(F.col("country") == country)
    counts_after = add_event_counts(erase_accounts(target, accounts))
    return counts_before.withColumnRenamed("row_cnt", "old_row_cnt").join(
        counts_after, "relation_name"
    )


def compact_raw_events(
    spark: SparkSession,
    data_dir: str,
    archive_dir: str | None = None,
    file_bytes: int | str = EventArchive.file_bytes,
) -> DataFrame:
    """Compact raw events by date, merge in each batch, and return summary statistics per date."""
    tables = Tables(spark, data_dir)
    archive = EventArchive(
        spark, archive_dir or new_scratch_path(spark, "archive"), int(file_bytes)
    )
    archive.fold_in(tables.read("raw_events"))
    batches = tables.read("event_batches")
    for (batch_no,) in sorted(batches.select("batch_no").distinct().collect()):
        archive.fold_in(batches.filter(F.col("batch_no") == batch_no), batch_no)
    # Count distinct ids with 64-bit bitmaps, so adjacent ids are shuffled as a single row.
    id_buckets = archive.read().groupBy("date", F.shiftright("id", 6))
    bucket_stats = id_buckets.agg(
        F.count("*").alias("row_cnt"),
        F.expr("coalesce(bit_count(bit_or(shiftleft(1L, int(id & 63)))), 0) AS id_cnt"),
        F.sum(F.octet_length("event_data")).alias("payload_bytes"),
        *build_time_range_aggregates(),
        F.max("batch_no").alias("last_batch_no"),
    )
    return bucket_stats.groupBy("date").agg(
        *(F.sum(name).alias(name) for name in ("row_cnt", "id_cnt", "payload_bytes")),
        F.min("first_ts").alias("first_ts"),
        *(F.max(name).alias(name) for name in ("last_ts", "last_batch_no")),
    )
