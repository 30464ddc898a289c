"""Erase accounts from a folder of tables, including other users' events that reference them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.json import unquote_json_string, with_json_object
from matchlytics.operators.sieve import is_small, sparse_lookup
from matchlytics.operators.skew import broadcast_if_small, lookup
from matchlytics.plans import layers
from matchlytics.schemas import LOADED_EVENTS, TEXT, build_schema
from matchlytics.sources.journal import WriteAheadLog
from matchlytics.sources.scratch import materialize, scratch_scope
from matchlytics.sources.tables import Tables


def erase_accounts(tables: Tables, accounts: DataFrame) -> DataFrame:
    """Erase each ``user_id`` in ``accounts`` from the raw, clean and model layers.

    Every file in these layers is rewritten, so none retains an erased row. Downstream layers are
    fully rebuilt, because a duplicate dropped in favor of an erased event now counts again. If
    interrupted, rerun the job. Quarantines, exports and incremental stores are not modified.
    Returns a summary of the rebuilt model.
    """
    wal = WriteAheadLog(tables.spark, f"{tables.folder}/_journal", tables.replace_loads)
    wal.recover()
    tables.require("raw_events")
    with scratch_scope(tables.spark):
        retained_events = exclude_accounts(
            tables.read_parts("raw_events", LOADED_EVENTS), accounts
        )
        wal.commit("raw_events", retained_events)
    return layers.refresh(tables, tables)


def exclude_accounts(raw_events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Drop raw events, valid or not, whose sender or opponent is in ``accounts``.

    Payloads of every event type are checked, including those sent as a quoted JSON string.
    """
    excluded_ids = materialize(accounts.select("user_id").dropna().distinct())

    def anti_join_accounts(df: DataFrame, column: str) -> DataFrame:
        if is_small(excluded_ids):
            return lookup(
                df, broadcast_if_small(excluded_ids).toDF(column), [column], "left_anti"
            )
        return sparse_lookup(df, excluded_ids.toDF(column), [column], "left_anti")

    filtered = anti_join_accounts(raw_events, "user_id").withColumn(
        "payload", unquote_json_string(F.col("event_data"))
    )
    parsed = with_json_object(
        filtered, "payload", F.col("payload"), build_schema(opponent_id=TEXT)
    )
    # Most events have no opponent. Fall back to the sender to avoid skew on a null join key.
    with_join_key = parsed.withColumn(
        "named", F.coalesce("payload.opponent_id", "user_id")
    )
    return anti_join_accounts(with_join_key, "named").select(*raw_events.columns)
