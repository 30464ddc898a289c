"""Raw event archive, partitioned by date into files of roughly equal size."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlytics.functions.dates import DAY, epoch_date, start_of_day_epoch
from matchlytics.operators.skew import lookup
from matchlytics.schemas import DATE, LONG, RAW_EVENTS, build_schema
from matchlytics.sources import files
from matchlytics.sources.journal import WriteAheadLog
from matchlytics.sources.scratch import COMPACT_CODEC, materialize, scratch_scope
from matchlytics.sources.tables import create_empty_df, estimate_size_bytes

_ARCHIVE_SCHEMA = build_schema(RAW_EVENTS, batch_no=LONG, date=DATE, chunk=LONG)
_VALID_TS_RANGE = (
    start_of_day_epoch(dt.date.min),
    start_of_day_epoch(dt.date.max) + DAY - 1,
)
# A user's rows are similar, so clustering them compresses well even with many concurrent users.
_ROW_ORDER = ("date", "chunk", "user_id", "ts")


@dataclass(frozen=True)
class EventArchive:
    """Events in ``date=<date>/chunk=<number>`` partitions, each one file up to about ``file_bytes``.

    For each affected date, a batch is merged into the last file if that file is under half full,
    and remaining rows go to new files. No other file is read or rewritten, and each date has at
    most one small file. Rows without a timestamp in the years 1 to 9999 have a null date.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    location: str
    file_bytes: int = 256 * 2**20

    def read(self) -> DataFrame:
        """Read all rows with ``batch_no``, ``date`` and ``chunk``. Date filters prune partitions."""
        if not files.exists(self.spark, self.location):
            return create_empty_df(self.spark, _ARCHIVE_SCHEMA)
        return self.spark.read.schema(_ARCHIVE_SCHEMA).parquet(self.location)

    def fold_in(self, events: DataFrame, batch_no: int | None = None) -> None:
        """Append a batch of events. Idempotent per ``batch_no``, including None (the base load)."""
        wal = WriteAheadLog(self.spark, f"{self.location}/_journal", self._publish)
        wal.recover()
        batch_label = "base" if batch_no is None else str(batch_no)
        if files.exists(self.spark, f"{self.location}/_folded/{batch_label}"):
            return
        dated_events = events.select(
            *RAW_EVENTS.names,
            F.lit(batch_no).cast(LONG).alias("batch_no"),
            F.when(F.col("ts").between(*_VALID_TS_RANGE), epoch_date("ts")).alias(
                "date"
            ),
            F.rand(seed=0).alias("lot"),
        )
        with scratch_scope(self.spark):
            chunks = self._new_chunks(materialize(dated_events, codec=COMPACT_CODEC))
            wal.commit(batch_label, chunks.sortWithinPartitions(*_ROW_ORDER))

    def _new_chunks(self, incoming: DataFrame) -> DataFrame:
        """Assign incoming rows a ``chunk`` and union them with the small files they merge into.

        There are fewer than four million possible dates, which bounds the collect and broadcast.
        """
        daily_counts = materialize(
            incoming.groupBy("date").agg(F.count("*").alias("arrived_cnt"))
        )
        counts = dict(daily_counts.select(F.unix_date("date"), "arrived_cnt").collect())
        rows_per_file = max(
            1, self.file_bytes * sum(counts.values()) // estimate_size_bytes(incoming)
        )
        null_date_filter = F.isnull("date") & F.lit(None in counts)
        existing = self.read().filter(
            F.unix_date("date").isin(list(counts)) | null_date_filter
        )

        chunk_sizes = existing.groupBy("date", "chunk").count()
        last_chunks = chunk_sizes.groupBy("date").agg(
            F.max(F.struct("chunk", "count")).alias("last")
        )
        is_small_file = f"last.count < {rows_per_file} / 2"
        write_plan = lookup(daily_counts, last_chunks, ["date"], "left").selectExpr(
            "date",
            "arrived_cnt",
            f"coalesce(last.chunk + if({is_small_file}, 0, 1), 0) AS chunk",
            f"if({is_small_file}, last.count, 0) AS kept_cnt",
        )
        write_plan = F.broadcast(materialize(write_plan))
        chunk = F.expr(
            f"chunk + floor((kept_cnt + lot * arrived_cnt) / {rows_per_file})"
        )
        assigned = lookup(incoming, write_plan, ["date"]).withColumn("chunk", chunk)

        partition_key = F.concat_ws("/", F.unix_date("date"), "chunk")
        rewrite_keys = [
            key
            for (key,) in write_plan.filter("kept_cnt > 0")
            .select(partition_key)
            .collect()
        ]
        return existing.filter(partition_key.isin(rewrite_keys)).unionByName(
            assigned.select(*_ARCHIVE_SCHEMA.names)
        )

    def _publish(self, batch_label: str, df: DataFrame) -> None:
        chunks = df.repartition("date", "chunk").sortWithinPartitions(*_ROW_ORDER)
        writer = chunks.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("date", "chunk").parquet(
            self.location, compression=COMPACT_CODEC
        )
        files.write_bytes(self.spark, f"{self.location}/_folded/{batch_label}", b"")
