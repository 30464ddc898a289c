"""Helpers for reading tables as streams and running ``foreachBatch`` queries."""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from matchlytics.schemas import TABLES
from matchlytics.sources import files
from matchlytics.sources.scratch import scratch_scope
from matchlytics.sources.tables import Tables

log = logging.getLogger(__name__)

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Run:
    """Checkpoint location, trigger interval and micro-batch size limit for a streaming query.

    Without an interval such as ``"1 minute"``, the query processes all available data and stops.
    In both modes a backlog is split into micro-batches of at most ``batch_bytes``, or a single
    larger file, so a failure replays only one micro-batch.
    """

    checkpoint: str
    every: str | None = None
    batch_bytes: int = 64 * 2**30

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a file stream reader limited to ``batch_bytes`` per trigger."""
        return spark.readStream.option("maxBytesPerTrigger", self.batch_bytes)

    def read(self, tables: Tables, name: str) -> DataFrame:
        """Read a table's Parquet files as a stream."""
        location = tables.require(name)
        if not files.is_folder(tables.spark, location):
            # The file source accepts only directories and globs, so use a glob for a single file.
            location = tables.location(f"{{{name}}}")
        reader = self.reader(tables.spark).schema(TABLES[name])
        return reader.parquet(location).select(*TABLES[name].names)

    def batch_name(self, spark: SparkSession, batch_id: int) -> str:
        """Return a unique name for a started query's micro-batch that is stable across retries."""
        query_id = json.loads(files.read_text(spark, f"{self.checkpoint}/metadata"))[
            "id"
        ]
        return f"{query_id}-{batch_id}"

    def start(
        self,
        stream_df: DataFrame,
        sink: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Pass each micro-batch and its id to ``sink``, which must be idempotent."""
        spark = stream_df.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(spark):
                sink(batch_df, batch_id)
            log.info("Finished micro-batch %d of %s", batch_id, self.checkpoint)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        writer = writer.option("checkpointLocation", self.checkpoint)
        if spark.conf.get(_STATE_STORE_SETTING, None):
            return writer.start()
        # Use RocksDB, since state without a watermark outgrows the heap. The query copies the
        # session config on start, so the setting can be unset afterwards.
        spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
        try:
            return writer.start()
        finally:
            spark.conf.unset(_STATE_STORE_SETTING)
