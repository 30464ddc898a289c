"""Write-ahead log for safely overwriting files with data derived from those same files."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from matchlytics.sources import files
from matchlytics.sources.scratch import COMPACT_CODEC
from matchlytics.sources.tables import create_empty_df


@dataclass(frozen=True)
class WriteAheadLog:
    """A staging directory that holds all new rows while ``publish`` overwrites the old ones.

    ``publish`` receives a label and the staged rows, and must be idempotent. Call ``recover``
    before reading data that a previous job may have partially overwritten. Concurrent writers
    are not supported.
    """

    spark: SparkSession
    location: str
    publish: Callable[[str, DataFrame], object]

    def commit(self, label: str, df: DataFrame) -> None:
        """Stage the rows, publish them, and clear the staged data."""
        df.write.mode("overwrite").parquet(
            f"{self.location}/rows", compression=COMPACT_CODEC
        )
        files.write_bytes(self.spark, f"{self.location}/pending", label.encode())
        self.recover()

    def recover(self) -> None:
        """Complete a commit that was interrupted after its rows were staged."""
        if label := files.read_text(self.spark, f"{self.location}/pending"):
            staged_df = self.spark.read.parquet(f"{self.location}/rows")
            self.publish(label, staged_df)
            files.write_bytes(self.spark, f"{self.location}/pending", b"")
            create_empty_df(self.spark, staged_df.schema).write.parquet(
                f"{self.location}/rows", "overwrite"
            )
