"""Read and write named Parquet tables in a directory, and export JSON."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from fnmatch import fnmatch
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchlytics import schemas
from matchlytics.sources import files
from matchlytics.sources.scratch import build_compact_writer, new_scratch_path

_BUILD_ID = "_build_id"
# The names of the files that Spark writes for an export.
_EXPORT_FILE_PATTERNS = ("part-*.json*", "_SUCCESS", "_temporary", ".*.crc")


class MissingTableError(FileNotFoundError):
    """Raised when a job reads a table that has not been fully loaded or built."""


@dataclass(frozen=True)
class Tables:
    """The tables under ``folder``, each stored as a file or directory named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Tables":
        """Create an empty set of temporary tables, deleted by the time the application ends."""
        return cls(spark, new_scratch_path(spark, "tables"))

    @classmethod
    def or_scratch(cls, spark: SparkSession, folder: str | None) -> "Tables":
        """Return the tables under ``folder``, or scratch tables if it is not given."""
        return cls(spark, folder) if folder else cls.scratch(spark)

    def location(self, name: str) -> str:
        """Return a table's path, whether or not the table exists."""
        return f"{self.folder}/{name}.parquet"

    def require(self, name: str) -> str:
        """Return a table's path, raising ``MissingTableError`` if it is missing or incomplete."""
        location = self.location(name)
        if not files.exists(self.spark, location):
            raise MissingTableError(f"Table {name} is missing: there is no {location}")
        if files.exists(self.spark, f"{location}/_temporary"):
            raise MissingTableError(
                f"Table {name} is unfinished: rerun the job that writes it"
            )
        return location

    def has(self, *names: str) -> bool:
        """Return whether all the named tables exist."""
        return all(files.exists(self.spark, self.location(name)) for name in names)

    def version(self, *names: str) -> str:
        """Hash the tables' file names and sizes. An unmodified copy has the same hash."""
        digest = hashlib.sha256()
        for df in map(self.read, names):
            digest.update(
                f"{sorted(map(basename, df.inputFiles()))}{estimate_size_bytes(df)}".encode()
            )
        return digest.hexdigest()

    def build_id(self, name: str) -> str | None:
        """Return a table's build id, or None if it is missing or the table was overwritten."""
        return files.read_text(self.spark, f"{self.location(name)}/{_BUILD_ID}")

    def mark_built(self, build_id: str, *names: str) -> None:
        """Write a build id marker to each of the given completed tables."""
        for name in names:
            files.write_bytes(
                self.spark, f"{self.location(name)}/{_BUILD_ID}", build_id.encode()
            )

    def read(self, name: str) -> DataFrame:
        """Read a table, with its declared schema if it has one."""
        location = self.require(name)
        schema = schemas.TABLES.get(name)
        if schema is None:
            return self.spark.read.parquet(location)
        return self.spark.read.schema(schema).parquet(location).select(*schema.names)

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with ``rows`` and read it back."""
        location = self.location(name)
        overwrite(rows, location, partition_by)
        quoted_cols = (f"`{column.replace('`', '``')}`" for column in rows.columns)
        return (
            self.spark.read.schema(rows.schema).parquet(location).select(*quoted_cols)
        )

    def replace_loads(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table, partitioning by ``load`` so ``write_part`` can append to it later."""
        return self.replace(
            name, rows.withColumn("load", F.lit("base")), ["load"]
        ).drop("load")

    def write_part(
        self, name: str, rows: DataFrame, **partition_spec: int | str
    ) -> None:
        """Append rows to a table as the partition given by ``partition_spec``.

        A partition completed by a previous attempt is skipped. Tables with top-level data files
        are rejected, because Spark would ignore those files once a partition directory exists.
        """
        if files.glob_paths(self.spark, f"{self.location(name)}{{,/[!_.]*}}"):
            raise ValueError(
                f"Table {name} is not stored in parts: load it again to append to it"
            )
        partition_dirs = (
            f"{column}={value}" for column, value in partition_spec.items()
        )
        location = "/".join([self.location(name), *partition_dirs])
        if not files.is_write_complete(self.spark, location):
            rows.write.mode("overwrite").parquet(location)

    def read_parts(self, name: str, schema: StructType) -> DataFrame:
        """Read a table written by ``write_part``, or an empty DataFrame if it does not exist."""
        if not files.exists(self.spark, self.location(name)):
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .parquet(self.location(name))
            .select(*schema.names)
        )


def overwrite(rows: DataFrame, location: str, partition_by: Sequence[str]) -> None:
    """Overwrite all Parquet partitions at a path, regardless of the session's overwrite mode."""
    writer = (
        build_compact_writer(rows)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )
    writer.partitionBy(*partition_by).parquet(location)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .limit(0)
        .select(*(F.lit(None).alias(n) for n in schema.names))
        .to(schema)
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the file size of a stored table, or else the optimizer's conservative estimate."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def export_json_records(rows: DataFrame, location: str, replace: bool = False) -> None:
    """Write one JSON object per row to a new directory, preserving column order and nulls.

    Sort order is preserved when the part files are read in name order. With ``replace``, an
    existing directory is overwritten, provided it contains only a previous export.
    """
    spark = rows.sparkSession
    if replace:
        entries = files.glob_paths(spark, f"{location}/*", folders=True)
        entries += files.glob_paths(spark, f"{location}{{,/*}}")
        for entry in entries:
            if not any(
                fnmatch(basename(entry), pattern) for pattern in _EXPORT_FILE_PATTERNS
            ):
                raise ValueError(
                    f"{location} is not replaced, since {entry} is not of an export"
                )
    rows.write.json(
        location, "overwrite" if replace else "error", ignoreNullFields=False
    )
