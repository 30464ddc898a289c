"""Folder listing and small-file I/O on any file system Spark is configured for."""

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = resolve_path(spark, location)
    return file_system.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is an existing folder."""
    file_system, path = resolve_path(spark, location)
    return file_system.isDirectory(path)


def list_completed_folders(spark: SparkSession, location: str) -> list[str]:
    """List the names of subfolders that contain a ``_SUCCESS`` marker."""
    file_system, marker_glob = resolve_path(spark, f"{location}/*/_SUCCESS")
    statuses = file_system.globStatus(marker_glob) or []
    return [status.getPath().getParent().getName() for status in statuses]


def is_write_complete(spark: SparkSession, location: str) -> bool:
    """Return whether the folder contains a ``_SUCCESS`` marker from a completed Spark write."""
    return exists(spark, f"{location}/_SUCCESS")


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    file_system, path = resolve_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str | None:
    """Read a small UTF-8 file, or return None if it does not exist."""
    file_system, path = resolve_path(spark, location)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def glob_paths(spark: SparkSession, pattern: str, folders: bool = False) -> list[str]:
    """List the file paths matching a glob pattern, or the folder paths if ``folders`` is True."""
    file_system, path = resolve_path(spark, pattern)
    statuses = file_system.globStatus(path) or []
    return [
        status.getPath().toString()
        for status in statuses
        if status.isDirectory() == folders
    ]
