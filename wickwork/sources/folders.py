"""File utilities for any file system that Spark is configured to use."""

from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path as Spark resolves it, with its scheme and without percent-encoding."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString().rstrip("/")


def resolve_arrow_path(location: str) -> tuple[FileSystem, str]:
    """Resolve a location from :func:`qualify_path` to an Arrow file system and path for use in tasks."""
    return FileSystem.from_uri(quote(location, safe=":/@"))


def is_within(spark: SparkSession, location: str, folder: str) -> bool:
    """Return whether a location is the folder or one of its descendants, comparing fully qualified paths."""
    return f"{qualify_path(spark, location)}/".startswith(
        f"{qualify_path(spark, folder)}/"
    )


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def read_text(spark: SparkSession, location: str) -> str:
    """Read the contents of a small text file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename_atomically(spark: SparkSession, source: str, destination: str) -> None:
    """Atomically rename a completed file or folder. An existing destination is never overwritten."""
    file_system, path = _resolve_hadoop_path(spark, destination)
    file_system.mkdirs(path.getParent())
    if file_system.exists(path) or not file_system.rename(
        _resolve_hadoop_path(spark, source)[1], path
    ):
        raise FileExistsError(f"Another writer created {destination} first")


def create_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file atomically."""
    temp_path = f"{location}.{uuid4().hex}.draft"
    file_system, path = _resolve_hadoop_path(spark, temp_path)
    stream = file_system.create(path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    rename_atomically(spark, temp_path, location)
