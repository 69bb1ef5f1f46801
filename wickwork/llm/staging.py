"""Intermediate tables on the cluster's shared storage, which truncate lineage and survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wickwork.sources.scratch import new_scratch_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A row can be megabytes and readers load a whole row group, so keep row groups small and check their size often.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete an action's shuffle files on completion instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(SHUFFLE_CLEANUP, previous_value)


def write_once(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. Fails if the path already exists."""
    with _shuffle_cleanup(df.sparkSession):
        df.write.options(**PARQUET_OPTIONS).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` to a scratch table that is retained so that lazily evaluated results can read it."""
    return write_once(df, new_scratch_path(df.sparkSession, label))


class Staging:
    """Context manager for a job's temporary tables. On exit, it deletes only the paths it allocated."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._label = label
        self._made: dict[str, DataFrame | None] = {}

    def __enter__(self) -> "Staging":
        return self

    def __exit__(self, *failure) -> None:
        for path in list(self._made):
            self._remove(path)

    def folder(self) -> str:
        """Return a new temporary path and register it for cleanup."""
        path = new_scratch_path(self._spark, self._label)
        self._made[path] = None
        return path

    def store(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` to a new temporary table."""
        path = self.folder()
        table = self._made[path] = write_once(df, path)
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`store`. Call this only when no downstream step reads them."""
        for path, staged_table in list(self._made.items()):
            if any(staged_table is table for table in tables):
                self._remove(path)

    def _remove(self, path: str) -> None:
        hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
        del self._made[path]
