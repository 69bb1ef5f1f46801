"""Read and write candles with one partition folder per series, named ``series={symbol}_{interval}.parquet``."""

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote, quote_plus
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.functions.names import file_suffix
from wickwork.operators.joins import split_skewed_groups
from wickwork.schemas import CANDLE_KEY, SERIES_KEY, TABLES, to_ddl
from wickwork.session import get_shuffle_partitions
from wickwork.sources import folders

SERIES_DIR = "series"
ROWS_PER_FILE = 100_000

# Longer names are hashed in partition paths to stay within file system limits. The rows keep the original name.
MAX_NAME_LENGTH = 64


def _encode_partition_value(column: str) -> Column:
    encoded = F.url_encode(column)
    return F.when(F.length(encoded) <= MAX_NAME_LENGTH, encoded).otherwise(
        F.sha2(column, 256)
    )


def _split_batches_by_series(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split batches at series boundaries. Yield each slice with its partition folder name, escaped as Spark would."""
    for batch in batches:
        rows = batch.select([name for name in batch.schema.names if name != SERIES_DIR])
        runs = pc.run_end_encode(batch[SERIES_DIR])
        run_ends = runs.run_ends.to_pylist()
        for name, start, end in zip(runs.values.to_pylist(), [0, *run_ends], run_ends):
            yield f"{SERIES_DIR}={quote(name or '__HIVE_DEFAULT_PARTITION__', safe='+')}", rows[
                start:end
            ]


def _write_new_folder_atomically(sorted_df: DataFrame, folder: str) -> None:
    """Atomically write rows already sorted by series to a new folder on a locally mounted file system.

    Tasks write with Arrow because, without its native library, Hadoop spawns a process to set permissions on each local
    file and folder, which takes far longer than writing a short series. A retried task overwrites its own part files.
    """
    spark = sorted_df.sparkSession
    staging_dir = f"{folder.rpartition('/')[0]}/.{uuid4().hex}.draft"
    file_system, root = folders.resolve_arrow_path(staging_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        for partition_dir, runs in groupby(
            _split_batches_by_series(batches), itemgetter(0)
        ):
            series_batches = map(itemgetter(1), runs)
            attempt_path = (
                f"{root}/{partition_dir}/.attempt-{task_context.taskAttemptId()}"
            )
            first_batch = next(series_batches)
            file_system.create_dir(f"{root}/{partition_dir}", recursive=False)
            with pq.ParquetWriter(
                attempt_path, first_batch.schema, file_system, write_page_checksum=True
            ) as writer:
                for batch in chain([first_batch], series_batches):
                    writer.write_batch(batch)
            file_system.move(
                attempt_path,
                f"{root}/{partition_dir}/part-{task_context.partitionId():05d}.parquet",
            )
        yield from ()

    folders.create_folder(spark, staging_dir)
    sorted_df.mapInArrow(write_partition, sorted_df.schema).write.format("noop").mode(
        "append"
    ).save()
    folders.rename_atomically(spark, staging_dir, folder)


def write_series(candles_df: DataFrame, folder: str) -> None:
    """Overwrite the series partitions present in ``candles_df``, leaving all others unchanged.

    A typical series is written as one part file. A very large one is range-partitioned across several
    tasks. In both cases, part files and their rows are in time order.
    """
    spark = candles_df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    location = folders.qualify_path(spark, folder)
    regular_df, skewed_df = split_skewed_groups(candles_df, SERIES_KEY, ROWS_PER_FILE)
    repartitioned_df = regular_df.repartition(num_partitions, *SERIES_KEY)
    if skewed_df is not None:
        repartitioned_df = repartitioned_df.unionByName(
            skewed_df.repartitionByRange(
                num_partitions, *CANDLE_KEY, F.xxhash64(*candles_df.columns)
            )
        )
    interval = F.replace(
        _encode_partition_value("bar_interval"), F.lit("_"), F.lit("%5F")
    )
    keyed_df = repartitioned_df.withColumn(
        SERIES_DIR,
        F.concat(
            _encode_partition_value("symbol"), F.lit("_"), interval, F.lit(".parquet")
        ),
    )
    sorted_df = keyed_df.sortWithinPartitions(SERIES_DIR, "open_time")
    if location.startswith("file:") and not folders.exists(spark, folder):
        _write_new_folder_atomically(sorted_df, location)
    else:
        sorted_df.write.partitionBy(SERIES_DIR).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(folder)


def read_series(spark: SparkSession, folder: str, interval: str) -> DataFrame:
    """Read all series for one interval using the candle schema, without listing the files of other intervals."""
    if quote_plus(interval) != interval or "_" in interval:
        raise ValueError(f"{interval!r} is not a plain candle size")
    try:
        return spark.read.schema(to_ddl(TABLES["candles"])).parquet(
            f"{folder}/{SERIES_DIR}=*{file_suffix(interval)}"
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(
            f"{folder} holds no series of {interval} candles"
        ) from error
