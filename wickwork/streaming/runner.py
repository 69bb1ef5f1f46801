"""Read a landing directory as a stream, and replay stored rows through a streaming job."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wickwork.operators.ordering import split_into_ranges
from wickwork.schemas import TABLES, to_ddl
from wickwork.session import run_concurrently
from wickwork.sources import folders
from wickwork.sources.scratch import new_scratch_path
from wickwork.sources.table_set import TableSet
from wickwork.sources.tables import read_table

StreamingJob = Callable[[DataFrame, str], DataStreamWriter]


def read_landing_stream(
    spark: SparkSession, landing_dir: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from a landing directory, using the table's declared schema."""
    reader = spark.readStream.schema(to_ddl(TABLES[table])).option(
        "recursiveFileLookup", True
    )
    return (
        reader if max_files is None else reader.option("maxFilesPerTrigger", max_files)
    ).parquet(landing_dir)


def build_exactly_once_writer(
    stream: DataFrame,
    location: str,
    job_name: str,
    process_batch: Callable[[TableSet, DataFrame], None],
) -> DataStreamWriter:
    """Build a writer that applies each micro-batch of new and updated rows to a ``TableSet`` exactly once.

    The batch id is committed atomically with the changes, so a batch replayed after a restart is detected.
    It is still written to a noop sink, because Spark only saves aggregation state when a batch is fully consumed.
    """
    spark = stream.sparkSession

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        tables = TableSet(spark, location)
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if tables.notes.setdefault(f"stream_of_{job_name}", query_id) != query_id:
            raise RuntimeError(
                f"{location} was filled by an earlier {job_name} stream whose progress is lost"
            )
        if tables.notes.get(f"last_batch_of_{job_name}") == batch_id:
            batch.write.format("noop").mode("append").save()
            return
        process_batch(tables, batch)
        tables.notes[f"last_batch_of_{job_name}"] = batch_id
        tables.publish()

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    return writer.option("checkpointLocation", f"{location}/_progress/{job_name}")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    spark: SparkSession,
    source: str,
    table: str,
    arrival_column: str,
    job: StreamingJob,
    location: str,
    num_batches: int = 3,
) -> TableSet:
    """Replay a stored table through a streaming job into a new location, ordered by ``arrival_column``.

    The job is stopped and restarted between batches to simulate scheduled runs. Rows with
    the same ``arrival_column`` value are delivered in the same batch.
    """
    batches = split_into_ranges(
        read_table(spark, source, table), arrival_column, num_batches
    )
    scratch_dir = new_scratch_path(spark, "replay")
    staging_dirs = [f"{scratch_dir}/draft-{index}" for index in range(len(batches))]
    landing_dir = f"{scratch_dir}/landing"
    run_concurrently(
        spark,
        *[
            partial(batch.write.parquet, staging_dir)
            for batch, staging_dir in zip(batches, staging_dirs)
        ],
    )
    for index, staging_dir in enumerate(staging_dirs):
        folders.rename_atomically(spark, staging_dir, f"{landing_dir}/delivery-{index}")
        run_available_now(job(read_landing_stream(spark, landing_dir, table), location))
    return TableSet(spark, location)
