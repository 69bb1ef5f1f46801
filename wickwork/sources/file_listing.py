"""List the candle files in a folder and assign file IDs without opening the files.

Spark's file listing skips empty files, which must also be tracked, so folders are listed with Arrow.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.functions.names import file_suffix
from wickwork.operators.ordering import number_rows
from wickwork.sources import folders
from wickwork.sources.tables import create_literal_table

# A file is new unless a known file has the same path, modification time and size.
FILE_IDENTITY_COLUMNS = {"path": "string", "landed_ms": "bigint", "bytes": "bigint"}
PART_FILE_SCHEMA = pa.schema(
    {"part": pa.string(), "landed_ms": pa.int64(), "bytes": pa.int64()}
)

# A candle file is either a single Parquet file or a *.parquet folder of Spark part files.
PARENT_FILE_PATTERN = r"(?s)\A(.*?\.parquet)(?:/part-[^/]*)?\z"


def _filter_part_files(
    file_infos: Iterable[FileInfo], root: str, arrow_root: str
) -> pa.RecordBatch:
    """Filter entries to Parquet files, skipping the hidden folders that writers use for uncommitted output."""
    rows = []
    for info in file_infos:
        relative_path = info.path.removeprefix(arrow_root)
        is_temporary = any(
            name.startswith(("_", ".")) for name in relative_path.split("/")[:-1]
        )
        if info.is_file and relative_path.endswith(".parquet") and not is_temporary:
            rows.append(
                {
                    "part": root + relative_path,
                    "landed_ms": info.mtime_ns // 10**6,
                    "bytes": info.size,
                }
            )
    return pa.RecordBatch.from_pylist(rows, PART_FILE_SCHEMA)


def list_files(
    spark: SparkSession, folder: str, interval: str | None = None
) -> DataFrame:
    """Return ``FILE_IDENTITY_COLUMNS`` and ``parts`` for a folder's candle files, optionally filtered by interval.

    Subfolders are listed recursively on the executors.
    """
    if not folders.exists(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}")
    root = folders.qualify_path(spark, folder)
    file_system, arrow_root = folders.resolve_arrow_path(root)
    entries = file_system.get_file_info(FileSelector(arrow_root))

    def scan_subfolders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for subfolder in (
            name for batch in batches for name in batch["subfolder"].to_pylist()
        ):
            file_infos = folders.resolve_arrow_path(root)[0].get_file_info(
                FileSelector(subfolder, recursive=True)
            )
            yield _filter_part_files(file_infos, root, arrow_root)

    top_level_df = spark.createDataFrame(
        pa.table(_filter_part_files(entries, root, arrow_root))
    )
    subfolders = [
        (entry.path,) for entry in entries if entry.type == FileType.Directory
    ]
    parts_df = top_level_df.union(
        create_literal_table(spark, {"subfolder": "string"}, subfolders).mapInArrow(
            scan_subfolders, top_level_df.schema
        )
    )
    files_df = parts_df.groupBy(
        F.regexp_extract("part", PARENT_FILE_PATTERN, 1).alias("path")
    ).agg(
        F.max("landed_ms").alias("landed_ms"),
        F.sum("bytes").alias("bytes"),
        F.sort_array(F.collect_list("part")).alias("parts"),
    )
    return (
        files_df
        if interval is None
        else files_df.filter(F.col("path").endswith(file_suffix(interval)))
    )


def assign_new_file_ids(
    listing_df: DataFrame, known_files_df: DataFrame | None = None, id_offset: int = 0
) -> DataFrame:
    """Return the listed files not in ``known_files_df``, each with a ``file_id`` greater than all known IDs.

    New IDs are ordered by modification time, then path. A file discovered later gets a higher ID regardless of either.
    """
    if known_files_df is not None:
        id_offset = max(id_offset, known_files_df.agg(F.max("file_id")).first()[0] or 0)
        listing_df = listing_df.join(
            known_files_df, list(FILE_IDENTITY_COLUMNS), "left_anti"
        )
    return number_rows(listing_df, ["landed_ms", "path"], "file_id").withColumn(
        "file_id", F.col("file_id") + id_offset
    )
