"""Read candles from archive tables or from a folder of landed Parquet files.

Landed files have inconsistent schemas and often contain nanosecond timestamps, which Spark's reader rejects.
Tasks therefore read them with Arrow, one row group at a time, and conform each to the declared schema.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wickwork.functions.names import file_suffix, interval_in_name
from wickwork.functions.times import from_epoch_millis
from wickwork.operators.ordering import with_prefix_sum
from wickwork.operators.text import parse_cells
from wickwork.schemas import PAGE_FIELDS, REQUIRED_COLUMNS, SERIES_KEY, TABLES, to_ddl
from wickwork.session import get_shuffle_partitions
from wickwork.sources import folders
from wickwork.sources.file_listing import (
    FILE_IDENTITY_COLUMNS,
    list_files,
    assign_new_file_ids,
)
from wickwork.sources.scratch import pin
from wickwork.sources.series_files import SERIES_DIR
from wickwork.sources.tables import read_table, table_path

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
TYPED_FILE_COLUMNS = {"symbol": "string", **PAGE_FIELDS, "num_trades": "double"}
TEXT_FILE_COLUMNS = dict.fromkeys(REQUIRED_COLUMNS, "string")
READ_BUFFER_BYTES = 2**20

FOOTER_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "part": pa.string(),
        "column_names": pa.list_(pa.string()),
        "is_text": pa.bool_(),
        "sizes": pa.list_(pa.int64()),
        "series_name": pa.string(),
    }
)


class LandedFiles(NamedTuple):
    """Metadata for landed files, with separate DataFrames for the rows of typed files and text files.

    In addition to the archive columns, files have ``FILE_IDENTITY_COLUMNS``, ``row_count`` and a ``readable`` flag.
    Rows have the ``nanos`` truncated from their open time. Undecodable rows are flagged ``damaged`` with null values.
    """

    files: DataFrame
    typed: DataFrame
    text: DataFrame

    def parsed(self) -> DataFrame:
        """Union the typed rows with the parsed text rows. Unparseable values become null."""
        return self.typed.unionByName(parse_cells(self.text), allowMissingColumns=True)


class CandleInput(NamedTuple):
    """Typed candles and their file listing, which is optional for an archive."""

    files: DataFrame | None
    candles: DataFrame


def _open_parquet_file(part_path: str) -> pq.ParquetFile:
    file_system, arrow_path = folders.resolve_arrow_path(part_path)
    return pq.ParquetFile(arrow_path, filesystem=file_system)


def _fail_if_unreachable(part_path: str) -> None:
    """Read the raw bytes to surface storage failures, which Arrow reports the same way as file corruption."""
    file_system, arrow_path = folders.resolve_arrow_path(part_path)
    with file_system.open_input_stream(arrow_path, compression=None) as stream:
        while stream.read(READ_BUFFER_BYTES):
            pass


def _needs_parsing(field: pa.Field) -> bool:
    if field.name not in REQUIRED_COLUMNS[1:] or pa.types.is_null(field.type):
        return False
    if field.name == "open_time":
        return not (pa.types.is_timestamp(field.type) or pa.types.is_date(field.type))
    return not any(
        check(field.type)
        for check in (pa.types.is_integer, pa.types.is_floating, pa.types.is_decimal)
    )


def _read_footer(part_path: str) -> dict:
    """Return a part file's columns and row group sizes, or an empty dict if it is not valid Parquet.

    A downloaded series has an escaped or hashed name in its partition path, so the name is read from the first row.
    """
    try:
        with _open_parquet_file(part_path) as file:
            schema = file.schema_arrow
            sizes = [
                file.metadata.row_group(index).num_rows
                for index in range(file.num_row_groups)
            ]
            footer = {
                "column_names": schema.names,
                "is_text": any(map(_needs_parsing, schema)),
                "sizes": sizes,
            }
            if (
                part_path.split("/")[-2].startswith(f"{SERIES_DIR}=")
                and set(SERIES_KEY) <= set(schema.names)
                and any(sizes)
            ):
                (first_row,) = next(
                    file.iter_batches(1, columns=list(SERIES_KEY))
                ).to_pylist()
                footer["series_name"] = (
                    f"{first_row['symbol']}{file_suffix(first_row['bar_interval'])}"
                )
            return footer
    except (pa.ArrowException, OSError):
        _fail_if_unreachable(part_path)
        return {}


def _read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [row | _read_footer(row["part"]) for row in batch.to_pylist()],
            FOOTER_SCHEMA,
        )


def _conform_column(
    batch: pa.RecordBatch, name: str, data_type: pa.DataType
) -> pa.Array:
    """Cast a column to the given type. Return nulls if it is missing, or is optional and cannot be cast."""
    if name not in batch.schema.names:
        return pa.nulls(len(batch), data_type)
    values = batch.column(batch.schema.names.index(name))
    if pa.types.is_timestamp(values.type):
        values = values.cast(pa.timestamp("us"), safe=False)
    try:
        return values.cast(data_type, safe=False)
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
        return pa.nulls(len(batch), data_type)


def _get_nanosecond_remainders(batch: pa.RecordBatch) -> np.ndarray:
    """Return the nanosecond remainders that distinguish open times within the same microsecond."""
    for field, values in zip(batch.schema, batch.columns):
        if (
            field.name == "open_time"
            and pa.types.is_timestamp(field.type)
            and field.type.unit == "ns"
        ):
            return pc.fill_null(values.cast(pa.int64()), 0).to_numpy() % 1000
    return np.zeros(len(batch), np.int64)


def _read_row_group(
    part_path: str, index: int, num_rows: int, columns: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Yield (batch, is_corrupt) pairs for a row group. A corrupt batch is a placeholder for undecodable rows."""
    try:
        with _open_parquet_file(part_path) as file:
            available_columns = [
                name for name in columns if name in file.schema_arrow.names
            ]
            for batch in file.iter_batches(
                row_groups=[index], columns=available_columns
            ):
                num_rows -= len(batch)
                yield batch, False
    except (pa.ArrowException, OSError):
        _fail_if_unreachable(part_path)
    if num_rows > 0:
        yield pa.record_batch({"nothing": pa.nulls(num_rows)}), True


def _read_rows(row_groups_df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    file_metadata_types = {
        "file_id": "bigint",
        "bar_interval": "string",
        "fetched_at": "timestamp_ntz",
    }

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, group in enumerate(batch.to_pylist()):
                next_id = group["first_row_id"]
                for rows, is_corrupt in _read_row_group(
                    group["part"], group["row_group"], group["size"], list(column_types)
                ):
                    columns = {
                        "row_id": np.arange(next_id, next_id + len(rows)),
                        "nanos": _get_nanosecond_remainders(rows),
                    }
                    columns["damaged"] = pa.repeat(is_corrupt, len(rows))
                    columns |= {
                        name: pa.repeat(batch[name][index], len(rows))
                        for name in file_metadata_types
                    }
                    columns |= {
                        name: _conform_column(rows, name, ARROW_TYPES[data_type])
                        for name, data_type in column_types.items()
                    }
                    next_id += len(rows)
                    yield pa.record_batch(columns)

    row_metadata_types = {"row_id": "bigint", "nanos": "bigint", "damaged": "boolean"}
    repartitioned_df = row_groups_df.repartition(
        get_shuffle_partitions(row_groups_df.sparkSession)
    )
    return repartitioned_df.mapInArrow(
        read_partition,
        to_ddl({**row_metadata_types, **file_metadata_types, **column_types}),
    )


def conform_to_table_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast columns to match an archive table's schema exactly."""
    expressions = {column: F.col(column) for column in df.columns}
    if table == "candles":
        # Match the warehouse's rounding, but never round a negative count up to zero.
        trades = F.col("num_trades")
        expressions["num_trades"] = F.when(
            trades < 0, F.least(trades, F.lit(-1))
        ).otherwise(F.round(trades))
    return df.select(
        *[
            expressions.get(column, F.lit(None)).try_cast(data_type).alias(column)
            for column, data_type in TABLES[table].items()
        ]
    )


def open_files(listing_df: DataFrame) -> LandedFiles:
    """Open the files in a listing with assigned file IDs. Footers are read eagerly and rows lazily.

    The interval comes from the file name. A file is 'text' if any required timestamp or numeric column holds text.
    """
    part_paths_df = listing_df.select("file_id", F.explode("parts").alias("part"))
    part_paths_df = part_paths_df.repartition(
        get_shuffle_partitions(listing_df.sparkSession)
    )
    footers_df = pin(
        part_paths_df.mapInArrow(_read_footers, from_arrow_schema(FOOTER_SCHEMA))
    )
    file_summary_df = footers_df.groupBy("file_id").agg(
        F.bool_and(F.isnotnull("sizes")).alias("readable"),
        F.coalesce(F.min_by("column_names", "part"), F.array()).alias("column_names"),
        F.when(F.bool_or("is_text"), "text").otherwise("typed").alias("cell_type"),
        F.sum(
            F.aggregate(
                "sizes", F.lit(0).cast("bigint"), lambda total, size: total + size
            )
        ).alias("row_count"),
        F.min("series_name").alias("series_name"),
    )
    file_name = F.coalesce("series_name", F.substring_index("path", "/", -1))
    metadata_columns = {
        "folder": F.regexp_replace("path", r"/[^/]*\z", ""),
        "file_name": file_name,
        "column_names": F.when(F.col("readable"), F.col("column_names")).otherwise(
            F.array()
        ),
        "bar_interval": interval_in_name(file_name),
        "fetched_at": from_epoch_millis(F.col("landed_ms")),
    }
    files_df = pin(
        listing_df.select("file_id", *FILE_IDENTITY_COLUMNS)
        .join(file_summary_df, "file_id")
        .withColumns(metadata_columns)
    )

    row_groups_df = footers_df.select(
        "file_id", "part", F.posexplode("sizes").alias("row_group", "size")
    )
    enriched_df = row_groups_df.join(
        files_df.select("file_id", "cell_type", "bar_interval", "fetched_at"), "file_id"
    )
    enriched_df = with_prefix_sum(
        enriched_df, ["file_id", "part", "row_group"], "size", "first_row_id"
    )
    typed_df, text_df = (
        enriched_df.where(F.col("cell_type") == cell_type)
        for cell_type in ("typed", "text")
    )
    return LandedFiles(
        files_df,
        _read_rows(typed_df, TYPED_FILE_COLUMNS),
        _read_rows(text_df, TEXT_FILE_COLUMNS),
    )


def list_matching_files(
    spark: SparkSession, folder: str, interval: str | None
) -> DataFrame:
    """List a folder's candle files, optionally filtered by interval. Raise ``FileNotFoundError`` if none match."""
    listing_df = pin(list_files(spark, folder, interval))
    if listing_df.isEmpty():
        raise FileNotFoundError(
            f"No file name in {folder} ends in {file_suffix(interval) if interval else '.parquet'}"
        )
    return listing_df


def is_archive(spark: SparkSession, location: str) -> bool:
    """Return whether a location contains a ``candles`` table rather than landed files."""
    return folders.exists(spark, table_path(location, "candles"))


def open_candles(
    spark: SparkSession,
    location: str,
    interval: str | None = None,
    needed: Sequence[str] = ("row_id",),
) -> CandleInput:
    """Read candles from a location's ``candles`` table if it exists, otherwise from its landed files.

    A table must have the required columns, ``bar_interval`` and the ``needed`` columns. Landed files are filtered
    by file name when ``interval`` is given. They are read in place, and text files are parsed and reported as typed.
    """
    if is_archive(spark, location):
        has_listing = folders.exists(spark, table_path(location, "candle_files"))
        files_df = read_table(spark, location, "candle_files") if has_listing else None
        return CandleInput(
            files_df,
            read_table(
                spark, location, "candles", [*REQUIRED_COLUMNS, "bar_interval", *needed]
            ),
        )
    landed_files = open_files(
        assign_new_file_ids(list_matching_files(spark, location, interval))
    )
    files_df = conform_to_table_schema(landed_files.files, "candle_files").withColumn(
        "cell_type", F.lit("typed")
    )
    return CandleInput(
        files_df, conform_to_table_schema(landed_files.parsed(), "candles")
    )
