"""Read and write plain Parquet tables at ``{location}/{name}.parquet``, either a single file or a directory."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.schemas import TABLES, to_ddl
from wickwork.session import run_concurrently


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def table_path(location: str, name: str) -> str:
    """Return the path of a table under ``location``."""
    return f"{location}/{name}.parquet"


def require_columns(
    rows: DataFrame, required_columns: Iterable[str], label: str
) -> None:
    """Raise ``MissingColumnsError`` if any required column is missing. Names are case-sensitive."""
    missing_columns = sorted(set(required_columns) - set(rows.columns))
    if missing_columns:
        raise MissingColumnsError(
            f"{label} lacks the columns {', '.join(missing_columns)}"
        )


def read_table(
    spark: SparkSession, location: str, name: str, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Read a table with its declared schema.

    An explicit schema fills missing columns with nulls, so ``required_columns`` are first validated against
    the Parquet schema.
    """
    path = table_path(location, name)
    if required_columns:
        require_columns(spark.read.parquet(path), required_columns, path)
    return spark.read.schema(to_ddl(TABLES[name])).parquet(path)


def read_tables(
    spark: SparkSession, location: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read multiple tables from one location, keyed by table name."""
    return {name: read_table(spark, location, name) for name in names}


def write_table(
    rows: DataFrame, location: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a table under ``location`` and read it back."""
    path = table_path(location, name)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_tables(location: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write independent tables concurrently and read them back."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(write_table, rows, location, name) for name, rows in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *write_tasks)))


def create_empty_table(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame that the optimiser can eliminate from query plans."""
    return (
        spark.range(1)
        .select(
            *[F.lit(None).cast(dtype).alias(name) for name, dtype in columns.items()]
        )
        .limit(0)
    )


def create_literal_table(
    spark: SparkSession, columns: Mapping[str, str], rows: Sequence[tuple]
) -> DataFrame:
    """Create a small DataFrame from literal rows via Arrow, so reading it needs no Python worker."""
    if not rows:
        return create_empty_table(spark, columns)
    return spark.createDataFrame(
        pa.table(dict(zip(columns, zip(*rows)))), to_ddl(columns)
    )
