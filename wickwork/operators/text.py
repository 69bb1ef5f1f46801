"""Parsing and validation of candle files with string-typed columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.faults import count_true
from wickwork.functions.names import normalize_symbol
from wickwork.functions.numbers import parse_number
from wickwork.functions.times import parse_time
from wickwork.schemas import MEASURES


def _parsed_cells() -> dict[str, Column]:
    return {
        "open_time": parse_time(F.col("open_time")),
        **{name: parse_number(F.col(name)) for name in MEASURES},
    }


def parse_cells(raw_candles: DataFrame) -> DataFrame:
    """Parse ``open_time`` and the nine measures into typed columns. Unparseable values become null."""
    return raw_candles.withColumns(_parsed_cells())


def parse_leniently(raw_candles: DataFrame) -> DataFrame:
    """Parse the candle columns and trim and upper-case the symbols, without dropping any rows."""
    return parse_cells(raw_candles).withColumn("symbol", normalize_symbol("symbol"))


def conversion_report(raw_candles: DataFrame) -> DataFrame:
    """Report for each file whether all non-null values parse, and the first parse error if there is one."""
    parsed_columns = _parsed_cells()
    error_flags = {
        f"bad_{name}": F.isnotnull(name) & value.isNull()
        for name, value in parsed_columns.items()
    }
    parse_errors = [
        F.when(
            F.col(f"bad_{name}"),
            F.struct("row_id", F.lit(name).alias("column"), F.col(name).alias("text")),
        )
        for name in parsed_columns
    ]
    file_stats = (
        raw_candles.withColumns(error_flags)
        .select(
            "file_id",
            count_true(map(F.col, error_flags)).alias("bad"),
            F.coalesce(*parse_errors).alias("cell"),
        )
        .groupBy("file_id")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("bad").alias("bad_cells"),
            F.min("cell").alias("first"),
        )
    )
    return file_stats.select(
        "file_id",
        "row_count",
        "bad_cells",
        (F.col("bad_cells") == 0).alias("converted"),
        *[
            F.col(f"first.{field}").alias(f"first_bad_{field}")
            for field in ("row_id", "column", "text")
        ],
    )
