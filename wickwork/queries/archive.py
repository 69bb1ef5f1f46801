"""Queries that convert, combine, extract and compact the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.functions.names import file_suffix
from wickwork.operators import panel, text, versions
from wickwork.plans import archive
from wickwork.queries.inputs import read_panel
from wickwork.schemas import BASE_INTERVAL
from wickwork.sources.scratch import new_scratch_path
from wickwork.sources.series_files import read_series
from wickwork.sources.tables import read_table


def replace_series_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all files in two batches and summarise the resulting 30-minute series."""
    series_dir = new_scratch_path(spark, "series")
    archive.publish_series(read_table(spark, data_dir, "candles"), series_dir, writes=2)
    return (
        read_series(spark, series_dir, BASE_INTERVAL)
        .groupBy("symbol")
        .agg(
            F.concat("symbol", F.lit(file_suffix(BASE_INTERVAL))).alias("file_name"),
            F.max("file_id").alias("file_id"),
            F.count("*").alias("row_count"),
            F.min("open_time").alias("first_open"),
            F.max("open_time").alias("last_open"),
        )
    )


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated archive for downstream analysis and return the latest version of each candle."""
    return archive.compact_archive(spark, data_dir, new_scratch_path(spark, "compact"))[
        "candles"
    ]


def gap_repair_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill archive gaps from the source and count recovered, rejected and still-missing candles per gap."""
    return archive.repair_gaps(
        spark, data_dir, data_dir, new_scratch_path(spark, "repair")
    )["repair_report"]


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text row's source file and the interval parsed from the file name."""
    text_rows = read_table(spark, data_dir, "candle_text").select("row_id", "file_id")
    return panel.with_file_lineage(
        text_rows, read_table(spark, data_dir, "candle_files")
    )


def parse_text_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse text rows into typed rows, setting unparsable values to null."""
    return text.parse_leniently(read_table(spark, data_dir, "candle_text"))


def parse_text_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert text files with no parse errors and report the first unparsable value in each rejected file."""
    return archive.convert_text(spark, data_dir, new_scratch_path(spark, "convert"))[
        "conversion_report"
    ]


def union_mixed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union typed and text files into one panel."""
    return panel.build_mixed_panel(
        read_table(spark, data_dir, "candles"),
        read_table(spark, data_dir, "candle_text"),
    )


def extract_requested_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived candles matching the requested symbols, intervals and date ranges."""
    requests = read_table(spark, data_dir, "fetch_requests")
    return panel.select_requested_candles(
        read_table(spark, data_dir, "candles"), requests
    )


def sort_market_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all 30-minute closes, sorted and numbered by symbol and time."""
    return archive.sort_panel(spark, data_dir, new_scratch_path(spark, "sort"))[
        "sorted_panel"
    ]


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the latest version of each 30-minute candle, if valid, into four-hour, daily and weekly bars."""
    return archive.resample(spark, data_dir, new_scratch_path(spark, "resample"))[
        "bars"
    ]


def candle_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every revision made to a candle by a later download."""
    return versions.find_revisions(read_panel(spark, data_dir, interval=None))


def approx_distinct_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duplication by comparing row counts with approximate distinct candle counts per fetch month."""
    return versions.approx_distinct_candles(read_panel(spark, data_dir, interval=None))
