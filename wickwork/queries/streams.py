"""Queries that replay a stored table through a streaming job, with stops and restarts, and read its output."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.operators.facts import with_symbols
from wickwork.queries.warehouse import DAILY_FIGURES, MERGED_TABLES, copy_warehouse
from wickwork.schemas import FACT_KEY, MEASURES
from wickwork.sources.scratch import new_scratch_path
from wickwork.sources.table_set import TableSet
from wickwork.sources.warehouse import Warehouse
from wickwork.streaming import bars, monitors, pages, warehouse
from wickwork.streaming.runner import StreamingJob, replay


def _replay_candles(spark: SparkSession, data_dir: str, job: StreamingJob) -> TableSet:
    return replay(
        spark, data_dir, "candles", "fetched_at", job, new_scratch_path(spark, "stream")
    )


def stream_decode_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid page once on arrival and return the decoded candles."""
    tables = replay(
        spark,
        data_dir,
        "kline_pages",
        "fetched_at",
        pages.decode_pages,
        new_scratch_path(spark, "stream"),
    )
    return tables.read("decoded_candles").drop("ignore_field")


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each valid file into a new warehouse on arrival and return the daily facts."""
    location = Warehouse.create(spark, new_scratch_path(spark, "warehouse")).location
    tables = replay(
        spark, data_dir, "candles", "file_id", warehouse.load_files, location
    )
    daily_df = with_symbols(Warehouse(tables).daily_bars(), tables.read("dim_symbol"))
    return daily_df.select("symbol", "date_id", *DAILY_FIGURES)


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged changes as a stream and return every fact with the ID of its last applied change."""
    location = copy_warehouse(spark, data_dir, MERGED_TABLES).location
    tables = replay(
        spark, data_dir, "staged_facts", "staged_at", warehouse.apply_changes, location
    )
    return (
        Warehouse(tables).facts_with_sources().select(*FACT_KEY, *MEASURES, "change_id")
    )


def stream_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bars updated incrementally as candles arrive, with no cutoff for late data."""
    return _replay_candles(spark, data_dir, bars.keep_daily_bars).read("daily_bars")


def stream_sealed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finalised daily bars, each emitted once after a seven-day grace period for late candles."""
    return _replay_candles(spark, data_dir, bars.seal_days).read("sealed_bars")


def stream_current_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest close and 30-return volatility, updated as candles and corrections arrive."""
    tables = _replay_candles(spark, data_dir, bars.keep_current_volatility)
    return tables.read("current_volatility").drop("window_start")


def stream_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid and late rows per fetch date and bar interval."""
    return _replay_candles(spark, data_dir, monitors.count_faults).read(
        "quality_counters"
    )


def stream_gap_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps that remain after all candles, including late arrivals, have been processed."""
    return _replay_candles(spark, data_dir, monitors.watch_gaps).read("open_gaps")
