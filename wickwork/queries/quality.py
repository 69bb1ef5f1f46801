"""Data quality and completeness queries for candle files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.operators import gaps, quality
from wickwork.plans import validation
from wickwork.queries.inputs import read_panel
from wickwork.schemas import BASE_INTERVAL
from wickwork.sources.scratch import new_scratch_path
from wickwork.sources.tables import read_table


def validate_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, time range, violation counts, gaps and validation result for each 30-minute file."""
    return validation.validate_files(
        spark, data_dir, new_scratch_path(spark, "validate")
    )["file_report"]


def market_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage, violation counts and gap totals per symbol across all 30-minute files."""
    return validation.review_market(spark, data_dir, new_scratch_path(spark, "review"))[
        "review"
    ]


def missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing required columns for each file with an incomplete schema."""
    return quality.missing_columns(read_table(spark, data_dir, "candle_files"))


def empty_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested series that have no candles in the archive."""
    requests = read_table(spark, data_dir, "fetch_requests")
    return quality.empty_series(requests, read_table(spark, data_dir, "candles"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate candle keys within each file, distinguishing exact duplicates from conflicting rows."""
    return quality.duplicate_keys(read_table(spark, data_dir, "candles"))


def text_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per text file, distinguishing missing values from unparsable ones."""
    return quality.build_text_file_report(read_table(spark, data_dir, "candle_text"))


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the archive into valid and invalid rows, and return the invalid rows with all failure reasons."""
    invalid_candles = validation.quarantine_rows(
        spark, data_dir, new_scratch_path(spark, "quarantine")
    )["quarantined_candles"]
    return invalid_candles.select("row_id", "file_id", "symbol", "open_time", "reasons")


def mixed_symbol_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that do not contain exactly one symbol."""
    text_rows = read_table(spark, data_dir, "candle_text")
    return quality.mixed_symbol_files(read_table(spark, data_dir, "candles"), text_rows)


def quality_gate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every typed file against the download, audit and load rule profiles."""
    return validation.gate_files(spark, data_dir)["verdicts"]


def load_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run load validation and return the 30-minute files that would be rejected, with reasons."""
    base_candles = read_table(spark, data_dir, "candles").filter(
        F.col("bar_interval") == BASE_INTERVAL
    )
    return (
        quality.validate_files_for_load(base_candles)
        .filter(F.isnotnull("reason"))
        .drop("symbol")
    )


def find_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each series based on its own interval. Intervals with no fixed length are reported separately."""
    return validation.report_gaps(spark, data_dir, new_scratch_path(spark, "gaps"))[
        "series_gaps"
    ]


def candle_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time between each candle and the previous one in its series."""
    return gaps.with_candle_spacing(read_panel(spark, data_dir, interval=None))


def shared_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical gaps across multiple symbols, which suggest an upstream outage."""
    return gaps.find_shared_outages(read_panel(spark, data_dir))


def monthly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and expected 30-minute candle counts per symbol and month."""
    return gaps.compute_monthly_completeness(read_panel(spark, data_dir))
