"""Data quality checks on candles and the warehouse, run before downstream processing."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.functions.names import file_suffix
from wickwork.operators import audits, quality
from wickwork.operators.gaps import find_gaps, gap_warnings, unsupported_series
from wickwork.operators.panel import build_market_panel
from wickwork.schemas import BASE_INTERVAL, PAGE_FIELDS, SERIES_KEY
from wickwork.sources.candle_files import open_candles
from wickwork.sources.scratch import pin
from wickwork.sources.tables import write_table, write_tables
from wickwork.sources.warehouse import read_star_tables

log = logging.getLogger(__name__)


def _read_typed_files(
    spark: SparkSession, source: str, interval: str | None, *required_columns: str
) -> tuple[DataFrame, DataFrame]:
    files, candles = open_candles(
        spark, source, interval, ("file_id", *required_columns)
    )
    if files is None:
        raise FileNotFoundError(f"{source} has no candle_files table")
    return files.filter("cell_type = 'typed'"), candles


def validate_files(
    spark: SparkSession,
    source: str,
    output: str,
    interval: str = BASE_INTERVAL,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Validate every file for ``interval`` and write a report, gap warnings and an overall result.

    With ``strict``, a failed validation raises ``QualityError``, but only after all files have been checked.
    """
    files, candles = _read_typed_files(spark, source, interval)
    files = files.filter(F.col("file_name").endswith(file_suffix(interval)))
    if files.isEmpty():
        raise FileNotFoundError(
            f"No file name in {source} ends in {file_suffix(interval)}"
        )
    report = write_table(
        quality.file_report(files, candles, interval), output, "file_report"
    )
    output_tables = write_tables(
        output,
        gap_warnings=gap_warnings(
            report.select("file_id", "file_name", F.inline("gaps")), "file_name"
        ),
        verdict=report.agg(
            F.count("*").alias("files"),
            F.count_if(~F.col("passed")).alias("failed_files"),
            F.sum(F.size("gaps")).alias("gaps"),
            F.bool_and("passed").alias("passed"),
        ),
    )
    result = output_tables["verdict"].first()
    summary = f"{result.failed_files} of {result.files} files failed the audit; {result.gaps} gaps were found"
    if strict and not result.passed:
        raise quality.QualityError(summary)
    log.info(summary)
    return {"file_report": report, **output_tables}


def gate_files(
    spark: SparkSession, source: str, profile: str | None = None
) -> dict[str, DataFrame]:
    """Evaluate every typed file against all three rule profiles, raising if any file fails ``profile``."""
    gate_results = quality.evaluate_quality_gates(
        *_read_typed_files(spark, source, None, "close_time")
    )
    if profile is not None:
        gate_results = pin(gate_results)
        quality.enforce_quality_gate(gate_results, profile)
    return {"verdicts": gate_results}


def review_market(
    spark: SparkSession, source: str, output: str, interval: str = BASE_INTERVAL
) -> dict[str, DataFrame]:
    """Write coverage, violation counts and gaps per symbol across all files, without dropping invalid rows."""
    candles = open_candles(spark, source, interval, needed=list(PAGE_FIELDS)).candles
    filtered_candles = candles.filter(
        (F.col("bar_interval") == interval) & F.isnotnull("symbol")
    )
    panel = filtered_candles.withColumn("symbol", F.upper("symbol"))
    output_tables = write_tables(
        output,
        quality=quality.build_symbol_report(panel),
        gaps=find_gaps(panel, ["symbol"], interval),
    )
    coverage = write_table(
        output_tables["quality"].select("symbol", *quality.COVERAGE_COLUMNS),
        output,
        "coverage",
    )
    gap_aggs = {"gap_count": F.count("*"), "missing_candles": F.sum("missing_candles")}
    gap_totals = (
        output_tables["gaps"]
        .groupBy("symbol")
        .agg(*[expr.alias(name) for name, expr in gap_aggs.items()])
    )
    review = (
        output_tables["quality"]
        .join(gap_totals, "symbol", "left")
        .fillna(0, list(gap_aggs))
    )
    return {"review": review, "coverage": coverage, **output_tables}


def report_gaps(spark: SparkSession, source: str, output: str) -> dict[str, DataFrame]:
    """Write the gaps in each series based on its own interval, and list series with unsupported intervals."""
    panel = build_market_panel(
        open_candles(spark, source, needed=()).candles, interval=None
    )
    return write_tables(
        output,
        series_gaps=find_gaps(panel, SERIES_KEY),
        unsupported_series=unsupported_series(panel),
    )


def quarantine_rows(
    spark: SparkSession, source: str, output: str
) -> dict[str, DataFrame]:
    """Write valid and invalid rows to separate tables. Invalid rows keep all columns and list every failure reason."""
    valid_candles, invalid_candles = quality.split_valid_invalid(
        open_candles(spark, source, needed=()).candles
    )
    return write_tables(
        output, sound_candles=valid_candles, quarantined_candles=invalid_candles
    )


def audit_warehouse(
    spark: SparkSession, warehouse: str, output: str
) -> dict[str, DataFrame]:
    """Write violations of the star schema's unique key, not-null, length and foreign key constraints."""
    tables = read_star_tables(spark, warehouse)
    return write_tables(
        output,
        violations=audits.count_constraint_violations(tables),
        orphans=audits.find_orphan_keys(tables),
    )
