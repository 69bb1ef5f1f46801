"""Queries over download requests and the API page log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.operators.quality import COVERAGE_COLUMNS
from wickwork.plans import download, validation
from wickwork.sources.pages import summarize_page_outcomes, parse_page_log
from wickwork.sources.scratch import new_scratch_path
from wickwork.sources.tables import read_table


def download_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate through each request, write the valid series and return one status row per request."""
    requests, pages = (
        read_table(spark, data_dir, name) for name in ("fetch_requests", "kline_pages")
    )
    return download.download(requests, pages, new_scratch_path(spark, "download"))[
        "download_report"
    ]


def download_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each download's state and, if it is incomplete, the cursor to resume from."""
    requests, pages = (
        read_table(spark, data_dir, name) for name in ("fetch_requests", "kline_pages")
    )
    return download.plan_resumption(requests, pages, new_scratch_path(spark, "resume"))[
        "resume_points"
    ]


def decode_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid pages into typed candles and quarantine invalid pages."""
    pages = read_table(spark, data_dir, "kline_pages")
    return download.decode_page_log(pages, new_scratch_path(spark, "decode"))[
        "decoded_candles"
    ]


def endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count API responses and returned candles per day, HTTP status and outcome."""
    return summarize_page_outcomes(
        parse_page_log(read_table(spark, data_dir, "kline_pages"))
    )


def download_to_audit_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write successful downloads as candle files, then validate the 30-minute files in that directory."""
    requests, pages = (
        read_table(spark, data_dir, name) for name in ("fetch_requests", "kline_pages")
    )
    output = new_scratch_path(spark, "download")
    download.download(requests, pages, output)
    report = validation.validate_files(
        spark, download.series_folder(output), f"{output}/audit"
    )["file_report"]
    return report.select(
        "file_name",
        *COVERAGE_COLUMNS,
        F.size("gaps").cast("bigint").alias("gap_count"),
        "passed",
    )
