"""Jobs that process download requests into validated candle series."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions.faults import first_reason
from wickwork.functions.times import interval_micros
from wickwork.operators import downloads
from wickwork.operators.gaps import find_gaps, gap_warnings
from wickwork.operators.joins import filter_by_keys, lookup_join
from wickwork.operators.ordering import latest_rows
from wickwork.schemas import PAGE_FIELDS, SERIES_KEY
from wickwork.session import run_concurrently
from wickwork.sources.endpoint import PAGE_ROWS, Endpoint, fetch_slices
from wickwork.sources.pages import (
    get_invalid_pages,
    decode_candles,
    cast_fields_for_validation,
    explode_page_rows,
    parse_page_log,
    parse_pages,
)
from wickwork.sources.scratch import pin
from wickwork.sources.series_files import write_series
from wickwork.sources.table_set import TableSet
from wickwork.sources.tables import write_table, write_tables

REQUEST_COLUMNS = ("request_id", *SERIES_KEY)
SLICES_PER_WAVE = 20_000


def series_folder(output: str) -> str:
    """Return the directory of downloaded series under ``output``, which other jobs can use as a source."""
    return f"{output}/series"


def _validate_and_save(
    progress: DataFrame, pages: DataFrame, output: str
) -> dict[str, DataFrame]:
    """Validate each request's candles and write those of the latest successful request per series."""
    candles = pin(
        explode_page_rows(pages, REQUEST_COLUMNS)
        .withColumns(cast_fields_for_validation())
        .select(*REQUEST_COLUMNS, *PAGE_FIELDS)
    )
    gaps = pin(find_gaps(candles, REQUEST_COLUMNS))
    report = write_table(
        downloads.download_report(progress, candles, gaps), output, "download_report"
    )
    successful = report.filter("status = 'ok'")

    def write_latest_series() -> None:
        latest_requests = successful.groupBy(*SERIES_KEY).agg(
            F.max("request_id").alias("request_id")
        )
        num_trades = F.col("num_trades").try_cast(PAGE_FIELDS["num_trades"])
        latest_candles = filter_by_keys(
            candles, latest_requests, "request_id"
        ).withColumn("num_trades", num_trades)
        write_series(
            latest_candles.withColumnRenamed("request_id", "file_id"),
            series_folder(output),
        )

    def write_gap_warnings() -> DataFrame:
        return write_table(
            gap_warnings(filter_by_keys(gaps, successful, "request_id"), "symbol"),
            output,
            "gap_warnings",
        )

    return {
        "download_report": report,
        "gap_warnings": run_concurrently(
            progress.sparkSession, write_gap_warnings, write_latest_series
        )[0],
    }


def download(
    requests: DataFrame, pages: DataFrame, output: str
) -> dict[str, DataFrame]:
    """Replay each request's pagination from the page log, validate its candles and write the valid series.

    A failed request writes no candles and does not block other requests. Gaps are reported but never filled.
    """
    windows = downloads.build_download_windows(requests)
    responses = pin(downloads.get_latest_responses(pages).drop("payload"))
    visited_pages = pin(downloads.follow_pagination(windows, responses))
    accepted_pages = responses.join(
        visited_pages.filter("outcome = 'kept'"), downloads.CURSOR_KEY
    )
    return _validate_and_save(
        downloads.summarise_download_progress(windows, visited_pages),
        accepted_pages,
        output,
    )


def plan_resumption(
    requests: DataFrame, pages: DataFrame, output: str
) -> dict[str, DataFrame]:
    """Compute each download's resume point and write the incomplete requests to ``work_list``."""
    windows = downloads.build_download_windows(requests)
    visited_pages = downloads.follow_pagination(
        windows, downloads.get_latest_responses(pages)
    )
    resume_points = pin(
        downloads.resume_points(
            downloads.summarise_download_progress(windows, visited_pages)
        )
    )
    incomplete_requests = requests.join(
        resume_points.filter("state != 'complete'"), "request_id"
    )
    return {
        "resume_points": resume_points,
        "work_list": write_table(incomplete_requests, output, "work_list"),
    }


def decode_page_log(pages: DataFrame, output: str) -> dict[str, DataFrame]:
    """Write the candles decoded from valid pages, and quarantine invalid pages with a reason."""
    parsed = pin(parse_page_log(pages))
    return write_tables(
        output,
        decoded_candles=decode_candles(parsed),
        quarantined_pages=get_invalid_pages(parsed),
    )


def _fetch_missing(
    slices: DataFrame, endpoint: Endpoint, fetch_log: TableSet, slices_per_wave: int
) -> None:
    """Fetch incomplete slices in batches, committing the fetch log after each batch.

    A slice is complete only if it was fetched successfully once its time range had ended; an earlier response
    may be missing candles.
    """
    if "slices" in fetch_log:
        completed = fetch_log.read("slices").filter(
            F.isnull("failure") & (F.col("fetched_ms") >= F.col("until_ms"))
        )
        slices = slices.join(completed, downloads.SLICE_KEY, "left_anti")
    slices = pin(slices)
    failure_checks = {
        "http": F.col("reason") == "http",
        "payload": F.isnotnull("reason"),
        "stuck": F.col("stuck"),
    }
    audit_columns = {
        "failure": first_reason(failure_checks),
        "fetched_ms": F.unix_millis(F.current_timestamp()),
    }
    num_batches = max(math.ceil(slices.count() / slices_per_wave), 1)
    for batch_index in range(num_batches):
        batch = slices.filter(
            F.pmod(F.xxhash64(*downloads.SLICE_KEY), F.lit(num_batches)) == batch_index
        )
        responses = parse_pages(fetch_slices(batch, endpoint))
        fetch_log.append(
            "slices",
            responses.withColumns(
                {**audit_columns, "attempt": F.lit(fetch_log.edition)}
            ),
        )
        fetch_log.publish()


def _get_latest_slice_responses(responses: DataFrame, slices: DataFrame) -> DataFrame:
    """Return the latest logged response for each requested slice.

    Slices that were refetched or are no longer requested are identified from the key columns alone, so only
    their pages need to be filtered and deduplicated.
    """
    join_key = downloads.SLICE_KEY
    extra_keys = pin(
        responses.select(*join_key)
        .exceptAll(slices.select(*join_key).distinct())
        .distinct()
    )
    refetched = filter_by_keys(responses, extra_keys, *join_key).join(
        slices, join_key, "left_semi"
    )
    latest = latest_rows(refetched, join_key, ["attempt"], ["failure", "rows"])
    return lookup_join(
        responses.select(*latest.columns), extra_keys, join_key, "left_anti"
    ).unionByName(latest)


def backfill(
    requests: DataFrame,
    endpoint: Endpoint,
    output: str,
    slices_per_wave: int = SLICES_PER_WAVE,
) -> dict[str, DataFrame]:
    """Download the requested candles from a live endpoint in parallel, validate them and write the valid series.

    Every response is logged under ``output``, so a rerun after an interruption or failed requests fetches only
    incomplete slices. Requests for unsupported intervals are never sent to the endpoint.
    """
    windows = downloads.build_download_windows(requests)
    slices = downloads.split_into_page_slices(windows, PAGE_ROWS)
    fetch_log = TableSet(requests.sparkSession, f"{output}/fetch_log")
    _fetch_missing(slices, endpoint, fetch_log, slices_per_wave)

    responses = _get_latest_slice_responses(fetch_log.read("slices"), slices)
    failed_responses = responses.filter(F.isnotnull("failure"))
    failures = failed_responses.groupBy("request_id").agg(
        F.min_by("failure", "from_ms").alias("failure")
    )
    interval_error = F.when(interval_micros(F.col("bar_interval")).isNull(), "interval")
    progress = windows.join(failures, "request_id", "left").withColumn(
        "failure", F.coalesce(interval_error, "failure")
    )
    return _validate_and_save(progress, responses.filter(F.isnull("failure")), output)
