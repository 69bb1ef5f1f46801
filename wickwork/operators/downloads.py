"""Pagination tracking and result validation for download requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.faults import first_reason
from wickwork.functions.numbers import integer_divide
from wickwork.functions.times import (
    EARLIEST_MS,
    LATEST_MS,
    interval_micros,
    midnight_millis,
)
from wickwork.operators.joins import lookup_join, split_skewed_groups
from wickwork.operators.ordering import latest_rows
from wickwork.operators.quality import COVERAGE_COLUMNS, count_violations
from wickwork.schemas import SERIES_KEY
from wickwork.sources.pages import parse_pages
from wickwork.sources.scratch import pin

CURSOR_KEY = ["request_id", "cursor_ms"]
SLICE_KEY = ["request_id", *SERIES_KEY, "from_ms", "until_ms"]
PAGES_PER_TASK = 1000


def build_download_windows(requests: DataFrame) -> DataFrame:
    """Normalise request symbols to the format used in files and convert dates to epoch milliseconds."""
    return requests.select(
        "request_id",
        F.lower(F.trim("symbol")).alias("symbol"),
        "bar_interval",
        midnight_millis("start_date").alias("start_ms"),
        midnight_millis("end_date").alias("end_ms"),
    )


def get_latest_responses(pages: DataFrame) -> DataFrame:
    """Parse the latest response for each request and cursor. Earlier attempts are never parsed."""
    return parse_pages(
        latest_rows(pages, CURSOR_KEY, ["page_id"], ["http_status", "payload"])
    )


def _traverse_in_one_pass(links: DataFrame) -> DataFrame:
    """Find each request's reachable cursors by following its page links in a single sorted pass."""

    def extend_path(path: Column, link: Column) -> Column:
        is_next = F.element_at(path, -1) == link["cursor_ms"]
        return F.when(is_next, F.array_append(path, link["target"])).otherwise(path)

    sorted_links = F.sort_array(F.collect_list(F.struct("cursor_ms", "target")))
    paths = links.groupBy("request_id", "start_ms").agg(
        F.aggregate(sorted_links, F.array("start_ms"), extend_path).alias("path")
    )
    return paths.select("request_id", F.explode("path").alias("cursor_ms"))


def _traverse_by_pointer_doubling(links: DataFrame) -> DataFrame:
    """Find the reachable cursors of requests with too many pages for one task.

    Each iteration doubles both the hop length and the traversed part of each chain, so n pages take O(log n) joins.
    """
    reached = links.filter("cursor_ms = start_ms").select(*CURSOR_KEY)
    hops = links.filter(F.isnotnull("target")).select(*CURSOR_KEY, "target")
    while not hops.isEmpty():
        next_cursors = reached.join(hops, CURSOR_KEY).select(
            "request_id", F.col("target").alias("cursor_ms")
        )
        reached = pin(reached.unionByName(next_cursors))
        next_hops = hops.toDF("request_id", "target", "beyond")
        hops = pin(
            hops.join(next_hops, ["request_id", "target"]).select(
                *CURSOR_KEY, F.col("beyond").alias("target")
            )
        )
    return reached


def follow_pagination(windows: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the responses reachable from each request's start cursor, with their ``outcome``.

    A 'kept' response advances the cursor to ``next_ms``, just after its last row. Any other outcome stops the
    download: 'end' (no more data), 'stuck' (the cursor did not advance), or an 'http' or 'payload' failure.
    """
    last_open = F.try_element_at("rows", F.lit(-1))[0].try_cast("double")
    next_ms = (
        F.least(F.greatest(last_open, F.lit(EARLIEST_MS - 1)), F.lit(LATEST_MS)).cast(
            "bigint"
        )
        + 1
    )
    outcome = (
        F.when(F.col("reason") == "http", "http")
        .when(F.isnotnull("reason"), "payload")
        .when(F.size("rows") == 0, "end")
        .when(next_ms <= F.col("cursor_ms"), "stuck")
        .otherwise("kept")
    )
    summary_columns = {"outcome": outcome, "next_ms": next_ms, "size": F.size("rows")}
    summaries = responses.withColumns(summary_columns).select(
        *CURSOR_KEY, *summary_columns
    )
    in_window = (F.col("cursor_ms") >= F.col("start_ms")) & (
        F.col("cursor_ms") < F.col("end_ms")
    )
    candidates = pin(lookup_join(summaries, windows, ["request_id"]).filter(in_window))
    links = candidates.select(
        *CURSOR_KEY,
        "start_ms",
        F.when(F.col("outcome") == "kept", F.col("next_ms")).alias("target"),
    )
    regular_links, skewed_links = split_skewed_groups(
        links, ["request_id"], PAGES_PER_TASK
    )
    reached = _traverse_in_one_pass(regular_links)
    if skewed_links is not None:
        reached = reached.unionByName(_traverse_by_pointer_doubling(skewed_links))
    return candidates.join(reached, CURSOR_KEY, "left_semi")


def summarise_download_progress(
    windows: DataFrame, visited_pages: DataFrame
) -> DataFrame:
    """Return each request's kept page and row counts, last ``cursor_ms`` and ``failure`` (null if complete)."""
    is_kept = F.col("outcome") == "kept"
    request_stats = visited_pages.groupBy("request_id").agg(
        F.count_if(is_kept).alias("pages_kept"),
        F.sum(F.when(is_kept, F.col("size"))).alias("rows_kept"),
        F.max(F.when(is_kept, F.col("next_ms"))).alias("reached_ms"),
        F.max(F.when(~is_kept, F.col("outcome"))).alias("ending"),
    )
    cursor = F.coalesce("reached_ms", "start_ms")
    is_incomplete = (cursor < F.col("end_ms")) & ~F.col("ending").eqNullSafe("end")
    return (
        windows.join(request_stats, "request_id", "left")
        .fillna(0, ["pages_kept", "rows_kept"])
        .select(
            "request_id",
            *SERIES_KEY,
            "pages_kept",
            "rows_kept",
            cursor.alias("cursor_ms"),
            F.when(is_incomplete, F.coalesce("ending", F.lit("stopped"))).alias(
                "failure"
            ),
        )
    )


def resume_points(progress: DataFrame) -> DataFrame:
    """Return each request's resume cursor and state: 'complete', 'pending' (awaiting a response) or 'retry'."""
    failure = F.col("failure")
    state = (
        F.when(failure.isNull(), "complete")
        .when(failure == "stopped", "pending")
        .otherwise("retry")
    )
    resume_cursor = F.when(failure.isNotNull(), F.col("cursor_ms"))
    return progress.select(
        "request_id",
        state.alias("state"),
        resume_cursor.alias("resume_cursor_ms"),
        "pages_kept",
        "rows_kept",
    )


def download_report(
    progress: DataFrame, candles: DataFrame, gaps: DataFrame
) -> DataFrame:
    """Report each request's ``status``: its first failure, or 'ok' with its candles' coverage and gap count."""
    validation_error = first_reason(
        {
            "empty": F.isnull("row_count"),
            "payload": F.col("missing_values") > 0,
            "duplicate": F.col("duplicates") > 0,
            "ohlc": F.col("invalid_ohlc_rows") > 0,
            "negative": F.col("negative_rows") > 0,
            "interval": interval_micros(F.col("bar_interval")).isNull(),
        }
    )
    gap_counts = gaps.groupBy("request_id").agg(F.count("*").alias("gap_count"))
    validated = (
        progress.join(count_violations(candles, "request_id"), "request_id", "left")
        .join(gap_counts, "request_id", "left")
        .fillna({"gap_count": 0})
        .withColumn("status", F.coalesce("failure", validation_error, F.lit("ok")))
    )
    metrics = [
        F.when(F.col("status") == "ok", F.col(name)).alias(name)
        for name in (*COVERAGE_COLUMNS, "gap_count")
    ]
    return validated.select("request_id", *SERIES_KEY, "status", *metrics)


def split_into_page_slices(windows: DataFrame, page_size: int) -> DataFrame:
    """Split requests into half-open time slices of one full page each, which can be fetched in any order."""
    step_ms = integer_divide(interval_micros(F.col("bar_interval")), 1000)
    slice_ms = F.least(
        F.try_multiply("step_ms", F.lit(page_size)), F.col("end_ms") - F.col("start_ms")
    )
    return (
        windows.withColumn("step_ms", step_ms)
        .filter(F.isnotnull("step_ms") & (F.col("start_ms") < F.col("end_ms")))
        .withColumn(
            "from_ms", F.explode(F.sequence("start_ms", F.col("end_ms") - 1, slice_ms))
        )
        .withColumn("until_ms", F.least(F.col("from_ms") + slice_ms, "end_ms"))
        .select(*SLICE_KEY, "step_ms")
    )
