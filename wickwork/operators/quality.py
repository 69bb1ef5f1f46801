"""Data quality metrics and quality gates for files and symbols."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.faults import (
    all_reasons,
    cell,
    count_true,
    first_reason,
    has_inverted_prices,
    has_negative_measure,
    has_missing_key,
    count_missing,
    overflows_warehouse,
)
from wickwork.functions.names import normalize_symbol
from wickwork.functions.numbers import floor_to_multiple
from wickwork.functions.slots import (
    BASE_STEP_US,
    MASK_SLOTS,
    mask_bit,
    mask_origin,
    run_length,
)
from wickwork.functions.times import epoch_micros, from_epoch_micros, interval_to_micros
from wickwork.operators.gaps import gaps_between_spans
from wickwork.operators.joins import filter_by_keys
from wickwork.operators.panel import union_cell_types
from wickwork.operators.text import parse_cells
from wickwork.schemas import (
    BASE_INTERVAL,
    MEASURES,
    PAGE_FIELDS,
    REQUIRED_COLUMNS,
    SERIES_KEY,
    TEXT_LIMITS,
)
from wickwork.sources.scratch import pin

COVERAGE_COLUMNS = ("row_count", "first_open", "last_open")
VIOLATION_COLUMNS = (
    "duplicates",
    "missing_values",
    "numeric_parse_errors",
    "negative_rows",
    "invalid_ohlc_rows",
)
GATE_PROFILES = ("download", "audit", "load")


class QualityError(ValueError):
    """Raised when input fails data quality checks."""


def row_violation_counts() -> dict[str, Column]:
    """Return the per-row increment for each violation counter that does not depend on other rows."""
    missing_measures = count_missing(MEASURES)
    return {
        "missing_values": count_missing(["symbol", "open_time"]) + missing_measures,
        "numeric_parse_errors": missing_measures,
        "negative_rows": has_negative_measure().cast("int"),
        "invalid_ohlc_rows": has_inverted_prices().cast("int"),
    }


def _count_in_blocks(
    candles: DataFrame,
    group: Sequence[str],
    *extra_aggs: Column,
    step: int = BASE_STEP_US,
) -> DataFrame:
    """Aggregate ``row_count``, open-time ``duplicates``, the time ``mask`` and ``extra_aggs`` per group and block.

    Each open time belongs to one block, so duplicate counts are additive across blocks. Null times form
    their own block and are treated as equal.
    """
    open_us = F.col("at")
    mask = F.bit_or(mask_bit(open_us, step))
    duplicates = F.count("*") - F.greatest(F.bit_count(mask), F.lit(1))
    return (
        candles.withColumn("at", epoch_micros(F.col("open_time")))
        .groupBy(*group, mask_origin(open_us, step).alias("block"))
        .agg(
            F.count("*").alias("row_count"),
            duplicates.alias("duplicates"),
            mask.alias("mask"),
            *extra_aggs,
        )
    )


def _count_violations_by_block(
    candles: DataFrame,
    group: Sequence[str],
    counters: Mapping[str, Column],
    step: int = BASE_STEP_US,
) -> DataFrame:
    return _count_in_blocks(
        candles,
        list(dict.fromkeys([*group, "symbol"])),
        F.min("open_time").alias("first_open"),
        F.max("open_time").alias("last_open"),
        *[
            F.sum(increment.cast("int")).alias(name)
            for name, increment in counters.items()
        ],
        step=step,
    )


def _aggregate_block_counts(
    blocks: DataFrame, group: str, counters: Iterable[str]
) -> DataFrame:
    symbol = F.upper("symbol")
    return blocks.groupBy(group).agg(
        F.min("first_open").alias("first_open"),
        F.max("last_open").alias("last_open"),
        *[F.sum(name).alias(name) for name in ("row_count", "duplicates", *counters)],
        F.min(symbol).alias("least_symbol"),
        (~F.min(symbol).eqNullSafe(F.max(symbol))).alias("mixed_symbols"),
    )


def count_violations(
    candles: DataFrame,
    group: str,
    counters: Mapping[str, Column] | None = None,
    finer: Sequence[str] = (),
) -> DataFrame:
    """Compute coverage, the five violation counts and ``mixed_symbols`` per file or symbol in one scan.

    ``counters`` adds or overrides per-row expressions to sum. Duplicates are rows beyond the first per
    symbol, open time and any extra key columns in ``finer``, with nulls treated as equal.
    """
    counters = {**row_violation_counts(), **(counters or {})}
    return _aggregate_block_counts(
        _count_violations_by_block(candles, [group, *finer], counters), group, counters
    )


def _has_violations(counters: Sequence[str] = VIOLATION_COLUMNS) -> Column:
    return F.greatest(*counters) > 0


def missing_required_columns() -> Column:
    """Return a sorted array of the required columns that are not in a file's ``column_names``."""
    return F.array_except(F.lit(sorted(REQUIRED_COLUMNS)), "column_names")


def missing_columns(files: DataFrame) -> DataFrame:
    """Return files whose schema lacks required columns, with the missing names in ascending order."""
    return files.select(
        "file_id", "file_name", missing_required_columns().alias("missing")
    ).filter(F.size("missing") > 0)


def _build_spans_with_counts(
    blocks: DataFrame, counts: Sequence[str], step: int
) -> DataFrame:
    """Convert each file's blocks into contiguous spans with their ``counts``. At most one span starts per step.

    Each run of set bits in a mask is a span. A block's counts are assigned to its first slot, whether or
    not a run starts there.
    """
    slot = F.col("slot")
    length = F.col("length")
    stride = F.lit(step).cast("bigint")
    start = F.when(length.isNotNull(), F.col("block") + slot * stride)
    return (
        blocks.withColumn(
            "slot", F.explode(F.sequence(F.lit(0), F.lit(MASK_SLOTS - 1)))
        )
        .withColumn("length", run_length(F.col("mask"), slot))
        .filter((slot == 0) | length.isNotNull())
        .groupBy("file_id", floor_to_multiple(start, stride))
        .agg(
            F.min(start).alias("from_us"),
            F.max(start + (length - 1) * stride).alias("to_us"),
            *[F.sum(F.when(slot == 0, F.col(name))).alias(name) for name in counts],
        )
    )


def file_report(
    files: DataFrame, candles: DataFrame, interval: str = BASE_INTERVAL
) -> DataFrame:
    """Report coverage, violations, gaps and pass/fail status for each listed file. Gaps never fail a file.

    Only the listed files' candles are aggregated, and only once: gap detection reuses the open-time bitmasks built
    to count duplicates. A file's collected arrays are bounded by the steps in its time span, regardless of row count.
    """
    counts = ["row_count", *VIOLATION_COLUMNS]
    step = interval_to_micros(interval)
    blocks = _count_violations_by_block(
        filter_by_keys(candles, files, "file_id"),
        ["file_id"],
        row_violation_counts(),
        step,
    )
    totals = (
        _build_spans_with_counts(blocks, counts, step)
        .groupBy("file_id")
        .agg(
            F.sort_array(F.collect_list("from_us")).alias("starts"),
            F.sort_array(F.collect_list("to_us")).alias("ends"),
            *[F.sum(name).alias(name) for name in counts],
        )
    )
    return (
        files.join(totals, "file_id", "left")
        .fillna(0, counts)
        .select(
            "file_id",
            "file_name",
            "row_count",
            from_epoch_micros(F.array_min("starts")).alias("first_open"),
            from_epoch_micros(F.array_max("ends")).alias("last_open"),
            *VIOLATION_COLUMNS,
            F.coalesce(
                gaps_between_spans(F.col("starts"), F.col("ends"), step), F.array()
            ).alias("gaps"),
            (~_has_violations() & (F.size(missing_required_columns()) == 0)).alias(
                "passed"
            ),
        )
    )


def build_symbol_report(candles: DataFrame) -> DataFrame:
    """Report coverage and violations per symbol. A null in any downloaded field counts as a missing value."""
    counts = count_violations(
        candles, "symbol", {"missing_values": count_missing(PAGE_FIELDS)}
    )
    return counts.select("symbol", *COVERAGE_COLUMNS, *VIOLATION_COLUMNS)


def build_text_file_report(text_rows: DataFrame) -> DataFrame:
    """Report violations per text file. Missing values are counted before parsing and parse errors after it."""
    flagged = text_rows.withColumns(
        {
            "null_cells": count_true(map(F.isnull, REQUIRED_COLUMNS)),
            "has_time_text": F.isnotnull("open_time"),
        }
    )
    counters = {
        "missing_values": F.col("null_cells"),
        "time_parse_errors": F.col("has_time_text") & F.isnull("open_time"),
    }
    violation_columns = (*VIOLATION_COLUMNS, "time_parse_errors")
    counts = count_violations(parse_cells(flagged), "file_id", counters)
    return counts.select(
        "file_id",
        "row_count",
        *violation_columns,
        (~_has_violations(violation_columns)).alias("passed"),
    )


def evaluate_quality_gates(files: DataFrame, candles: DataFrame) -> DataFrame:
    """Evaluate each listed file against the download, audit and load quality gates.

    A download is a single series, so it requires unique open times and non-null close times, but no symbol
    values. An audit accepts empty and mixed-symbol files. A load skips empty files and rejects mixed-symbol ones.
    """
    counts = count_violations(
        candles,
        "file_id",
        {"missing_times": count_missing(["open_time", "close_time"])},
    )
    duplicate_times = (
        _count_in_blocks(candles, ["file_id"])
        .groupBy("file_id")
        .agg(F.sum("duplicates").alias("repeated_times"))
    )
    file_metrics = (
        files.select("file_id")
        .join(counts, "file_id", "left")
        .join(duplicate_times, "file_id", "left")
    )
    is_empty = F.isnull("row_count")
    has_duplicate_times = F.col("repeated_times") > 0
    has_invalid_values = _has_violations(
        ["missing_times", "numeric_parse_errors", "negative_rows", "invalid_ohlc_rows"]
    )
    verdicts = {
        "download": F.when(is_empty | has_duplicate_times | has_invalid_values, "fail"),
        "audit": F.when(_has_violations(), "fail"),
        "load": F.when(is_empty, "skip").when(
            _has_violations() | F.col("mixed_symbols"), "fail"
        ),
    }
    return file_metrics.select(
        "file_id",
        *[
            verdicts[profile].otherwise("pass").alias(f"{profile}_verdict")
            for profile in GATE_PROFILES
        ],
    )


def enforce_quality_gate(verdicts: DataFrame, profile: str) -> None:
    """Raise :class:`QualityError` if any file fails the quality gate for ``profile``."""
    if profile not in GATE_PROFILES:
        raise ValueError(
            f"Choose a profile from {', '.join(GATE_PROFILES)}, not {profile!r}"
        )
    failed_files = verdicts.filter(F.col(f"{profile}_verdict") == "fail")
    failed_count, first_file_id = failed_files.agg(
        F.count("*"), F.min("file_id")
    ).first()
    if failed_count:
        raise QualityError(
            f"{failed_count} files fail the {profile} rules, first of all file {first_file_id}"
        )


def validate_files_for_load(candles: DataFrame) -> DataFrame:
    """Return each file's upper-cased ``symbol``, ``row_count`` and warehouse rejection ``reason``.

    The reason is null for a valid file. Rows from landed files also have ``nanos``, which extends the
    duplicate key, and a ``damaged`` flag, which marks the file as unreadable.
    """
    is_landed = "damaged" in candles.columns
    counters = {
        "overflows": overflows_warehouse(),
        "long_symbols": F.length(F.upper("symbol")) > TEXT_LIMITS["symbol"],
        "damaged_rows": F.col("damaged") if is_landed else F.lit(0),
    }
    reason = first_reason(
        {
            "unreadable": F.col("damaged_rows") > 0,
            "missing_value": F.col("missing_values") > 0,
            "mixed_symbols": F.col("mixed_symbols"),
            "symbol_too_long": F.col("long_symbols") > 0,
            "duplicate": F.col("duplicates") > 0,
            "negative": F.col("negative_rows") > 0,
            "overflow": F.col("overflows") > 0,
            "invalid_ohlc": F.col("invalid_ohlc_rows") > 0,
        }
    )
    counts = count_violations(
        candles, "file_id", counters, finer=["nanos"] if is_landed else []
    )
    return counts.select(
        "file_id",
        F.col("least_symbol").alias("symbol"),
        "row_count",
        reason.alias("reason"),
    )


def split_valid_invalid(candles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split candles into valid rows and invalid rows with all their failure ``reasons``. No rows are dropped."""
    rules = {
        "missing_key": has_missing_key(),
        "missing_measure": count_missing(MEASURES) > 0,
        "negative": has_negative_measure(),
        "invalid_ohlc": has_inverted_prices(),
    }
    is_invalid = first_reason(rules).isNotNull()
    return candles.filter(~is_invalid), candles.filter(is_invalid).withColumn(
        "reasons", all_reasons(rules)
    )


def duplicate_keys(candles: DataFrame) -> DataFrame:
    """Find duplicate keys within each file and flag those whose rows conflict on any measure.

    A first pass over the key columns finds the files with duplicates, so only their measures are shuffled.
    """
    key = ("file_id", "symbol", "open_time")
    affected_files = pin(
        _count_in_blocks(candles, key[:2])
        .filter("duplicates > 0")
        .select("file_id")
        .distinct()
    )
    rows = candles.select(
        *key,
        "row_id",
        F.struct(*[cell(name).alias(name) for name in MEASURES]).alias("values"),
    )
    return (
        filter_by_keys(rows, affected_files, "file_id")
        .groupBy(*key)
        .agg(
            (F.count("*") - 1).alias("duplicates"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            (F.min("values") < F.max("values")).alias("conflicting"),
        )
        .filter("duplicates > 0")
        .select(*key, "duplicates", "first_row_id", "last_row_id", "conflicting")
    )


def mixed_symbol_files(candles: DataFrame, text_rows: DataFrame) -> DataFrame:
    """Return typed and text files that do not contain exactly one upper-cased symbol, listing their symbols."""
    rows = union_cell_types(
        candles.select("file_id", "symbol"), text_rows.select("file_id", "symbol")
    )
    return (
        rows.groupBy("cell_type", "file_id", F.upper("symbol").alias("symbol"))
        .count()
        .groupBy("cell_type", "file_id")
        .agg(
            F.count("symbol").alias("symbol_count"),
            F.sort_array(F.collect_list("symbol")).alias("symbols"),
            F.sum("count").alias("row_count"),
        )
        .filter("symbol_count != 1")
    )


def empty_series(requests: DataFrame, candles: DataFrame) -> DataFrame:
    """Return the configured series that have no candles."""
    expected = requests.groupBy(
        normalize_symbol("symbol").alias("symbol"), "bar_interval"
    ).agg(
        F.count("*").alias("request_count"),
        F.min("start_date").alias("first_start"),
        F.max("end_date").alias("last_end"),
    )
    present = (
        candles.select(*SERIES_KEY).distinct().withColumn("symbol", F.upper("symbol"))
    )
    return expected.join(present, list(SERIES_KEY), "left_anti")
