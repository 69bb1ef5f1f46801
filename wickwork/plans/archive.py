"""Candle archive maintenance jobs: import, conversion, gap repair, compaction, sorting and resampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.functions.faults import has_missing_key
from wickwork.operators import bars, repairs
from wickwork.operators.gaps import find_gaps
from wickwork.operators.joins import filter_by_keys
from wickwork.operators.ordering import split_into_ranges, with_new_ids
from wickwork.operators.panel import build_market_panel, sorted_panel
from wickwork.operators.text import conversion_report, parse_cells
from wickwork.operators.versions import get_latest_versions
from wickwork.schemas import BASE_INTERVAL, SERIES_KEY
from wickwork.sources import folders
from wickwork.sources.candle_files import (
    conform_to_table_schema,
    list_matching_files,
    open_candles,
    open_files,
)
from wickwork.sources.file_listing import FILE_IDENTITY_COLUMNS, assign_new_file_ids
from wickwork.sources.scratch import pin
from wickwork.sources.series_files import write_series
from wickwork.sources.table_set import TableSet
from wickwork.sources.tables import read_table, table_path, write_table, write_tables


def _check_no_path_overlap(spark: SparkSession, source: str, output: str) -> None:
    if folders.is_within(spark, output, source) or folders.is_within(
        spark, source, table_path(output, "candles")
    ):
        raise ValueError(
            f"This job writes a candles table, so its output must lie outside {source}"
        )


def import_files(spark: SparkSession, source: str, output: str) -> dict[str, DataFrame]:
    """Import files from a landing folder into archive tables, which are much faster for downstream jobs to read.

    On subsequent imports to the same output, existing files keep their IDs and new files get higher IDs.
    """
    _check_no_path_overlap(spark, source, output)
    listing = list_matching_files(spark, source, None)
    registry = TableSet(spark, f"{output}/origins")
    registry.declare("files", {"file_id": "bigint", **FILE_IDENTITY_COLUMNS})
    registry.append(
        "files",
        assign_new_file_ids(listing, registry.read("files")).select(
            "file_id", *FILE_IDENTITY_COLUMNS
        ),
        compact=True,
    )
    registry.publish()
    landed = open_files(
        listing.join(registry.read("files"), list(FILE_IDENTITY_COLUMNS))
    )
    tables = dict(zip(("candle_files", "candles", "candle_text"), landed))
    return write_tables(
        output,
        **{name: conform_to_table_schema(df, name) for name, df in tables.items()},
    )


def convert_text(spark: SparkSession, source: str, output: str) -> dict[str, DataFrame]:
    """Convert text files to typed rows. A file with any unparseable value is rejected entirely."""
    raw_candles = read_table(spark, source, "candle_text")
    report = write_table(conversion_report(raw_candles), output, "conversion_report")
    convertible = filter_by_keys(raw_candles, report.filter("converted"), "file_id")
    converted = write_table(parse_cells(convertible), output, "converted_candles")
    return {"conversion_report": report, "converted_candles": converted}


def publish_series(candles: DataFrame, output_dir: str, writes: int = 1) -> None:
    """Publish candle files, each overwriting only the previous file of the same series.

    ``writes`` splits a large backlog into batches in file ID order, each visible as soon as it completes. A batch
    writes only the latest file per series, since earlier files would be overwritten immediately.
    """
    normalized = candles.filter(F.isnotnull("symbol")).withColumn(
        "symbol", F.lower("symbol")
    )
    for batch in split_into_ranges(normalized, "file_id", writes):
        latest_files = pin(
            batch.groupBy(*SERIES_KEY).agg(F.max("file_id").alias("file_id"))
        )
        write_series(
            filter_by_keys(batch, latest_files, *latest_files.columns), output_dir
        )


def _get_id_offset(max_id: int | None) -> int:
    """Return the offset for new IDs: ``max_id`` (0 if None), or the minimum bigint if there is a risk of overflow."""
    return (max_id or 0) if (max_id or 0) < 2**62 else -(2**63)


def repair_gaps(
    spark: SparkSession,
    source: str,
    offered: str,
    output: str,
    interval: str = BASE_INTERVAL,
) -> dict[str, DataFrame]:
    """Recover the archive's missing candles from the ``endpoint_candles`` table under the ``offered`` path.

    Valid candles are written as archive rows with new row IDs and one new file ID per symbol. Invalid candles
    are quarantined with a reason. The source archive is not modified, and a rerun overwrites the output.
    """
    candles = open_candles(
        spark, source, interval, needed=("row_id", "file_id")
    ).candles
    gaps = pin(find_gaps(build_market_panel(candles, interval), ["symbol"], interval))
    candidates = repairs.get_repair_candidates(
        read_table(spark, offered, "endpoint_candles"), interval
    )
    gap_candles = pin(repairs.select_candles_in_gaps(candidates, gaps))
    recovered = gap_candles.filter(F.isnull("reason"))

    max_fetched_at = F.max("fetched_at").cast("string")
    max_row_id, max_file_id, fetched_at = candles.agg(
        F.max("row_id"), F.max("file_id"), max_fetched_at
    ).first()
    files = with_new_ids(
        recovered.select("symbol").distinct(),
        ["symbol"],
        "file_id",
        _get_id_offset(max_file_id),
    )
    rows = with_new_ids(
        recovered.join(files, "symbol"),
        ["symbol", "open_time"],
        "row_id",
        _get_id_offset(max_row_id),
    )
    written = write_tables(
        output,
        recovered_candles=conform_to_table_schema(
            rows.withColumn("fetched_at", F.lit(fetched_at)), "candles"
        ),
        rejected_candles=gap_candles.filter(F.isnotnull("reason")),
        remaining_gaps=repairs.find_remaining_gaps(gaps, recovered, interval),
    )
    return {
        "repair_report": repairs.repair_report(
            gaps, gap_candles, written["remaining_gaps"]
        ),
        **written,
    }


def compact_archive(
    spark: SparkSession, source: str, output: str
) -> dict[str, DataFrame]:
    """Deduplicate candles to their latest version, and write rows with missing keys to a separate table.

    The output is a valid source for the risk and calendar reports. It has no file metadata, so it cannot be
    loaded into the warehouse.
    """
    _check_no_path_overlap(spark, source, output)
    candles = open_candles(spark, source).candles
    latest_versions = get_latest_versions(build_market_panel(candles, interval=None))
    return write_tables(
        output,
        candles=latest_versions.sortWithinPartitions(
            "bar_interval", "symbol", "open_time"
        ),
        keyless_candles=candles.filter(has_missing_key()),
    )


def sort_panel(
    spark: SparkSession, source: str, output: str, interval: str = BASE_INTERVAL
) -> dict[str, DataFrame]:
    """Write all close prices for one interval, sorted by symbol and time, with each row's position."""
    candles = open_candles(spark, source, interval).candles.filter(
        F.col("bar_interval") == interval
    )
    return write_tables(
        output,
        sorted_panel=sorted_panel(
            candles.select("symbol", "open_time", "row_id", "close")
        ),
    )


def resample(
    spark: SparkSession,
    source: str,
    output: str,
    sizes: Sequence[str] = ("4h", "1d", "1w"),
    interval: str = BASE_INTERVAL,
) -> dict[str, DataFrame]:
    """Resample the latest valid candles to longer intervals and write them partitioned by ``bar_interval``."""
    resampled = bars.resample(
        build_market_panel(open_candles(spark, source, interval).candles, interval),
        sizes,
    )
    return {
        "bars": write_table(resampled, output, "bars", partition_by=["bar_interval"])
    }
