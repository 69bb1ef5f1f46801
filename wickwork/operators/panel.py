"""Filtering, combining and sorting candles."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions.faults import has_missing_key
from wickwork.functions.names import normalize_symbol, file_suffix, interval_in_name
from wickwork.functions.numbers import finite_or_null
from wickwork.functions.slots import MASK_SLOTS, mask_between, mask_bit, mask_origin
from wickwork.operators.joins import lookup_join
from wickwork.operators.ordering import number_rows
from wickwork.operators.text import parse_cells
from wickwork.schemas import BASE_INTERVAL, CANDLE_KEY, MEASURES, SERIES_KEY
from wickwork.sources.scratch import pin


def build_market_panel(
    candles: DataFrame, interval: str | None = BASE_INTERVAL
) -> DataFrame:
    """Drop candles missing a symbol or open time, upper-case symbols, and filter to ``interval`` unless it is None."""
    if interval is not None:
        candles = candles.filter(F.col("bar_interval") == interval)
    return candles.filter(~has_missing_key()).withColumn("symbol", F.upper("symbol"))


def select_symbols(rows: DataFrame, symbols: Sequence[str] | None) -> DataFrame:
    """Filter to the given symbols after normalizing them. Return all rows if ``symbols`` is None."""
    if symbols is None:
        return rows
    return rows.filter(
        F.upper("symbol").isin([normalize_symbol(F.lit(symbol)) for symbol in symbols])
    )


def select_dates(
    candles: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Filter to candles that open between ``start`` (inclusive) and ``end`` (exclusive)."""
    if start is not None:
        candles = candles.filter(
            F.col("open_time") >= F.lit(start.isoformat()).cast("timestamp_ntz")
        )
    if end is not None:
        candles = candles.filter(
            F.col("open_time") < F.lit(end.isoformat()).cast("timestamp_ntz")
        )
    return candles


def _build_requested_day_masks(
    requests: DataFrame, first_day: int | None, last_day: int | None
) -> DataFrame:
    """Encode each series' requested days, clipped to the given bounds, as bitmasks of epoch days."""
    start_day = F.greatest(F.unix_date("start_date"), F.lit(first_day or 0))
    end_day = F.least(F.unix_date("end_date") - 1, F.lit(last_day or 0))
    origin = F.col("origin")
    return (
        requests.filter(start_day <= end_day)
        .withColumn(
            "origin",
            F.explode(
                F.sequence(mask_origin(start_day, 1), end_day, F.lit(MASK_SLOTS))
            ),
        )
        .groupBy(normalize_symbol("symbol").alias("symbol"), "bar_interval", origin)
        .agg(F.bit_or(mask_between(start_day - origin, end_day - origin)).alias("days"))
    )


def select_requested_candles(candles: DataFrame, requests: DataFrame) -> DataFrame:
    """Return candles covered by any request. Each is checked against one bitmask, even if requests overlap."""
    panel = build_market_panel(candles, interval=None).select(
        "row_id", *CANDLE_KEY, *MEASURES
    )
    day = F.unix_date(F.col("open_time").cast("date"))
    day_masks = pin(
        _build_requested_day_masks(
            requests, *candles.agg(F.min(day), F.max(day)).first()
        )
    )
    return (
        lookup_join(
            panel.withColumn("origin", mask_origin(day, 1)),
            day_masks,
            [*SERIES_KEY, "origin"],
        )
        .filter(F.col("days").bitwiseAND(mask_bit(day, 1)) != 0)
        .select(*panel.columns)
    )


def with_file_lineage(
    rows: DataFrame, files: DataFrame, interval: str = BASE_INTERVAL
) -> DataFrame:
    """Add each row's source file, the interval in the file name, and whether a scan for ``interval`` includes it."""
    file_name = F.col("file_name")
    file_metadata = files.select(
        "file_id",
        "folder",
        "file_name",
        interval_in_name(file_name).alias("name_interval"),
        file_name.endswith(file_suffix(interval)).alias("is_scanned"),
    )
    enriched = lookup_join(rows, file_metadata, ["file_id"], "left").fillna(
        {"is_scanned": False}
    )
    return enriched.select(*rows.columns, *file_metadata.columns[1:])


def union_cell_types(typed_rows: DataFrame, text_rows: DataFrame) -> DataFrame:
    """Union typed and text rows by column name, tagging each with its ``cell_type``."""
    return typed_rows.withColumn("cell_type", F.lit("typed")).unionByName(
        text_rows.withColumn("cell_type", F.lit("text")), allowMissingColumns=True
    )


def build_mixed_panel(candles: DataFrame, text_rows: DataFrame) -> DataFrame:
    """Combine typed and text files into one panel in which every measure is a finite double or null."""
    typed_rows = candles.withColumns(
        {name: finite_or_null(F.col(name).cast("double")) for name in MEASURES}
    )
    return (
        union_cell_types(typed_rows, parse_cells(text_rows))
        .withColumn("symbol", F.upper("symbol"))
        .select("cell_type", "row_id", "file_id", *CANDLE_KEY, "close_time", *MEASURES)
    )


def sorted_panel(candles: DataFrame) -> DataFrame:
    """Sort candles by upper-cased symbol, open time and arrival order, nulls last, and add their ``position``."""
    order = [F.asc_nulls_last("symbol"), F.asc_nulls_last("open_time"), F.asc("row_id")]
    return number_rows(
        candles.withColumn("symbol", F.upper("symbol")), order, "position"
    )
