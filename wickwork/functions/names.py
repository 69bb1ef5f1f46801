"""Helpers for parsing symbols and candle file names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTE_LENGTH = 4


def normalize_symbol(symbol: Column | str) -> Column:
    """Trim and uppercase a user-supplied symbol to match the form used in analyses."""
    return F.upper(F.trim(symbol))


def split_symbol(
    symbol: Column, quote_assets: Sequence[str] = ()
) -> tuple[Column, Column]:
    """Split a trading pair into its base and quote assets.

    The quote asset is the longest matching suffix in ``quote_assets``, falling back to the last four characters.
    """
    matches = [
        F.when(symbol.endswith(asset), asset)
        for asset in sorted(quote_assets, key=len, reverse=True)
    ]
    quote_asset = F.coalesce(*matches, F.right(symbol, F.lit(QUOTE_LENGTH)))
    return F.left(symbol, F.length(symbol) - F.length(quote_asset)), quote_asset


def file_suffix(interval: str) -> str:
    """Return the file name suffix for a candle interval."""
    return f"_{interval}.parquet"


def interval_in_name(file_name: Column) -> Column:
    """Extract the candle interval from a file name: the part of the stem after the last underscore."""
    return F.substring_index(F.regexp_replace(file_name, r"\.[^.]*\z", ""), "_", -1)
