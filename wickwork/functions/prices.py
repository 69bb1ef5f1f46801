"""Returns, ranges and average prices. Division by zero gives null, never infinity."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickwork.functions.numbers import finite_or_null
from wickwork.schemas import FACT_MEASURES, VOLUME_TYPE

# These markets trade on every day of the year.
DAYS_PER_YEAR = 365


def _relative_spread(upper: Column, lower: Column, base: Column) -> Column:
    return F.try_divide(
        upper.cast("double") - lower.cast("double"), base.cast("double")
    )


def simple_return(start_price: Column, end_price: Column) -> Column:
    """Compute the simple return: (end_price - start_price) / start_price."""
    return _relative_spread(end_price, start_price, start_price)


def intraday_return() -> Column:
    """Compute (close - open) / open for a bar."""
    return simple_return(F.col("open"), F.col("close"))


def daily_range() -> Column:
    """Compute (high - low) / open for a bar."""
    return _relative_spread(F.col("high"), F.col("low"), F.col("open"))


def bar_ratios() -> dict[str, Column]:
    """Return the intraday return and daily range expressions, keyed by report column name."""
    return {"intraday_return": intraday_return(), "daily_range": daily_range()}


def log_return(start_price: Column, end_price: Column) -> Column:
    """Compute ln(end_price / start_price), or null unless both are positive. Stays finite if the ratio overflows."""
    log_ratio = finite_or_null(F.log(F.try_divide(end_price, start_price)))
    return F.when(
        (start_price > 0) & (end_price > 0),
        F.coalesce(log_ratio, F.log(end_price) - F.log(start_price)),
    )


def annualize_volatility(
    daily_volatility: Column, days_per_year: int = DAYS_PER_YEAR
) -> Column:
    """Annualize a daily standard deviation."""
    return daily_volatility * math.sqrt(days_per_year)


def cast_to_warehouse_type(measure: str) -> Column:
    """Cast a measure to its warehouse type, rounding half up. Return null on overflow."""
    return F.col(measure).try_cast(FACT_MEASURES[measure])


def stored_sum(volume_column: str) -> Column:
    """Compute the exact sum of a volume column, or null if it overflows the warehouse type."""
    return F.try_sum(volume_column).try_cast(VOLUME_TYPE)


def stored_vwap() -> Column:
    """Compute a fact row's VWAP (quote volume / volume) to eight decimals, or null on zero volume or overflow.

    Spark rounds the result of decimal division, so the final cast could introduce a double-rounding error.
    Subtracting the remainder first truncates the quotient to nine decimals, so it is rounded only once.
    """
    quote_volume = F.col("quote_asset_volume")
    volume = F.col("volume")
    remainder = F.try_mod(quote_volume, volume * F.expr("0.000000001BD"))
    return F.try_divide(quote_volume - remainder, volume).try_cast(VOLUME_TYPE)
