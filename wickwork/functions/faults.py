"""Row-level data quality checks for candles. All checks treat NaN as a missing value."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickwork.schemas import (
    FACT_MEASURES,
    MEASURES,
    PAGE_FIELDS,
    PRICE_TYPE,
    PRICES,
    VOLUME_TYPE,
)

# Smallest magnitude that overflows each warehouse type after rounding.
TYPE_LIMITS = {PRICE_TYPE: 1e12, VOLUME_TYPE: 1e16, "int": 2.0**31 - 0.5}


def cell(column_name: str) -> Column:
    """Return a candle column with NaN replaced by null, since Spark sorts NaN above every number."""
    return (
        F.nanvl(column_name, F.lit(None))
        if PAGE_FIELDS.get(column_name) == "double"
        else F.col(column_name)
    )


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the true conditions in each row. Conditions must not be null."""
    return reduce(
        operator.add, (condition.cast("int") for condition in conditions), F.lit(0)
    )


def count_missing(column_names: Iterable[str]) -> Column:
    """Count missing values across the given columns in each row."""
    return count_true(cell(name).isNull() for name in column_names)


def has_missing_key() -> Column:
    """Check whether the symbol or open time is null."""
    return F.isnull("symbol") | F.isnull("open_time")


def has_negative_measure() -> Column:
    """Check whether any measure is negative."""
    return F.least(*MEASURES, F.lit(0.0)) < 0


def has_inverted_prices() -> Column:
    """Check whether any price is above the high or below the low, ignoring missing prices."""
    prices = {name: cell(name) for name in PRICES}
    is_inverted = (prices["high"] < F.greatest(*prices.values())) | (
        prices["low"] > F.least(*prices.values())
    )
    return F.coalesce(is_inverted, F.lit(False))


def overflows_warehouse() -> Column:
    """Check whether any measure is too large for its warehouse type, including positive infinity."""
    overflow_checks = [
        cell(name) >= TYPE_LIMITS[data_type]
        for name, data_type in FACT_MEASURES.items()
    ]
    return F.coalesce(reduce(operator.or_, overflow_checks), F.lit(False))


def has_valid_measures() -> Column:
    """Check that all measures are non-null, finite and non-negative, and that OHLC prices are consistent."""
    range_checks = [
        (F.col(name) >= 0) & (F.col(name) < float("inf")) for name in MEASURES
    ]
    return (
        F.coalesce(reduce(operator.and_, range_checks), F.lit(False))
        & ~has_inverted_prices()
    )


def all_reasons(rules: Mapping[str, Column]) -> Column:
    """Return the names of all matching rules as an array, in rule order."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in rules.items()])
    )


def first_reason(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first matching rule, or null if none match."""
    return F.coalesce(*[F.when(condition, name) for name, condition in rules.items()])
