"""Weekday and season labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickwork.functions.numbers import integer_divide

# Weekdays are numbered 0 to 6. Seasons are numbered 1 to 4 and span three months each, starting in December.
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
SEASONS = ("Winter", "Spring", "Summer", "Fall")


def _label(labels: Sequence[str], index: Column) -> Column:
    return F.get(F.lit(list(labels)), index.cast("int"))


def weekday_name(weekday: Column) -> Column:
    """Return the full English name for a weekday number (Monday = 0)."""
    return _label(WEEKDAYS, weekday)


def season_id(month: Column) -> Column:
    """Return the season ID, from 1 (December-February) to 4 (September-November), or null for an invalid month."""
    return F.when(month.between(1, 12), integer_divide(month % 12, 3) + 1)


def season_name(month: Column) -> Column:
    """Return the season name for a month."""
    return _label(SEASONS, season_id(month) - 1)
