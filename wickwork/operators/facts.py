"""Building, upserting and aggregating fact rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickwork.functions.calendar import season_id
from wickwork.functions.faults import count_true, first_reason
from wickwork.functions.prices import stored_sum
from wickwork.functions.times import datetime_key
from wickwork.operators.joins import lookup_join
from wickwork.operators.ordering import latest_rows, with_new_ids
from wickwork.schemas import (
    BASE_INTERVAL,
    DAILY_KEY,
    DAILY_VOLUMES,
    FACT_KEY,
    MEASURES,
    PRICES,
    TEXT_LIMITS,
)
from wickwork.sources.table_set import PARTITION


def with_symbols(facts: DataFrame, dim_symbol: DataFrame) -> DataFrame:
    """Add each fact's symbol, dropping facts with no match in ``dim_symbol``."""
    return lookup_join(facts, dim_symbol.select("symbol_id", "symbol"), ["symbol_id"])


def with_symbol_ids(df: DataFrame, dim_symbol: DataFrame) -> DataFrame:
    """Add each row's ``symbol_id``, using the lowest id if a symbol has several."""
    symbol_ids = dim_symbol.groupBy("symbol").agg(F.min("symbol_id").alias("symbol_id"))
    return lookup_join(df, symbol_ids, ["symbol"])


def with_fact_keys(candles: DataFrame, dim_symbol: DataFrame) -> DataFrame:
    """Add ``symbol_id`` from the upper-cased symbol and ``datetime_id`` from the millisecond-precision open time."""
    keyed = candles.withColumns(
        {"symbol": F.upper("symbol"), "datetime_id": datetime_key(F.col("open_time"))}
    )
    return with_symbol_ids(keyed, dim_symbol).filter(
        F.isnotnull("symbol_id") & F.isnotnull("datetime_id")
    )


def _assign_new_ids(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str], last_id: int
) -> DataFrame:
    """Assign a ``new_id`` to each key that has no id yet. Only keys are shuffled."""
    stored_keys = stored.dropna(subset=list(key)).select(
        *key, F.isnotnull(stored.columns[0]).alias("has_id")
    )
    all_keys = stored_keys.unionByName(
        incoming.select(*key, F.lit(False).alias("has_id"))
    )
    new_keys = (
        all_keys.groupBy(*key)
        .agg(F.max("has_id").alias("has_id"))
        .filter(~F.col("has_id"))
    )
    return with_new_ids(new_keys.select(*key), key, "new_id", last_id)


def upsert_rows(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    last_id: int,
    version: str | None = None,
    insert_only: Sequence[str] = (),
    *,
    partition: Column,
    order: Sequence[str],
) -> DataFrame:
    """Upsert rows into a table whose first column is its id. Nothing is deleted, and null keys never match.

    Incoming rows are deduplicated by key, keeping the greatest row by ``version`` and then by the other columns in
    order, with the minimum of each ``insert_only`` column. A stored row keeps its id and ``insert_only`` columns; the
    rest are updated if the incoming ``version`` is greater than its own. New rows get ids above ``last_id``.

    Values are shuffled and sorted once, by ``partition`` and the key columns in ``order``, so the result can be
    written partitioned by ``PARTITION`` without another shuffle or sort. They are cast to the stored types afterwards,
    because wide decimals are slow to shuffle; doubles round half up from their string representation.
    ``incoming`` is read more than once: materialise it with ``pin`` if it is expensive to compute.
    """
    id_column = stored.columns[0]
    types = dict(stored.dtypes)
    value_columns = sorted(
        (name for name in incoming.columns if name not in key),
        key=lambda name: name != version,
    )
    combined = stored.withColumn("is_stored", F.lit(True))
    for df in (
        incoming.select(*key, F.struct(*value_columns).alias("change")),
        _assign_new_ids(stored, incoming, key, last_id),
    ):
        combined = combined.unionByName(df, allowMissingColumns=True)

    is_stored = F.isnotnull("is_stored")
    tagged = combined.withColumns(
        {
            PARTITION: partition,
            "is_apart": is_stored & (count_true(map(F.isnull, key)) > 0),
        }
    )
    key_window = Window.partitionBy(PARTITION, *order, "is_apart").orderBy(
        F.desc("is_stored")
    )
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        name: F.max(name).over(full_window) for name in ("change", "new_id")
    }
    window_columns |= {
        f"least_{name}": F.min(f"change.{name}").over(full_window)
        for name in insert_only
        if name in value_columns
    }
    window_columns["turn"] = F.row_number().over(key_window)
    windowed = tagged.repartitionByRange(PARTITION, *order).withColumns(window_columns)
    should_apply = F.isnotnull("change")
    if version is not None:
        should_apply &= F.isnull(version) | (
            F.col(f"change.{version}") > F.col(version)
        )

    def merge_column(name: str) -> Column:
        condition, source = (
            (F.isnull(id_column), f"least_{name}")
            if name in insert_only
            else (should_apply, f"change.{name}")
        )
        return F.when(condition, F.col(source).cast(types[name])).otherwise(F.col(name))

    columns = {id_column: F.coalesce(id_column, "new_id")} | {
        name: merge_column(name) for name in value_columns if name in types
    }
    return (
        windowed.filter(is_stored | (F.col("turn") == 1))
        .withColumns(columns)
        .select(*stored.columns, PARTITION)
    )


def validate_changes(
    staged: DataFrame, dim_symbol: DataFrame, dim_datetime: DataFrame
) -> DataFrame:
    """Deduplicate staged fact changes and add a rejection ``reason``, which is null for valid changes."""
    changes = staged.distinct()
    for dimension, column in ((dim_symbol, "symbol_id"), (dim_datetime, "datetime_id")):
        dimension_keys = dimension.select(column, F.lit(True).alias(f"known_{column}"))
        changes = lookup_join(changes, dimension_keys, [column], "left")
    reason = first_reason(
        {
            "missing_value": count_true(map(F.isnull, staged.columns)) > 0,
            "interval_too_long": F.length("bar_interval") > TEXT_LIMITS["bar_interval"],
            "unknown_symbol": F.isnull("known_symbol_id"),
            "unknown_datetime": F.isnull("known_datetime_id"),
        }
    )
    return changes.select(*staged.columns, reason.alias("reason"))


def get_latest_valid_changes(validated: DataFrame) -> DataFrame:
    """Return the latest valid change for each fact key."""
    return latest_rows(
        validated.filter(F.isnull("reason")), FACT_KEY, ["change_id"], MEASURES
    )


def with_change_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Mark each fact as 'inserted', 'updated' or 'unchanged' by staged changes, relative to a previous snapshot.

    Only facts with a ``change_id`` are compared.
    """
    measures = F.struct(*MEASURES)
    action = F.when(F.isnull("earlier"), "inserted").when(
        F.col("earlier") != measures, "updated"
    )
    previous_measures = before.select("ohlcv_id", measures.alias("earlier"))
    compared = after.filter(F.isnotnull("change_id")).join(
        previous_measures, "ohlcv_id", "left"
    )
    classified = compared.select(
        *after.columns, action.otherwise("unchanged").alias("action")
    )
    return classified.unionByName(
        after.filter(F.isnull("change_id")).withColumn("action", F.lit("unchanged"))
    )


def get_dated_facts(
    facts: DataFrame, dim_datetime: DataFrame, interval: str = BASE_INTERVAL
) -> DataFrame:
    """Filter facts to one interval and look up their ``date_id`` in the datetime dimension."""
    interval_facts = facts.filter(F.col("bar_interval") == interval)
    return lookup_join(
        interval_facts, dim_datetime.select("datetime_id", "date_id"), ["datetime_id"]
    )


def build_daily_facts(dated_facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Aggregate dated facts into daily bars with exact volumes and a season. Incomplete days are included."""
    bars = dated_facts.groupBy(*DAILY_KEY).agg(
        F.min_by("open", "datetime_id").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "datetime_id").alias("close"),
        *[stored_sum(name).alias(name) for name in DAILY_VOLUMES],
    )
    # The date dimension has one row per date, so it stays small enough to broadcast.
    seasons = dim_date.select("date_id", season_id(F.col("month")).alias("season_id"))
    return bars.join(F.broadcast(seasons), "date_id").select(
        *DAILY_KEY, *PRICES, *DAILY_VOLUMES, "season_id"
    )


def has_daily_volume_overflow() -> Column:
    """Check whether any daily volume overflowed its data type, in which case the bar cannot be stored."""
    return count_true(map(F.isnull, DAILY_VOLUMES)) > 0


def rank_in_day(dated_facts: DataFrame) -> DataFrame:
    """Number each day's facts in ascending and descending time order, using a single sort."""
    day_window = Window.partitionBy(*DAILY_KEY).orderBy("datetime_id")
    row_number = F.row_number().over(day_window)
    row_count = F.count("*").over(
        day_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return dated_facts.select(
        "ohlcv_id",
        *DAILY_KEY,
        "datetime_id",
        row_number.alias("row_first"),
        (row_count - row_number + 1).cast("int").alias("row_last"),
    )
