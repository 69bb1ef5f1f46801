"""Star schema constraint checks and reconciliation against the archive."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions.faults import all_reasons, count_true
from wickwork.functions.prices import cast_to_warehouse_type
from wickwork.functions.times import date_key_from_time_key, datetime_key
from wickwork.operators.facts import with_symbols
from wickwork.operators.ordering import latest_rows
from wickwork.operators.panel import build_market_panel
from wickwork.schemas import (
    BASE_INTERVAL,
    DAILY_KEY,
    DIMENSIONS,
    FOREIGN_KEYS,
    NATURAL_KEYS,
    OPTIONAL_COLUMNS,
    PRICES,
    TABLES,
    TEXT_LIMITS,
    primary_key,
)

RECONCILED_COLUMNS = (*PRICES, "volume")


def _count_table_violations(table_name: str, df: DataFrame) -> DataFrame:
    natural_key = NATURAL_KEYS[table_name]
    required_columns = [
        column
        for column in TABLES[table_name]
        if column not in OPTIONAL_COLUMNS.get(table_name, ())
    ]
    length_violations = [
        F.isnotnull(column) & (F.length(column) > limit)
        for column, limit in TEXT_LIMITS.items()
        if column in TABLES[table_name]
    ]
    non_null_key_count = F.count_if(count_true(map(F.isnull, natural_key)) == 0)
    rules = {
        "primary_key": F.count(primary_key(table_name))
        - F.count_distinct(primary_key(table_name)),
        "unique_key": non_null_key_count - F.count_distinct(*natural_key),
        "not_null": F.sum(count_true(map(F.isnull, required_columns))),
        "length": F.sum(count_true(length_violations)),
    }
    counts = df.agg(
        *[F.coalesce(count, F.lit(0)).alias(rule) for rule, count in rules.items()]
    )
    return counts.withColumn("table_name", F.lit(table_name)).unpivot(
        "table_name", list(rules), "rule_name", "violations"
    )


def count_constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count primary key, unique key, not-null and length violations per table."""
    return reduce(
        DataFrame.unionByName,
        (_count_table_violations(name, df) for name, df in tables.items()),
    )


def find_orphan_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return foreign key values missing from their dimension table, with a row count for each.

    Values are aggregated before the join, so a skewed key reaches the join as a single row.
    """
    foreign_key_dfs = [
        tables[child]
        .unpivot([], list(columns), "child_column", "missing_id")
        .select(F.lit(child).alias("child_table"), "*")
        for child, columns in FOREIGN_KEYS.items()
        if child in tables
    ]
    primary_key_dfs = [
        tables[name].unpivot([], primary_key(name), "child_column", "missing_id")
        for name in DIMENSIONS
    ]
    key_counts = (
        reduce(DataFrame.unionByName, foreign_key_dfs)
        .filter(F.isnotnull("missing_id"))
        .groupBy("child_table", "child_column", "missing_id")
        .agg(F.count("*").alias("row_count"))
    )
    dimension_keys = reduce(DataFrame.unionByName, primary_key_dfs)
    return key_counts.join(
        dimension_keys, ["child_column", "missing_id"], "left_anti"
    ).select(*key_counts.columns)


def find_stale_days(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Compare stored and rebuilt daily facts, returning 'absent' or 'outdated' days and the columns that differ."""
    value_columns = [name for name in rebuilt.columns if name not in DAILY_KEY]
    stored_values = stored.select(
        *DAILY_KEY, "daily_id", F.struct(*value_columns).alias("stored")
    )
    differing = all_reasons(
        {
            name: ~F.col(name).eqNullSafe(F.col(f"stored.{name}"))
            for name in value_columns
        }
    )
    state = F.when(F.isnull("daily_id"), "absent").otherwise("outdated")
    return (
        rebuilt.join(stored_values, list(DAILY_KEY), "left")
        .select(
            *DAILY_KEY,
            "daily_id",
            state.alias("state"),
            differing.alias("differing_columns"),
        )
        .filter(F.size("differing_columns") > 0)
    )


def reconcile(
    candles: DataFrame,
    facts: DataFrame,
    dim_symbol: DataFrame,
    interval: str = BASE_INTERVAL,
) -> DataFrame:
    """Count archive-only, warehouse-only, matching and differing candles per symbol and day."""
    join_key = ["datetime_id", "symbol"]
    panel = build_market_panel(candles, interval).withColumn(
        "datetime_id", datetime_key(F.col("open_time"))
    )
    archived = latest_rows(panel, join_key, ["row_id"], RECONCILED_COLUMNS)
    interval_facts = facts.filter(F.col("bar_interval") == interval).select(
        "symbol_id", "datetime_id", *RECONCILED_COLUMNS
    )
    stored = with_symbols(interval_facts, dim_symbol).select(
        *join_key, F.struct(*RECONCILED_COLUMNS).alias("stored")
    )
    is_match = reduce(
        operator.and_,
        (
            cast_to_warehouse_type(name) == F.col(f"stored.{name}")
            for name in RECONCILED_COLUMNS
        ),
    )
    outcome = (
        F.when(F.isnull("stored"), "only_archive")
        .when(F.isnull("row_id"), "only_warehouse")
        .when(is_match, "matching")
        .otherwise("differing")
    )
    outcomes = ("only_archive", "only_warehouse", "matching", "differing")
    return (
        archived.join(stored, join_key, "full")
        .select(
            "symbol",
            date_key_from_time_key(F.col("datetime_id")).alias("date_id"),
            outcome.alias("outcome"),
        )
        .groupBy("symbol", "date_id")
        .agg(*[F.count_if(F.col("outcome") == name).alias(name) for name in outcomes])
    )
