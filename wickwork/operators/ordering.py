"""Order-dependent operations that avoid sorting a whole table, series or group of duplicates in one task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickwork.operators.joins import split_skewed_groups
from wickwork.session import get_shuffle_partitions
from wickwork.sources.scratch import pin
from wickwork.sources.tables import create_literal_table

# monotonically_increasing_id() stores the row number in this many low bits and the partition ID above them.
ROW_BITS = 33
ID_BUCKETS = 2**16
CROWD_ROWS = 50_000


def latest_rows(
    rows: DataFrame,
    key: Sequence[str],
    version: Sequence[str],
    columns: Sequence[str],
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the ``version`` and ``columns`` of the highest-version row per key, plus any ``totals`` aggregates.

    Uses an aggregation rather than a window so duplicates are combined before the shuffle. Rows with the
    same key and version must be identical. A single-column version keeps the aggregation buffers flat,
    which lets Spark use hash aggregation instead of sorting.
    """
    extra_aggs = [total.alias(name) for name, total in (totals or {}).items()]
    grouped = rows.groupBy(*key)
    if len(version) == 1:
        version_column = version[0]
        values = [F.max_by(name, version_column).alias(name) for name in columns]
        return grouped.agg(
            F.max(version_column).alias(version_column), *values, *extra_aggs
        )
    latest = F.max(F.struct(*version, *columns)).alias("_winner")
    return grouped.agg(latest, *extra_aggs).select(*key, "_winner.*", *(totals or ()))


def with_previous(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    lag_columns: Sequence[str],
    skew_key: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Add ``previous``: a struct of the preceding row's ``lag_columns``, null for a key's first row.

    Keys with up to ``CROWD_ROWS`` rows use a plain window. Larger keys are range-partitioned and sorted
    in separate tasks, and only each range's first and last rows are reshuffled to lag across boundaries.
    To make skew detection cheaper, pass a ``skew_key``: any coarser grouping that keeps a key together.
    """
    current = F.struct(*lag_columns)
    key_window = Window.partitionBy(*key).orderBy(*order)
    non_skewed, skewed = split_skewed_groups(rows, skew_key or key, CROWD_ROWS)
    lagged = non_skewed.withColumn("previous", F.lag(current).over(key_window))
    if skewed is None:
        return lagged

    range_window = Window.partitionBy(*key, "_range").orderBy("_index")
    ranges = _range_partition(skewed, [*key, *order])
    flagged = ranges.repartitionById(
        get_shuffle_partitions(rows.sparkSession), "_range"
    ).withColumns(
        {
            "previous": F.lag(current).over(range_window),
            "_closes": F.lead("_index").over(range_window).isNull(),
        }
    )
    is_first = F.isnull("previous")
    boundaries = flagged.filter(is_first | F.col("_closes")).withColumn(
        "_handed_over", F.lag(current).over(key_window)
    )
    first_rows = (
        boundaries.filter(is_first)
        .withColumn("previous", F.col("_handed_over"))
        .drop("_handed_over")
    )
    return lagged.unionByName(
        flagged.filter(~is_first).unionByName(first_rows).select(*lagged.columns)
    )


def split_into_ranges(rows: DataFrame, column: str, max_ranges: int) -> list[DataFrame]:
    """Split rows on a non-null column into at most ``max_ranges`` ascending ranges of roughly equal size."""
    if max_ranges < 2:
        return [rows]
    value = F.col(column)
    quantiles = F.percentile_approx(
        value, [index / max_ranges for index in range(1, max_ranges)], 100 * max_ranges
    )
    bound_strings = (
        rows.agg(F.array_distinct(quantiles).cast("array<string>")).first()[0] or []
    )
    bounds = [F.lit(text).cast(rows.schema[column].dataType) for text in bound_strings]
    lower_filters = [F.lit(True), *(value > bound for bound in bounds)]
    upper_filters = [*(value <= bound for bound in bounds), F.lit(True)]
    return [
        rows.filter(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]


def _range_partition(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort rows, adding the partition ID (``_range``) and the position within it (``_index``).

    Range bounds are sampled, so the result is pinned to ensure that a retried task reads the same rows.
    """
    ordered = rows.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), *order
    ).sortWithinPartitions(*order)
    monotonic_id = F.col("_serial")
    return pin(
        ordered.withColumn("_serial", F.monotonically_increasing_id())
    ).withColumns(
        {
            "_range": F.shiftright(monotonic_id, ROW_BITS).cast("int"),
            "_index": monotonic_id.bitwiseAND(2**ROW_BITS - 1),
        }
    )


def _with_offsets(ranges: DataFrame, weight: Column) -> DataFrame:
    """Add the total weight of all preceding ranges as ``_offset``. Collects one value per shuffle partition."""
    weights = dict(sorted(ranges.groupBy("_range").agg(F.sum(weight)).collect()))
    offsets = list(zip(weights, accumulate(weights.values(), initial=0)))
    offset_table = create_literal_table(
        ranges.sparkSession, {"_range": "int", "_offset": "bigint"}, offsets
    )
    return ranges.join(F.broadcast(offset_table), "_range")


def number_rows(rows: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Add consecutive row numbers starting at 1. The result is sorted by them, within and across partitions."""
    position = F.col("_offset") + F.col("_index") + 1
    return _with_offsets(_range_partition(rows, order), F.lit(1)).select(
        position.alias(name), *rows.columns
    )


def with_prefix_sum(
    rows: DataFrame, order: Sequence[Column | str], weight: str, name: str
) -> DataFrame:
    """Add the sum of the integer ``weight`` column over all preceding rows, excluding the current row."""
    running_sum = F.sum(weight).over(Window.partitionBy("_range").orderBy("_index"))
    prefix_sum = F.col("_offset") + running_sum - F.col(weight)
    return _with_offsets(_range_partition(rows, order), F.col(weight)).select(
        *rows.columns, prefix_sum.alias(name)
    )


def descending_ranks(rows: DataFrame, value: str, name: str) -> DataFrame:
    """Rank each distinct non-null value as 1 + the number of rows with a greater value."""
    counts = rows.filter(F.isnotnull(value)).groupBy(value).count()
    cumulative_counts = with_prefix_sum(counts, [F.desc(value)], "count", "_above")
    return cumulative_counts.select(
        value, (F.col("_above") + 1).cast("int").alias(name)
    )


def with_new_ids(
    rows: DataFrame, key: Sequence[str], name: str, above: int, lanes: int = ID_BUCKETS
) -> DataFrame:
    """Assign unique IDs greater than ``above`` to rows with distinct keys, preserving existing IDs.

    Rows are hashed into ``lanes`` buckets, and each bucket allocates IDs with a stride of ``lanes``. IDs are
    not consecutive, but they need only one balanced shuffle and depend only on the keys, so they are
    deterministic across retries and reruns.
    """
    existing_id = F.col(name) if name in rows.columns else F.lit(None).cast("bigint")
    bucketed = rows.withColumn("_lane", F.pmod(F.xxhash64(*key), F.lit(lanes)))
    index = (
        F.row_number()
        .over(Window.partitionBy("_lane").orderBy(existing_id.asc_nulls_first(), *key))
        .cast("bigint")
        - 1
    )
    return bucketed.withColumn(
        name, F.coalesce(existing_id, index * lanes + F.col("_lane") + (above + 1))
    ).drop("_lane")
