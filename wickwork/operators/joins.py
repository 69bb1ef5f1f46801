"""Skew-aware joins and splits for candle-level data, where one key may hold most of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.sources.scratch import pin

BROADCAST_BYTES = 64 * 2**20
ROWS_PER_TASK = 2_000_000
CELL_BYTES = 24


def fits_broadcast(rows: DataFrame) -> bool:
    """Estimate the size of a DataFrame of scalar columns and return whether it is small enough to broadcast."""
    string_sizes = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in rows.dtypes
        if dtype == "string"
    ]
    row_bytes = sum(string_sizes, F.lit(CELL_BYTES * len(rows.columns)))
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a skew-safe inner, left, semi or anti join against a lookup table.

    A small lookup is broadcast, which avoids shuffling ``rows``; a large one uses :func:`salted_join`.
    The lookup is read twice, first to estimate its size, so pin it if it is expensive to compute.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(key), how)
    return salted_join(rows, lookup, key, how)


def filter_by_keys(rows: DataFrame, lookup: DataFrame, *key: str) -> DataFrame:
    """Return the rows whose key exists in ``lookup``, such as the candles of selected files."""
    return lookup_join(rows, lookup.select(*key), key, "left_semi").select(
        *rows.columns
    )


def _find_skewed_groups(rows: DataFrame, group_hash: Column, limit: int) -> DataFrame:
    """Return the ``_group`` hashes with more than ``limit`` rows and the number of buckets (``_pieces``) each needs.

    There is at most one skewed group per ``limit`` input rows, so the result is small.
    """
    bucket_count = F.ceil(F.count("*") / limit).alias("_pieces")
    return pin(
        rows.groupBy(group_hash.alias("_group")).agg(bucket_count).filter("_pieces > 1")
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts skewed keys into task-sized buckets and replicates their lookup rows to each.

    The salt is a hash of the row, so it is deterministic across task retries. Exact duplicates land in
    the same bucket, so deduplicate them first.
    """
    group_hash = F.xxhash64(*key)
    skewed_groups = _find_skewed_groups(rows, group_hash, ROWS_PER_TASK)
    if fits_broadcast(skewed_groups):
        skewed_groups = F.broadcast(skewed_groups)

    def with_bucket_count(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_group", group_hash)
            .join(skewed_groups, "_group", "left")
            .fillna({"_pieces": 1})
        )

    lookup = lookup.withColumns(
        {name: F.col(name).cast(rows.schema[name].dataType) for name in key}
    )
    salted = with_bucket_count(rows).select(
        *rows.columns, F.pmod(F.xxhash64(*rows.columns), "_pieces").alias("_salt")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1)).alias("_salt")
    return salted.join(
        with_bucket_count(lookup).select(*lookup.columns, all_salts),
        [*key, "_salt"],
        how,
    ).drop("_salt")


def split_skewed_groups(
    rows: DataFrame, group: Sequence[Column | str], limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into those in groups of at most ``limit`` rows and those in larger groups (None if there are none)."""
    group_hash = F.xxhash64(*group)
    skewed_groups = _find_skewed_groups(rows, group_hash, limit)
    if skewed_groups.isEmpty():
        return rows, None
    skew_flags = skewed_groups.select(
        F.col("_group").alias("_crowd"), F.lit(True).alias("_is_crowded")
    )
    flagged = lookup_join(
        rows.withColumn("_crowd", group_hash), skew_flags, ["_crowd"], "left"
    )
    is_small = F.isnull("_is_crowded")
    return flagged.filter(is_small).select(*rows.columns), flagged.filter(
        ~is_small
    ).select(*rows.columns)
