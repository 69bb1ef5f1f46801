"""Helpers for fitting one small model per symbol in parallel across the cluster."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.schemas import to_ddl
from wickwork.session import get_shuffle_partitions

SYMBOLS_PER_BATCH = 256


def collect_daily_series(
    daily_rows: DataFrame, value_col: str, min_length: int = 1
) -> DataFrame:
    """Return one row per symbol with ``dates`` and ``values`` arrays in date order (at most one entry per day)."""
    ordered = F.sort_array(
        F.collect_list(F.struct("d", F.col(value_col).alias("value")))
    )
    return (
        daily_rows.groupBy("symbol")
        .agg(ordered.alias("days"))
        .where(F.size("days") >= min_length)
        .select(
            "symbol",
            F.col("days.d").alias("dates"),
            F.col("days.value").alias("values"),
        )
    )


def fit_per_symbol(
    series: DataFrame,
    fit: Callable[[np.ndarray], tuple],
    result_schema: Mapping[str, str],
) -> DataFrame:
    """Apply ``fit`` to each symbol's values and append the ``result_schema`` columns."""
    return fit_in_batches(
        series, lambda batch: [fit(values) for values in batch], result_schema
    )


def fit_in_batches(
    series: DataFrame,
    fit: Callable[[Sequence[np.ndarray]], list[tuple]],
    result_schema: Mapping[str, str],
) -> DataFrame:
    """Apply ``fit`` to up to ``SYMBOLS_PER_BATCH`` symbols at a time and append the ``result_schema`` columns.

    Rows are small but expensive to fit, so they are distributed over all shuffle partitions, not coalesced by size.
    """
    result_cols = list(result_schema)

    @F.pandas_udf(to_ddl(result_schema))
    def fit_batch(batch: pd.Series) -> pd.DataFrame:
        chunks = (
            batch.iloc[start : start + SYMBOLS_PER_BATCH]
            for start in range(0, len(batch), SYMBOLS_PER_BATCH)
        )
        return pd.DataFrame(
            [row for chunk in chunks for row in fit(list(chunk))], columns=result_cols
        )

    repartitioned = series.repartition(get_shuffle_partitions(series.sparkSession))
    return repartitioned.withColumn("fit", fit_batch("values")).select(
        *series.columns, "fit.*"
    )


def by_day(fitted: DataFrame, **arrays: str) -> DataFrame:
    """Explode arrays aligned with ``dates`` into one row per symbol and date."""
    zipped = F.arrays_zip(
        F.col("dates").alias("d"),
        *[F.col(array).alias(name) for name, array in arrays.items()]
    )
    return fitted.select("*", F.inline(zipped)).drop("dates", *arrays.values())
