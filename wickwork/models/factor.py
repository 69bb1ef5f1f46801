"""The leading common factor (first principal component) of daily returns.

With Z the symbols-by-dates matrix of standardised returns, the loadings are the leading eigenvector of the
symbols-by-symbols matrix Z Z'. The dates-by-dates matrix Z' Z has the same leading eigenvalue and is solved
instead. Collected and broadcast data therefore scale with the number of dates, not the number of symbols.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickwork.models.series import collect_daily_series
from wickwork.sources.scratch import pin
from wickwork.sources.tables import create_empty_table, create_literal_table

COLUMNS = {"symbol": "string", "loading": "double", "explained_share": "double"}

BLOCK_WIDTH = 64
TOLERANCE = 1e-11
SYMBOLS_PER_TASK = 4096


def _standardise_returns(returns: DataFrame, min_returns: int) -> DataFrame:
    window = Window.partitionBy("symbol")
    log_return = F.col("log_return")
    has_variance = F.min(log_return).over(window) < F.max(log_return).over(window)
    z_score = F.try_divide(
        log_return - F.avg(log_return).over(window),
        F.stddev_samp(log_return).over(window),
    )
    scored = returns.withColumn("score", F.when(has_variance, z_score)).where(
        F.isnotnull("score")
    )
    days = F.transform("dates", lambda date: F.unix_date(date)).alias("day")
    return collect_daily_series(scored, "score", min_returns).select(
        "symbol", days, F.col("values").alias("score")
    )


def _multiply_gram_matrix(
    series: DataFrame, calendar: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Multiply Z' Z by ``basis``, summing the partial products from each partition's symbols."""
    broadcast_basis = series.sparkSession.sparkContext.broadcast(basis)

    def multiply_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        product = np.zeros_like(broadcast_basis.value)
        for batch in batches:
            scores = np.zeros((len(batch), len(calendar)))
            for row, (days, values) in enumerate(zip(batch["day"], batch["score"])):
                scores[row, np.searchsorted(calendar, days)] = values
            product += scores.T @ (scores @ broadcast_basis.value)
        yield pd.DataFrame({"row": range(len(product)), "cells": list(product)})

    total = vector_to_array(Summarizer.sum(array_to_vector(F.col("cells")))).alias(
        "cells"
    )
    rows = (
        series.mapInPandas(multiply_partition, "row int, cells array<double>")
        .groupBy("row")
        .agg(total)
        .toArrow()
    )
    broadcast_basis.unpersist()
    return (
        rows.sort_by("row")["cells"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(basis.shape)
    )


def _compute_leading_eigenpair(
    series: DataFrame, calendar: np.ndarray, block_width: int
) -> tuple[float, np.ndarray]:
    """Compute the leading eigenpair of Z' Z with block Lanczos, adding one block to the basis per pass.

    This usually converges in a few passes. At worst the basis spans all dates, and the result is then exact.
    """
    basis = gram_basis = np.empty((len(calendar), 0))
    block = np.random.default_rng(0).normal(size=(len(calendar), block_width))
    while True:
        block = np.linalg.qr(np.hstack([basis, block]))[0][:, basis.shape[1] :]
        basis = np.hstack([basis, block])
        block = _multiply_gram_matrix(series, calendar, block)
        gram_basis = np.hstack([gram_basis, block])
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram_basis)
        eigenvalue = eigenvalues[-1]
        eigenvector = basis @ eigenvectors[:, -1]
        residual = np.linalg.norm(
            gram_basis @ eigenvectors[:, -1] - eigenvalue * eigenvector
        )
        if residual <= TOLERANCE * eigenvalue or basis.shape[1] == len(calendar):
            return float(eigenvalue), eigenvector


def fit_leading_factor(
    returns: DataFrame, min_returns: int = 30, block_width: int = BLOCK_WIDTH
) -> DataFrame:
    """Return each symbol's loading on the first principal component and the component's explained variance ratio."""
    spark = returns.sparkSession
    series = pin(_standardise_returns(returns, min_returns))
    scores = series.select("symbol", F.inline(F.arrays_zip("day", "score")))
    daily_totals = sorted(
        scores.groupBy("day").agg(F.sum("score"), F.sum(F.pow("score", 2))).collect()
    )
    if not daily_totals:
        return create_empty_table(spark, COLUMNS)
    calendar, score_sums, square_sums = map(np.array, zip(*daily_totals))
    repartitioned = pin(
        series.repartition(math.ceil(series.count() / SYMBOLS_PER_TASK))
    )
    eigenvalue, factor = _compute_leading_eigenpair(
        repartitioned, calendar, block_width
    )
    weights = factor * math.copysign(1 / math.sqrt(eigenvalue), score_sums @ factor)
    daily_weights = create_literal_table(
        spark,
        {"day": "int", "weight": "double"},
        list(zip(calendar.tolist(), weights.tolist())),
    )
    return (
        scores.join(F.broadcast(daily_weights), "day")
        .groupBy("symbol")
        .agg(F.sum(F.col("score") * F.col("weight")).alias("loading"))
        .withColumn("explained_share", F.lit(eigenvalue / float(square_sums.sum())))
    )
