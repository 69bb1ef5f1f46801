"""Forecast the daily trading range from past ranges."""

from datetime import date

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.models.series import collect_daily_series, fit_per_symbol
from wickwork.operators.returns import history
from wickwork.sources.scratch import pin

DAY, WEEK, MONTH = 1, 7, 30
FORECAST_COLUMNS = (
    "intercept",
    "day_weight",
    "week_weight",
    "month_weight",
    "rmse",
    "next_range",
)

# Relative singular value cutoff below which features are treated as collinear.
RANK_TOLERANCE = 1e-10

LOOKBACK_WINDOWS = (DAY, 3, WEEK, 14)
RATIO_FLOOR = 0.05
REG_PARAM = 1e-3


def _fit_ranges(ranges: np.ndarray) -> tuple:
    windows = np.lib.stride_tricks.sliding_window_view(ranges, MONTH)
    features = np.column_stack(
        [
            np.ones(len(windows)),
            *(windows[:, -span:].mean(axis=1) for span in (DAY, WEEK, MONTH)),
        ]
    )
    train_features = features[:-1]
    target = ranges[MONTH:]
    scale = np.maximum(np.linalg.norm(train_features, axis=0), np.finfo(float).tiny)
    scaled_weights, _, rank, _ = np.linalg.lstsq(
        train_features / scale, target, rcond=RANK_TOLERANCE
    )
    if rank < train_features.shape[1]:
        return len(target), *[np.nan] * len(FORECAST_COLUMNS)
    weights = scaled_weights / scale
    return (
        len(target),
        *weights,
        np.sqrt(np.mean((train_features @ weights - target) ** 2)),
        features[-1] @ weights,
    )


def range_forecast(bars: DataFrame, min_examples: int = 30) -> DataFrame:
    """Fit a per-symbol least-squares regression of the range on its trailing daily, weekly and monthly means.

    The coefficients, RMSE and forecast are null when the fit is rank-deficient.
    """
    result_schema = {
        "example_count": "bigint",
        **dict.fromkeys(FORECAST_COLUMNS, "double"),
    }
    series = collect_daily_series(
        bars.filter(F.col("open") > 0), "daily_range", MONTH + min_examples
    )
    return fit_per_symbol(series, _fit_ranges, result_schema).select(
        "symbol", *result_schema
    )


def _trailing_mean_range(span: int) -> Column:
    return F.avg("daily_range").over(history().rowsBetween(-span, -1))


def build_wide_range_examples(bars: DataFrame) -> DataFrame:
    """Build the ``is_wide`` label and ``features`` for bars with a month of history, without look-ahead.

    Recent ranges are normalised by the trailing monthly mean, so that one model fits symbols of any volatility.
    """
    baseline = F.col("usual")
    means = {f"mean_{span}": _trailing_mean_range(span) for span in LOOKBACK_WINDOWS}
    log_ratios = [
        F.log(F.greatest(F.try_divide(name, baseline), F.lit(RATIO_FLOOR)))
        for name in means
    ]
    weekday_dummies = [
        (F.weekday("d") == weekday).cast("double") for weekday in range(1, 7)
    ]
    # The tolerance stops constant ranges from being labelled wide when their mean rounds down.
    is_wide = F.col("daily_range") > baseline * (1 + 1e-12)
    return (
        bars.filter(F.col("open") > 0)
        .withColumns(
            {
                **means,
                "usual": _trailing_mean_range(MONTH),
                "place": F.row_number().over(history()),
            }
        )
        .filter((F.col("place") > MONTH) & (baseline > 0))
        .select(
            "symbol",
            "d",
            is_wide.alias("is_wide"),
            F.array(*log_ratios, *weekday_dummies).alias("features"),
        )
    )


def predict_wide_range_days(bars: DataFrame, cutoff_date: date) -> DataFrame:
    """Train one logistic model on days before ``cutoff_date`` and predict wide-range probabilities for the rest."""
    examples = pin(build_wide_range_examples(bars))
    training = examples.filter(F.col("d") < cutoff_date).select(
        F.col("is_wide").cast("double").alias("label"),
        array_to_vector(F.col("features")).alias("features"),
    )
    probability = F.lit(0.5)
    if training.select("label").distinct().count() == 2:
        model = GeneralizedLinearRegression(
            family="binomial", regParam=REG_PARAM, tol=1e-4
        ).fit(training)
        terms = (
            F.get("features", index) * float(weight)
            for index, weight in enumerate(model.coefficients)
        )
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    return examples.filter(F.col("d") >= cutoff_date).select(
        "symbol", "d", "is_wide", probability.alias("probability")
    )
