"""Weekday and season effects on intraday return, controlling for symbol fixed effects.

An intercept per symbol would need a dummy column per symbol. Demeaning within each symbol is equivalent
and leaves normal equations over eleven levels, which Spark can aggregate for any number of symbols.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions.calendar import SEASONS, WEEKDAYS, season_id
from wickwork.session import run_concurrently
from wickwork.sources.scratch import pin
from wickwork.sources.tables import create_literal_table

LEVELS = [("weekday", name) for name in WEEKDAYS] + [
    ("season", name) for name in SEASONS
]
COLUMNS = {
    "factor": "string",
    "level": "string",
    "day_count": "bigint",
    "effect": "double",
}
RANK_TOLERANCE = 1e-12


def _build_normal_equations(bars: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the day count per level and the normal equations, with the right-hand side as the last column."""
    weekday = F.weekday("d").alias("weekday")
    season = (season_id(F.month("d")) + len(WEEKDAYS) - 1).alias("season")
    cell_totals = pin(
        bars.groupBy("symbol", weekday, season).agg(
            F.count("*").alias("days"), F.sum("intraday_return").alias("total")
        )
    )
    pooled = cell_totals.groupBy("weekday", "season").agg(F.sum("days"), F.sum("total"))

    level_indicators = [
        F.lit(level).isin(F.col("weekday"), F.col("season"))
        for level in range(len(LEVELS))
    ]
    sums = F.array(
        *[F.sum(F.col("days") * flag.cast("double")) for flag in level_indicators],
        F.sum("total")
    )
    level_fraction = F.col("level_days") / F.col("all_days")
    demeaning_terms = (
        cell_totals.groupBy("symbol")
        .agg(F.sum("days").alias("all_days"), sums.alias("sums"))
        .select(
            "*",
            F.posexplode(F.slice("sums", 1, len(LEVELS))).alias("level", "level_days"),
        )
        .groupBy("level")
        .agg(
            *[
                F.sum(level_fraction * F.get("sums", index))
                for index in range(len(LEVELS) + 1)
            ]
        )
    )

    pooled_rows, demeaning_rows = run_concurrently(
        bars.sparkSession, pooled.collect, demeaning_terms.collect
    )
    equations = np.zeros((len(LEVELS), len(LEVELS) + 1))
    for *levels, days, total in pooled_rows:
        equations[np.ix_(levels, levels)] += days
        equations[levels, -1] += total
    day_counts = equations.diagonal().copy()
    for level, *corrections in demeaning_rows:
        equations[level] -= corrections
    return day_counts, equations


def _solve_zero_sum_effects(
    day_counts: np.ndarray, equations: np.ndarray
) -> np.ndarray | None:
    """Solve for effects that sum to zero within each factor. Return None if the solution is not unique."""
    identity = np.eye(len(LEVELS))
    contrasts = np.zeros((len(LEVELS), 0))
    for factor in ("weekday", "season"):
        observed = [
            index
            for index, (level_factor, _) in enumerate(LEVELS)
            if level_factor == factor and day_counts[index]
        ]
        contrasts = np.hstack(
            [contrasts, identity[:, observed[1:]] - identity[:, observed[:1]]]
        )
    reduced = contrasts.T @ equations[:, :-1] @ contrasts
    if (np.linalg.eigvalsh(reduced) <= RANK_TOLERANCE * day_counts.sum()).any():
        return None
    return contrasts @ np.linalg.solve(reduced, contrasts.T @ equations[:, -1])


def fit_calendar_effects(bars: DataFrame) -> DataFrame:
    """Return one row per observed weekday and season, with its day count and jointly fitted effect."""
    day_counts, equations = _build_normal_equations(bars.filter(F.col("open") > 0))
    effects = _solve_zero_sum_effects(day_counts, equations)
    rows = [
        (
            *LEVELS[index],
            int(day_counts[index]),
            None if effects is None else float(effects[index]),
        )
        for index in np.flatnonzero(day_counts)
    ]
    return create_literal_table(bars.sparkSession, COLUMNS, rows)
