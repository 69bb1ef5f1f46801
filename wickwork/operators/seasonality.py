"""Seasonality aggregations over daily bars with ``intraday_return`` and ``daily_range`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions.calendar import WEEKDAYS
from wickwork.sources.scratch import pin

MEAN_COLUMNS = ("day_count", "mean_intraday_return", "mean_daily_range")
RISK_RETURN_COLUMNS = ("day_count", "mean_intraday_return", "return_volatility")


def build_calendar_profile(bars: DataFrame, *period_columns: str) -> DataFrame:
    """Compute day count, mean return, volatility and mean range per symbol and period, across all years."""
    return bars.groupBy("symbol", *period_columns).agg(
        F.count("*").alias("day_count"),
        F.avg("intraday_return").alias("mean_intraday_return"),
        F.stddev_samp("intraday_return").alias("return_volatility"),
        F.avg("daily_range").alias("mean_daily_range"),
    )


def summarise_return_and_range(bars: DataFrame, period_column: str) -> DataFrame:
    """Compute the mean intraday return and mean daily range per symbol and period."""
    return build_calendar_profile(bars, period_column).select(
        "symbol", period_column, *MEAN_COLUMNS
    )


def summarise_risk_and_return(bars: DataFrame, period_column: str) -> DataFrame:
    """Compute the mean and sample standard deviation of intraday returns per symbol and period."""
    return build_calendar_profile(bars, period_column).select(
        "symbol", period_column, *RISK_RETURN_COLUMNS
    )


def summarise_weekday_returns(bars: DataFrame) -> DataFrame:
    """Compute the mean intraday return per symbol and weekday.

    Returns seven rows per symbol, Monday to Sunday. The mean is null for weekdays with no data.
    """
    weekday_structs = []
    for position, weekday in enumerate(WEEKDAYS, start=1):
        weekday_return = F.when(F.col("weekday") == weekday, F.col("intraday_return"))
        weekday_structs.append(
            F.struct(
                F.lit(position).alias("position"),
                F.lit(weekday).alias("weekday"),
                F.count(weekday_return).alias("day_count"),
                F.avg(weekday_return).alias("mean_intraday_return"),
            )
        )
    return (
        bars.groupBy("symbol")
        .agg(F.array(*weekday_structs).alias("week"))
        .select("symbol", F.inline("week"))
    )


def rank_seasons(reporting_view: DataFrame) -> DataFrame:
    """Compute seasonal means per symbol and rank seasons by descending mean daily range.

    The ranking uses the pooled mean over all days rather than an average of the per-symbol means.
    """
    symbol_stats = pin(
        reporting_view.groupBy("season_name", "symbol").agg(
            F.count("*").alias("day_count"),
            F.avg("intraday_return").alias("mean_intraday_return"),
            F.avg("daily_range").alias("mean_daily_range"),
            F.sum("daily_range").alias("range_sum"),
            F.count("daily_range").alias("range_count"),
        )
    )
    pooled_range = F.try_divide(F.sum("range_sum"), F.sum("range_count")).alias(
        "pooled_range"
    )
    season_ranges = symbol_stats.groupBy(F.col("season_name").alias("season")).agg(
        pooled_range
    )
    # Collecting into a single array is safe: there is only one row per season, plus one for a null season.
    sort_key = F.struct(
        F.isnull("pooled_range"), -F.col("pooled_range"), F.isnull("season"), "season"
    )
    sorted_seasons = season_ranges.agg(
        F.sort_array(F.collect_list(sort_key))["season"].alias("seasons")
    )
    ranks = sorted_seasons.select(F.posexplode("seasons").alias("place", "season"))
    return symbol_stats.join(
        F.broadcast(ranks), F.col("season_name").eqNullSafe(F.col("season"))
    ).select(
        "season_name",
        "symbol",
        *MEAN_COLUMNS,
        (F.col("place") + 1).alias("season_rank")
    )


def calendar_extremes(bars: DataFrame) -> DataFrame:
    """Find each symbol's highest-return weekday, highest-range season and negative-return seasons.

    All comparisons use means. Ties are broken alphabetically.
    """
    mean_return = F.col("mean_return")
    mean_range = F.col("mean_range")
    period_means = (
        bars.filter(F.col("open") != 0)
        .groupingSets(
            [["symbol", "weekday"], ["symbol", "season"]], "symbol", "weekday", "season"
        )
        .agg(
            F.avg("intraday_return").alias("mean_return"),
            F.avg("daily_range").alias("mean_range"),
        )
    )
    is_weekday = F.isnotnull("weekday")
    is_season = F.isnotnull("season")
    return period_means.groupBy("symbol").agg(
        F.min_by(
            "weekday", F.when(is_weekday, F.struct(-mean_return, "weekday"))
        ).alias("best_weekday"),
        F.max(F.when(is_weekday, mean_return)).alias("best_weekday_return"),
        F.min_by("season", F.when(is_season, F.struct(-mean_range, "season"))).alias(
            "widest_season"
        ),
        F.max(F.when(is_season, mean_range)).alias("widest_season_range"),
        F.sort_array(F.collect_list(F.when(mean_return < 0, F.col("season")))).alias(
            "negative_seasons"
        ),
    )
