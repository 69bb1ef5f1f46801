"""Reporting queries on the star schema.

The date and season dimensions are bounded in size, so they are broadcast. The symbol dimension grows, so its
join strategy is left to Spark. Each symbol has at most one daily fact per date, which limits join skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickwork.functions.prices import bar_ratios, stored_sum
from wickwork.schemas import DAILY_VOLUMES, PRICE_TYPE, PRICES
from wickwork.sources.scratch import pin

SYMBOL_ATTRIBUTES = ("symbol", "base_asset", "quote_asset", "exchange")
DATE_ATTRIBUTES = ("d", "year", "month", "weekday", "week_of_year")


def join_daily_dimensions(
    fact_ohlcv_daily: DataFrame,
    dim_symbol: DataFrame,
    dim_date: DataFrame,
    dim_season: DataFrame | None = None,
) -> DataFrame:
    """Join daily facts to the symbol, date and optional season dimensions, and add the bar ratios.

    Facts with no matching symbol or date are dropped. Facts with no matching season get a null ``season_name``.
    """
    joined = fact_ohlcv_daily.join(F.broadcast(dim_date), "date_id")
    season_columns = []
    if dim_season is not None:
        joined = joined.join(F.broadcast(dim_season), "season_id", "left")
        season_columns = ["season_name"]
    return (
        joined.join(dim_symbol, "symbol_id")
        .select(
            "daily_id",
            *SYMBOL_ATTRIBUTES,
            *DATE_ATTRIBUTES,
            *season_columns,
            *PRICES,
            *DAILY_VOLUMES
        )
        .withColumns(bar_ratios())
    )


def filter_days_by_hours(
    daily_facts: DataFrame, dim_datetime: DataFrame, first_hour: int, last_hour: int
) -> DataFrame:
    """Filter daily facts to dates that have a ``dim_datetime`` row in the inclusive hour range.

    Uses a semi join so that facts are not duplicated.
    """
    dates = (
        dim_datetime.filter(F.col("hour").between(first_hour, last_hour))
        .select("date_id")
        .distinct()
    )
    return daily_facts.join(F.broadcast(dates), "date_id", "left_semi").select(
        *daily_facts.columns
    )


def trends(reporting_view: DataFrame) -> DataFrame:
    """Aggregate close price and quote volume by date and symbol."""
    return reporting_view.groupBy("d", "symbol").agg(
        F.sum("close").try_cast(PRICE_TYPE).alias("close"),
        stored_sum("quote_asset_volume").alias("quote_asset_volume"),
    )


def monthly_volume_leaders(reporting_view: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` symbols by quote volume per quote asset and month, with their share of the total.

    Totals are aggregated separately so that Spark can apply the rank limit within each task and drop the
    remaining symbols before the window's shuffle.
    """
    group_keys = ["quote_asset", "year", "month"]
    volume = F.col("quote_asset_volume")
    symbol_volumes = pin(
        reporting_view.groupBy(*group_keys, "symbol").agg(
            F.sum(volume).alias("quote_asset_volume")
        )
    )
    totals = symbol_volumes.groupBy(*group_keys).agg(F.sum(volume).alias("total"))
    rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(volume.desc(), "symbol")
    )
    leaders = symbol_volumes.withColumn("volume_rank", rank).filter(
        F.col("volume_rank") <= top_n
    )
    share = F.try_divide(volume.cast("double"), F.col("total").cast("double"))
    return leaders.join(totals, group_keys).select(
        *group_keys, "volume_rank", "symbol", volume, share.alias("volume_share")
    )
