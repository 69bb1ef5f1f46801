"""Daily closes, their alignment across symbols, and the returns between them.

Windows are partitioned by symbol over daily rows, so a partition holds about 365 rows per year
regardless of the symbol's candle count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickwork.functions.prices import log_return, simple_return
from wickwork.operators.bars import get_daily_closes, get_observed_days
from wickwork.sources.scratch import pin

INDEX_COLUMNS = ("symbol", "d", "close", "price_index")
RETURN_COLUMNS = ("symbol", "d", "previous_d", "log_return")


def history() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by date."""
    return Window.partitionBy("symbol").orderBy("d")


def _count_missing_symbols(closes: DataFrame) -> DataFrame:
    """Count the ``absent`` symbols on each date with a close. The result has one row per date and is safe to broadcast."""
    symbol_count = closes.agg(F.count_distinct("symbol")).scalar()
    present_counts = closes.filter(F.isnotnull("close")).groupBy("d").count()
    return present_counts.select("d", (symbol_count - F.col("count")).alias("absent"))


def align_closes(panel: DataFrame) -> DataFrame:
    """Return daily closes for the dates on which every symbol in the panel has a close."""
    closes = pin(get_observed_days(panel).select("symbol", "d", "close"))
    shared_dates = _count_missing_symbols(closes).filter("absent = 0").select("d")
    return closes.join(F.broadcast(shared_dates), "d", "left_semi").select(
        "symbol", "d", "close"
    )


def compute_alignment_loss(panel: DataFrame) -> DataFrame:
    """Count the days each symbol loses to alignment, and the days other symbols lose because it has no close."""
    closes = pin(get_observed_days(panel).select("symbol", "d", "close"))
    absent_counts = pin(_count_missing_symbols(closes))
    one_absent = F.col("absent") == 1
    observed_days, one_absent_days = absent_counts.agg(
        F.count("*"), F.count_if(one_absent)
    ).first()
    has_close = F.isnotnull("close")
    return (
        closes.join(F.broadcast(absent_counts), "d", "left")
        .groupBy("symbol")
        .agg(
            F.count("close").alias("own_days"),
            F.count_if(has_close & (F.col("absent") > 0)).alias("lost_days"),
            (observed_days - F.count("close")).alias("absent_days"),
            (one_absent_days - F.count_if(has_close & one_absent)).alias(
                "sole_absent_days"
            ),
        )
    )


def collect_closes_by_date(closes: DataFrame) -> DataFrame:
    """Collect all symbols' closes into one row per date. Row size grows with symbol count, so prefer the long format."""
    return closes.groupBy("d").agg(
        F.sort_array(F.collect_list(F.struct("symbol", "close"))).alias("closes")
    )


def pivot_symbols(
    rows: DataFrame, index: Sequence[str], value: str, symbols: Sequence[str]
) -> DataFrame:
    """Pivot ``value`` to one row per ``index`` and one column per selected symbol."""
    names = list(dict.fromkeys(symbol.strip(" ").upper() for symbol in symbols))
    return rows.groupBy(*index).agg(
        *[
            F.max(F.when(F.col("symbol") == name, F.col(value))).alias(name)
            for name in names
        ]
    )


def with_price_index(closes: DataFrame) -> DataFrame:
    """Add ``price_index``: each close divided by the symbol's first close."""
    return closes.withColumn(
        "price_index", F.try_divide("close", F.first("close").over(history()))
    )


def price_index(closes: DataFrame) -> DataFrame:
    """Return each close with its price index, relative to the symbol's first close."""
    return with_price_index(closes).select(*INDEX_COLUMNS)


def with_log_returns(closes: DataFrame) -> DataFrame:
    """Add the previous close, its date and the log return, which is null unless both closes are positive."""
    lagged = closes.withColumns(
        {
            "previous_d": F.lag("d").over(history()),
            "previous_close": F.lag("close").over(history()),
        }
    )
    return lagged.withColumn(
        "log_return", log_return(F.col("previous_close"), F.col("close"))
    )


def log_returns(closes: DataFrame) -> DataFrame:
    """Compute log returns between consecutive closes, regardless of the number of days between them."""
    return (
        with_log_returns(closes)
        .select(*RETURN_COLUMNS)
        .filter(F.isnotnull("log_return"))
    )


def compute_one_day_returns(closes: DataFrame) -> DataFrame:
    """Compute log returns, keeping only those that span exactly one calendar day."""
    return (
        log_returns(closes)
        .filter(F.datediff("d", "previous_d") == 1)
        .drop("previous_d")
    )


def daily_returns(panel: DataFrame) -> DataFrame:
    """Compute one-day log returns from each symbol's unaligned closes, as input for the risk models."""
    return compute_one_day_returns(get_daily_closes(panel))


def simple_returns(bars: DataFrame) -> DataFrame:
    """Compute the relative change in close from the symbol's previous bar."""
    lagged = bars.select(
        "symbol", "d", "close", F.lag("close").over(history()).alias("previous_close")
    )
    return lagged.withColumn(
        "simple_return", simple_return(F.col("previous_close"), F.col("close"))
    )
