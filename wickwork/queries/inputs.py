"""Input readers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.operators.panel import build_market_panel
from wickwork.operators.returns import align_closes, daily_returns
from wickwork.schemas import BASE_INTERVAL
from wickwork.sources.tables import read_table


def read_panel(
    spark: SparkSession, data_dir: str, interval: str | None = BASE_INTERVAL
) -> DataFrame:
    """Read archived candles with a non-null symbol and open time, filtered to ``interval`` unless it is None."""
    return build_market_panel(read_table(spark, data_dir, "candles"), interval)


def read_aligned_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily closes for the dates common to all symbols."""
    return align_closes(read_panel(spark, data_dir))


def read_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log returns between consecutive calendar days for each symbol."""
    return daily_returns(read_panel(spark, data_dir))
