"""Streaming warehouse updates. Each fact records its lineage, so results are independent of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wickwork.plans.loading import apply_staged_changes, load_new_files
from wickwork.schemas import BASE_INTERVAL
from wickwork.sources.table_set import TableSet
from wickwork.sources.warehouse import Warehouse
from wickwork.streaming.runner import build_exactly_once_writer


def load_files(
    candles: DataFrame, warehouse: str, interval: str = BASE_INTERVAL
) -> DataStreamWriter:
    """Validate and load candle files as they arrive, and refresh the affected daily bars.

    All rows of a ``file_id`` must arrive together, because each file is validated as a whole.
    """

    def process_batch(tables: TableSet, batch: DataFrame) -> None:
        target_warehouse = Warehouse(tables)
        changed_facts = load_new_files(target_warehouse, batch, interval)
        if changed_facts is not None:
            target_warehouse.refresh_days(changed_facts, interval)

    # Spark does not push down filters or prune columns through foreachBatch, so do both on the stream itself.
    filtered_candles = candles.filter(F.col("bar_interval") == interval).drop(
        "close_time", "ignore_field", "fetched_at"
    )
    return build_exactly_once_writer(
        filtered_candles, warehouse, f"load_files_{interval}", process_batch
    )


def apply_changes(staged: DataFrame, warehouse: str) -> DataStreamWriter:
    """Apply staged changes to the facts and quarantine invalid ones. A late change never overwrites a newer one."""

    def process_batch(tables: TableSet, batch: DataFrame) -> None:
        apply_staged_changes(Warehouse(tables), batch)

    return build_exactly_once_writer(staged, warehouse, "apply_changes", process_batch)
