"""Decode a stream of API response pages."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wickwork.session import run_concurrently
from wickwork.sources.pages import get_invalid_pages, decode_candles, parse_pages
from wickwork.sources.scratch import pin
from wickwork.sources.table_set import TableSet
from wickwork.streaming.runner import build_exactly_once_writer


def _decode_new_pages(tables: TableSet, batch: DataFrame) -> None:
    tables.declare("seen_pages", {"page_id": "bigint"})
    pages = pin(parse_pages(batch.dropDuplicates(["page_id"])))
    min_id, max_id = pages.agg(F.min("page_id"), F.max("page_id")).first()
    seen_pages = tables.read("seen_pages").filter(
        F.col("page_id").between(min_id, max_id)
    )
    new_pages = pages.join(seen_pages, "page_id", "left_anti")
    run_concurrently(
        tables.spark,
        partial(tables.append, "decoded_candles", decode_candles(new_pages)),
        partial(tables.append, "quarantined_pages", get_invalid_pages(new_pages)),
        partial(tables.append, "seen_pages", new_pages.select("page_id"), compact=True),
    )


def decode_pages(pages: DataFrame, location: str) -> DataStreamWriter:
    """Deduplicate pages, appending their candles to ``decoded_candles`` and invalid pages to ``quarantined_pages``.

    A page can be redelivered at any time, so no watermark could safely expire its id. Processed ids are stored
    in a table rather than in memory, and each micro-batch reads only those within its own id range.
    """
    return build_exactly_once_writer(pages, location, "decode_pages", _decode_new_pages)
