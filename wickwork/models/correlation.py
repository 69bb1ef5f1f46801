"""Exact pairwise correlations between all symbols, without materialising a row per pair.

Symbols are hashed into blocks, and each pair of blocks forms a tile that one task computes with matrix products.
Each tile emits only a few summary rows per symbol. Task memory is bounded by the block size.
"""

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickwork.models.series import collect_daily_series
from wickwork.operators.components import find_connected_components
from wickwork.operators.joins import lookup_join
from wickwork.session import get_shuffle_partitions
from wickwork.sources.scratch import pin

BLOCK_SYMBOLS = 1000
MIN_COMMON_DAYS = 30
CORRELATION_THRESHOLD = 0.5

# Round away tile-dependent floating-point noise so that identical series tie.
DECIMALS = 12

# A variance below this fraction of its sum of squares indicates catastrophic cancellation and is recomputed.
CANCELLATION_TOLERANCE = 1e-4


class Tile(NamedTuple):
    """Correlations (NaN if undefined) and common day counts between two sorted lists of symbols."""

    rows: np.ndarray
    columns: np.ndarray
    correlation: np.ndarray
    common_days: np.ndarray

    def sides(self) -> list["Tile"]:
        """Return the tile and its transpose, or only the tile if it is on the diagonal."""
        transposed = Tile(
            self.columns, self.rows, self.correlation.T, self.common_days.T
        )
        return [self] if self.rows is self.columns else [self, transposed]


def _as_matrix(block: pd.DataFrame, calendar: np.ndarray) -> np.ndarray:
    matrix = np.full((len(block), len(calendar)), np.nan)
    for row, (days, values) in enumerate(zip(block["days"], block["values"])):
        matrix[row, np.searchsorted(calendar, days)] = values
    return matrix


def _correlate_stable(series: np.ndarray, peers: np.ndarray) -> np.ndarray:
    """Compute stable correlations by centring each pair on its common days. Exactly constant series give NaN."""
    aligned = [series + 0 * peers, peers + 0 * series]
    x, y = (side - np.nanmean(side, axis=1, keepdims=True) for side in aligned)
    both_vary = np.all(
        [np.nanmin(side, axis=1) < np.nanmax(side, axis=1) for side in aligned], axis=0
    )
    denominator = np.sqrt(np.nansum(x * x, axis=1) * np.nansum(y * y, axis=1))
    return np.where(both_vary, np.nansum(x * y, axis=1) / denominator, np.nan)


def _correlate(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    has_x, has_y = (np.isfinite(side).astype(float) for side in (left, right))
    x, y = (
        np.nan_to_num(side - np.nanmean(side, axis=1, keepdims=True))
        for side in (left, right)
    )
    days = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    sum_xx = x**2 @ has_y.T
    sum_yy = has_x @ y.T**2
    with np.errstate(divide="ignore", invalid="ignore"):
        centred_xx = sum_xx - sum_x**2 / days
        centred_yy = sum_yy - sum_y**2 / days
        correlation = (x @ y.T - sum_x * sum_y / days) / np.sqrt(
            centred_xx * centred_yy
        )
        unstable = (days >= min_days) & (
            (centred_xx <= CANCELLATION_TOLERANCE * sum_xx)
            | (centred_yy <= CANCELLATION_TOLERANCE * sum_yy)
        )
        for row in np.flatnonzero(unstable.any(axis=1)):
            correlation[row, unstable[row]] = _correlate_stable(
                left[row], right[unstable[row]]
            )
    return np.where(
        days >= min_days, correlation.clip(-1, 1).round(DECIMALS), np.nan
    ), days.astype(np.int64)


def _summarise_tiles(
    series: DataFrame,
    summarise: Callable[[Tile], pd.DataFrame],
    schema: str,
    min_days: int,
    block_symbols: int,
) -> DataFrame:
    eligible = series.where(
        (F.size("values") >= min_days) & (F.array_min("values") < F.array_max("values"))
    )
    num_blocks = max(math.ceil(eligible.count() / block_symbols), 1)
    replicated = eligible.select(
        "symbol",
        F.transform("dates", lambda date: F.unix_date(date)).alias("days"),
        "values",
        F.pmod(F.xxhash64("symbol"), F.lit(num_blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))).alias("partner"),
    ).withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )

    def process_tile(block_pair: tuple, members: pd.DataFrame) -> pd.DataFrame:
        members = members.sort_values("symbol")
        left, right = (members[members["block"] == block] for block in block_pair)
        if left.empty or right.empty:
            return pd.DataFrame()
        calendar = np.unique(np.concatenate(members["days"].to_list()))
        correlation, common_days = _correlate(
            _as_matrix(left, calendar), _as_matrix(right, calendar), min_days
        )
        rows = columns = left["symbol"].to_numpy()
        if block_pair[0] == block_pair[1]:
            np.fill_diagonal(correlation, np.nan)
        else:
            columns = right["symbol"].to_numpy()
        return summarise(Tile(rows, columns, correlation, common_days))

    num_partitions = min(
        num_blocks * num_blocks, get_shuffle_partitions(series.sparkSession)
    )
    return (
        replicated.repartition(num_partitions, "low", "high")
        .groupBy("low", "high")
        .applyInPandas(process_tile, schema)
    )


def _top_peers_in_tile(tile: Tile, count: int) -> pd.DataFrame:
    frames = []
    for side in tile.sides():
        top_indices = np.argsort(-side.correlation, axis=1, kind="stable")[:, :count]
        row = np.repeat(np.arange(len(top_indices)), top_indices.shape[1])
        column = top_indices.ravel()
        pairs = {"symbol": side.rows[row], "peer": side.columns[column]}
        metrics = {
            "common_days": side.common_days[row, column],
            "correlation": side.correlation[row, column],
        }
        frames.append(pd.DataFrame(pairs | metrics))
    return pd.concat(frames).dropna()


def find_correlated_peers(
    returns: DataFrame,
    count: int = 3,
    min_days: int = MIN_COMMON_DAYS,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Return each symbol's ``count`` most correlated peers, using the dates each pair has in common."""
    schema = "symbol string, peer string, common_days bigint, correlation double"
    series = pin(collect_daily_series(returns, "log_return"))
    candidates = _summarise_tiles(
        series,
        partial(_top_peers_in_tile, count=count),
        schema,
        min_days,
        block_symbols,
    )
    rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("correlation"), "peer")
    )
    ranked = candidates.select(
        "symbol", rank.alias("peer_rank"), "peer", "common_days", "correlation"
    )
    return ranked.where(F.col("peer_rank") <= count)


def _find_components_in_tile(tile: Tile, threshold: float) -> pd.DataFrame:
    """Return each linked symbol's degree and the smallest symbol in its connected component within the tile."""
    linked = tile.correlation >= threshold
    row_labels = tile.rows.copy()
    column_labels = tile.columns.copy()
    unvisited = linked.any(axis=1)
    adjacency = (
        linked | np.eye(len(linked), dtype=bool)
        if tile.rows is tile.columns
        else linked
    )
    while unvisited.any():
        rows = frontier = np.arange(len(unvisited)) == unvisited.argmax()
        columns = np.zeros(len(tile.columns), dtype=bool)
        while frontier.any():
            new_columns = adjacency[frontier].any(axis=0) & ~columns
            frontier = adjacency[:, new_columns].any(axis=1) & ~rows
            rows = rows | frontier
            columns = columns | new_columns
        row_labels[rows] = column_labels[columns] = min(
            tile.rows[rows][0], tile.columns[columns][0]
        )
        unvisited &= ~rows
    frames = [
        pd.DataFrame(
            {
                "symbol": side.rows,
                "anchor": labels,
                "links": (side.correlation >= threshold).sum(axis=1),
            }
        )
        for side, labels in zip(tile.sides(), (row_labels, column_labels))
    ]
    return pd.concat(frames).query("links > 0")


def find_correlation_groups(
    returns: DataFrame,
    threshold: float = CORRELATION_THRESHOLD,
    min_days: int = MIN_COMMON_DAYS,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Group symbols into connected components, linking pairs with a correlation of at least ``threshold``."""
    schema = "symbol string, anchor string, links bigint"
    series = pin(collect_daily_series(returns, "log_return"))
    edges = pin(
        _summarise_tiles(
            series,
            partial(_find_components_in_tile, threshold=threshold),
            schema,
            min_days,
            block_symbols,
        )
    )
    components = find_connected_components(edges.select("symbol", "anchor")).toDF(
        "symbol", "label"
    )
    members = (
        series.select("symbol")
        .join(components, "symbol", "left")
        .join(
            edges.groupBy("symbol").agg(F.sum("links").alias("link_count")),
            "symbol",
            "left",
        )
        .withColumn("group_symbol", F.coalesce("label", "symbol"))
    )
    sizes = components.groupBy(F.col("label").alias("group_symbol")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    with_sizes = lookup_join(members, sizes, ["group_symbol"], "left").fillna(
        {"group_size": 1, "link_count": 0}
    )
    return with_sizes.select("symbol", "group_symbol", "group_size", "link_count")
