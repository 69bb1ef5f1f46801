"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.operators.joins import lookup_join
from wickwork.sources.scratch import pin


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = lookup_join(df, labels.toDF(column, "new_label"), [column], "left")
    return joined.withColumn(column, F.coalesce("new_label", column)).select(
        *df.columns
    )


def _find_roots(parents: DataFrame) -> DataFrame:
    """Resolve (node, label) pointers to their roots by pointer doubling, halving every path in each iteration."""
    while (
        not parents.select(F.col("label").alias("node"))
        .distinct()
        .join(parents, "node", "left_semi")
        .isEmpty()
    ):
        parents = pin(_relabel(parents, "label", parents))
    return parents


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.columns
    oriented = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("label")
    )
    return pin(oriented.filter("node != label").distinct())


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its component's smallest node as ``label``, omitting that smallest node itself.

    Every node is merged into its smallest neighbour, contracting the graph until no edges remain. The
    number of iterations grows with the logarithm of the component's size, not with its diameter.
    """
    edges = _orient_edges(edges)
    labels = edges.limit(0)
    while not edges.isEmpty():
        roots = _find_roots(
            pin(edges.groupBy("node").agg(F.min("label").alias("label")))
        )
        labels = pin(_relabel(labels, "label", roots).unionByName(roots))
        edges = _orient_edges(_relabel(_relabel(edges, "node", roots), "label", roots))
    return labels
