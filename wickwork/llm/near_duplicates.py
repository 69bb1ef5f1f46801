"""Cluster near-duplicate documents using MinHash LSH with tensored banding, verifying edges on full shingle sets.

The result is equivalent to verifying all pairs that collide in an LSH table, without enumerating a bucket's pairs:

1. Documents with identical shingle sets are deduplicated into one *node*.
2. Bucket keys are built from each combination of left and right half-keys that also occur in another node.
3. Each bucket's most representative node is its leader, and each node is verified against its most frequent
   leader. This connects most of a duplicate cluster with one comparison per member.
4. Only nodes that still share a bucket with another component remain unresolved. They are compared in tiles of
   bounded size, where filters with no false negatives leave few pairs to verify.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickwork.llm.batches import byte_sizes, concat_ranges, slices, iter_text_chunks
from wickwork.llm.documents import (
    KEY_TYPE,
    bloom_filter_join,
    select_key_and_text,
    join_findings,
)
from wickwork.llm.minhash import ParityBitmaps, SimilarityConfig
from wickwork.llm.staging import Staging, stored
from wickwork.operators.components import find_connected_components

CHUNK_BYTES = 2**21
TILE_NODES = 1024
PAIRS_PER_BATCH = 2**16

SKETCH_SCHEMA = (
    f"key {KEY_TYPE}, size bigint, digest binary, halves array<bigint>, parity binary"
)
PAIR_SCHEMA = "node bigint, other bigint"


def _retention_order() -> Column:
    """Return the sort key that decides which document to keep: ascending ID, nulls last."""
    return F.struct(F.isnull("key.doc_id").alias("lacks_id"), "key")


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            yield pa.record_batch(
                {"key": chunk["key"], **similarity.sketch(chunk["text"])}
            )

    return texts.mapInArrow(sketch_batches, SKETCH_SCHEMA)


def _find_candidates(
    nodes: DataFrame, similarity: SimilarityConfig, staging: Staging
) -> DataFrame:
    """Return nodes that could share a bucket, with their shared ``lefts`` and ``rights`` and a leader ``priority``.

    A half-key unique to one node cannot be part of a shared bucket key, so most nodes generate no keys.
    """
    halves = nodes.select("node", F.posexplode("halves").alias("place", "half"))
    shared_halves = staging.store(halves.groupBy("half").count().filter("count > 1"))
    is_left = F.col("place") < similarity.halves
    halves_by_node = (
        halves.join(shared_halves, "half")
        .groupBy("node")
        .agg(
            F.collect_list(F.when(is_left, F.col("half"))).alias("lefts"),
            F.collect_list(F.when(~is_left, F.col("half"))).alias("rights"),
            (F.sum("count") + F.hash("node") / 2**32).alias("priority"),
        )
    )
    return staging.store(
        halves_by_node.filter((F.size("lefts") > 0) & (F.size("rights") > 0)).join(
            nodes, "node"
        )
    )


def _pair_with_bucket_leaders(candidates: DataFrame, staging: Staging) -> DataFrame:
    """Pair each node with the ``other`` node that is most often the leader of its buckets."""
    halves = candidates.withColumn("left", F.explode("lefts")).withColumn(
        "right", F.explode("rights")
    )
    entries = halves.select(
        "node", "priority", F.xxhash64("left", "right").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.max_by("node", "priority").alias("other"), F.count("*").alias("n")
    )
    pairs = entries.join(
        staging.store(buckets.filter("n > 1").drop("n")), "bucket"
    ).filter("node != other")
    return (
        pairs.groupBy("node", "other")
        .count()
        .groupBy("node")
        .agg(F.max_by("other", "count").alias("other"))
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(
                byte_sizes(batch["text"]) + byte_sizes(batch["other_text"]), CHUNK_BYTES
            ):
                chunk = batch[rows]
                yield chunk.select(["node", "other"]).filter(
                    similarity.links(chunk["text"], chunk["other_text"])
                )

    return (
        pairs.join(texts, "node")
        .join(texts.toDF("other", "other_text"), "other")
        .mapInArrow(verify, PAIR_SCHEMA)
    )


def _relabel_components(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each row's ``label`` with the minimum label in its connected component."""
    joined = df.join(labels.toDF("label", "least"), "label", "left")
    return joined.withColumn("label", F.coalesce("least", "label")).drop("least")


def _find_unresolved_members(members: DataFrame, staging: Staging) -> DataFrame:
    """Return the members of left half-keys that span multiple components, with statistics per half-key.

    ``n`` is the member count, ``main`` the largest component, ``strays`` the number of members outside that
    component (outliers), and ``least_size`` the minimum shingle set size.
    """
    component_stats = members.groupBy("half", "label").agg(
        F.count("*").alias("n"), F.min("size").alias("size")
    )
    half_stats = component_stats.groupBy("half").agg(
        F.sum("n").alias("n"),
        (F.sum("n") - F.max("n")).alias("strays"),
        F.max_by("label", "n").alias("main"),
        F.min("size").alias("least_size"),
    )
    unresolved_halves = staging.store(half_stats.filter("strays > 0"))
    return staging.store(
        members.select("half", "node", "label", "size").join(unresolved_halves, "half")
    )


def _prune_unmatchable_members(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members of hot half-keys that have too many unique shingles to match any other member.

    This empties, in linear time, the buckets created when many different documents quote the same passage.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            shingle_sets = similarity.shingle_sets(chunk["text"])
            node_ids = np.repeat(
                chunk["node"].to_numpy(), [len(values) for values in shingle_sets]
            )
            yield pa.record_batch(
                {
                    "node": node_ids,
                    "shingle": np.concatenate(shingle_sets).view(np.int64),
                }
            )

    member_texts = texts.join(members.select("node").distinct(), "node", "left_semi")
    shingles = member_texts.mapInArrow(explode_shingles, "node bigint, shingle bigint")
    shingle_counts = shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), F.count("*").alias("n")
    )
    unique_counts = (
        shingle_counts.filter("n = 1").groupBy("node").agg(F.count("*").alias("own"))
    )

    size, percent = F.col("size"), similarity.percent
    max_overlap = size - F.coalesce("own", F.lit(0))
    min_union = size + F.greatest(F.col("least_size") - max_overlap, F.lit(0))
    return (
        members.join(unique_counts, "node", "left")
        .filter(100 * max_overlap >= percent * min_union)
        .drop("own")
    )


def _find_tile_candidate_pairs(
    tiles: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    """Within each tile, pair outliers with members of other components that share a bucket and could match.

    A pair is evaluated only under its first shared left half-key, so it is emitted once.
    """
    tiles = tiles.sort_by(
        [("tile", "ascending"), ("asks", "ascending")]
    ).combine_chunks()
    tile, is_probe, is_outlier, half, node, label, size = (
        tiles[name].to_numpy()
        for name in ("tile", "asks", "is_stray", "half", "node", "label", "size")
    )
    lefts, rights = np.hsplit(
        tiles["halves"].chunk(0).flatten().to_numpy().reshape(len(tiles), -1), 2
    )
    bitmaps = ParityBitmaps(tiles["parity"])
    probe_rows = np.flatnonzero(is_probe)
    tile_starts = np.searchsorted(tile, tile[probe_rows])
    counts = (
        probe_rows[np.searchsorted(tile[probe_rows], tile[probe_rows])] - tile_starts
    )

    pair_batches = [np.empty((2, 0), np.int64)]
    for batch in slices(counts, PAIRS_PER_BATCH):
        probe, build = pairs = np.stack(
            [
                np.repeat(probe_rows[batch], counts[batch]),
                concat_ranges(tile_starts[batch], counts[batch]),
            ]
        )
        is_eligible = (label[probe] != label[build]) & (
            ~is_outlier[build] | (node[probe] < node[build])
        )
        passes_size_filter = similarity.could_link(
            size[probe] + size[build], np.abs(size[probe] - size[build])
        )
        probe, build = pairs = pairs[:, is_eligible & passes_size_filter]
        probe, build = pairs = pairs[
            :,
            lefts[probe, (lefts[probe] == lefts[build]).argmax(axis=1)] == half[probe],
        ]
        probe, build = pairs = pairs[:, (rights[probe] == rights[build]).any(axis=1)]
        pair_batches.append(
            pairs[
                :,
                similarity.could_link(
                    size[probe] + size[build], bitmaps.least_differences(probe, build)
                ),
            ]
        )
    return pa.table(list(node[np.hstack(pair_batches)]), names=["node", "other"])


def _find_remaining_pairs(
    members: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    tile_nodes: int,
) -> DataFrame:
    """Split each half-key's outliers and members into blocks of about ``tile_nodes``, and compare each block pair."""

    def assign_blocks(count_column: str) -> tuple[Column, Column]:
        n_blocks = F.ceil(F.col(count_column) / tile_nodes)
        return F.pmod(F.xxhash64("node"), n_blocks), F.sequence(
            F.lit(0).cast("bigint"), n_blocks - 1
        )

    def assign_tile(probe_block: Column, build_block: Column, is_probe: bool) -> Column:
        return F.struct(
            F.xxhash64("half", probe_block, build_block).alias("tile"),
            F.lit(is_probe).alias("asks"),
        )

    (outlier_block, outlier_blocks), (member_block, member_blocks) = assign_blocks(
        "strays"
    ), assign_blocks("n")
    is_outlier = F.col("label") != F.col("main")
    probe_tiles = F.when(
        is_outlier,
        F.transform(
            member_blocks, lambda block: assign_tile(outlier_block, block, True)
        ),
    )
    build_tiles = F.transform(
        outlier_blocks, lambda block: assign_tile(block, member_block, False)
    )
    assigned = members.withColumns(
        {
            "is_stray": is_outlier,
            "seats": F.concat(probe_tiles.otherwise(F.array()), build_tiles),
        }
    )
    n_groups = 1 + (assigned.agg(F.sum(F.size("seats"))).first()[0] or 0) // tile_nodes

    with_sketches = assigned.join(candidates.select("node", "halves", "parity"), "node")
    tiles = with_sketches.select(
        "half",
        "node",
        "label",
        "size",
        "is_stray",
        "halves",
        "parity",
        F.inline("seats"),
    )
    groups = tiles.withColumn("group", F.pmod("tile", F.lit(n_groups))).groupBy("group")
    return groups.applyInArrow(
        lambda group: _find_tile_candidate_pairs(group, similarity), PAIR_SCHEMA
    )


def _find_connected_components(
    texts: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    tile_nodes: int,
    staging: Staging,
) -> DataFrame:
    """Return each node's ``key``, ``digest`` and connected component ``label``."""
    candidates = _find_candidates(nodes, similarity, staging)
    candidate_texts = bloom_filter_join(
        texts, candidates.select("key", "node")
    ).dropDuplicates(["key"])
    texts = staging.store(candidate_texts.select("node", "text"))

    def verify_edges(pairs: DataFrame) -> DataFrame:
        return staging.store(_verify_pairs(staging.store(pairs), texts, similarity))

    initial_labels = staging.store(
        find_connected_components(
            verify_edges(_pair_with_bucket_leaders(candidates, staging))
        )
    )
    labelled = _relabel_components(
        candidates.select("node", "size", "lefts", F.col("node").alias("label")),
        initial_labels,
    )
    members = _find_unresolved_members(
        staging.store(labelled).withColumn("half", F.explode("lefts")), staging
    )
    hot_key_members = members.filter(F.col("n") > tile_nodes)
    if not hot_key_members.isEmpty():
        pruned = _prune_unmatchable_members(
            hot_key_members, texts, similarity
        ).unionByName(members.filter(F.col("n") <= tile_nodes))
        members = _find_unresolved_members(staging.store(pruned), staging)

    remaining_edges = verify_edges(
        _find_remaining_pairs(members, candidates, similarity, tile_nodes)
    )
    labels = staging.store(
        find_connected_components(remaining_edges.union(initial_labels))
    )
    return _relabel_components(
        nodes.select("key", "digest", F.col("node").alias("label")), labels
    )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_nodes: int = TILE_NODES,
) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    A component contains transitively connected near-duplicates. Its ID is its minimum ``doc_id`` (nulls last),
    and that document is the one kept. Words are split on ASCII whitespace, and only A to Z are lowercased.
    Null texts and texts without words match nothing. Duplicate rows get the same result.
    ``tile_nodes`` limits the work per task and does not affect the result.
    """
    texts = select_key_and_text(docs)
    with Staging(docs.sparkSession, "near-duplicates") as staging:
        sketches = staging.store(_compute_sketches(texts, similarity))
        sketch_aggs = [
            F.first(name).alias(name) for name in ("size", "halves", "parity")
        ]
        distinct = (
            sketches.filter("size > 0")
            .groupBy("digest")
            .agg(F.min(_retention_order()).alias("first"), *sketch_aggs)
        )
        nodes = staging.store(
            distinct.select(
                "*", "first.key", F.monotonically_increasing_id().alias("node")
            )
        )

        labelled = staging.store(
            _find_connected_components(
                texts, nodes.drop("first"), similarity, tile_nodes, staging
            )
        )
        canonical_keys = staging.store(
            labelled.groupBy("label").agg(
                F.min(_retention_order())["key"].alias("keeper")
            )
        )
        resolved = sketches.join(
            labelled.join(canonical_keys, "label").select("digest", "keeper"),
            "digest",
            "left",
        )
        canonical_key = F.coalesce("keeper", "key")
        report = {
            "n_shingles": F.col("size"),
            "component_id": canonical_key["doc_id"],
            "kept": canonical_key == F.col("key"),
        }
        return stored(
            resolved.withColumns(report).select("key", "key.doc_id", *report),
            "near-duplicates",
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unmodified row per component. Ties between rows with the same ID and text go to the lowest hash."""
    key_counts = find_near_duplicates(docs, similarity).groupBy("key", "kept").count()
    duplicate_keys = stored(key_counts.filter("NOT kept OR count > 1"), "surplus-rows")
    unique_rows = join_findings(docs, duplicate_keys, "left_anti").select("row.*")
    tied_keys = duplicate_keys.filter("kept")
    if tied_keys.isEmpty():
        return unique_rows
    metadata_hash = F.xxhash64(F.to_json(F.col("row").dropFields("text")))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(metadata_hash))
    deduplicated = (
        join_findings(docs, tied_keys, "left_semi")
        .withColumn("turn", row_number)
        .filter("turn = 1")
    )
    return unique_rows.union(deduplicated.select("row.*"))
