"""N-gram tables sharded by context, and a lookup join against them.

One Spark row per token would be too expensive, so each row holds a block of about a million n-grams, and a
shuffle carries one packed message per block and shard. Blocks are deduplicated before the shuffle, so even an
n-gram that makes up a third of the corpus is sent only once per block.
"""

import gc
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wickwork.llm.batches import (
    binary_array,
    hash_columns,
    apply_in_chunks,
    concat_bytes,
    last_occurrences,
    sizes_to_offsets,
    single_row_batch,
    argsort_rows,
    iter_rows,
    run_starts,
)
from wickwork.llm.packing import (
    pack_integers,
    decode_messages,
    unpack_ids,
    encode_messages,
)
from wickwork.llm.staging import write_once

SHARD_TOKENS = 2**20
LOW_COUNTS = 6

# A block ID is the ID of the task that created it, followed by a sequence number of this many bits.
SERIAL_BITS = 32

Ngrams = Sequence[np.ndarray]

MESSAGE_SCHEMA = "shard bigint, block bigint, size bigint, content binary"
COUNT_SHARD_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "size": pa.int64(),
        "grams": pa.list_(pa.binary()),
        "counts": pa.binary(),
        "low_counts": pa.list_(pa.int64()),
        "frequent_hashes": pa.list_(pa.int64()),
        "frequent_counts": pa.list_(pa.int64()),
    }
)


def hash_ngrams(ngrams: Ngrams) -> np.ndarray:
    """Return signed 64-bit n-gram hashes, used for shard assignment and deduplication within a block."""
    return hash_columns(column.astype(np.int64, copy=False) for column in ngrams).view(
        np.int64
    )


def stored_grams(block: pa.StructScalar) -> list[np.ndarray]:
    """Unpack the n-grams in a row's ``grams`` field, one column per word position."""
    return [unpack_ids(column) for column in block["grams"].as_py()]


def _find_positions(keys: np.ndarray, probes: np.ndarray) -> np.ndarray:
    positions = np.searchsorted(keys, probes)
    return np.where(keys.take(positions, mode="clip") == probes, positions, -1)


def search_ngrams(
    sorted_ngrams: Ngrams, queries: Ngrams
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Look up ``queries`` in ``sorted_ngrams`` by binary search.

    Returns the context ID of each sorted n-gram, then the context ID and position of each query (-1 if absent).
    Words are combined into a single mixed-radix key. Keys are densely renumbered whenever the next word would
    overflow them, and before the last word.
    """
    sort_order = argsort_rows(queries[:2])
    keys = np.zeros(len(sorted_ngrams[0]), np.int64)
    probes = np.zeros(len(sort_order), np.int64)
    key_bound = 1
    for column, query_column in zip(sorted_ngrams, queries):
        radix = int(column.max()) + 2
        if key_bound * radix >= 2**63 or column is sorted_ngrams[-1]:
            is_run_start = run_starts(keys)
            probes = query_context_ids = _find_positions(
                np.compress(is_run_start, keys), probes
            )
            keys[:] = context_ids = np.cumsum(is_run_start) - 1
            key_bound = len(keys)
        keys *= radix
        keys += column
        probes = probes * radix + np.minimum(
            query_column.take(sort_order), np.int64(radix - 1)
        )
        key_bound *= radix
    results = np.empty_like(sort_order), np.empty_like(sort_order)
    results[0][sort_order], results[1][sort_order] = query_context_ids, _find_positions(
        keys, probes
    )
    return context_ids, *results


@dataclass(frozen=True)
class ShardPartitioner:
    """Assigns n-grams to shards by context, salting hot (``crowded``) contexts by last word to reduce skew."""

    n_shards: int
    crowded: np.ndarray
    pieces: np.ndarray

    def _crowds(self) -> tuple[pd.Index, np.ndarray]:
        """Return an index of hot context hashes and a bitmap of their low 16 bits, used as a cheap prefilter."""
        # Avoid cached_property: it holds a lock in Python 3.11, so the class could not be pickled for workers.
        if "crowds" not in vars(self):
            vars(self)["crowds"] = (
                pd.Index(self.crowded),
                np.bincount(self.crowded & 0xFFFF, minlength=2**16) > 0,
            )
        return vars(self)["crowds"]

    def crowd_of(self, context_hashes: np.ndarray) -> np.ndarray:
        """Return each context hash's index in ``crowded``, or -1 if it is not a hot context."""
        (index, low_bits_filter), hot_indices = self._crowds(), np.full(
            len(context_hashes), -1
        )
        candidates = np.flatnonzero(low_bits_filter.take(context_hashes & 0xFFFF))
        if len(candidates):
            hot_indices[candidates] = index.get_indexer(context_hashes.take(candidates))
        return hot_indices

    def shard_of(
        self, context_hashes: np.ndarray, last_words: np.ndarray
    ) -> np.ndarray:
        """Return each n-gram's shard ID, given its context hash and last word."""
        shard_ids = (context_hashes.view(np.uint64) >> np.uint64(32)).view(
            np.int64
        ) * self.n_shards >> 32
        hot_indices = self.crowd_of(context_hashes)
        salted = np.flatnonzero(hot_indices >= 0)
        shard_ids[salted] = (
            shard_ids[salted] + last_words[salted] % self.pieces[hot_indices[salted]]
        ) % self.n_shards
        return shard_ids

    def arrange(self, ngrams: Ngrams) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each n-gram's shard ID, the distinct rows sorted by shard, and each n-gram's canonical row."""

        def shard_and_hash(*words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            context_hashes = hash_ngrams(words[:-1])
            # NumPy's stable sort takes linear time for integers of up to 16 bits.
            shard_ids = self.shard_of(context_hashes, words[-1]).astype(
                np.min_scalar_type(self.n_shards)
            )
            return shard_ids, hash_ngrams([context_hashes + words[-1]]).view(np.uint64)

        shard_ids, hashes = apply_in_chunks(shard_and_hash, ngrams)
        canonical_rows = last_occurrences(hashes)
        is_canonical = canonical_rows == np.arange(
            len(canonical_rows), dtype=canonical_rows.dtype
        )
        duplicates_last = np.argsort(
            np.where(is_canonical, shard_ids, shard_ids.dtype.type(self.n_shards)),
            kind="stable",
        )
        return (
            shard_ids,
            duplicates_last[: np.count_nonzero(is_canonical)],
            canonical_rows,
        )


def _build_shard_messages(
    block: pa.StructScalar,
    rows: np.ndarray,
    shard_ids: np.ndarray,
    ngrams: Ngrams,
    *extra_columns,
) -> pa.RecordBatch:
    """Encode the n-grams at ``rows`` (sorted by shard) and any ``extra_columns`` as one message per shard."""
    shard_ids = shard_ids.take(rows)
    columns = [*(column.take(rows) for column in ngrams), *extra_columns]
    shard_starts = np.flatnonzero(run_starts(shard_ids))
    sizes = np.diff(shard_starts, append=len(shard_ids))
    block_ids = np.full(len(sizes), block["block"].as_py())
    content = encode_messages(columns, sizes)
    target_shards = shard_ids[shard_starts].astype(np.int64)
    return pa.record_batch(
        {"shard": target_shards, "block": block_ids, "size": sizes, "content": content}
    )


def count_ngrams(
    blocks: DataFrame,
    get_weighted_ngrams: Callable[[pa.StructScalar], tuple[Ngrams, np.ndarray]],
    order: int,
    partitioner: ShardPartitioner,
    frequency_threshold: float = math.inf,
) -> DataFrame:
    """Sum n-gram weights across blocks, producing one row of sorted n-grams per shard.

    The shard ID is stored in ``block``. Each row also holds a histogram of counts from 0 to ``LOW_COUNTS``, and
    the hashes and counts of n-grams that occur more than ``frequency_threshold`` times.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            ngrams, weights = get_weighted_ngrams(block)
            nonzero_rows = np.flatnonzero(weights)
            ngrams = [column.take(nonzero_rows) for column in ngrams]
            shard_ids, distinct_rows, canonical_rows = partitioner.arrange(ngrams)
            totals = (
                np.bincount(canonical_rows, weights.take(nonzero_rows))
                .take(distinct_rows)
                .astype(np.int64)
            )
            yield _build_shard_messages(block, distinct_rows, shard_ids, ngrams, totals)

    def merge_counts(messages: pa.Table) -> pa.Table:
        *ngrams, partial_counts = decode_messages(messages["content"], order + 1)
        sort_order = argsort_rows(ngrams)
        ngrams = [column.take(sort_order) for column in ngrams]
        group_starts = np.flatnonzero(reduce(np.logical_or, map(run_starts, ngrams)))
        ngrams = [column.take(group_starts) for column in ngrams]
        counts = np.diff(
            sizes_to_offsets(partial_counts.take(sort_order))[
                np.append(group_starts, len(sort_order))
            ]
        )
        is_frequent = counts > frequency_threshold
        shard = single_row_batch(
            COUNT_SHARD_SCHEMA,
            block=messages["shard"][0].as_py(),
            size=len(counts),
            grams=[pack_integers(column) for column in ngrams],
            counts=pack_integers(counts),
            low_counts=np.bincount(
                counts[counts <= LOW_COUNTS], minlength=LOW_COUNTS + 1
            ),
            frequent_hashes=hash_ngrams([column[is_frequent] for column in ngrams]),
            frequent_counts=counts[is_frequent],
        )
        return pa.table(shard)

    return (
        blocks.mapInArrow(pre_aggregate, MESSAGE_SCHEMA)
        .groupBy("shard")
        .applyInArrow(merge_counts, from_arrow_schema(COUNT_SHARD_SCHEMA))
    )


def _freeze_gc() -> None:
    """Exclude a worker's loaded objects from the GC run after each short task, unless most are already frozen."""
    if gc.get_freeze_count() < len(gc.get_objects()):
        gc.freeze()


@dataclass(frozen=True)
class ShardLookup:
    """A lookup join of blocks against n-gram shards.

    ``grams_of`` extracts a block's n-grams, ``answer`` looks up one double per n-gram in a shard, and ``finish``
    builds a row of ``schema`` from the block and its results, which are in the same order as the n-grams.
    """

    layout: ShardPartitioner
    order: int
    grams_of: Callable[[pa.StructScalar], Ngrams]
    answer: Callable[[pa.StructScalar | None, Ngrams], np.ndarray]
    finish: Callable[[pa.StructScalar, Ngrams, np.ndarray], pa.RecordBatch]
    schema: pa.Schema

    def _join(self, blocks: DataFrame, shards: DataFrame, n_replicas: int) -> DataFrame:
        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            _freeze_gc()
            for block in iter_rows(batches):
                ngrams = self.grams_of(block)
                shard_ids, distinct_rows, _ = self.layout.arrange(ngrams)
                yield _build_shard_messages(block, distinct_rows, shard_ids, ngrams)

        def handle_requests(requests: pa.Table, shard: pa.Table) -> pa.Table:
            requests = requests.drop_columns("copy")
            if not len(requests):
                return requests
            shard_row = shard.to_struct_array()[0] if len(shard) else None
            results = self.answer(
                shard_row, decode_messages(requests["content"], self.order)
            ).astype("<f8")
            content = binary_array(
                results,
                sizes_to_offsets(requests["size"].to_numpy()) * results.itemsize,
            )
            return requests.drop_columns("content").append_column("content", content)

        def merge_responses(block_table: pa.Table, responses: pa.Table) -> pa.Table:
            block = block_table.to_struct_array()[0]
            ngrams = self.grams_of(block)
            _, distinct_rows, canonical_rows = self.layout.arrange(ngrams)
            results = np.empty(len(canonical_rows))
            if len(responses):
                results[distinct_rows] = concat_bytes(
                    responses.sort_by("shard")["content"]
                ).view("<f8")
            return pa.table(self.finish(block, ngrams, results.take(canonical_rows)))

        requests = blocks.mapInArrow(build_requests, MESSAGE_SCHEMA).withColumn(
            "copy", F.pmod(F.hash("block"), F.lit(n_replicas))
        )
        replica_id = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        replicas = shards.withColumnRenamed("block", "shard").withColumn(
            "copy", replica_id
        )
        by_shard = requests.groupBy("shard", "copy").cogroup(
            replicas.groupBy("shard", "copy")
        )
        by_block = blocks.groupBy("block").cogroup(
            by_shard.applyInArrow(handle_requests, MESSAGE_SCHEMA).groupBy("block")
        )
        return by_block.applyInArrow(merge_responses, from_arrow_schema(self.schema))

    def write(
        self, blocks: DataFrame, shards: DataFrame, wave_size: float, path: str
    ) -> DataFrame:
        """Write the join result to a new partitioned table, in batches (waves) of about ``wave_size`` n-grams.

        Batching limits how many shuffle files exist at once. If lookups far outnumber the shards, each shard is
        replicated across tasks so that no task handles many more than ``SHARD_TOKENS`` lookups.
        """
        n_blocks, n_ngrams = blocks.agg(
            F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
        ).first()
        n_waves = max(1, min(n_blocks, math.ceil(n_ngrams / wave_size)))
        n_replicas = max(
            1, math.ceil(n_ngrams / n_waves / self.layout.n_shards / SHARD_TOKENS)
        )
        wave_key = F.shiftright("block", SERIAL_BITS) + F.col("block").bitwiseAND(
            2**SERIAL_BITS - 1
        )
        for wave in range(n_waves):
            wave_blocks = blocks.where(wave_key % n_waves == wave)
            write_once(
                self._join(wave_blocks, shards, n_replicas), f"{path}/wave={wave}"
            )
        return (
            blocks.sparkSession.read.schema(from_arrow_schema(self.schema))
            .parquet(path)
            .drop("wave")
        )
