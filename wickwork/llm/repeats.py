"""Exact substring deduplication: use suffix sorting to remove every long byte string repeated in a corpus.

Identical windows are adjacent in suffix order. They also share an *anchor* (minimizer), the substring with the
smallest hash, so the corpus-wide suffix array can be partitioned into one bucket per anchor:

1. Split texts into *segments*, runs of windows that share an anchor. Store their hashes instead of their content.
2. Drop segments that are alone in their bucket, as they are unique. Fetch each remaining distinct segment once.
3. Sort the suffixes of many buckets per task using prefix-free parsing, and compare adjacent windows bytewise.
4. Join the repeated runs back to all occurrences and merge them into spans per document.

A skewed bucket, such as the boundary of a passage shared by millions of texts, is recursively split on more of the
window until its parts are small. This keeps task memory independent of corpus size without missing any repeats.

Passages of short words can be smaller than the byte window. The same steps find them in texts encoded as word hashes.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wickwork.llm.batches import (
    binary_array,
    byte_sizes,
    concat_bytes,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    split_words,
    iter_text_chunks,
)
from wickwork.llm.documents import (
    KEY_TYPE,
    slices_between_spans,
    bloom_filter_join,
    select_key_and_text,
    let,
    merge_spans,
    apply_text_edits,
    join_findings,
)
from wickwork.llm.prefix_free import argsort_suffixes, rolling_hashes
from wickwork.llm.staging import Staging, stored
from wickwork.operators.joins import split_skewed_groups

WINDOW_BYTES = 400
WINDOW_WORDS = 50
HASH_BYTES = 8
SKEW_THRESHOLD_SEGMENTS = 2048
GROUP_BYTES = 2**17
SLAB_BYTES = 2**16
CHUNK_BYTES = 2**22
POSITION_BITS = 24
FANOUT = 8
PAIRS_PER_BATCH = 1024
REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"

SEGMENT_KEY = ("bucket", "digest")
SEGMENT_SCHEMA = (
    f"key {KEY_TYPE}, start int, size int, lead int, bucket bigint, digest bigint"
)
REPEAT_RUN_SCHEMA = "bucket bigint, digest bigint, first int, last int"


def _find_anchor_runs(content: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Return the start offset, anchor offset and anchor hash of each run of windows that share an anchor."""
    anchor_width, runs = max(1, window // 4), []
    for slab_start in range(0, len(content) - window + 1, SLAB_BYTES):
        hashes = rolling_hashes(
            content[slab_start : slab_start + SLAB_BYTES + window - 1], anchor_width
        )
        minimizers = hashes >> POSITION_BITS << POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        covered = 1
        while covered <= window - anchor_width:
            step = min(covered, window - anchor_width + 1 - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        run_offsets = np.flatnonzero(run_starts(minimizers))
        anchors = (minimizers[run_offsets] & (2**POSITION_BITS - 1)).astype(np.int64)
        runs.append(
            (
                slab_start + run_offsets,
                slab_start + anchors,
                hashes[anchors].view(np.int64),
            )
        )
    return tuple(map(np.concatenate, zip(*runs)))


def _segment_chunk(chunk: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Split texts of at least ``window`` bytes into segments. ``lead`` is the anchor's offset within its segment."""
    content = concat_bytes(chunk["text"])
    offsets = sizes_to_offsets(byte_sizes(chunk["text"]))
    run_offsets, anchors, buckets = _find_anchor_runs(content, window)
    limits = offsets[1:] - window + 1
    boundaries = np.unique(np.concatenate([run_offsets, offsets[:-1], limits]))
    row_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    within_text = boundaries[:-1] < limits[row_indices]
    row_indices = row_indices[within_text]
    starts = boundaries[:-1][within_text]
    ends = boundaries[1:][within_text] + window - 1
    run_indices = np.searchsorted(run_offsets, starts, side="right") - 1
    view = memoryview(content)
    digests = [
        xxh3_64_intdigest(view[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return pa.record_batch(
        {
            "key": chunk["key"].take(row_indices),
            "start": (starts - offsets[row_indices]).astype(np.int32),
            "size": (ends - starts).astype(np.int32),
            "lead": (anchors[run_indices] - starts).astype(np.int32),
            "bucket": buckets[run_indices],
            "digest": np.array(digests, np.uint64).view(np.int64),
        }
    )


def _segment_batches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    return (
        _segment_chunk(chunk, window)
        for chunk in iter_text_chunks(batches, CHUNK_BYTES)
    )


def _find_repeat_runs_in_group(segments: pa.Table, window: int) -> pa.Table:
    """Find runs of repeated windows in complete buckets, as ``first`` and ``last`` window offsets within a segment."""
    content = concat_bytes(segments["content"])
    sizes = byte_sizes(segments["content"])
    offsets = sizes_to_offsets(sizes)
    n_windows = sizes - window + 1
    positions = concat_ranges(offsets[:-1], n_windows)
    segment_indices = np.repeat(np.arange(len(sizes)), n_windows)
    order = argsort_suffixes(content, offsets, positions)

    is_repeated = segments["copies"].to_numpy()[segment_indices] > 1
    windows = sliding_window_view(content, window)
    suffix_array = positions[order]
    candidates = np.flatnonzero(
        ~run_starts(content[suffix_array + window - 1])
        & ~run_starts(content[suffix_array + window // 2])
    )
    for ranks in np.array_split(candidates, 1 + len(candidates) // PAIRS_PER_BATCH):
        matches = ranks[
            (windows[suffix_array[ranks - 1]] == windows[suffix_array[ranks]]).all(
                axis=1
            )
        ]
        is_repeated[order[matches - 1]] = is_repeated[order[matches]] = True

    run_offsets = np.flatnonzero(run_starts(2 * segment_indices + is_repeated))
    first_indices = run_offsets[is_repeated[run_offsets]]
    last_indices = (
        np.append(run_offsets[1:], len(segment_indices))[is_repeated[run_offsets]] - 1
    )
    runs = segments.select(SEGMENT_KEY).take(segment_indices[first_indices])
    for name, indices in (("first", first_indices), ("last", last_indices)):
        runs = runs.append_column(
            name,
            pa.array(
                positions[indices] - offsets[segment_indices[indices]], pa.int32()
            ),
        )
    return runs


def _split_into_tiles(segments_df: DataFrame, window: int, tile_size: int) -> DataFrame:
    """Split segments into tiles of at most ``tile_size`` windows, at fixed offsets from the anchor.

    All windows in a tile share the same central bytes, which are hashed to assign the tile to a smaller bucket.
    """
    anchor_offset = F.col("lead")
    last_window = F.col("size") - window
    tile_indices = F.sequence(
        F.floor((anchor_offset - last_window) / tile_size),
        F.floor(anchor_offset / tile_size),
    )
    shared_start = (anchor_offset - F.col("tile") * tile_size).cast("int")
    start = F.greatest(shared_start - tile_size + 1, F.lit(0))
    size = F.least(shared_start, last_window) - start + window
    content = F.substring("content", start + 1, size)
    return segments_df.withColumn("tile", F.explode(tile_indices)).select(
        F.struct(*SEGMENT_KEY).alias("whole"),
        start.alias("start"),
        size.alias("size"),
        (anchor_offset - start).alias("lead"),
        F.xxhash64(
            "bucket",
            "tile",
            F.substring("content", shared_start + 1, F.lit(window - tile_size + 1)),
        ).alias("bucket"),
        F.xxhash64(content).alias("digest"),
        "copies",
        content.alias("content"),
    )


def _find_repeat_runs(
    segments_df: DataFrame, window: int, max_windows: int, crowd: int, staging: Staging
) -> DataFrame:
    """Find runs of repeated windows in distinct segments of at most ``max_windows`` windows each."""
    segments_df = staging.store(segments_df)
    regular_df, skewed_df = (
        split_skewed_groups(segments_df, ["bucket"], crowd)
        if max_windows > 1
        else (segments_df, None)
    )
    n_groups = 1 + (segments_df.agg(F.sum("size")).first()[0] or 0) // GROUP_BYTES
    groups = regular_df.withColumn(
        "group", F.pmod(F.xxhash64("bucket"), F.lit(n_groups))
    ).groupBy("group")
    runs_df = groups.applyInArrow(
        lambda group: _find_repeat_runs_in_group(group, window), REPEAT_RUN_SCHEMA
    )
    if skewed_df is not None:
        tile_size = -(-max_windows // FANOUT)
        tiles_df = _split_into_tiles(skewed_df, window, tile_size)
        distinct_df = tiles_df.groupBy(*SEGMENT_KEY, "size", "lead", "content").agg(
            F.sum("copies").alias("copies")
        )
        tile_runs_df = tiles_df.drop("content").join(
            _find_repeat_runs(distinct_df, window, tile_size, crowd, staging),
            list(SEGMENT_KEY),
        )
        offset_cols = [
            (F.col("start") + F.col(name)).alias(name) for name in ("first", "last")
        ]
        runs_df = runs_df.unionByName(tile_runs_df.select("whole.*", *offset_cols))
    runs_df = staging.store(runs_df)
    staging.release(segments_df)
    return runs_df


def _deduplicate_segments(
    texts_df: DataFrame, occurrences_df: DataFrame, staging: Staging
) -> DataFrame:
    """Return each distinct segment with its ``copies`` count and its ``content``, read from the first occurrence."""
    first_occurrence = F.min(F.struct("key", "start", "size", "lead")).alias("place")
    distinct_df = (
        occurrences_df.groupBy(*SEGMENT_KEY)
        .agg(F.count("*").alias("copies"), first_occurrence)
        .select("*", "place.*")
    )
    segments_to_fetch = F.collect_list(
        F.struct(*SEGMENT_KEY, "copies", "start", "size", "lead")
    ).alias("wanted")
    fetched_df = bloom_filter_join(
        texts_df, staging.store(distinct_df.groupBy("key").agg(segments_to_fetch))
    ).select("text", F.inline("wanted"))
    return fetched_df.withColumn(
        "content", F.substring("text", F.col("start") + 1, F.col("size"))
    ).drop("text", "start")


def _find_repeated_spans(
    texts_df: DataFrame, segments_df: DataFrame, window: int, crowd: int
) -> DataFrame:
    """Return the ``key`` and repeated ``spans`` of binary texts, given their segments."""
    with Staging(texts_df.sparkSession, "repeats") as staging:
        segments_df = staging.store(segments_df)
        shared_buckets_df = staging.store(
            segments_df.groupBy("bucket").count().filter("count > 1").select("bucket")
        )
        occurrences_df = staging.store(
            segments_df.join(shared_buckets_df, "bucket", "left_semi")
        )
        staging.release(segments_df, shared_buckets_df)
        runs_df = _find_repeat_runs(
            _deduplicate_segments(texts_df, occurrences_df, staging),
            window,
            window,
            crowd,
            staging,
        )
        start = F.col("start") + F.col("first")
        end = F.col("start") + F.col("last") + window
        spans = merge_spans(
            F.collect_set(F.struct(start.alias("start"), end.alias("end")))
        )
        return stored(
            occurrences_df.join(runs_df, list(SEGMENT_KEY))
            .groupBy("key")
            .agg(spans.alias("spans")),
            "repeats",
        )


def find_repeats(
    docs: DataFrame, window: int = WINDOW_BYTES, crowd: int = SKEW_THRESHOLD_SEGMENTS
) -> DataFrame:
    """Return the ``key`` and byte ``spans`` of documents containing a ``window``-byte substring repeated in the corpus.

    Spans cover every occurrence, including the first and any that overlap within a text. They are maximal, sorted
    and end-exclusive. Null and short texts have no spans. Duplicate rows count as repeats. ``crowd`` is the skew
    threshold: buckets with more distinct segments are split, which does not affect the result.
    """
    if not 1 <= window <= SLAB_BYTES:
        raise ValueError(f"A window has 1 to {SLAB_BYTES} bytes")
    texts_df = (
        select_key_and_text(docs)
        .withColumn("text", F.col("text").cast("binary"))
        .filter(F.length("text") >= window)
    )
    return _find_repeated_spans(
        texts_df,
        texts_df.mapInArrow(
            lambda batches: _segment_batches(batches, window), SEGMENT_SCHEMA
        ),
        window,
        crowd,
    )


def find_repeated_words(
    docs: DataFrame, window: int = WINDOW_WORDS, crowd: int = SKEW_THRESHOLD_SEGMENTS
) -> DataFrame:
    """Find repeats of ``window`` consecutive words, like :func:`find_repeats`, with ``word_spans`` in word offsets.

    Words of any length are split on ASCII whitespace, ASCII-lowercased and compared by their 64-bit hashes.
    """
    if not 1 <= window <= SLAB_BYTES // HASH_BYTES:
        raise ValueError(f"A window has 1 to {SLAB_BYTES // HASH_BYTES} words")

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            words = split_words(chunk["text"])
            text = binary_array(
                words.hashes.view(np.uint8), sizes_to_offsets(words.sizes) * HASH_BYTES
            )
            yield pa.record_batch({"key": chunk["key"], "text": text}).filter(
                words.sizes >= window
            )

    def to_word_span(span: Column) -> Column:
        # Round inward: hashes of different words can share a prefix or suffix, so a span may extend into adjacent words.
        bounds = {
            "start": F.ceil(span["start"] / HASH_BYTES),
            "end": F.floor(span["end"] / HASH_BYTES),
        }
        return F.struct(
            *[bound.cast("int").alias(name) for name, bound in bounds.items()]
        )

    texts_df = select_key_and_text(docs)
    window_bytes = window * HASH_BYTES
    # Hash and segment in a single mapInArrow call, because each call in a task needs its own Python worker.
    segments_df = texts_df.mapInArrow(
        lambda batches: _segment_batches(hash_words(batches), window_bytes),
        SEGMENT_SCHEMA,
    )
    repeats_df = _find_repeated_spans(
        texts_df.mapInArrow(hash_words, f"key {KEY_TYPE}, text binary"),
        segments_df,
        window_bytes,
        crowd,
    )
    return repeats_df.select(
        "key", F.transform("spans", to_word_span).alias("word_spans")
    )


def _text_outside_spans(decode_slice: Callable[[Column], Column]) -> Column:
    """Concatenate the byte slices of ``row.text`` outside ``spans``, converting each with ``decode_slice``."""

    def extract_slices(content: Column) -> Column:
        return slices_between_spans(
            F.col("spans"),
            F.length(content),
            lambda *substr_args: decode_slice(content.substr(*substr_args)),
        )

    return F.array_join(
        let(F.coalesce("row.text", F.lit("")).cast("binary"), extract_slices), ""
    )


def build_repeat_report(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    crowd: int = SKEW_THRESHOLD_SEGMENTS,
    words: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``spans`` from :func:`find_repeats` and the ``kept`` bytes for every row.

    If ``words`` is set, a second pass with that window size adds the ``word_spans`` from :func:`find_repeated_words`.
    These are reported but not removed.
    """
    repeats_df = find_repeats(docs, window, crowd)
    if words is not None:
        repeats_df = stored(
            repeats_df.join(find_repeated_words(docs, words, crowd), "key", "full"),
            "repeats",
        )
    span_cols = {
        name: F.coalesce(name, F.array()) for name in repeats_df.drop("key").columns
    }
    joined_df = join_findings(docs, repeats_df).withColumns(span_cols)
    n_bytes = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("bigint")
    remaining_bytes = _text_outside_spans(lambda content: content.cast("string")).cast(
        "binary"
    )
    return joined_df.select(
        "row.doc_id",
        n_bytes.alias("n_bytes"),
        *span_cols,
        remaining_bytes.alias("kept"),
    )


def remove_repeats(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Return all rows with the :func:`find_repeats` spans removed, along with any partial UTF-8 characters they leave."""
    text = _text_outside_spans(
        lambda content: F.btrim(
            F.make_valid_utf8(content.cast("string")), F.lit(REPLACEMENT_CHARACTER)
        )
    )
    return apply_text_edits(
        join_findings(docs, find_repeats(docs, window)), F.isnotnull("spans"), text
    )
