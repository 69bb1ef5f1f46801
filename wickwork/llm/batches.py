"""NumPy and Arrow helpers for work inside tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text and numbers are worked on in pieces whose temporary arrays stay in the processor's cache.
CACHE_CHUNK_BYTES = 2**18
CACHE_CHUNK_ROWS = 2**15

# The multipliers of the SplitMix64 finaliser.
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every bit depends on all others."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of each row of some equally long columns of 64-bit integers."""
    hashes = MIX_MULTIPLIERS[0]
    for column in columns:
        hashes = hashes + column.view(np.uint64)
        hashes *= MIX_MULTIPLIERS[1]
        hashes ^= hashes >> np.uint64(32)
    return hashes


def apply_in_chunks(
    step: Callable[..., Sequence[np.ndarray]], columns: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """``step(*columns)`` for ``CACHED_ROWS`` rows at a time, with the columns that it returns joined again."""
    starts = range(0, len(columns[0]) or 1, CACHE_CHUNK_ROWS)
    pieces = [
        step(*(column[start : start + CACHE_CHUNK_ROWS] for column in columns))
        for start in starts
    ]
    return list(map(np.concatenate, zip(*pieces)))


def last_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Where each unsigned 64-bit hash occurs last, found in linear time.

    The top bits of a hash choose a slot, which keeps the last row. Hashes that lose theirs try again among themselves.
    """
    bits = len(hashes).bit_length() + 1
    slots = (hashes >> np.uint64(64 - bits)).view(np.int64)
    table = np.empty(2**bits, np.int32)
    table[slots] = rows = np.arange(len(hashes), dtype=np.int32)
    found = table.take(slots)
    earlier = np.flatnonzero(found != rows)
    lost = np.compress(
        hashes.take(found.take(earlier)) != hashes.take(earlier), earlier
    )
    if len(lost):
        found[lost] = lost.take(
            last_occurrences(hashes.take(lost) * MIX_MULTIPLIERS[0])
        )
    return found


def argsort_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """The order that sorts rows of non-negative integers, first column first.

    A radix sort whose digits are as many columns as fit into one word beside the row number. NumPy sorts plain
    words many times faster than it sorts by keys.
    """
    numbers = np.arange(len(columns[0]), dtype=np.uint64)
    row_bits = len(numbers).bit_length()
    digits, used = [], 64
    for column in reversed(columns):
        bits = max(1, int(column.max(initial=0)).bit_length())
        if row_bits + bits > 64:
            raise OverflowError(
                f"{len(numbers)} values of {bits} bits are too many to sort at once"
            )
        if used + bits > 64:
            digits.append(0)
            used = row_bits
        digits[-1] |= np.left_shift(column, used, dtype=np.uint64, casting="unsafe")
        used += bits
    order = slice(None)
    for digit in digits:
        step = digit[order]
        step |= numbers
        step.sort()
        step &= np.uint64(2**row_bits - 1)
        order = (
            step.view(np.int64)
            if digit is digits[0]
            else order.take(step.view(np.int64))
        )
    return order


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these sizes start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after another."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """A mask of the elements that differ from the one before them."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into consecutive slices whose sizes add up to about ``limit``, or to one larger row."""
    cuts = [
        *np.flatnonzero(run_starts(sizes_to_offsets(sizes)[:-1] // limit)),
        len(sizes),
    ]
    return (slice(int(start), int(end)) for start, end in zip(cuts, cuts[1:]))


def byte_sizes(values: pa.Array) -> np.ndarray:
    """The length in bytes of each string or binary value."""
    return pc.binary_length(values).to_numpy().astype(np.int64)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches into chunks with about ``limit`` bytes of ``text``, which bounds a task's working memory."""
    for batch in batches:
        for rows in slices(byte_sizes(batch["text"]), limit):
            yield batch[rows]


def binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of an array cut at the offsets, without a copy."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_bytes(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The bytes of all binary values, one after another."""
    whole = pa.concat_arrays(
        values.chunks if isinstance(values, pa.ChunkedArray) else [values]
    )
    return np.frombuffer(whole.buffers()[2] or b"", np.uint8)[: byte_sizes(whole).sum()]


class HashedWords(NamedTuple):
    """The words of some texts: a 64-bit hash of each occurrence, and the number of words per text."""

    hashes: np.ndarray
    sizes: np.ndarray


def _hash_spans(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash non-empty spans of bytes, eight bytes at a time. Eight more bytes must follow the last span."""
    eights = np.ndarray(len(content) - 7, "<u8", content, strides=(1,))

    def piece(places: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return eights[places] << (64 - 8 * np.minimum(remaining, 8)).view(np.uint64)

    hashes = (
        mix64(piece(starts, lengths)) + lengths.view(np.uint64) * MIX_MULTIPLIERS[0]
    )
    long = np.flatnonzero(lengths > 8)
    more = (lengths[long] - 1) >> 3
    owners = np.repeat(long, more)
    skipped = 8 * concat_ranges(np.ones_like(more), more)
    later = mix64(
        piece(starts[owners] + skipped, lengths[owners] - skipped) + mix64(skipped)
    )
    hashes[long] += np.add.reduceat(later, sizes_to_offsets(more)[:-1])
    return hashes


def split_words(texts: pa.Array) -> HashedWords:
    """Lower-case A to Z and split at ASCII white space."""
    found = []
    for rows in slices(byte_sizes(texts), CACHE_CHUNK_BYTES):
        raw = texts[rows].cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        content = np.frombuffer(b" ".join([b"", *raw, b" " * 8]).lower(), np.uint8)
        is_space = (content == ord(" ")) | (
            content - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
        )
        starts, ends = (
            (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
        )
        sizes = np.diff(
            np.searchsorted(starts, sizes_to_offsets(byte_sizes(texts[rows]) + 1))
        )
        found.append((_hash_spans(content, starts, ends - starts), sizes))
    return HashedWords(*map(np.concatenate, zip(*found)))


def single_row_batch(schema: pa.Schema, **values) -> pa.RecordBatch:
    """A batch of a single row. Arrays become its list cells without a Python loop."""

    def cell(field: pa.Field) -> pa.Array:
        value = values[field.name]
        if pa.types.is_list(field.type):
            return pa.ListArray.from_arrays(
                [0, len(value)], pa.array(value, field.type.value_type)
            )
        return pa.array([value], field.type)

    return pa.record_batch([cell(field) for field in schema], schema=schema)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    """The rows of batches one by one, for tables whose every row is a large piece of work."""
    return (row for batch in batches for row in batch.to_struct_array())
