"""Compact binary encodings of numeric columns, for tables and shuffles that hold several values per token."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard

from wickwork.llm.batches import (
    CACHE_CHUNK_BYTES,
    CACHE_CHUNK_ROWS,
    binary_array,
    byte_sizes,
    concat_bytes,
    sizes_to_offsets,
    slices,
)

VARINT_BITS = 15
CONTINUATION_BIT = 1 << VARINT_BITS


def _signed_type(bits: int) -> type:
    return np.int32 if bits < 32 else np.int64


def pack_integers(values: np.ndarray) -> bytes:
    """Split non-negative integers into byte planes and compress them with Zstandard."""
    bits = int(values.max(initial=1)).bit_length()
    planes = [(values >> shift).astype(np.uint8) for shift in range(0, bits, 8)]
    return bytes([len(planes)]) + zstandard.compress(b"".join(planes), 1)


def unpack_ids(packed: bytes) -> np.ndarray:
    """Decode :func:`pack_integers` output, as int32 if all values fit. Intended for values used only in lookups."""
    top_plane, *lower_planes = np.frombuffer(
        zstandard.decompress(packed[1:]), np.uint8
    ).reshape(packed[0], -1)[::-1]
    values = top_plane.astype(
        _signed_type(8 * len(lower_planes) + int(top_plane.max(initial=0)).bit_length())
    )
    for plane in lower_planes:
        values <<= 8
        values |= plane
    return values


def unpack_integers(packed: bytes) -> np.ndarray:
    """Decode :func:`pack_integers` output as int64."""
    return unpack_ids(packed).astype(np.int64, copy=False)


def pack_floats(values: np.ndarray) -> bytes:
    """Compress doubles losslessly."""
    return zstandard.compress(values.astype("<f8").tobytes(), 3)


def unpack_floats(packed: bytes) -> np.ndarray:
    """Decode :func:`pack_floats` output."""
    return np.frombuffer(zstandard.decompress(packed), "<f8")


def _encode_varints(columns: Sequence[np.ndarray], sizes: np.ndarray) -> pa.Array:
    max_value = max(int(column.max(initial=0)) for column in columns)
    values = np.stack(
        columns,
        axis=1,
        dtype=np.min_scalar_type(max_value | CONTINUATION_BIT),
        casting="unsafe",
    ).ravel()
    max_digits = max(1, -(-max_value.bit_length() // VARINT_BITS))
    digits = np.empty((len(values), max_digits), "<u2")
    is_used = np.ones((len(values), max_digits), bool)
    for digit_index in range(max_digits - 1):
        is_used[:, digit_index + 1] = has_more = values >= CONTINUATION_BIT
        digits[:, digit_index] = values.astype(np.uint16) | has_more * np.uint16(
            CONTINUATION_BIT
        )
        values >>= VARINT_BITS
    digits[:, -1] = values
    used_indices = np.flatnonzero(is_used)
    offsets = np.searchsorted(
        used_indices, sizes_to_offsets(sizes) * len(columns) * max_digits
    )
    return binary_array(digits.take(used_indices), offsets * digits.itemsize)


def encode_messages(columns: Sequence[np.ndarray], sizes: np.ndarray) -> pa.Array:
    """Encode rows of non-negative integers as messages of ``sizes`` rows each, using varints with two-byte digits.

    There is no header or Python call per message, so even single-row messages are cheap.
    """
    offsets = sizes_to_offsets(sizes)
    chunks = [
        _encode_varints(
            [column[offsets[batch.start] : offsets[batch.stop]] for column in columns],
            sizes[batch],
        )
        for batch in slices(sizes, CACHE_CHUNK_ROWS)
    ]
    return pa.chunked_array(chunks, pa.binary()).combine_chunks()


def _decode_varints(messages: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode varints by accumulating preceding digits, so that each varint's last digit holds its full value."""
    digits = concat_bytes(messages).view("<u2")
    has_more = digits >= CONTINUATION_BIT
    low_bits = digits & np.uint16(CONTINUATION_BIT - 1)
    continuation_masks = [has_more[:-1]]
    while continuation_masks[-1].any():
        continuation_masks.append(
            continuation_masks[-1][1:] & continuation_masks[-1][:-1]
        )
    values = digits.astype(_signed_type(VARINT_BITS * len(continuation_masks)))
    for lag, is_same_varint in enumerate(continuation_masks[:-1], 1):
        values[lag:] <<= is_same_varint * np.uint8(VARINT_BITS)
        values[lag:] |= is_same_varint * low_bits[:-lag]
    return np.compress(~has_more, values)


def decode_messages(
    messages: pa.Array | pa.ChunkedArray, n_columns: int
) -> list[np.ndarray]:
    """Decode messages into columns, preserving row order. Small values are returned as int32."""
    chunks = [
        messages[batch] for batch in slices(byte_sizes(messages), CACHE_CHUNK_BYTES)
    ] or [messages]
    decoded_chunks = list(map(_decode_varints, chunks))
    return [
        np.concatenate([chunk[index::n_columns] for chunk in decoded_chunks])
        for index in range(n_columns)
    ]
