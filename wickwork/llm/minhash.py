"""Shingle sets and MinHash sketches, computed inside tasks for near-duplicate detection."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from wickwork.llm.batches import (
    binary_array,
    hash_columns,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    slices,
    split_words,
)

PARITY_BITS_PER_SHINGLE = 4
WORDS_PER_BATCH = 2**20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent``. Candidates come from a left and a right group of ``halves`` half keys, where each half key
    hashes ``rows`` minhashes. Every (left, right) pair is the key of one LSH table. The defaults therefore give
    400 tables of six rows from 120 minhashes instead of 2,400, with a false negative rate of 3.5e-5 at 75 percent
    similarity and 1e-8 at 85 percent.
    """

    percent: int = 75
    shingle_words: int = 5
    rows: int = 3
    halves: int = 20
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.rows, self.halves) < 1
        ):
            raise ValueError(
                "The percentage must be 1 to 100, and words, rows and halves at least 1"
            )

    def miss_rate(self, jaccard: float) -> float:
        """Return the probability that two sets with this Jaccard similarity do not collide in any LSH table."""
        return 1 - (1 - (1 - jaccard**self.rows) ** self.halves) ** 2

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes.

        A text with fewer than ``shingle_words`` words has one shingle, or none if it has no words.
        """
        words = split_words(texts)
        starts = sizes_to_offsets(np.maximum(words.sizes, self.shingle_words))
        padded = np.zeros(starts[-1] + self.shingle_words, np.uint64)
        padded[concat_ranges(starts[:-1], words.sizes)] = words.hashes
        shingles = hash_columns(
            padded[shift : shift + starts[-1]] for shift in range(self.shingle_words)
        )
        counts = np.maximum(words.sizes - self.shingle_words + 1, np.sign(words.sizes))
        sorted_shingles = (
            np.sort(shingles[start : start + count])
            for start, count in zip(starts.tolist(), counts.tolist())
        )
        return [values[run_starts(values)] for values in sorted_shingles]

    def half_keys(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return a row of half keys per set, left group first. Keys at different positions never match."""
        num_halves = 2 * self.halves
        non_empty_idx = np.flatnonzero(sizes)
        multipliers = mix64(
            np.arange(num_halves * self.rows) + (self.seed + 1 << 32)
        ).astype(np.uint32) | np.uint32(1)
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        starts = sizes_to_offsets(sizes)[non_empty_idx]
        minhashes = np.zeros((len(multipliers), len(sizes)), np.uint64)
        minhashes[:, non_empty_idx] = [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in multipliers
        ]
        return (
            hash_columns(
                [np.arange(num_halves)[:, None], *np.split(minhashes, self.rows)]
            )
            .view(np.int64)
            .T
        )

    def sketch(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Compute the ``size``, ``digest``, half keys (``halves``) and ``parity`` bitmap of each text's shingle set."""
        sets = self.shingle_sets(texts)
        shingles = np.concatenate(sets)
        sizes = np.array([len(values) for values in sets])
        half_keys = self.half_keys(shingles, sizes)
        return {
            "size": pa.array(sizes),
            "digest": pa.array([xxh3_128_digest(values) for values in sets]),
            "halves": pa.ListArray.from_arrays(
                np.arange(len(sets) + 1) * half_keys.shape[1], half_keys.ravel()
            ),
            "parity": parity_bitmaps(shingles, sizes),
        }

    def could_link(self, size_sums: np.ndarray, diff_sizes: np.ndarray) -> np.ndarray:
        """Check whether pairs of sets meet the threshold, given their summed sizes and symmetric difference sizes."""
        return 100 * (size_sums - diff_sizes) >= self.percent * (size_sums + diff_sizes)

    def links(self, left_texts: pa.Array, right_texts: pa.Array) -> np.ndarray:
        """Check whether each pair of texts meets the Jaccard threshold, using their full shingle sets."""
        texts = pa.concat_arrays([left_texts, right_texts]).dictionary_encode()
        sets = self.shingle_sets(texts.dictionary)
        pairs = [
            (sets[left], sets[right])
            for left, right in texts.indices.to_numpy().reshape(2, -1).T
        ]
        diff_sizes = np.array(
            [len(np.setxor1d(*pair, assume_unique=True)) for pair in pairs]
        )
        return self.could_link(
            np.array([len(left) + len(right) for left, right in pairs]), diff_sizes
        )


def parity_bitmaps(shingles: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a bitmap of power-of-two length for each set, where every shingle toggles one bit."""
    lengths = 2 ** np.ceil(
        np.log2(np.maximum(sizes * PARITY_BITS_PER_SHINGLE, 64))
    ).astype(np.int64)
    offsets = sizes_to_offsets(lengths)
    bit_positions = np.repeat(offsets[:-1], sizes) + (
        shingles.view(np.int64) & np.repeat(lengths - 1, sizes)
    )
    return binary_array(
        np.packbits(
            np.bincount(bit_positions, minlength=offsets[-1]).astype(np.uint8) & 1
        ),
        offsets // 8,
    )


class ParityBitmaps:
    """Lower bounds on symmetric difference size: a bit can differ only due to a shingle in exactly one of two sets."""

    def __init__(self, bitmaps: pa.Array | pa.ChunkedArray):
        self._words = [
            np.frombuffer(bitmap, np.uint64) for bitmap in bitmaps.to_pylist()
        ]
        self._lengths = np.array([len(words) for words in self._words])

    def least_differences(
        self, left_rows: np.ndarray, right_rows: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on the symmetric difference size for each pair of rows."""
        lengths = np.minimum(self._lengths[left_rows], self._lengths[right_rows])
        lower_bounds = np.zeros(len(left_rows), np.int64)
        for length in np.unique(lengths):
            pair_idx = np.flatnonzero(lengths == length)
            rows, inverse = np.unique(
                [left_rows[pair_idx], right_rows[pair_idx]], return_inverse=True
            )
            folded = np.stack(
                [
                    np.bitwise_xor.reduce(self._words[row].reshape(-1, length))
                    for row in rows
                ]
            )
            for batch in slices(lengths[pair_idx], WORDS_PER_BATCH):
                left, right = inverse.reshape(2, -1)[:, batch]
                lower_bounds[pair_idx[batch]] = np.bitwise_count(
                    folded[left] ^ folded[right]
                ).sum(axis=1)
        return lower_bounds
