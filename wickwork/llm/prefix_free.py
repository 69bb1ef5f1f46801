"""Suffix sorting by prefix-free parsing (Boucher et al., 2019), for the texts within a single task.

Wherever a short window's rolling hash hits a trigger value, one phrase ends and the next begins, both including
the window. Repetitive texts therefore have few distinct phrases. No phrase suffix longer than the window is a
proper prefix of another, so text suffixes are ordered first by their phrase suffix's rank in the dictionary, then
by the rank of the following phrases in the parse. Only the dictionary and the parse are suffix-sorted.
"""

from typing import NamedTuple

import numpy as np

from wickwork.llm.batches import (
    MIX_MULTIPLIERS,
    binary_array,
    byte_sizes,
    concat_bytes,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
)

TRIGGER_BYTES = 6
PHRASE_BYTES = 32
WORD_BYTES = 8


def leading_words(content: np.ndarray) -> np.ndarray:
    """Read eight bytes at each position as a big-endian integer that sorts like the bytes, zero-padding the end."""
    padded = np.concatenate([content, np.zeros(WORD_BYTES, np.uint8)])
    return np.ndarray(len(content), ">u8", padded, strides=(1,)).astype(np.uint64)


def rolling_hashes(content: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` bytes. Each hash depends only on the bytes in its window."""
    hashed_width = min(width, WORD_BYTES)
    hashes = mix64(
        (leading_words(content) >> np.uint64(8 * (WORD_BYTES - hashed_width)))
        + MIX_MULTIPLIERS[1]
    )
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        hashes = (
            hashes[:-step] * (mix64(np.array([hashed_width]))[0] | np.uint64(1))
            + hashes[step:]
        )
        hashed_width += step
    return hashes[: max(0, len(content) - width + 1)]


class PrefixFreeParse(NamedTuple):
    """A phrase dictionary, plus each phrase's start offset, dictionary index and count of phrases left in its text."""

    starts: np.ndarray
    entries: np.ndarray
    remaining: np.ndarray
    dictionary: np.ndarray
    entry_sizes: np.ndarray


def parse_phrases(content: np.ndarray, offsets: np.ndarray) -> PrefixFreeParse:
    """Split the non-empty texts delimited by ``offsets`` into phrases. Phrases never cross text boundaries."""
    triggers = np.flatnonzero(
        rolling_hashes(content, TRIGGER_BYTES) < 2**64 // PHRASE_BYTES
    )
    is_within_text = (
        triggers + TRIGGER_BYTES
        <= offsets[np.searchsorted(offsets, triggers, side="right")]
    )
    starts = np.sort(np.concatenate([triggers[is_within_text], offsets[:-1]]))
    starts = starts[run_starts(starts)]
    text_ends = offsets[np.searchsorted(offsets, starts, side="right")]
    sizes = (
        np.minimum(np.append(starts[1:], len(content)) + TRIGGER_BYTES, text_ends)
        - starts
    )
    phrases = binary_array(
        content[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
    ).dictionary_encode()
    remaining = np.searchsorted(starts, text_ends) - np.arange(len(starts))
    distinct = phrases.dictionary
    return PrefixFreeParse(
        starts,
        phrases.indices.to_numpy(),
        remaining,
        concat_bytes(distinct),
        byte_sizes(distinct),
    )


def suffix_ranks(keys: np.ndarray, lengths: np.ndarray, depth: int) -> np.ndarray:
    """Compute the inverse suffix array of multiple strings by prefix doubling. Equal suffixes share a rank.

    ``keys`` order the suffixes by their first ``depth`` symbols, and ``lengths`` holds the suffix lengths.
    """
    size = len(keys)
    ranks = np.zeros(size, np.int64)
    tied = np.arange(size)
    sorted_positions = np.arange(size)
    while len(tied):
        sort_order = np.argsort(keys)
        tied = tied[sort_order]
        is_run_start = run_starts(keys[sort_order])
        ranks[tied] = np.maximum.accumulate(sorted_positions * is_run_start)
        unresolved = np.flatnonzero(
            ~(is_run_start & np.append(is_run_start[1:], True))
            & (lengths[tied] >= depth)
        )
        tied = tied[unresolved]
        sorted_positions = sorted_positions[unresolved]
        next_ranks = (ranks[np.minimum(tied + depth, size - 1)] + 1) * (
            lengths[tied] > depth
        )
        keys = ranks[tied] * (size + 1) + next_ranks
        depth = 2 * depth
    return ranks


def _dictionary_ranks(parsed: PrefixFreeParse) -> np.ndarray:
    suffix_lengths = np.repeat(
        np.cumsum(parsed.entry_sizes), parsed.entry_sizes
    ) - np.arange(len(parsed.dictionary))
    prefix_lengths = np.minimum(suffix_lengths, WORD_BYTES - 1).astype(np.uint64)
    masked_bits = (WORD_BYTES - prefix_lengths) * 8
    keys = (
        leading_words(parsed.dictionary) >> masked_bits << masked_bits | prefix_lengths
    )
    return suffix_ranks(keys, suffix_lengths, WORD_BYTES - 1)


def argsort_suffixes(
    content: np.ndarray, offsets: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the indices that sort ``positions`` by suffix. Each suffix stops at the end of its own text."""
    parsed = parse_phrases(content, offsets)
    dictionary_ranks = _dictionary_ranks(parsed)
    entry_starts = sizes_to_offsets(parsed.entry_sizes)[parsed.entries]
    parse_ranks = suffix_ranks(dictionary_ranks[entry_starts], parsed.remaining, 1)
    next_parse_ranks = (np.roll(parse_ranks, -1) + 1) * (parsed.remaining > 1)

    phrase_indices = np.searchsorted(parsed.starts, positions, side="right") - 1
    phrase_suffix_ranks = dictionary_ranks[
        entry_starts[phrase_indices] + positions - parsed.starts[phrase_indices]
    ]
    return np.argsort(
        phrase_suffix_ranks * (len(parse_ranks) + 1) + next_parse_ranks[phrase_indices]
    )
