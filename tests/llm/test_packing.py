import tracemalloc

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import split_on_whitespace
from wickwork.llm.batches import last_occurrences, argsort_rows, slices, split_words
from wickwork.llm.ngram_shards import ShardPartitioner, hash_ngrams, search_ngrams
from wickwork.llm.packing import (
    pack_integers,
    decode_messages,
    unpack_ids,
    unpack_integers,
    encode_messages,
)

NUMBERS = st.integers(0, 300) | st.integers(0, 2**63 - 1)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(st.lists(NUMBERS))
def test_integer_packing_round_trip(values):
    assert unpack_integers(pack_integers(np.array(values, np.int64))).tolist() == values


@hypothesis_settings
@given(st.lists(st.lists(st.tuples(NUMBERS, NUMBERS), min_size=1)))
def test_messages_decode_in_any_order(messages):
    rows = np.array([row for message in messages for row in message], np.int64).reshape(
        -1, 2
    )
    encoded = encode_messages(
        list(rows.T), np.array([len(message) for message in messages], np.int64)
    )
    expected = [row for message in reversed(messages) for row in message]
    assert list(zip(*decode_messages(encoded[::-1], 2))) == expected


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.sampled_from([*"zZÉé \t\n\x0b\x1c\x00\x85", "z" * 7, "y" * 8])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    words = split_words(pa.array(texts))
    expected = [word for text in texts for word in split_on_whitespace(text)]
    assert words.sizes.tolist() == [len(split_on_whitespace(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes, strict=True)))
        == len(set(expected))
        == len(set(words.hashes))
    )


@hypothesis_settings
@given(st.lists(st.integers(0, 50)))
def test_slices_cover_all_rows_and_exceed_limit_by_at_most_one_row(sizes):
    chunks = [sizes[row_slice] for row_slice in slices(np.array(sizes, np.int64), 20)]
    assert [size for chunk in chunks for size in chunk] == sizes
    assert all(chunk and sum(chunk[:-1]) < 20 for chunk in chunks)


@hypothesis_settings
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2**20, 2**45])] * 4)))
def test_rows_sort_lexicographically(rows):
    columns = [np.array([row[i] for row in rows], np.int64) for i in range(4)]
    assert [rows[i] for i in argsort_rows(columns)] == sorted(rows)


@hypothesis_settings
@given(*[st.lists(st.tuples(*[st.sampled_from([0, 1, 5, 2**33])] * 4), min_size=1)] * 2)
def test_search_finds_ngrams_and_contexts_regardless_of_id_magnitude(stored, queries):
    stored = sorted(set(stored))
    prefixes = sorted({ngram[:-1] for ngram in stored})
    stored_contexts, query_contexts, match_indices = search_ngrams(
        *[list(np.array(ngrams).T) for ngrams in (stored, queries)]
    )
    assert stored_contexts.tolist() == [prefixes.index(ngram[:-1]) for ngram in stored]
    assert query_contexts.tolist() == [
        prefixes.index(ngram[:-1]) if ngram[:-1] in prefixes else -1
        for ngram in queries
    ]
    assert match_indices.tolist() == [
        stored.index(ngram) if ngram in stored else -1 for ngram in queries
    ]


@hypothesis_settings
@given(
    *[
        st.lists(
            st.tuples(*[st.sampled_from([0, 5, 2**24, 2**31 - 1, 2**31])] * 3),
            min_size=1,
        )
    ]
    * 2
)
def test_search_finds_ngrams_with_mixed_integer_widths(stored, queries):
    stored = sorted(set(stored))
    unpacked = [
        [unpack_ids(pack_integers(column)) for column in np.array(ngrams).T]
        for ngrams in (stored, queries)
    ]
    assert search_ngrams(*unpacked)[-1].tolist() == [
        stored.index(ngram) if ngram in stored else -1 for ngram in queries
    ]


@hypothesis_settings
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)))
def test_last_occurrences_handles_hash_prefix_collisions(hashes):
    last_index = {value: i for i, value in enumerate(hashes)}
    assert last_occurrences(np.array(hashes, np.uint64)).tolist() == [
        last_index[value] for value in hashes
    ]


def test_partitioner_emits_each_distinct_ngram_once_per_block():
    ngrams = list(np.random.default_rng(1).integers(0, 50, (3, 400_000)))
    for n_shards in (1, 255, 256, 70_000):
        partitioner = ShardPartitioner(
            n_shards, hash_ngrams([np.array([7])] * 2), np.array([3])
        )
        shards, distinct_rows, representative_rows = partitioner.arrange(ngrams)
        assert len(distinct_rows) == len(np.unique(hash_ngrams(ngrams)))
        assert np.array_equal(np.sort(distinct_rows), np.unique(representative_rows))
        assert all(
            np.array_equal(column[representative_rows], column) for column in ngrams
        )
        assert np.array_equal(
            shards, partitioner.shard_of(hash_ngrams(ngrams[:-1]), ngrams[-1])
        )
        assert np.array_equal(shards[distinct_rows], np.sort(shards[distinct_rows]))


def test_message_round_trip_has_low_memory_overhead():
    columns = np.random.default_rng(1).integers(0, 2**16, (3, 10**6))
    tracemalloc.start()
    try:
        decoded = decode_messages(
            encode_messages(list(columns), np.full(100, 10**4)), 3
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(decoded, columns)
    assert peak_bytes < 1.5 * columns.nbytes
