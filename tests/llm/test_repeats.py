import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    as_pairs,
    assert_preserves_columns,
    documents,
    mutate_text,
    with_ids,
    random_text,
    records,
    runs,
    split_on_whitespace,
)
from wickwork.llm.batches import sizes_to_offsets
from wickwork.llm.prefix_free import argsort_suffixes, parse_phrases
from wickwork.llm.queries import repeated_passages
from wickwork.llm.repeats import remove_repeats, build_repeat_report


def concatenate_texts(texts: list[bytes]):
    return np.frombuffer(b"".join(texts), np.uint8), sizes_to_offsets(
        np.array([len(text) for text in texts])
    )


@pytest.mark.parametrize("alphabet", [b"\x00", b"\x00\xff", b"abc", bytes(range(256))])
@pytest.mark.parametrize("seed", range(5))
def test_prefix_free_suffix_array_matches_naive_sort(alphabet, seed):
    rng = random.Random(seed)
    fragments = [
        bytes(rng.choices(alphabet, k=rng.choice([1, 3, 40, 200]))) for _ in range(6)
    ]
    texts = [b"".join(rng.choices(fragments, k=rng.randrange(1, 8))) for _ in range(8)]
    content, offsets = concatenate_texts(texts)
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    assert [
        suffixes[i] for i in argsort_suffixes(content, offsets, np.arange(len(content)))
    ] == sorted(suffixes)


def test_repetitive_texts_have_a_small_dictionary():
    content, offsets = concatenate_texts(
        [mutate_text(random_text(1, 500), seed, 1).encode() for seed in range(50)]
    )
    assert len(parse_phrases(content, offsets).dictionary) < len(content) / 10


def brute_force_repeats(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[i : i + window])
        for text in texts
        for i in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        start_ranges = runs(
            i
            for i in range(len(text) - window + 1)
            if window_counts[hash(text[i : i + window])] > 1
        )
        covered = {
            i for start, end in start_ranges for i in range(start, end + window - 1)
        }
        yield doc_id, len(text), runs(covered), bytes(
            byte for i, byte in enumerate(text) if i not in covered
        )


def brute_force_repeated_words(rows, window):
    texts = [tuple(split_on_whitespace(text)) for _, text in rows]
    window_counts = Counter(
        hash(text[i : i + window])
        for text in texts
        for i in range(len(text) - window + 1)
    )
    for text in texts:
        start_ranges = runs(
            i
            for i in range(len(text) - window + 1)
            if window_counts[hash(text[i : i + window])] > 1
        )
        yield {i for start, end in start_ranges for i in range(start, end + window - 1)}


PASSAGE = random_text(1, 120)
EDGE = random_text(2, 100)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        f"{random_text(seed, seed % 50)} {PASSAGE} {random_text(-seed - 1000, 30)}"
        for seed in range(100, 140)
    ),
    *(mutate_text(random_text(3, 400), seed, 3) for seed in range(20)),
    f"<{EDGE[:400]}>",
    f"[{EDGE[:400]}]",
    f"({EDGE[:399]})",
    "a" * 400,
    "b" * 401,
    "xyz" * 2000,
    "é" + "ü" * 150 + random_text(4, 20) + "é",
    "©" + "ü" * 150 + random_text(4, 20) + "è",
    f"{random_text(5, 90)} | {random_text(5, 90)}",
    f"{random_text(6, 30_000)} {random_text(7, 9000)}",
    random_text(7, 9000),
]
ROWS = [
    *with_ids(TEXTS),
    (900, random_text(8, 90)),
    (900, random_text(8, 90)),
    (900, random_text(9, 90)),
    (None, PASSAGE + "!"),
]


@pytest.mark.parametrize("window, crowd", [(400, 2048), (400, 3), (9, 2048)])
def test_spans_match_brute_force_regardless_of_bucket_splitting(spark, window, crowd):
    rows = ROWS if window == 400 else ROWS[:30]
    report = records(build_repeat_report(documents(spark, rows), window, crowd))
    actual = [
        (row["doc_id"], row["n_bytes"], as_pairs(row["spans"]), row["kept"])
        for row in report
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_repeats(rows, window), key=repr
    )


@pytest.mark.parametrize("words, crowd", [(50, 8), (2, 2048)])
def test_word_spans_match_brute_force(spark, words, crowd):
    rows = ROWS if words == 50 else ROWS[:70]
    report = records(
        build_repeat_report(documents(spark, rows), crowd=crowd, words=words)
    )
    actual = [(row["doc_id"], as_pairs(row["word_spans"])) for row in report]
    expected = [
        (doc_id, runs(covered))
        for (doc_id, _), covered in zip(rows, brute_force_repeated_words(rows, words))
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_word_repeats_below_byte_threshold_are_counted_but_not_removed(spark, tmp_path):
    at_threshold = random_text(1, 50)
    below_threshold = random_text(2, 49)
    long_word = "x" * 400
    texts = [
        f"a {at_threshold} b",
        at_threshold.upper().replace(" ", "\n"),
        f"c {below_threshold} d",
        below_threshold,
        long_word,
        long_word,
        None,
    ]
    documents(spark, with_ids(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = (
        repeated_passages(spark, str(tmp_path))
        .orderBy("doc_id")
        .select("n_removed", "n_repeated_words")
    )
    assert list(map(tuple, report_df.collect())) == [
        (0, 50),
        (0, 50),
        (0, 0),
        (0, 0),
        (400, 0),
        (400, 0),
        (0, 0),
    ]


def test_removal_yields_valid_utf8_and_preserves_rows_without_repeats(spark):
    docs = documents(
        spark, with_ids([f"aé{PASSAGE}éb", f"c©{PASSAGE}èd", "� clean", None])
    )
    texts = {
        row["doc_id"]: row["text"]
        for row in assert_preserves_columns(remove_repeats(docs), docs)
    }
    assert texts == {0: "ab", 1: "cd", 2: "� clean", 3: None}


def test_empty_input_has_no_repeats(spark):
    assert records(build_repeat_report(documents(spark, []))) == []


def test_texts_without_words_have_no_word_spans(spark):
    report = records(
        build_repeat_report(documents(spark, with_ids([None, "", " " * 500])), words=50)
    )
    assert [row["word_spans"] for row in report] == [[], [], []]
