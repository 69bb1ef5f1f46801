import re

import pytest

from tests.llm.corpora import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    as_pairs,
    assert_preserves_columns,
    documents,
    with_ids,
    random_text,
    records,
    runs,
)
from wickwork.llm.decontamination import (
    cut_contamination,
    drop_contaminated,
    find_contamination,
)
from wickwork.llm.documents import FILTER_WORDS
from wickwork.operators import joins
from wickwork.sources.tables import create_literal_table

QUESTION = random_text(1, 25)
TEN, NINE = (" ".join(QUESTION.split()[3 : 3 + size]) for size in (10, 9))
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (2, QUESTION),
    (10, f"{TEN} more"),
    (3, "École, 42"),
    (4, None),
    (5, "?!"),
    (None, "no id"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    QUESTION,
    f"Before: {TEN.upper().replace(' ', '_-')}! After.",
    f"{NINE} stop {NINE}",
    f"{TEN} {TEN} École 42 x école 42",
    "there is no ID",
    f"{random_text(2, 50_000)} {QUESTION}",
]
ROWS = [*with_ids(TEXTS), (7, QUESTION), (7, "another text"), (None, TEN)]


def benchmark(spark, items):
    return create_literal_table(spark, {"item_id": "bigint", "text": "string"}, items)


def words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def brute_force_contamination(doc_id, text):
    doc_words = words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item, ngram_size = words(item), min(10, len(words(item)))
        ngrams = {
            tuple(item[i : i + ngram_size])
            for i in range(len(item) - ngram_size + 1)
            if item
        }
        starts = [
            i
            for i in range(len(doc_words))
            if tuple(doc_words[i : i + ngram_size]) in ngrams
        ]
        hit_positions |= {
            start + offset for start in starts for offset in range(ngram_size)
        }
        item_ids |= {str(item_id)} if starts and item_id is not None else set()
    return (
        doc_id,
        len(doc_words),
        len(hit_positions),
        runs(hit_positions),
        sorted(item_ids),
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_hits_match_brute_force_with_and_without_broadcast(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rows = records(
        find_contamination(documents(spark, ROWS), benchmark(spark, BENCHMARK_ITEMS))
    )
    actual = [
        (
            row["doc_id"],
            row["n_words"],
            row["n_hit"],
            as_pairs(row["spans"]),
            row["item_ids"],
        )
        for row in rows
    ]
    assert sorted(actual, key=repr) == sorted(
        (brute_force_contamination(*row) for row in set(ROWS)), key=repr
    )


@pytest.mark.parametrize("filter_words", [FILTER_WORDS, 0])
def test_removes_contaminated_documents_or_spans_with_and_without_filter(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr("wickwork.llm.documents.FILTER_WORDS", filter_words)
    docs = documents(
        spark,
        [
            (1, f"(Before: {TEN.upper()}! After.)"),
            (2, NINE),
            (2, NINE),
            (3, None),
            (4, TEN),
        ],
    )
    benchmark_df = benchmark(spark, BENCHMARK_ITEMS[:1])
    assert sorted(
        row["doc_id"]
        for row in assert_preserves_columns(drop_contaminated(docs, benchmark_df), docs)
    ) == [2, 2, 3]
    cleaned = {
        row["doc_id"]: row["text"]
        for row in assert_preserves_columns(cut_contamination(docs, benchmark_df), docs)
    }
    assert cleaned == {1: "(Before: After.)", 2: NINE, 3: None, 4: ""}


def test_handles_empty_tables(spark):
    assert (
        records(
            find_contamination(documents(spark, []), benchmark(spark, BENCHMARK_ITEMS))
        )
        == []
    )
    (row,) = records(
        find_contamination(documents(spark, [(1, QUESTION)]), benchmark(spark, []))
    )
    assert (row["n_words"], row["n_hit"], row["item_ids"]) == (25, 0, [])
