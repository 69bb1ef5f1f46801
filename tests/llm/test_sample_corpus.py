"""Integration tests for the built-in report queries on the sample corpus."""

import hashlib
import os
import re

import duckdb
import pytest

from tests.comparing import assert_same_table
from tests.llm.corpora import index_by_doc_id, records
from tests.llm.test_credentials import STANDALONE_RULES
from tests.llm.test_near_duplicates import brute_force_components as components_of
from tests.llm.test_repeats import brute_force_repeats as repeats_of
from tests.llm.test_repeats import brute_force_repeated_words
from wickwork.llm import queries, queries_sql


@pytest.fixture(scope="module")
def folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def texts(spark, folder) -> list[tuple]:
    return [
        (row["doc_id"], row["text"])
        for row in records(queries.read_corpus_table(spark, folder))
    ]


def test_contamination_matches_reference_sql(spark, folder):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        expected = connection.sql(queries_sql.BENCHMARK_CONTAMINATION).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(
        queries.benchmark_contamination(spark, folder).toArrow(), expected
    )


def test_identifies_languages_of_held_out_documents(spark, folder):
    docs = index_by_doc_id(queries.read_corpus_table(spark, folder))
    held_out = [
        row
        for row in records(queries.language_predictions(spark, folder))
        if row["held_out"]
    ]
    assert 0.2 < len(held_out) / len(docs) < 0.3
    assert sum(
        row["lang_pred"] == docs[row["doc_id"]]["lang"] for row in held_out
    ) >= 0.98 * len(held_out)


def test_near_duplicate_groups_match_brute_force(spark, folder, texts):
    results = records(queries.near_duplicate_groups(spark, folder))
    assert {
        row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in results
    } == components_of(texts)


def summarize_standalone_findings(text: str | None) -> tuple:
    findings = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            STANDALONE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    rule_indices = [rule_index for _, rule_index, _ in findings]
    spans = ",".join(span for *_, span in findings)
    return (
        *map(rule_indices.count, range(len(STANDALONE_RULES))),
        hashlib.sha256(spans.encode()).hexdigest(),
    )


def test_secret_counts_and_digests_match_brute_force(spark, folder, texts):
    expected = [
        (doc_id, *summarize_standalone_findings(text)) for doc_id, text in texts
    ]
    assert any(n_assign for _, n_assign, *_ in expected)
    assert sorted(
        map(tuple, queries.secret_scan(spark, folder).drop("spans").collect())
    ) == sorted(expected)


def test_repeated_passages_match_brute_force(spark, folder, texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
            len(word_indices),
        )
        for (doc_id, n_bytes, spans, retained), word_indices in zip(
            repeats_of(texts, 400), brute_force_repeated_words(texts, 50)
        )
    ]
    assert sorted(
        map(tuple, queries.repeated_passages(spark, folder).collect())
    ) == sorted(expected)
