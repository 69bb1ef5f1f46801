import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    with_ids,
    random_text,
    records,
)
from wickwork.llm.mixing import (
    Margin,
    fit_mixture,
    mixture_report,
    sample_mixture,
    tempered_margins,
    vocabulary_topic,
)

SOURCES = ["web", "books", None]
LANGUAGES = ["en", "de"]
SOURCE_SHARES = {"web": 2, "books": 1, None: 1, "absent": 9}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    rows = [
        (
            doc_id,
            "word " * rng.randint(20, 40),
            rng.choices(LANGUAGES, [3, 1])[0],
            rng.choices(SOURCES, [8, 1, 1])[0],
        )
        for doc_id in range(3000)
    ]
    edge_case_rows = [
        (-1, None),
        (-2, ""),
        (-3, "word " * 100_000, "en", "spam"),
        (None, "word"),
        rows[0],
    ]
    return documents(spark, rows + edge_case_rows)


@pytest.fixture(scope="module")
def mixture(docs):
    margins = {
        "source": Margin(F.col("source"), SOURCE_SHARES),
        "label": Margin(F.col("lang"), exponent=0),
    }
    return fit_mixture(docs, margins, token_share=0.25, tolerance=1e-5)


def test_rates_match_reference_raking_and_sample_meets_targets(docs, mixture):
    report = records(mixture_report(docs, mixture))
    token_budget = 0.25 * sum(row["n_tokens"] for row in report)
    tokens, rates, sampled_tokens = np.zeros((3, 3, 2))
    for row in report:
        if row["cell"]["source"] == "spam" or not row["n_tokens"]:
            assert (row["rate"], row["copies"]) == (0, 0)
            continue
        cell = SOURCES.index(row["cell"]["source"]), LANGUAGES.index(
            row["cell"]["label"]
        )
        tokens[cell] += row["n_tokens"]
        sampled_tokens[cell] += row["n_tokens"] * row["copies"]
        rates[cell] = row["rate"]
        assert abs(row["copies"] - row["rate"]) < 1
    raked_tokens = tokens.copy()
    for _ in range(100):
        raked_tokens *= (
            token_budget
            * np.array([[0.5], [0.25], [0.25]])
            / raked_tokens.sum(axis=1, keepdims=True)
        )
        raked_tokens *= token_budget * 0.5 / raked_tokens.sum(axis=0)
    assert mixture.converged and len(report) == 3005
    assert rates == pytest.approx(raked_tokens / tokens, rel=1e-4)
    assert sampled_tokens == pytest.approx(raked_tokens, rel=0.12)


def test_sample_matches_report_regardless_of_partitioning(docs, mixture):
    expected = Counter(
        (row["doc_id"], row["copies"])
        for row in records(mixture_report(docs, mixture))
        if row["copies"]
    )
    sample_df = sample_mixture(
        docs.withColumn("copies", F.lit("mine")).repartition(3), mixture
    )
    assert sample_df.columns == [*docs.columns, "copies"]
    rows = records(sample_df)
    assert Counter((row["doc_id"], row["copies"]) for row in rows) == expected
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def test_conflicting_targets_report_non_convergence(spark):
    docs = documents(spark, [(1, "word", "en", "web"), (2, "word", "de", "books")])
    margins = {
        "source": Margin(F.col("source"), {"web": 9, "books": 1}),
        "lang": Margin(F.col("lang"), exponent=0),
    }
    mixture = fit_mixture(docs, margins, max_sweeps=2)
    assert not mixture.converged
    assert [row["rate"] for row in records(mixture.rates)] == pytest.approx([0.5, 0.5])


def test_empty_input_returns_empty_sample(spark):
    docs = documents(spark, [])
    assert records(sample_mixture(docs, fit_mixture(docs, tempered_margins()))) == []


def test_topic_is_determined_by_vocabulary(spark):
    texts = [
        random_text(1, 50),
        " ".join(reversed(random_text(1, 50).split())) + " of a",
        *EDGE_CASE_TEXTS[:5],
    ]
    topics_df = documents(spark, with_ids(texts)).select(
        vocabulary_topic(F.split("text", " "))
    )
    first, second, *edge_case_topics = (row[0] for row in topics_df.collect())
    assert (
        first.startswith("topic") and second == first and edge_case_topics == [None] * 5
    )
