import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_ids,
    records,
    split_on_whitespace,
)
from wickwork.llm.katz import (
    KatzModel,
    fit_katz,
    good_turing_discounts,
    score_corpus,
    unigram_probabilities,
)
from wickwork.llm.ngram_shards import hash_ngrams
from wickwork.llm.token_blocks import BOUNDARY, UNKNOWN, encode_corpus

END_TOKEN = None


class ReferenceKatz:
    """Dictionary-based reference implementation of the Katz backoff model."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(order)
        )
        self.followers = defaultdict(dict)
        for ngram, count in self.counts.items():
            self.followers[ngram[:-1]][ngram[-1]] = count
        self.with_count = Counter(
            (len(ngram), count) for ngram, count in self.counts.items()
        )
        self.probability = cache(self.probability)
        self.context = cache(self.context)

    def grams(self, text):
        tokens = (
            [END_TOKEN] * (self.order - 1) + split_on_whitespace(text) + [END_TOKEN]
        )
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def discounted(self, order, count):
        n = {r: self.with_count[order, r] for r in range(1, 7)}
        if count > 5 or n[1] in (0, 6 * n[6]):
            return count
        cutoff_ratio = 6 * n[6] / n[1]
        discount = ((count + 1) * n[count + 1] / (count * n[count]) - cutoff_ratio) / (
            1 - cutoff_ratio
        )
        return count * discount if 0 < discount < 1 else count

    def context(self, history):
        followers = self.followers[history]
        discounted = {
            word: self.discounted(len(history) + 1, count)
            for word, count in followers.items()
        }
        total = sum(followers.values()) + (discounted == followers)
        lower_order_mass = (
            sum(self.probability((*history[1:], word)) for word in followers)
            if history
            else 0
        )
        return {word: count / total for word, count in discounted.items()}, (
            1 - sum(discounted.values()) / total
        ) / (1 - lower_order_mass)

    def probability(self, ngram):
        seen_probs, backoff_weight = self.context(ngram[:-1])
        return seen_probs.get(ngram[-1]) or backoff_weight * (
            self.probability(ngram[1:]) if ngram[1:] else 1
        )

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


def skewed_text(seed: int, n_words: int) -> str:
    """Generate text with a long-tailed vocabulary in which one bigram accounts for a third of the tokens."""
    rng = random.Random(seed)
    return " ".join(
        "of THE" if rng.random() < 0.2 else f"w{int(rng.paretovariate(0.5))}"
        for _ in range(n_words)
    )


TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    *(skewed_text(seed, 5 + seed) for seed in range(80)),
    skewed_text(99, 6000),
]
ROWS = [*with_ids(TEXTS), (20, TEXTS[20]), (None, "w1 w2 of the")]
TRAINING_TEXTS = [
    text for doc_id, text in ROWS if doc_id is not None and doc_id % 4 != 1
]


@pytest.fixture(scope="module")
def corpus(spark):
    return encode_corpus(
        documents(spark, ROWS), F.col("doc_id") % 4 != 1, block_bytes=2**14
    )


@pytest.fixture(scope="module")
def model(corpus, tmp_path_factory):
    return fit_katz(
        corpus, str(tmp_path_factory.mktemp("katz") / "model"), shard_tokens=1500
    )


def test_scores_match_reference_when_contexts_span_shards(corpus, model):
    assert all(level.layout.pieces.max() > 1 for level in model.levels)
    reference = ReferenceKatz(TRAINING_TEXTS, 3)
    unigrams = Counter(reference.followers[()])
    scored_rows = records(score_corpus(model, corpus))
    texts = dict(ROWS)
    assert Counter(row["doc_id"] for row in scored_rows) == Counter(
        doc_id for doc_id, _ in ROWS
    )
    assert corpus.vocabulary.counts.total == unigrams.total()
    for row in scored_rows:
        counts = [
            unigrams[token]
            for token in [*split_on_whitespace(texts[row["doc_id"]]), END_TOKEN]
        ]
        base_score = sum(
            math.log10((count + 0.5) / (unigrams.total() + 0.5 * (len(unigrams) + 1)))
            for count in counts
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(counts),
            sum(map(bool, counts)),
        )
        assert row["base_score"] == pytest.approx(base_score, rel=1e-10)
        assert row["score"] == pytest.approx(
            reference.score(texts[row["doc_id"]]), rel=1e-9
        )


def test_stored_probabilities_sum_to_one_per_context(model):
    token_counts = model.vocabulary.counts
    token_ids = np.arange(token_counts.widths.sum())
    tables = [model.shards(level).toArrow().to_struct_array() for level in model.levels]
    for history in [
        (BOUNDARY, BOUNDARY),
        (BOUNDARY, 2),
        (2, 3),
        (3, 4),
        (4, 2),
        (UNKNOWN, 5),
        (90, UNKNOWN),
        (2, 60),
    ]:
        probabilities = unigram_probabilities(token_counts, token_ids)
        for level, table in zip(model.levels, tables):
            ngrams = [
                *(np.full(len(token_ids), word) for word in history[1 - level.order :]),
                token_ids,
            ]
            for shard in table:
                in_shard = (
                    level.layout.shard_of(hash_ngrams(ngrams[:-1]), token_ids)
                    == shard["block"].as_py()
                )
                results = level.answer(shard, [column[in_shard] for column in ngrams])
                probabilities[in_shard] = np.where(
                    results > 0, results, -results * probabilities[in_shard]
                )
        assert probabilities.min() > 0
        assert probabilities.sum() == pytest.approx(1, abs=1e-12)


def test_reloaded_model_scores_unseen_texts(spark, model):
    reloaded_model = KatzModel.open(spark, model.location)
    texts = ["never seen", skewed_text(500, 9000)]
    unseen_corpus = encode_corpus(
        documents(spark, with_ids(texts)), vocabulary=reloaded_model.vocabulary
    )
    scored_rows = records(score_corpus(reloaded_model, unseen_corpus))
    expected = dict(enumerate(map(ReferenceKatz(TRAINING_TEXTS, 3).score, texts)))
    assert {row["doc_id"]: row["score"] for row in scored_rows} == pytest.approx(
        expected, rel=1e-9
    )


@pytest.mark.parametrize(
    "rows, scores", [([], []), ([(1, "two words")], [3 * math.log10(0.5)])]
)
def test_scores_with_empty_training_set(spark, tmp_path, rows, scores):
    corpus = encode_corpus(documents(spark, rows), F.lit(False))
    scored_df = score_corpus(fit_katz(corpus, str(tmp_path / "model"), order=2), corpus)
    assert [row["score"] for row in records(scored_df)] == pytest.approx(scores)


def test_discounts_reserve_good_turing_mass_for_unseen_events():
    count_of_counts = np.array([0, 1000, 300, 140, 80, 50, 35])
    reserved_mass = (1 - good_turing_discounts(count_of_counts)) @ (
        np.arange(7) * count_of_counts
    )
    assert reserved_mass == pytest.approx(count_of_counts[1])
    assert good_turing_discounts(np.zeros(7)).tolist() == [1] * 7
