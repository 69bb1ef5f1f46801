import math
import pickle
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    assert_preserves_columns,
    index_by_doc_id,
    documents,
    with_ids,
    records,
)
from wickwork.llm import language
from wickwork.llm.language import (
    CharNgramHasher,
    fit_language_model,
    identify_languages,
    filter_by_language,
)

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ra"],
    "bb": ["sch", "ung", "ö", "ra"],
    "cc": ["да", "ни", "ло", "ra"],
}


def random_language_text(lang, seed, n_words=30):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


LABELLED_ROWS = [
    (seed, random_language_text(lang, seed), lang)
    for seed in range(10)
    for lang in SYLLABLES
    if seed or lang == "aa"
]


def character_grams(text):
    padded = f" {text.lower()} "
    return Counter(
        padded[i : i + size]
        for size in range(1, 5)
        for i in range(len(padded) - size + 1)
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, [*LABELLED_ROWS, (50, None, "dd"), (51, "unlabelled", None)])
    )


def test_posteriors_match_naive_bayes_on_unhashed_ngrams(model):
    joint = []
    for lang in SYLLABLES:
        texts = [text for _, text, label in LABELLED_ROWS if label == lang]
        counts = sum(map(character_grams, texts), Counter())
        total = counts.total() + 0.1 * 2**18
        log_likelihood = sum(
            n * math.log((counts[ngram] + 0.1) / total)
            for ngram, n in character_grams("Ra").items()
        )
        joint.append(len(texts) * math.exp(log_likelihood))
    (prediction,) = model.predict(pa.array(["Ra"])).to_pylist()
    assert prediction["lang_pred"] == list(SYLLABLES)[np.argmax(joint)]
    assert prediction["score"] == pytest.approx(max(joint) / sum(joint), rel=1e-4)


def test_chunking_long_texts_preserves_ngram_counts():
    texts = ["", "ab", random_language_text("aa", 1, 60_000), "c"]
    row_indices = np.concatenate(
        [indices for indices, _ in CharNgramHasher().occurrences(pa.array(texts))]
    )
    assert np.bincount(row_indices).tolist() == [
        character_grams(text).total() for text in texts
    ]


def test_classifies_unseen_and_edge_case_texts(spark, model):
    cases = {
        random_language_text(lang, seed, 6).upper(): lang
        for lang in SYLLABLES
        for seed in range(100, 120)
    }
    cases |= {
        f"{random_language_text('aa', 1, 500)} {random_language_text('cc', 1, 50_000)}": "cc"
    } | dict.fromkeys([None, "", "12 ?"], "und")
    results = index_by_doc_id(
        identify_languages(documents(spark, with_ids(cases)), model)
    )
    assert [results[doc_id]["lang_pred"] for doc_id in range(len(cases))] == list(
        cases.values()
    )
    assert all(
        row["score"] == 0 if row["lang_pred"] == "und" else 0.9 < row["score"] <= 1
        for row in results.values()
    )


def test_filter_preserves_duplicate_rows_in_selected_languages(spark, model):
    docs = documents(
        spark,
        [(None, random_language_text("aa", 7))] * 2
        + [(2, random_language_text("bb", 7)), (3, None), (4, "...")],
    )
    assert [
        row["doc_id"]
        for row in assert_preserves_columns(filter_by_language(docs, model), docs)
    ] == [None, None, 2]
    assert [
        row["doc_id"] for row in records(filter_by_language(docs, model, wanted=["bb"]))
    ] == [2]


def test_broadcast_does_not_require_package_on_executors(spark, model, monkeypatch):
    payloads = []
    original_broadcast = spark.sparkContext.broadcast

    def broadcast_spy(value):
        payloads.append(pickle.dumps(value))
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    assert (
        index_by_doc_id(
            identify_languages(
                documents(spark, [(1, random_language_text("bb", 200))]), model
            )
        )[1]["lang_pred"]
        == "bb"
    )
    assert [b"wickwork" in payload for payload in payloads] == [False]


def test_tie_breaks_alphabetically_and_fails_confidence_threshold(spark):
    docs = documents(spark, [(1, "same", "y"), (2, "same", "x")])
    model = fit_language_model(docs)
    assert model.predict(pa.array(["same"])).to_pylist() == [
        {"lang_pred": "x", "score": 0.5}
    ]
    assert records(filter_by_language(docs, model)) == []


def test_model_without_labels_predicts_undetermined(spark):
    model = fit_language_model(documents(spark, []))
    assert records(identify_languages(documents(spark, []), model)) == []
    assert (
        index_by_doc_id(identify_languages(documents(spark, [(1, "text")]), model))[1][
            "lang_pred"
        ]
        == "und"
    )


def test_rejects_too_many_labels(spark, monkeypatch):
    monkeypatch.setattr(language, "MATRIX_BYTES", 2 * 2**20)
    with pytest.raises(ValueError, match="More than 2 languages"):
        fit_language_model(documents(spark, LABELLED_ROWS))
