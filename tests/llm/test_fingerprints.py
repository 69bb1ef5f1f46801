import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    mutate_text,
    with_ids,
    random_text,
    records,
)
from wickwork.llm.fingerprints import (
    fingerprint_texts,
    fit_lexicon,
    fingerprint_similarity,
)
from wickwork.sources.tables import create_literal_table

CORPUS = [f"the {random_text(seed, 150, 2000)}" for seed in range(100)]
BAND = (math.log(2.1), math.log(51))


@pytest.fixture(scope="module")
def lexicon(spark):
    return fit_lexicon(documents(spark, with_ids(CORPUS)), BAND)


def compute_fingerprints(spark, lexicon, texts):
    rows_by_id = index_by_doc_id(
        fingerprint_texts(documents(spark, with_ids(texts)), lexicon)
    )
    return [rows_by_id[doc_id]["fingerprint"] for doc_id in range(len(texts))]


def test_lexicon_keeps_terms_within_idf_band(lexicon):
    doc_frequencies = Counter(word for text in CORPUS for word in set(text.split()))
    expected = sorted(
        math.log(100 / count) for count in doc_frequencies.values() if 2 <= count <= 47
    )
    assert sorted(row["idf"] for row in records(lexicon)) == pytest.approx(expected)


def test_fingerprint_ignores_order_case_repeats_stop_words_and_typos(spark, lexicon):
    words = CORPUS[0].split()
    variants = [
        CORPUS[0],
        ", ".join(reversed(words[1:])).upper(),
        f"{CORPUS[0]} tpyo " * 500,
        CORPUS[1],
    ]
    original, *equivalent, unrelated = compute_fingerprints(spark, lexicon, variants)
    assert equivalent == [original, original]
    assert unrelated != original


def test_adding_term_changes_one_subset_hash_per_level(spark, lexicon):
    extra_term = next(
        word
        for word in CORPUS[1].split()
        if word not in CORPUS[0] and word in " ".join(CORPUS[2:])
    )
    before, after = compute_fingerprints(
        spark, lexicon, [CORPUS[0], f"{CORPUS[0]} {extra_term}"]
    )
    changed = [
        old_hash != new_hash
        for old_hash, new_hash in zip(before.split("-"), after.split("-"), strict=True)
    ]
    assert [
        sum(level) for level in (changed[:1], changed[1:5], changed[5:21], changed[21:])
    ] == [1, 1, 1, 1]


def test_similarity_decreases_with_more_edits(spark, lexicon):
    texts = [
        *(mutate_text(CORPUS[0], 1, n_edits) for n_edits in (0, 3, 20, 90)),
        CORPUS[1],
    ]
    fingerprints = compute_fingerprints(spark, lexicon, texts)
    pairs = create_literal_table(
        spark,
        {"one": "string", "other": "string"},
        [(fingerprints[0], other) for other in fingerprints],
    )
    scores = [
        row[0]
        for row in pairs.select(
            fingerprint_similarity(F.col("one"), F.col("other"))
        ).collect()
    ]
    assert scores[0] == 1 > scores[1] > scores[2] > scores[3] > scores[4] == 0


def test_heavily_duplicated_text_stays_similar_to_near_duplicates(spark):
    corpus = [random_text(seed, 150, 20_000) for seed in range(100)]
    duplicates = [corpus[0]] * 50 + [
        corpus[0].upper() + "!" * n_marks for n_marks in range(50)
    ]
    texts = [corpus[0], f"{corpus[0]} {corpus[1].split()[0]}"]
    baseline, with_duplicates = (
        compute_fingerprints(
            spark, fit_lexicon(documents(spark, with_ids(rows))), texts
        )
        for rows in (corpus, corpus + duplicates)
    )
    assert (
        0.9
        < spark.range(1)
        .select(fingerprint_similarity(*map(F.lit, with_duplicates)))
        .first()[0]
        < 1
    )
    assert with_duplicates == baseline


def test_out_of_vocabulary_texts_match_only_equivalent_texts(spark, lexicon):
    rows = [*with_ids(EDGE_CASE_TEXTS), (4, "One"), (None, "one!")]
    result = records(fingerprint_texts(documents(spark, rows), lexicon))
    assert sorted(Counter(row["fingerprint"] for row in result).values()) == [
        1,
        1,
        2,
        4,
    ]


def test_handles_empty_table(spark):
    docs = documents(spark, [])
    assert records(fingerprint_texts(docs, fit_lexicon(docs))) == []
