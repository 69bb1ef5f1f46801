"""Language identification using multinomial naive Bayes over hashed character n-grams.

Tasks compute partial n-gram counts per language and Spark aggregates them. The size of the resulting
log-probability matrix is independent of the corpus; it is broadcast, and texts are scored against it as sparse
count vectors.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.llm.batches import byte_sizes, run_starts, slices
from wickwork.llm.documents import text_or_empty

UNDETERMINED = "und"
MATRIX_BYTES = 256 * 2**20
CHUNK_CHARS = 2**16

# 2**32 divided by the golden ratio, the usual multiplier for multiplicative hashing.
GOLDEN = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes lowercased character n-grams of length 1 to ``longest`` into ``2**bits`` features."""

    longest: int = 4
    bits: int = 18

    def occurrences(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (row index, feature) arrays for all n-grams, in chunks of bounded size regardless of text length."""
        for rows in slices(byte_sizes(texts), CHUNK_CHARS):
            raw_texts = texts[rows].cast(pa.large_binary()).to_pylist()
            padded = [
                f" {text.decode(errors='replace').lower()} " for text in raw_texts
            ]
            code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
            row_ids = np.repeat(
                np.arange(rows.start, rows.stop, dtype=np.int32),
                [len(text) for text in padded],
            )
            for start in range(0, len(code_points), 2 * CHUNK_CHARS):
                chunk = slice(start, start + 2 * CHUNK_CHARS + self.longest - 1)
                yield self._starting_within(
                    code_points[chunk], row_ids[chunk], 2 * CHUNK_CHARS
                )

    def _starting_within(
        self, code_points: np.ndarray, row_ids: np.ndarray, limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        rows, features = [], []
        hashes = np.ones(min(limit, len(code_points)), np.uint32)
        for offset in range(min(self.longest, len(code_points))):
            size = min(limit, len(code_points) - offset)
            hashes = (
                (hashes ^ (hashes >> np.uint32(15)))[:size]
                + code_points[offset : offset + size]
            ) * GOLDEN
            is_same_row = row_ids[:size] == row_ids[offset : offset + size]
            rows.append(row_ids[:size][is_same_row])
            features.append(hashes[is_same_row] >> np.uint32(32 - self.bits))
        return np.concatenate(rows), np.concatenate(features)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted ``languages`` with their log priors and a languages-by-features matrix of log-probabilities."""

    grams: CharNgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def log_joint(self, texts: pa.Array) -> np.ndarray:
        """Return texts-by-languages joint log-likelihoods: the log prior plus count-weighted log-probabilities."""
        totals = np.tile(self.log_priors, (len(texts), 1))
        for rows, features in self.grams.occurrences(texts):
            packed_keys = np.sort(rows.astype(np.int64) << self.grams.bits | features)
            key_starts = np.flatnonzero(run_starts(packed_keys))
            packed_keys, counts = packed_keys[key_starts], np.diff(
                key_starts, append=len(packed_keys)
            ).astype(float)
            rows = packed_keys >> self.grams.bits
            features = packed_keys & (2**self.grams.bits - 1)
            row_starts = np.flatnonzero(run_starts(rows))
            for language_id, weights in enumerate(self.log_probabilities):
                totals[rows[row_starts], language_id] += np.add.reduceat(
                    weights[features] * counts, row_starts
                )
        return totals

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its posterior probability."""
        language_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
                zero_copy_only=False
            )
            log_joint = self.log_joint(texts)[has_letters]
            language_ids[has_letters] = log_joint.argmax(axis=1)
            scores[has_letters] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(language_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


def _count_features(
    labelled_df: DataFrame, languages: tuple[str, ...], grams: CharNgramHasher
) -> DataFrame:
    """Count feature occurrences per language, returning at most one row per (language, feature) pair."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                totals = np.zeros(2**grams.bits, np.int64)
                for _, features in grams.occurrences(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    totals += np.bincount(features, minlength=len(totals))
                seen_features = np.flatnonzero(totals)
                language_ids = np.full(
                    len(seen_features), languages.index(language.as_py())
                )
                yield pa.record_batch(
                    {
                        "language": language_ids,
                        "feature": seen_features,
                        "n": totals[seen_features],
                    }
                )

    partial_counts_df = labelled_df.mapInArrow(
        count_partition, "language bigint, feature bigint, n bigint"
    )
    group_keys = F.col("language").cast("int"), F.col("feature").cast("int")
    return partial_counts_df.groupBy(*group_keys).agg(
        F.sum("n").cast("float").alias("n")
    )


def fit_language_model(
    docs: DataFrame, grams: CharNgramHasher = CharNgramHasher(), smoothing: float = 0.1
) -> LanguageModel:
    """Fit a model on the full ``text`` of every row where both ``text`` and ``lang`` are non-null.

    Rows are not deduplicated. With no labelled rows, the model has no languages. Raises ``ValueError`` before
    counting features if there are more labels than fit in a matrix of ``MATRIX_BYTES`` (256 labels by default).
    """
    labelled_df = docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    max_languages = MATRIX_BYTES // (4 * 2**grams.bits)
    doc_counts = dict(
        sorted(labelled_df.groupBy("lang").count().take(max_languages + 1))
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages do not fit a broadcast matrix; use fewer feature bits"
        )
    languages = tuple(doc_counts)

    counts = _count_features(labelled_df, languages, grams).toArrow()
    matrix = np.full((len(languages), 2**grams.bits), smoothing, np.float32)
    matrix[counts["language"].to_numpy(), counts["feature"].to_numpy()] += counts[
        "n"
    ].to_numpy()
    matrix /= matrix.sum(axis=1, keepdims=True, dtype=float)
    priors = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        grams, languages, np.log(priors / priors.sum()), np.log(matrix)
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    # Broadcast only the matrix: broadcasts pickle classes by reference, and executors may not have this package.
    broadcast_matrix = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)
    model_without_matrix = replace(model, log_probabilities=np.empty(0))

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return replace(
            model_without_matrix, log_probabilities=broadcast_matrix.value
        ).predict(texts)

    return predict(text_or_empty())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row, including duplicates.

    Predictions use only the text. Null texts and texts without letters get ``und`` with score 0, as do all texts
    if the model has no languages. Ties are broken by language name. Does not trigger a shuffle.
    """
    return docs.select("doc_id", _predict_language(docs, model).alias("guess")).select(
        "doc_id", "guess.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.8,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Filter to rows whose language is identified with at least ``min_score`` and is in ``wanted``, if given."""
    prediction = _predict_language(docs, model)
    allowed_languages = set(model.languages if wanted is None else wanted) - {
        UNDETERMINED
    }
    return docs.filter(
        prediction["lang_pred"].isin(sorted(allowed_languages))
        & (prediction["score"] >= min_score)
    )
