"""Distributed training and scoring of a Katz backoff language model.

The probability of a seen n-gram is its Good-Turing discounted count divided by the count of its context. The
leftover probability mass is distributed over unseen words in proportion to their lower-order probability, using
a backoff weight that normalises each context's probabilities to exactly 1. No n-grams are pruned.

    corpus = encode_corpus(docs, training=F.col("source") == "books")
    model = fit_katz(corpus, "hdfs:///models/books")
    scores = score_corpus(model, corpus)
    other_scores = score_corpus(model, encode_corpus(other_docs, vocabulary=model.vocabulary))
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wickwork.llm.batches import (
    sizes_to_offsets,
    single_row_batch,
    concat_ranges,
    iter_rows,
    run_starts,
)
from wickwork.llm.ngram_shards import (
    LOW_COUNTS,
    SHARD_TOKENS,
    Ngrams,
    ShardPartitioner,
    ShardLookup,
    count_ngrams,
    hash_ngrams,
    search_ngrams,
    stored_grams,
)
from wickwork.llm.packing import (
    pack_floats,
    pack_integers,
    unpack_floats,
    unpack_integers,
)
from wickwork.llm.staging import Staging, stored, write_once
from wickwork.llm.token_blocks import (
    BOUNDARY,
    DOCUMENTS_TYPE,
    TokenCorpus,
    TokenCounts,
    Vocabulary,
    extract_block_ngrams,
    training_ngrams,
)
from wickwork.sources import folders

NUM_WAVES = 4
MAX_SKEWED_CONTEXTS = 2**20

# Per-context sums: total count, count removed by discounting, and lower-order probability of the seen next words.
CONTEXT_SUMS = ("total", "freed", "lower")
MODEL_SHARD_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "grams": pa.list_(pa.binary()),
        "counts": pa.binary(),
        "backoffs": pa.binary(),
        "crowd": pa.list_(pa.int64()),
        **{name: pa.list_(pa.float64()) for name in CONTEXT_SUMS},
    }
)
PARTIAL_SCORE_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "size": pa.int64(),
        "documents": DOCUMENTS_TYPE,
        "scores": pa.list_(pa.float64()),
        "rows": pa.binary(),
        "grams": pa.list_(pa.binary()),
    }
)


def good_turing_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Return the discount factor for each count from 0 to ``LOW_COUNTS``, given how many n-grams have that count.

    Counts of ``LOW_COUNTS`` or more are considered reliable and are not discounted. A count is also left
    undiscounted if its estimated factor falls outside (0, 1).
    """
    counts = np.arange(1, LOW_COUNTS)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = LOW_COUNTS * count_of_counts[LOW_COUNTS] / count_of_counts[1]
        factors = (
            (counts + 1)
            * count_of_counts[counts + 1]
            / (counts * count_of_counts[counts])
            - correction
        ) / (1 - correction)
    return np.concatenate(
        [[1], np.where((factors > 0) & (factors < 1), factors, 1), [1]]
    )


def _apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts * discounts.take(counts, mode="clip")


def _denominator(total: np.ndarray, leftover: np.ndarray) -> np.ndarray:
    """Return the context total, plus a pseudocount of 1 if nothing was discounted, to avoid zero probabilities."""
    return total + (leftover == 0)


def _backoff_weight(
    total: np.ndarray, leftover: np.ndarray, lower_order_mass: np.ndarray
) -> np.ndarray:
    return (
        (leftover + (leftover == 0))
        / _denominator(total, leftover)
        / (1 - lower_order_mass)
    )


def unigram_probabilities(
    token_counts: TokenCounts, token_ids: np.ndarray
) -> np.ndarray:
    """Return discounted unigram probabilities (the backoff base case). Leftover mass goes to the unknown word."""
    is_rare = token_counts.counts <= LOW_COUNTS
    discounts = good_turing_discounts(
        np.bincount(
            token_counts.counts[is_rare], token_counts.widths[is_rare], LOW_COUNTS + 1
        )
    )
    discounted = _apply_discounts(token_counts.counts, discounts)
    leftover = token_counts.widths @ (token_counts.counts - discounted)
    is_unseen = token_counts.counts == 0
    discounted[is_unseen] = (leftover or 1) / is_unseen.sum()
    return (discounted / _denominator(token_counts.total, leftover))[
        token_counts.step_of(token_ids)
    ]


@dataclass(frozen=True)
class NgramLevel:
    """Model parameters for one n-gram ``order``, shared by all tasks.

    A skewed context is split across shards, so its ``CONTEXT_SUMS`` are aggregated once into ``crowd_sums``.
    """

    order: int
    layout: ShardPartitioner
    discounts: np.ndarray
    crowd_sums: np.ndarray | None = None

    def _discount(
        self, shard: pa.StructScalar, context_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the discounted count per n-gram, and the total and leftover counts per context id."""
        counts = unpack_integers(shard["counts"].as_py())
        discounted = _apply_discounts(counts, self.discounts)
        counts = counts.astype(float)
        return (
            discounted,
            np.bincount(context_ids, counts),
            np.bincount(context_ids, counts - discounted),
        )

    def normalise(
        self, shard: pa.StructScalar, ngrams: Ngrams, lower_order_probs: np.ndarray
    ) -> pa.RecordBatch:
        """Add backoff weights to a shard of counts, given each n-gram's lower-order probability."""
        is_context_start = reduce(np.logical_or, map(run_starts, ngrams[:-1]))
        context_ids = np.cumsum(is_context_start) - 1
        sums = (
            *self._discount(shard, context_ids)[1:],
            np.bincount(context_ids, lower_order_probs),
        )
        skew_ids = self.layout.crowd_of(
            hash_ngrams(
                [np.compress(is_context_start, column) for column in ngrams[:-1]]
            )
        )
        return single_row_batch(
            MODEL_SHARD_SCHEMA,
            **{name: shard[name].as_py() for name in ("block", "grams", "counts")},
            backoffs=pack_floats(_backoff_weight(*sums)),
            crowd=skew_ids[skew_ids >= 0],
            **{name: values[skew_ids >= 0] for name, values in zip(CONTEXT_SUMS, sums)},
        )

    def answer(self, shard: pa.StructScalar | None, queries: Ngrams) -> np.ndarray:
        """Return the probability of each seen n-gram, or its context's negated backoff weight if it is unseen."""
        skew_ids = self.layout.crowd_of(hash_ngrams(queries[:-1]))
        results = -np.append(_backoff_weight(*self.crowd_sums), 1)[skew_ids]
        if shard is None:
            return results

        context_ids, query_context_ids, match_idx = search_ngrams(
            stored_grams(shard), queries
        )
        backoff_idx = np.flatnonzero(
            (match_idx < 0) & (query_context_ids >= 0) & (skew_ids < 0)
        )
        if len(backoff_idx):
            results[backoff_idx] = -unpack_floats(shard["backoffs"].as_py())[
                query_context_ids[backoff_idx]
            ]
        discounted, total, leftover = self._discount(shard, context_ids)
        denominators = _denominator(total, leftover).take(query_context_ids)
        skewed_idx = np.flatnonzero(skew_ids >= 0)
        denominators[skewed_idx] = _denominator(*self.crowd_sums[:2]).take(
            skew_ids.take(skewed_idx)
        )
        return np.where(
            match_idx >= 0, discounted.take(match_idx) / denominators, results
        )


@dataclass(frozen=True)
class KatzModel:
    """A model stored at ``location``: a vocabulary table, a partitioned table per order, and JSON metadata."""

    location: str
    vocabulary: Vocabulary
    levels: tuple[NgramLevel, ...]

    def shards(self, level: NgramLevel) -> DataFrame:
        """Read the counts and backoff weights for one n-gram order."""
        reader = self.vocabulary.table.sparkSession.read.schema(
            from_arrow_schema(MODEL_SHARD_SCHEMA)
        )
        return reader.parquet(f"{self.location}/order={level.order}").select(
            "block", "grams", "counts", "backoffs"
        )

    @staticmethod
    def open(spark: SparkSession, location: str) -> "KatzModel":
        """Load a model saved by :func:`fit_katz`."""
        metadata = json.loads(folders.read_text(spark, f"{location}/model.json"))

        def parse_level(
            order: int, layout: dict, discounts: list, crowd_sums: list
        ) -> NgramLevel:
            skewed_hashes, num_splits = (
                np.array(layout[name], np.int64) for name in ("crowded", "pieces")
            )
            return NgramLevel(
                order,
                ShardPartitioner(layout["n_shards"], skewed_hashes, num_splits),
                np.array(discounts),
                np.array(crowd_sums),
            )

        token_counts = TokenCounts(
            **{
                name: np.array(values, np.int64)
                for name, values in metadata["tokens"].items()
            }
        )
        vocabulary = Vocabulary(
            spark.read.parquet(f"{location}/vocabulary"),
            metadata["word_shards"],
            token_counts,
        )
        return KatzModel(
            location,
            vocabulary,
            tuple(parse_level(**fields) for fields in metadata["levels"]),
        )


def _write_level(model: KatzModel, level: NgramLevel, counts: DataFrame) -> NgramLevel:
    """Write one order's shards with their backoff weights. The next lower order must already be fitted."""
    token_counts = model.vocabulary.counts
    path = f"{model.location}/order={level.order}"

    def normalise_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in iter_rows(batches):
            ngrams = stored_grams(shard)
            yield level.normalise(
                shard, ngrams, unigram_probabilities(token_counts, ngrams[-1])
            )

    if model.levels:
        lower_level = model.levels[-1]
        shards_df = ShardLookup(
            lower_level.layout,
            lower_level.order,
            grams_of=lambda shard: stored_grams(shard)[1:],
            answer=lower_level.answer,
            finish=lambda shard, _, lower_order_probs: level.normalise(
                shard, stored_grams(shard), lower_order_probs
            ),
            schema=MODEL_SHARD_SCHEMA,
        ).write(
            counts,
            model.shards(lower_level),
            (token_counts.total + 1) / NUM_WAVES,
            path,
        )
    else:
        shards_df = write_once(
            counts.mapInArrow(normalise_bigrams, from_arrow_schema(MODEL_SHARD_SCHEMA)),
            path,
        )

    partial_sums_df = shards_df.select(F.inline(F.arrays_zip("crowd", *CONTEXT_SUMS)))
    totals = (
        partial_sums_df.groupBy("crowd")
        .agg(*[F.sum(name).alias(name) for name in CONTEXT_SUMS])
        .toArrow()
    )
    skewed_sums = np.zeros((len(CONTEXT_SUMS), len(level.layout.crowded)))
    skewed_sums[:, totals["crowd"].to_numpy()] = [
        totals[name].to_numpy() for name in CONTEXT_SUMS
    ]
    return replace(level, crowd_sums=skewed_sums)


def fit_katz(
    corpus: TokenCorpus, location: str, order: int = 3, shard_tokens: int = SHARD_TOKENS
) -> KatzModel:
    """Fit a model on the training documents of a corpus and write it to a new directory.

    Skewed contexts, those larger than a quarter of a shard, are split across shards. The threshold grows with
    the corpus so that at most ``MAX_SKEWED_CONTEXTS`` contexts exceed it, which bounds the broadcast size. With
    no training documents, the end token and the unknown word each have probability 0.5.
    """
    if order < 2:
        raise ValueError("A backoff model needs an order of at least 2")
    spark = corpus.blocks.sparkSession
    token_counts = corpus.vocabulary.counts
    skew_threshold = max(
        1, shard_tokens // 4, token_counts.total // MAX_SKEWED_CONTEXTS
    )
    is_frequent = token_counts.counts > skew_threshold
    frequent_ids = concat_ranges(
        sizes_to_offsets(token_counts.widths)[:-1][is_frequent],
        token_counts.widths[is_frequent],
    )
    skewed_contexts = dict(
        zip(
            hash_ngrams([frequent_ids]).tolist(),
            token_counts.counts[token_counts.step_of(frequent_ids)].tolist(),
        )
    )

    vocabulary = replace(
        corpus.vocabulary,
        table=write_once(corpus.vocabulary.table, f"{location}/vocabulary"),
    )
    model = KatzModel(location, vocabulary, ())
    for n in range(2, order + 1):
        skewed_contexts[hash_ngrams([np.array([BOUNDARY])] * (n - 1)).item()] = (
            token_counts.counts[BOUNDARY]
        )
        hashes, occurrences = np.array(sorted(skewed_contexts.items()), np.int64).T
        partitioner = ShardPartitioner(
            1 + token_counts.total // shard_tokens,
            hashes,
            1 + occurrences // skew_threshold,
        )
        with Staging(spark, "ngram-counts") as staging:
            extract_ngrams = partial(training_ngrams, order=n)
            counts = staging.store(
                count_ngrams(
                    corpus.blocks, extract_ngrams, n, partitioner, skew_threshold
                )
            )
            count_of_counts = counts.agg(
                *[F.sum(F.col("low_counts")[count]) for count in range(LOW_COUNTS + 1)]
            ).first()
            level = NgramLevel(
                n, partitioner, good_turing_discounts(np.array(count_of_counts, float))
            )
            model = replace(
                model, levels=(*model.levels, _write_level(model, level, counts))
            )
            skewed_contexts = dict(
                counts.select(
                    F.inline(F.arrays_zip("frequent_hashes", "frequent_counts"))
                ).collect()
            )

    metadata = {
        "tokens": asdict(token_counts),
        "word_shards": vocabulary.n_shards,
        "levels": list(map(asdict, model.levels)),
    }
    folders.create_text_file(
        spark, f"{location}/model.json", json.dumps(metadata, default=np.ndarray.tolist)
    )
    return model


def _scoring_step(
    level: NgramLevel, is_first: bool, token_counts: TokenCounts
) -> ShardLookup:
    """Build the lookup for one order: score seen n-grams, and back off unseen ones by dropping their first word."""

    def extract_ngrams(block: pa.StructScalar) -> Ngrams:
        return (
            extract_block_ngrams(block, level.order)
            if is_first
            else stored_grams(block)
        )

    def accumulate_scores(
        block: pa.StructScalar, ngrams: Ngrams, results: np.ndarray
    ) -> pa.RecordBatch:
        documents = block["documents"].values
        if is_first:
            scores = 0
            doc_idx = np.repeat(
                np.arange(len(documents)), documents.field("n_tokens").to_numpy()
            )
        else:
            scores = block["scores"].values.to_numpy()
            doc_idx = unpack_integers(block["rows"].as_py())
        factors, backoff_idx = np.abs(results), np.flatnonzero(results < 0)
        if level.order == 2:
            factors[backoff_idx] *= unigram_probabilities(
                token_counts, ngrams[-1][backoff_idx]
            )
            backoff_idx = backoff_idx[:0]
        return single_row_batch(
            PARTIAL_SCORE_SCHEMA,
            block=block["block"].as_py(),
            size=len(backoff_idx),
            documents=documents,
            scores=scores + np.bincount(doc_idx, np.log10(factors), len(documents)),
            rows=pack_integers(doc_idx[backoff_idx]),
            grams=[pack_integers(column[backoff_idx]) for column in ngrams[1:]],
        )

    return ShardLookup(
        level.layout,
        level.order,
        extract_ngrams,
        level.answer,
        accumulate_scores,
        PARTIAL_SCORE_SCHEMA,
    )


def score_corpus(model: KatzModel, corpus: TokenCorpus) -> DataFrame:
    """Return each text's log10 probability as ``score``, along with the columns recorded by :func:`encode_corpus`.

    The corpus must be encoded with the model's vocabulary. Every input row produces an output row with a finite
    score, including duplicates and rows without an id. Null or empty texts are scored as the end token alone.
    """
    wave_size = ((corpus.blocks.agg(F.sum("size")).first()[0] or 0) + 1) / NUM_WAVES
    with Staging(corpus.blocks.sparkSession, "backing-off") as staging:
        blocks_df = corpus.blocks
        for level in reversed(model.levels):
            step = _scoring_step(
                level, level is model.levels[-1], model.vocabulary.counts
            )
            blocks_df = step.write(
                blocks_df, model.shards(level), wave_size, staging.folder()
            )
        scores_df = blocks_df.select(F.inline(F.arrays_zip("documents", "scores")))
        return stored(
            scores_df.select("documents.*", F.col("scores").alias("score")), "scores"
        )
