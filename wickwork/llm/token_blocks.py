"""Encode a corpus as blocks of token IDs, which are several times smaller than the source text.

The vocabulary is a partitioned table and is never broadcast: each block looks up its distinct words in it. Words
are keyed by a 64-bit hash, whose two halves are counted and looked up as a bigram. IDs are frequency ranks, so
common words get small IDs and a word's count is a step function of its ID. N tokens have fewer than sqrt(2N)
distinct counts, so that function fits in every task's memory.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wickwork.llm.batches import (
    sizes_to_offsets,
    single_row_batch,
    concat_ranges,
    argsort_rows,
    iter_rows,
    split_words,
    iter_text_chunks,
)
from wickwork.llm.documents import text_or_empty
from wickwork.llm.ngram_shards import (
    SERIAL_BITS,
    SHARD_TOKENS,
    Ngrams,
    ShardPartitioner,
    ShardLookup,
    count_ngrams,
    search_ngrams,
    stored_grams,
)
from wickwork.llm.packing import pack_integers, unpack_ids, unpack_integers
from wickwork.llm.staging import Staging, stored
from wickwork.sources.scratch import new_scratch_path

# BOUNDARY terminates each text and pads the context of the next. Out-of-vocabulary words map to UNKNOWN.
BOUNDARY, UNKNOWN = 0, 1
BLOCK_BYTES = 6 * 2**20

DOCUMENTS_TYPE = pa.list_(
    pa.struct(
        {
            "doc_id": pa.int64(),
            "trains": pa.bool_(),
            "n_tokens": pa.int64(),
            "n_known": pa.int64(),
            "base_score": pa.float64(),
        }
    )
)
WORD_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "size": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "trains": pa.list_(pa.bool_()),
        "sizes": pa.binary(),
        "codes": pa.binary(),
        "grams": pa.list_(pa.binary()),
        "counts": pa.binary(),
    }
)
TOKEN_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "size": pa.int64(),
        "documents": DOCUMENTS_TYPE,
        "tokens": pa.binary(),
    }
)


@dataclass(frozen=True)
class TokenCounts:
    """Run-length encoded training counts by token ID: ``widths[k]`` consecutive IDs have the count ``counts[k]``."""

    widths: np.ndarray
    counts: np.ndarray

    @property
    def total(self) -> int:
        """The number of training tokens."""
        return int(self.widths @ self.counts)

    @property
    def distinct(self) -> int:
        """The number of distinct training tokens."""
        return int(self.widths[self.counts > 0].sum())

    def step_of(self, ids: np.ndarray) -> np.ndarray:
        """Return the index into ``counts`` for each token ID."""
        return np.searchsorted(np.cumsum(self.widths), ids, side="right")


@dataclass(frozen=True)
class Vocabulary:
    """A sharded word-to-ID lookup table and the training count of each ID."""

    table: DataFrame
    n_shards: int
    counts: TokenCounts


@dataclass(frozen=True)
class TokenCorpus:
    """Materialised ``blocks`` of whole documents and the vocabulary used to encode them."""

    blocks: DataFrame
    vocabulary: Vocabulary


def _build_word_blocks(
    docs: DataFrame, training: Column, block_bytes: int
) -> DataFrame:
    """Build dictionary-encoded blocks: ``codes`` index the distinct words in ``grams`` and their training ``counts``."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_index, chunk in enumerate(iter_text_chunks(batches, block_bytes)):
            words = split_words(chunk["text"])
            codes, unique_hashes = pd.factorize(
                words.hashes, size_hint=len(words.hashes) // 8
            )
            training_mask = np.repeat(
                chunk["trains"].to_numpy(zero_copy_only=False), words.sizes
            )
            yield single_row_batch(
                WORD_BLOCK_SCHEMA,
                block=TaskContext.get().partitionId() << SERIAL_BITS | chunk_index,
                size=len(unique_hashes),
                doc_ids=chunk["doc_id"],
                trains=chunk["trains"],
                sizes=pack_integers(words.sizes),
                codes=pack_integers(codes),
                grams=[pack_integers(half) for half in np.divmod(unique_hashes, 2**32)],
                counts=pack_integers(
                    np.bincount(codes[training_mask], minlength=len(unique_hashes))
                ),
            )

    is_training = F.coalesce(training, F.lit(False)).alias("trains")
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), is_training, text_or_empty().alias("text")
    )
    return texts_df.mapInArrow(build_blocks, from_arrow_schema(WORD_BLOCK_SCHEMA))


def _build_word_layout(n_shards: int) -> ShardPartitioner:
    return ShardPartitioner(n_shards, *np.empty((2, 0), np.int64))


def _build_vocabulary(blocks_df: DataFrame, staging: Staging) -> Vocabulary:
    """Count words and assign each shard its ``first_ids``: the starting ID for each frequency, lowest frequency first."""
    n_training = F.size(F.array_remove("trains", False))
    n_entries, n_texts = (
        total or 0 for total in blocks_df.agg(F.sum("size"), F.sum(n_training)).first()
    )
    partitioner = _build_word_layout(1 + n_entries // SHARD_TOKENS)

    def unpack_word_counts(block: pa.StructScalar) -> tuple[Ngrams, np.ndarray]:
        return stored_grams(block), unpack_integers(block["counts"].as_py())

    def build_count_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in iter_rows(batches):
            counts, widths = np.unique(
                unpack_integers(shard["counts"].as_py()), return_counts=True
            )
            yield pa.record_batch(
                {
                    "block": np.full(len(counts), shard["block"].as_py()),
                    "n": counts,
                    "width": widths,
                }
            )

    shards_df = staging.store(
        count_ngrams(blocks_df, unpack_word_counts, 2, partitioner).select(
            "block", "grams", "counts"
        )
    )
    histograms_df = staging.store(
        shards_df.drop("grams").mapInArrow(
            build_count_histograms, "block bigint, n bigint, width bigint"
        )
    )
    count_runs = [
        (n_texts, 1),
        (0, 1),
        *sorted(histograms_df.groupBy("n").sum("width").collect(), reverse=True),
    ]
    counts, widths = np.array(count_runs, np.int64).T

    offsets_df = blocks_df.sparkSession.createDataFrame(
        pa.table({"n": counts, "start": sizes_to_offsets(widths)[:-1]})[UNKNOWN:]
    )
    first_id = (
        F.col("start")
        + F.sum("width").over(Window.partitionBy("n").orderBy("block"))
        - F.col("width")
    )
    assigned_ids_df = histograms_df.join(F.broadcast(offsets_df), "n").select(
        "block", first_id.alias("id")
    )
    first_ids_df = assigned_ids_df.groupBy("block").agg(
        F.sort_array(F.collect_list("id"), asc=False).alias("first_ids")
    )
    table = stored(shards_df.join(first_ids_df, "block"), "vocabulary")
    return Vocabulary(table, partitioner.n_shards, TokenCounts(widths, counts))


def _lookup_word_ids(shard: pa.StructScalar | None, asked: Ngrams) -> np.ndarray:
    if shard is None:
        return np.full(len(asked[0]), UNKNOWN)
    counts = unpack_integers(shard["counts"].as_py())
    ids = np.full(len(counts) + 1, UNKNOWN)
    ids[argsort_rows([counts])] = concat_ranges(
        shard["first_ids"].values.to_numpy(), np.unique(counts, return_counts=True)[1]
    )
    return ids[search_ngrams(stored_grams(shard), asked)[-1]]


def _encode_token_block(
    block: pa.StructScalar, _: Ngrams, ids: np.ndarray, counts: TokenCounts
) -> pa.RecordBatch:
    sizes, codes = (unpack_integers(block[name].as_py()) for name in ("sizes", "codes"))
    ids, codes = np.append(ids, BOUNDARY).astype(np.int64), np.insert(
        codes, np.cumsum(sizes), len(ids)
    )

    training_counts = counts.counts[counts.step_of(ids)]
    doc_starts = sizes_to_offsets(sizes + 1)[:-1]
    log_probs = np.log10(
        (training_counts + 0.5) / (counts.total + 0.5 * (counts.distinct + 1))
    )
    n_known = np.add.reduceat(np.sign(training_counts)[codes], doc_starts)
    base_score = np.add.reduceat(log_probs[codes], doc_starts)
    columns = [
        block["doc_ids"].values,
        block["trains"].values,
        sizes + 1,
        n_known,
        base_score,
    ]
    documents = pa.StructArray.from_arrays(
        columns, fields=list(DOCUMENTS_TYPE.value_type)
    )
    tokens = pack_integers(ids[codes])
    return single_row_batch(
        TOKEN_BLOCK_SCHEMA,
        block=block["block"].as_py(),
        size=len(codes),
        documents=documents,
        tokens=tokens,
    )


def encode_corpus(
    docs: DataFrame,
    training: Column | None = None,
    vocabulary: Vocabulary | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> TokenCorpus:
    """Tokenise every row: split on ASCII whitespace, lowercase ASCII letters and append a boundary token.

    Unless a vocabulary is provided, it is built from the rows where ``training`` is true (all by default). Duplicate
    rows count each time, and a null or empty text yields only the boundary token. Each document records ``n_tokens``,
    ``n_known`` (tokens seen in training) and ``base_score`` (its unigram log10 probability with add-half smoothing).
    """
    with Staging(docs.sparkSession, "tokenising") as staging:
        word_blocks_df = staging.store(
            _build_word_blocks(
                docs, F.lit(True) if training is None else training, block_bytes
            )
        )
        vocabulary = vocabulary or _build_vocabulary(word_blocks_df, staging)
        encode_block = partial(_encode_token_block, counts=vocabulary.counts)
        lookup = ShardLookup(
            _build_word_layout(vocabulary.n_shards),
            2,
            stored_grams,
            _lookup_word_ids,
            encode_block,
            TOKEN_BLOCK_SCHEMA,
        )
        token_blocks_df = lookup.write(
            word_blocks_df,
            vocabulary.table,
            math.inf,
            new_scratch_path(docs.sparkSession, "tokens"),
        )
    return TokenCorpus(token_blocks_df, vocabulary)


def extract_block_ngrams(block: pa.StructScalar, order: int) -> Ngrams:
    """Return the n-gram ending at each token of a block, with its words in text order."""
    ngrams = [unpack_ids(block["tokens"].as_py())]
    for lag in range(1, order):
        previous_ids = np.roll(ngrams[0], 1)
        ngrams.insert(
            0,
            (
                previous_ids
                if lag == 1
                else np.where(ngrams[0] == BOUNDARY, BOUNDARY, previous_ids)
            ),
        )
    return ngrams


def training_ngrams(block: pa.StructScalar, order: int) -> tuple[Ngrams, np.ndarray]:
    """Return the n-grams from :func:`extract_block_ngrams` and a mask of those in training documents."""
    is_training, sizes = (
        np.asarray(block["documents"].values.field(name))
        for name in ("trains", "n_tokens")
    )
    return extract_block_ngrams(block, order), np.repeat(is_training, sizes)
