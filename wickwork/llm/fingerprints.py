"""Compute I-Match document fingerprints using only built-in Spark functions.

The lexicon contains the terms whose inverse document frequency (IDF) is in a band that excludes stop words and typos.
A signature is a hash of the sorted distinct terms that a text shares with a lexicon. A single changed term alters it,
so the lexicon is also recursively partitioned into random subsets, each with its own signature. An edit affects only
the subsets containing the changed terms, so similarity decreases as edits accumulate.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.llm.documents import (
    document_key,
    let,
    evaluate_once,
    tokenize_words,
    text_or_empty,
)
from wickwork.llm.staging import Staging, stored
from wickwork.operators.joins import lookup_join

# Keep terms that occur in at most 1 in 20 distinct texts and at least 1 in 10,000.
IDF_BAND = (math.log(20), math.log(10_000))
SEPARATOR = "-"


@dataclass(frozen=True)
class Subsets:
    """A recursive partitioning of the lexicon, with ``2**bits`` random subsets per split and ``depth`` levels."""

    bits: int = 2
    depth: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.bits < 1 or not 0 <= self.bits * self.depth <= 16:
            raise ValueError(
                "Subsets need at least one bit, and at most 16 over all levels"
            )

    def signatures(self, groups: Column, level: int = 0) -> Column:
        """Compute signatures for all nested subsets of ``groups`` of sorted term codes. Empty subsets get ``""``."""
        if level == self.depth:
            return F.array().cast("array<string>")
        shift = level * self.bits
        mask = (2**self.bits - 1) << shift
        digits = F.lit([digit << shift for digit in range(2**self.bits)])

        def partition_codes(codes: Column) -> Column:
            return F.transform(
                digits,
                lambda digit: F.filter(
                    codes, lambda code: code.bitwiseAND(mask) == digit
                ),
            )

        def hash_codes(codes: Column) -> Column:
            return F.when(
                F.size(codes) > 0, F.hex(F.shiftrightunsigned(F.xxhash64(codes), 32))
            ).otherwise("")

        subgroups = F.flatten(F.transform(groups, partition_codes))
        return let(
            subgroups,
            lambda parts: F.concat(
                F.transform(parts, hash_codes), self.signatures(parts, level + 1)
            ),
        )


def _term_hashes() -> Column:
    """Return the distinct terms of a text as 64-bit hashes."""
    return F.array_distinct(
        F.transform(tokenize_words(text_or_empty()), lambda word: F.xxhash64(word))
    )


def fit_lexicon(docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND) -> DataFrame:
    """Return the hashed ``term`` and ``idf`` of each term whose IDF is within ``idf_band``, inclusive.

    IDF is ln(total texts / texts containing the term). Texts are deduplicated by term set so that duplicates do not
    make their terms look like stop words. The upper bound limits the lexicon's size regardless of corpus size: it has
    at most exp(upper bound) times the mean number of terms per text.
    """
    texts = docs.select(F.sort_array(_term_hashes()).alias("terms")).distinct()
    # Append a null sentinel term to every text, so its frequency is the total number of texts.
    terms = texts.select(
        F.explode(F.array_append("terms", F.lit(None).cast("bigint"))).alias("term")
    )
    with Staging(docs.sparkSession, "term-frequencies") as staging:
        frequencies = staging.store(terms.groupBy("term").count())
        n_texts = (
            frequencies.filter(F.isnull("term")).agg(F.sum("count")).first()[0] or 0
        )
        term_idf = frequencies.filter(F.isnotnull("term")).select(
            "term", F.log(n_texts / F.col("count")).alias("idf")
        )
        return stored(term_idf.filter(F.col("idf").between(*idf_band)), "lexicon")


def fingerprint_texts(
    docs: DataFrame,
    lexicon: DataFrame,
    subsets: Subsets = Subsets(),
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each document's ``passthrough_cols`` and ``fingerprint``: its signatures, with the full lexicon's first.

    Case, punctuation, word order and repeated words are ignored. A text with no lexicon terms falls back to a hash
    of all its terms, so it matches only texts with the same terms; null and empty texts match each other.
    Duplicate rows are reported once. The lexicon's size is checked before broadcasting.
    """
    texts = docs.select(
        document_key(),
        F.struct(*passthrough_cols).alias("row"),
        text_or_empty().alias("text"),
    )
    tokenized = texts.select("key", "row", evaluate_once(_term_hashes()).alias("terms"))
    with_fallback = tokenized.withColumn("all_terms", F.xxhash64(F.sort_array("terms")))
    terms = with_fallback.select(
        "key", "row", "all_terms", F.posexplode_outer("terms").alias("place", "term")
    )
    codes = lexicon.select("term", F.hash(F.lit(subsets.seed), "term").alias("code"))

    is_first_term = F.coalesce("place", F.lit(0)) == 0
    encoded = lookup_join(terms, codes, ["term"], "left").filter(
        F.isnotnull("code") | is_first_term
    )
    projected = encoded.select(
        "key.*",
        "code",
        F.when(is_first_term, F.struct("row", "all_terms")).alias("about"),
    )
    # Group by the key's fields: Spark sorts on a prefix of the first grouping column, and structs have no sort prefix.
    grouped = projected.groupBy("text_hash", "doc_id").agg(
        F.sort_array(F.collect_set("code")).alias("codes"),
        F.collect_set("about").alias("about"),
    )
    main_signature = F.when(F.size("codes") > 0, F.xxhash64("codes")).otherwise(
        F.col("all_terms")
    )
    fingerprint = F.lower(
        F.concat_ws(
            SEPARATOR, F.hex(main_signature), subsets.signatures(F.array("codes"))
        )
    )
    exploded = grouped.select("codes", F.inline("about"))
    return exploded.select(
        F.col("row").withField("fingerprint", fingerprint).alias("row")
    ).select("row.*")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction (0 to 1) of matching signatures, ignoring subsets that are empty in both fingerprints."""
    comparisons = F.zip_with(
        F.split(left, SEPARATOR),
        F.split(right, SEPARATOR),
        lambda x, y: F.when((x != "") | (y != ""), x == y),
    )
    return let(
        F.array_compact(comparisons),
        lambda flags: F.array_size(F.array_remove(flags, False)) / F.size(flags),
    )
