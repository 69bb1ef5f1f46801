"""Column expressions and joins shared by the text operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
FILTER_BITS_PER_KEY = 32
FILTER_WORDS = 2**20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """Build the ``key`` struct that identifies a document. Struct fields compare null-safely, so null ids join too."""
    fields = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )
    return fields.cast(KEY_TYPE).alias("key")


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``key`` and ``text`` to avoid name collisions with an operator's internal columns."""
    return docs.select(document_key(), text_or_empty().alias("text"))


def bloom_filter_join(
    df: DataFrame, findings: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join large rows to a materialized findings table on ``key``, shuffling only rows that may match.

    Each key in ``findings`` sets one bit of a broadcast Bloom filter, capped at ``FILTER_WORDS`` 64-bit words.
    With more keys than bits the filter would prune few rows, so a regular join is used instead.
    """
    n_keys = findings.count()
    n_bits = 64 * min(1 + n_keys * FILTER_BITS_PER_KEY // 64, FILTER_WORDS)
    if n_keys > n_bits:
        return df.join(findings, "key", how)
    index = F.pmod(F.xxhash64("key"), F.lit(n_bits))
    word = F.shiftright(index, 6)
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (index % 64).cast("int")
    )
    masks = findings.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("mask"))
    probed = df.withColumn("word", word).join(F.broadcast(masks), "word", "left")
    may_match = F.coalesce("mask", F.lit(0)).bitwiseAND(bit) != 0
    joined = probed.filter(may_match).drop("word", "mask").join(findings, "key", how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        probed.filter(~may_match).drop("word", "mask"), allowMissingColumns=True
    )


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Wrap each input row in a ``row`` struct and join it to a materialized findings table on ``key``."""
    return bloom_filter_join(
        docs.select(document_key(), F.struct("*").alias("row")), findings, how
    )


def apply_text_edits(
    joined: DataFrame, condition: Column, new_text: Column
) -> DataFrame:
    """Unwrap the rows from :func:`join_findings`, updating ``text`` and ``n_chars`` where ``condition`` is true."""
    schema = joined.schema["row"].dataType
    edited = joined.select("row", F.when(condition, new_text).alias("edit"))
    row = F.col("row").withField("text", F.coalesce("edit", "row.text"))
    if "n_chars" in schema.names:
        row = row.withField(
            "n_chars",
            F.coalesce(
                F.length("edit").cast(schema["n_chars"].dataType), "row.n_chars"
            ),
        )
    return edited.select(row.alias("row")).select("row.*")


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` assigns a row to ``fold`` out of ``n_folds``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def ascii_lower(text: Column) -> Column:
    """Lowercase only ASCII letters, so the result is independent of locale and Unicode version."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def matches(text: Column, pattern: str) -> Column:
    """Return all leftmost, non-overlapping matches of a regex pattern."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def tokenize_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens, in any script."""
    return matches(F.lower(text), r"[\p{L}\p{M}\p{N}]+")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it for every element of an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap a ``select`` expression so that Spark does not inline it into later filters and evaluate it again."""
    return F.explode(F.array(value))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent (``start``, ``end``) spans into a sorted array. Ends are exclusive.

    With starts and ends sorted independently, a new span begins exactly where a start exceeds the previous end.
    """

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        new_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        new_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            new_starts,
            new_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return let(
        F.struct(
            F.sort_array(spans["start"]).alias("starts"),
            F.sort_array(spans["end"]).alias("ends"),
        ),
        merge,
    )


def slices_between_spans(
    spans: Column, length: Column, slice_func: Callable[[Column, Column], Column]
) -> Column:
    """Extract the segments outside sorted, disjoint spans using ``slice_func(start, size)``, with a one-based start."""
    starts = F.concat(F.array(F.lit(0)), spans["end"].cast("array<int>"))
    ends = F.concat(spans["start"].cast("array<int>"), F.array(length))
    return F.zip_with(
        starts, ends, lambda start, end: slice_func(start + 1, end - start)
    )
