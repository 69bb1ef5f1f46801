"""Detect licences by the Dice coefficient of word bigrams, using only built-in Spark functions.

A passage is any sequence of consecutive sentences, lines or paragraphs. Two sets can reach a coefficient t only
if the smaller is at least t / (2 - t) times the size of the larger, so each passage is compared only with
templates that pass this length filter.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.llm.documents import (
    select_key_and_text,
    let,
    evaluate_once,
    tokenize_words,
)
from wickwork.llm.license_templates import TEMPLATES
from wickwork.sources.tables import create_literal_table

TEMPLATE_CHARS = 4 * 2**20
SIZE_BUCKETS_PER_DOUBLING = 4
ROUNDING_TOLERANCE = 1e-9

# Split sentences on newlines, terminal punctuation followed by whitespace, and page footer separators.
SENTENCE_BREAK = r"[.!?]\s|[\n|·•]"

# Accumulator: the running word count, the active sentence windows (runs), and the candidate word spans.
SWEEP_STATE_TYPE = """struct<
    words: int,
    runs: array<struct<start: int, bigrams: array<bigint>, known: array<bigint>, known_before: int>>,
    spans: array<array<struct<start: int, end: int>>>
>"""


def _words(text: Column) -> Column:
    """Split text into words, normalising case and British spelling and ignoring punctuation and comment markers."""
    return tokenize_words(
        F.replace(
            F.replace(text, F.lit("icenc"), F.lit("icens")),
            F.lit("ICENC"),
            F.lit("ICENS"),
        )
    )


def _bigrams(words: Column, previous_word: Column) -> Column:
    """Hash the bigram ending at each word. The first word is paired with ``previous_word``."""
    return F.transform(
        words,
        lambda word, i: F.xxhash64(
            F.coalesce(F.get(words, i - 1), previous_word), word
        ),
    )


def _inner_bigrams(bigrams: Column) -> Column:
    """Return the distinct bigrams of a span, skipping the first one, which starts before the span."""
    return F.array_distinct(F.slice(bigrams, 2, F.size(bigrams)))


def _sentence_bigrams(text: Column) -> Column:
    """Return the bigrams of each non-empty sentence, starting with the one that links it to the previous sentence."""

    def to_bigrams(sentences: Column) -> Column:
        return F.transform(
            sentences,
            lambda words, i: _bigrams(words, F.element_at(F.get(sentences, i - 1), -1)),
        )

    return let(
        F.filter(
            F.transform(F.split(text, SENTENCE_BREAK), _words),
            lambda words: F.size(words) > 0,
        ),
        to_bigrams,
    )


def _size_bucket(size: Column) -> Column:
    return F.floor(F.log2(size) * SIZE_BUCKETS_PER_DOUBLING)


def _template_bigram_sets(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    if sum(len(text or "") for _, text in templates) > TEMPLATE_CHARS:
        raise ValueError(
            f"Templates are broadcast: scan for at most {TEMPLATE_CHARS} characters of them at a time"
        )
    rows = [(i, *template) for i, template in enumerate(filter(all, templates))]
    templates_df = create_literal_table(
        spark, {"template": "int", "license": "string", "text": "string"}, rows
    )
    bigrams = let(
        _words(F.col("text")), lambda words: _inner_bigrams(_bigrams(words, F.lit("")))
    )
    return templates_df.select("template", "license", bigrams.alias("wording"))


def _candidate_spans(
    sentences: Column, max_template_size: int, min_ratio: float
) -> Column:
    """Find the ``start`` and ``end`` word offsets of sentence windows that could match, in a single pass.

    A bigram is ``known`` if it occurs in any template, and at least ``min_ratio`` of a match's bigrams must be
    known. A window is pruned once it has too many bigrams, or too many unknown ones, for ``max_template_size``.
    It is skipped if it contains a shorter window with the same known bigrams, which scores at least as well.
    """

    def make_window(
        start: Column, bigrams: Column, known: Column, known_before: Column
    ) -> Column:
        fields = {
            "start": start,
            "bigrams": bigrams,
            "known": known,
            "known_before": known_before,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def is_viable(window: Column, next_window: Column) -> Column:
        size = F.size(window["bigrams"])
        within_limit = (
            size - F.least(F.size(window["known"]), F.lit(max_template_size))
            <= max_template_size / min_ratio - max_template_size
        )
        return within_limit & ~size.eqNullSafe(F.array_size(next_window["bigrams"]))

    def is_candidate(window: Column) -> Column:
        num_known = F.size(window["known"])
        return (num_known > window["known_before"]) & (
            num_known >= F.size(window["bigrams"]) * min_ratio
        )

    def merge_sentence(state: Column, sentence: Column) -> Column:
        bigrams = sentence["bigrams"]
        known = sentence["known"]
        end = state["words"] + F.size(bigrams)

        def extend_window(window: Column) -> Column:
            merged_sets = F.array_union(window["bigrams"], bigrams), F.array_union(
                window["known"], known
            )
            return make_window(window["start"], *merged_sets, F.size(window["known"]))

        def build_next_state(windows: Column) -> Column:
            starts = F.filter(windows, is_candidate)["start"]
            new_spans = F.transform(
                starts, lambda start: F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(
                F.exists(windows, is_candidate),
                F.concat(state["spans"], F.array(new_spans)),
            ).otherwise(state["spans"])
            return F.struct(
                end.alias("words"), windows.alias("runs"), spans.alias("spans")
            )

        active_windows = F.filter(
            state["runs"],
            lambda window: (F.size(window["known"]) > 0)
            | F.array_contains(known, bigrams[0]),
        )
        new_window = let(
            _inner_bigrams(bigrams),
            lambda inner: make_window(
                state["words"], inner, F.array_intersect(inner, known), F.lit(0)
            ),
        )
        all_windows = F.concat(
            F.transform(active_windows, extend_window), F.array(new_window)
        )
        return let(
            let(
                all_windows,
                lambda windows: F.filter(
                    windows, lambda window, i: is_viable(window, F.get(windows, i + 1))
                ),
            ),
            build_next_state,
        )

    initial_state = F.struct(F.lit(0), F.array(), F.array()).cast(SWEEP_STATE_TYPE)
    return F.aggregate(
        sentences,
        initial_state,
        merge_sentence,
        lambda state: F.flatten(state["spans"]),
    )


def _find_candidate_passages(
    docs: DataFrame, template_bigrams: list[list[int]], min_ratio: float
) -> DataFrame:
    """Return the span and ``bigrams`` of each candidate passage, with at least one row per document."""
    known_sql = ", ".join(
        f"{value}L" for value in set().union(*template_bigrams) or [0]
    )
    annotated_sentences = F.expr(
        f"transform(sentences, own -> struct(own AS bigrams, filter(own, b -> b IN ({known_sql})) AS known))"
    )
    spans = _candidate_spans(
        annotated_sentences, max(map(len, template_bigrams), default=0), min_ratio
    )

    sentences_df = select_key_and_text(docs).select(
        "key", evaluate_once(_sentence_bigrams(F.col("text"))).alias("sentences")
    )
    spans_df = sentences_df.select(
        "key",
        F.flatten("sentences").alias("chain"),
        evaluate_once(spans).alias("spans"),
    )
    bigrams = _inner_bigrams(
        F.slice("chain", F.col("start") + 1, F.col("end") - F.col("start"))
    )
    passages_df = spans_df.select("key", "chain", F.inline_outer("spans"))
    return passages_df.select(
        "key", "start", "end", evaluate_once(bigrams).alias("bigrams")
    )


def _resolve_licenses(matches: Column, template_bigrams: list[list[int]]) -> Column:
    """Return the sorted licences of ``matches`` (ordered best first), suppressing redundant overlapping matches."""
    bigram_sets = F.from_json(
        F.lit(json.dumps(template_bigrams)), "array<array<bigint>>"
    )

    def add_unless_suppressed(acc: Column, match: Column) -> Column:
        def suppresses_match(better_match: Column) -> Column:
            match_bigrams = bigram_sets[match["template"]]
            better_bigrams = bigram_sets[better_match["template"]]
            overlaps = (better_match["start"] < match["end"]) & (
                match["start"] < better_match["end"]
            )
            return overlaps & (
                2 * F.size(F.array_intersect(match_bigrams, better_bigrams))
                > F.size(match_bigrams)
            )

        return F.when(F.exists(acc, suppresses_match), acc).otherwise(
            F.concat(F.array(match), acc)
        )

    license_ids = F.array_distinct(matches["license"])
    accepted_matches = F.aggregate(
        matches, F.slice(matches, 1, 0), add_unless_suppressed
    )
    return F.when(
        F.size(license_ids) > 1,
        F.sort_array(F.array_distinct(accepted_matches["license"])),
    ).otherwise(license_ids)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return each document's ``doc_id``, best ``license`` and its ``dice`` score, and all ``licenses``, sorted.

    ``templates`` are (licence, text) pairs. A passage matches only its most similar template, provided their
    coefficient is at least ``threshold``; ties are broken by licence name. A match is suppressed by a better
    overlapping match whose template contains most of its template's bigrams, so part of one licence is not
    mistaken for a related one. Unmatched documents, including null, empty and one-word texts, get nulls and an
    empty list. Duplicate rows are reported once.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    min_ratio = threshold / (2 - threshold) * (1 - ROUNDING_TOLERANCE)
    templates_df = _template_bigram_sets(docs.sparkSession, templates)
    template_bigrams = [row["wording"] for row in sorted(templates_df.collect())]
    min_size = F.size("wording") * min_ratio
    max_size = F.size("wording") / min_ratio
    size_buckets = F.explode(F.sequence(_size_bucket(min_size), _size_bucket(max_size)))
    bucketed_templates_df = templates_df.filter(F.size("wording") > 0).withColumn(
        "size_class", size_buckets
    )

    size = F.array_size("bigrams")
    join_condition = (_size_bucket(size) == F.col("size_class")) & size.between(
        min_size, max_size
    )
    joined_df = _find_candidate_passages(docs, template_bigrams, min_ratio).join(
        F.broadcast(bucketed_templates_df), join_condition, "left"
    )
    dice = (
        2
        * F.array_size(F.array_intersect("bigrams", "wording"))
        / (size + F.array_size("wording"))
    )
    match_fields = ["license", (-size).alias("brevity"), "start", "end", "template"]
    match = let(
        dice,
        lambda score: F.when(
            score >= threshold, F.struct((-score).alias("rank"), *match_fields)
        ),
    )
    passage_matches_df = joined_df.groupBy("key", "start", "end").agg(
        F.min(match).alias("match")
    )
    doc_matches_df = passage_matches_df.groupBy("key").agg(
        F.sort_array(F.collect_list("match")).alias("matches")
    )
    best_match = F.get("matches", 0)
    licenses = _resolve_licenses(F.col("matches"), template_bigrams)
    return doc_matches_df.select(
        "key.doc_id",
        best_match["license"].alias("license"),
        (-best_match["rank"]).alias("dice"),
        licenses.alias("licenses"),
    )
