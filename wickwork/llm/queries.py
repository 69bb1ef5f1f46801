"""Predefined reports over a data directory containing the ``documents`` and ``benchmark`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.llm.credentials import find_credentials
from wickwork.llm.decontamination import find_contamination
from wickwork.llm.documents import in_fold
from wickwork.llm.katz import fit_katz, score_corpus
from wickwork.llm.language import fit_language_model, identify_languages
from wickwork.llm.licenses import scan_licenses
from wickwork.llm.mixing import fit_mixture, mixture_report, tempered_margins
from wickwork.llm.near_duplicates import find_near_duplicates
from wickwork.llm.repeats import WINDOW_WORDS, build_repeat_report
from wickwork.llm.token_blocks import encode_corpus
from wickwork.sources.scratch import new_scratch_path
from wickwork.sources.tables import table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap a benchmark item, with a digest of the matched item IDs."""
    contamination_df = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under a trigram model trained without the 20% ``held_out`` fold."""
    corpus = encode_corpus(read_corpus_table(spark, data_dir), training=~in_fold(5, 1))
    return score_corpus(
        fit_katz(corpus, new_scratch_path(spark, "katz-model")), corpus
    ).select(
        "doc_id",
        (~F.col("trains")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(corpus.vocabulary.counts.total).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 400-byte substrings, with a digest of the remainder.

    ``n_repeated_words`` counts words in repeated passages of 50 or more words, including passages too short to remove.
    """
    n_words = F.aggregate(
        "word_spans", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return build_repeat_report(
        read_corpus_table(spark, data_dir), words=WINDOW_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        n_words.cast("bigint").alias("n_repeated_words"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group and whether deduplication retains the document."""
    return find_near_duplicates(read_corpus_table(spark, data_dir)).drop("key")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document and the best match's similarity to its template."""
    licenses_df = scan_licenses(read_corpus_table(spark, data_dir))
    return licenses_df.withColumn("licenses", F.array_join("licenses", ","))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document sampling rates and copies for a 50% token sample rebalanced by source, language and topic."""
    docs = read_corpus_table(spark, data_dir)
    mixture = fit_mixture(docs, tempered_margins())
    report_df = mixture_report(docs, mixture).select(
        "doc_id", "cell.*", "n_tokens", "rate", "copies"
    )
    return report_df.withColumns(
        {"kept": F.col("copies") > 0, "converged": F.lit(mixture.converged)}
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report credentials per document: counts and a digest of standalone findings, and the spans of all findings.

    A standalone finding spans its full match, so the span of an assignment starts at the variable name.
    """

    def adjust_span_start(finding: Column) -> Column:
        return finding.withField(
            "start",
            F.when(finding["alone"], finding["match_start"]).otherwise(
                finding["start"]
            ),
        )

    def format_spans(findings: Column) -> Column:
        sorted_findings = F.sort_array(F.transform(findings, adjust_span_start))
        spans = F.transform(
            sorted_findings,
            lambda finding: F.concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return F.array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("findings", lambda finding: finding["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return find_credentials(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *map(count_findings, ("assign", "access", "hex")),
        F.sha2(
            format_spans(F.filter("findings", lambda finding: finding["alone"])), 256
        ).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the 25% ``held_out`` fold."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(4, 2)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
