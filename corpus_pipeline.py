"""Build a training mix from raw documents in five stages, each reading the previous stage's output.

A stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory containing the other tables. Every stage
accepts empty tables, nulls, duplicate rows and extra columns; see its operator for how they are handled.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/wickwork corpus_pipeline.py SOURCE OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from wickwork.llm.credentials import redact_credentials
from wickwork.llm.decontamination import drop_contaminated
from wickwork.llm.language import fit_language_model, filter_by_language
from wickwork.llm.mixing import fit_mixture, sample_mixture, tempered_margins
from wickwork.llm.near_duplicates import drop_near_duplicates
from wickwork.llm.queries import read_corpus_table
from wickwork.llm.staging import Staging, stored
from wickwork.session import build_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a model on the language labels and drop texts that are null, have no letters or match no language clearly."""
    return filter_by_language(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with an item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in the texts without dropping any rows."""
    return redact_credentials(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, rebalancing sources, languages and topics, and add the number of ``copies`` to train on."""
    return sample_mixture(docs, fit_mixture(docs, tempered_margins()))


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, writing each result to the shared directory as Parquet."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir)
    with Staging(spark, "corpus-stage") as staging:
        for _, stage in cleaning_stages:
            previous_docs, docs = docs, staging.store(stage(spark, docs, sf_dir))
            staging.release(previous_docs)
        return stored(final_stage(spark, docs, sf_dir), "training-mix")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "source", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the resulting Parquet table")
    options = parser.parse_args()
    run(build_session(), options.source).write.parquet(options.output)
