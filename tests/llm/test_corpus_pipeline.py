"""Tests for the corpus pipeline. The documents and the secret token in one of them are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    assert_preserves_columns,
    documents,
    mutate_text,
    random_text,
    records,
)
from wickwork.llm.mixing import fit_mixture, mixture_report, tempered_margins
from wickwork.llm.staging import stored
from wickwork.sources.tables import create_literal_table, write_table

QUESTION = random_text(99, 12)
CLEAN_ROWS = [
    (i, random_text(i, 80), "en", "web" if i % 3 else None) for i in range(30)
]
ROWS = [
    *CLEAN_ROWS,
    CLEAN_ROWS[0],
    (None, random_text(30, 80), None),
    (31, random_text(31, 40_000)),
    (40, None),
    (41, ""),
    (42, "12 345"),
    (50, CLEAN_ROWS[1][1]),
    (51, mutate_text(CLEAN_ROWS[2][1], 1, 1)),
    (60, f"{random_text(60, 80)} {QUESTION}"),
    (70, f"{random_text(70, 80)} token=madeupmadeup1"),
]


def write_data_folder(spark, path, rows) -> str:
    write_table(
        create_literal_table(
            spark, {"item_id": "bigint", "text": "string"}, [(1, QUESTION)]
        ),
        str(path),
        "benchmark",
    )
    documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = write_data_folder(spark, tmp_path, ROWS)
    input_docs = documents(spark, ROWS)
    *cleaning_stages, (_, mix_stage) = corpus_pipeline.STAGES
    docs, expected_ids = input_docs, {row[0] for row in ROWS}
    for (_, stage), dropped_ids in zip(
        cleaning_stages, [{40, 41, 42}, {50, 51}, {60}, set()], strict=True
    ):
        docs, expected_ids = (
            stored(stage(spark, docs, data_dir), "stage"),
            expected_ids - dropped_ids,
        )
        rows = assert_preserves_columns(docs, input_docs)
        assert {row["doc_id"] for row in rows} == expected_ids
    expected = {row[0]: row[1] for row in ROWS if row[0] in expected_ids} | {
        70: f"{random_text(70, 80)} token=[REDACTED]"
    }
    assert (
        len(rows) == len(expected_ids)
        and {row["doc_id"]: row["text"] for row in rows} == expected
    )

    report = records(mixture_report(docs, fit_mixture(docs, tempered_margins())))
    assert sum(
        (row["rate"] - 0.5) * row["n_tokens"] for row in report
    ) == pytest.approx(0, abs=1e-6)
    sampled = {
        row["doc_id"]: (row["text"], row["copies"])
        for row in records(mix_stage(spark, docs, data_dir))
    }
    assert sampled == {
        row["doc_id"]: (expected[row["doc_id"]], row["copies"])
        for row in report
        if row["copies"]
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, []))
    assert (
        result.columns == [*documents(spark, []).columns, "copies"] and result.isEmpty()
    )
