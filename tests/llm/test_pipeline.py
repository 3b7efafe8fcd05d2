"""Tests for the corpus pipeline. The toxic terms and the password are fake test data."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import assert_rows
from tests.frames import make_df
from tests.llm.corpus import documents, library_ids, prose

CLEAN = [(n, prose(n, 80)) for n in range(200)] + [(500, None), (502, prose(502, 9000))]
CLEAN += [(None, prose(503, 20))]
TOXIC = [(n, f"{prose(n, 80)} grobnik zorkface") for n in range(300, 340)]
DUPLICATES = [CLEAN[0], (400, CLEAN[1][1].upper()), (501, ""), (503, prose(502, 9001))]
LEAK = (600, "log in with password: hunter22 now")
MASKED = (600, "log in with [REDACTED] now")


def with_lengths(spark, rows):
    return documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))


def write_corpus_folder(spark, folder, rows, labels):
    with_lengths(spark, rows).write.parquet(f"{folder}/documents.parquet")
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_applies_all_stages_and_resumes_after_failure(spark, tmp_path, monkeypatch):
    labels = [(n, int(n >= 300)) for n, _ in (CLEAN[:200] + TOXIC)[::2]]
    data_dir = write_corpus_folder(
        spark, tmp_path, [*CLEAN, *TOXIC, *DUPLICATES, LEAK], labels
    )
    output_dir = f"{tmp_path}/output"
    stages = corpus_pipeline.STAGES

    def failing_stage(spark, docs, data_dir):
        return docs.withColumn(
            "text", F.raise_error(F.lit("stopped for the test")).cast("string")
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], failing_stage)]
    )
    with pytest.raises(Exception, match="stopped for the test"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    completed_stages = [(name, failing_stage) for name, _ in stages[:2]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", completed_stages + stages[2:])
    packed = corpus_pipeline.run(spark, data_dir, output_dir)

    expected_rows = [*CLEAN, MASKED]
    cleaned = spark.read.parquet(f"{output_dir}/secret_scan-1")
    assert_rows(cleaned, with_lengths(spark, expected_rows).collect())
    token_counts = [
        (doc_id, len(library_ids(text, 0))) for doc_id, text in expected_rows
    ]
    assert_rows(packed.groupBy("doc_id").sum("length"), token_counts)
    with pytest.raises(ValueError, match="holds a run over"):
        corpus_pipeline.run(spark, f"{data_dir}/.", output_dir)


@pytest.mark.parametrize("table", ["documents", "labels"])
def test_resume_fails_when_input_files_change(spark, tmp_path, monkeypatch, table):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, data_dir: docs)]
    )
    df = spark.range(2).withColumn("_metadata", F.lit("extra"))
    output_dir = f"{tmp_path}/output"
    for name in ("documents", "labels"):
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    for _ in range(2):
        assert corpus_pipeline.run(spark, str(tmp_path), output_dir).count() == 2
    df.write.mode("append").parquet(f"{tmp_path}/{table}.parquet")
    with pytest.raises(ValueError, match="holds a run over"):
        corpus_pipeline.run(spark, str(tmp_path), output_dir)


def test_redacts_secrets_with_only_id_and_text_columns(spark):
    docs = make_df(spark, "doc_id long, text string", [LEAK])
    assert_rows(corpus_pipeline.redact_secrets(spark, docs, "unused"), [MASKED])


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus_folder(spark, tmp_path, [], [])
    ).isEmpty()
