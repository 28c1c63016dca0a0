"""Tests for resumable pipeline stages and the pipeline and job CLIs."""

import pytest

import corpus_pipeline
from tests.comparison import assert_same_rows
from tests.llm.made_up_texts import create_documents_df, generate_text
from tests.made_up_feeds import frame
from tillbook.llm.__main__ import main
from tillbook.llm.resumable import run_stages


@pytest.fixture
def corpus(spark, tmp_path):
    corpus_dir = tmp_path / "corpus"
    texts = [generate_text(1), generate_text(2), generate_text(2), None]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    frame(spark, "doc_id long, quality int", []).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_interrupted_run_resumes_and_new_input_reruns_all_stages(
    spark, corpus, tmp_path
):
    calls = []

    def first_stage(spark, docs, data_dir):
        calls.append("first")
        return docs.filter("doc_id > 0")

    def second_stage(spark, docs, data_dir):
        calls.append("second")
        if len(calls) == 2:
            raise InterruptedError
        return docs.filter("text IS NOT NULL").select("doc_id")

    def run_pipeline():
        stages = [("first", first_stage), ("second", second_stage)]
        return run_stages(spark, stages, corpus, str(tmp_path / "work"))["second"]

    with pytest.raises(InterruptedError):
        run_pipeline()
    for _ in range(2):
        assert_same_rows(run_pipeline(), [(1,), (2,)])
        assert calls == ["first", "second", "second"]
    create_documents_df(spark, [(9, "new")]).write.parquet(
        f"{corpus}/documents.parquet", mode="append"
    )
    assert_same_rows(run_pipeline(), [(1,), (2,), (9,)])
    assert calls[3:] == ["first", "second"]


def test_pipeline_cli_writes_sequences_and_prints_stage_counts(
    spark, corpus, tmp_path, capsys
):
    output = str(tmp_path / "sequences")
    corpus_pipeline.main([corpus, str(tmp_path / "work"), output])
    assert capsys.readouterr().out.split()[1::3] == ["3", "3", "2", "2"]
    assert [sorted(row.doc_ids) for row in spark.read.parquet(output).collect()] == [
        [0, 1]
    ]


def test_job_cli_writes_output(spark, corpus, tmp_path):
    main(["token_counts", corpus, output := str(tmp_path / "counts")])
    assert_same_rows(
        spark.read.parquet(output).filter("n_tokens = 0"), [(3, 0, 0, False)]
    )
