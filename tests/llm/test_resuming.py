import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm.resuming import run_with_checkpoint
from tallyhouse.sources.folders import Folder
from tests.llm.samples import collect_records


def write_documents(folder, *texts):
    pq.write_table(
        pa.table({"text": pa.array(texts, pa.string())}), folder / "documents.parquet"
    )
    return str(folder / "documents.parquet")


def test_resume_skips_completed_stages_unless_input_changes(
    spark, tmp_path, monkeypatch
):
    started_stages, failing_stages = [], {"b"}

    def make_append_stage(suffix):
        def stage(spark, docs, sf_dir):
            started_stages.append(suffix)
            if suffix in failing_stages:
                raise InterruptedError
            return docs.withColumn("text", F.concat("text", F.lit(suffix)))

        return suffix, stage

    def run_pipeline():
        return collect_records(
            corpus_pipeline.run(spark, str(tmp_path), keep_in=str(tmp_path / "stages"))
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_append_stage("a"), make_append_stage("b")]
    )
    write_documents(tmp_path, "old ")
    with pytest.raises(InterruptedError):
        run_pipeline()
    failing_stages.clear()
    assert run_pipeline() == run_pipeline() == [
        {"text": "old ab"}
    ] and started_stages == list("abb")
    write_documents(tmp_path, "new ")
    assert run_pipeline() == [{"text": "new ab"}] and started_stages == list("abbab")


def test_checkpoint_without_completion_marker_is_recomputed(
    spark, tmp_path, monkeypatch
):
    def interrupt_write(*_):
        raise InterruptedError

    docs_df = spark.read.parquet(write_documents(tmp_path, "one"))
    path = str(tmp_path / "step")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "write_text", interrupt_write)
        run_with_checkpoint(docs_df, lambda df: df.limit(0), path)
    assert collect_records(run_with_checkpoint(docs_df, lambda df: df, path)) == [
        {"text": "one"}
    ]


def test_empty_result_is_checkpointed_with_its_schema(spark, tmp_path):
    docs_df = spark.read.parquet(write_documents(tmp_path))
    path = str(tmp_path / "step")
    run_with_checkpoint(docs_df, lambda df: df, path)
    restored_df = run_with_checkpoint(
        docs_df, lambda df: pytest.fail("The step ran twice."), path
    )
    assert restored_df.columns == ["text"] and collect_records(restored_df) == []
