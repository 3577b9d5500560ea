from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.session import materialize
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    extra_columns_preserved,
    generate_text,
    collect_records,
)


def test_each_stage_filters_its_target_cases_and_preserves_clean_documents(spark):
    clean_texts = {doc_id: generate_text(doc_id, 300, 12) for doc_id in range(100, 160)}
    block = generate_text(60, 200, 8)
    passage = generate_text(61, 70)
    long_line = generate_text(62, 3_000)
    injected_texts = {
        1: f"{block}\n{generate_text(63, 100, 10)}",
        2: long_line,
        3: f"{generate_text(64, 100)} {passage}",
        200: generate_text(65, 200).replace(" ", "$$$ "),
        201: f"{generate_text(66, 100, 10)}\n{block}",
        202: clean_texts[100],
        203: f"{long_line} more",
        204: f"{passage} {generate_text(67, 100)}",
    }
    docs_df = documents(
        spark, [*clean_texts.items(), *injected_texts.items(), *EDGE_CASE_DOCUMENTS]
    ).withColumn("n_chars", F.length("text"))
    columns, stage_outputs = docs_df.columns, {}
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, ""))
        rows = collect_records(docs_df)
        stage_outputs[name] = {row["doc_id"]: row["text"] for row in rows}
        assert docs_df.columns == columns and extra_columns_preserved(rows)
        assert all(row["n_chars"] == len(row["text"]) for row in rows)
        assert all(
            stage_outputs[name][doc_id] == (clean_texts | injected_texts)[doc_id]
            for doc_id in (1, 2, 3, *clean_texts)
        )

    assert not {200, 9001, 9002, 9007} & stage_outputs["quality_rules"].keys()
    assert (
        block in stage_outputs["quality_rules"][201]
        and block not in stage_outputs["line_dedup"][201]
    )
    assert (
        202 in stage_outputs["quality_rules"] and 202 not in stage_outputs["line_dedup"]
    )
    assert 203 in stage_outputs["line_dedup"] and 203 not in stage_outputs["near_dedup"]
    assert (
        stage_outputs["near_dedup"][204] == injected_texts[204]
        and stage_outputs["substring_dedup"][204] == f" {generate_text(67, 100)}"
    )
    assert {
        row["doc_id"] for row in collect_records(packing_stage(spark, docs_df, ""))
    } == stage_outputs["substring_dedup"].keys()


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_records(corpus_pipeline.run(spark, str(tmp_path))) == []
