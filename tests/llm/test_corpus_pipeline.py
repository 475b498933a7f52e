"""End-to-end tests for the corpus pipeline, with one synthetic case per stage."""

import pytest

import corpus_pipeline
from forecourt.operators.frames import create_small_df
from tests.llm.corpus import (
    by_id,
    create_documents_df,
    create_edge_case_documents,
    generate_text,
)

BENCHMARK_ITEM = generate_text("item", 30)


def write_corpus(spark, data_dir, docs, labels):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_small_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_small_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")


def run_stages(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(data_dir)).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        yield docs


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(10, 70)}
    low_quality = {
        doc_id: generate_text(doc_id, 200).upper().replace(" ", "!! ")
        for doc_id in range(70, 90)
    }
    passage = " ".join(texts[12].split()[50:120])
    texts |= low_quality | {
        100: texts[10],
        101: texts[11] + " end",
        102: f"{generate_text(102, 99)} {passage} {generate_text(103, 99)}",
    }
    texts[104] = f"{generate_text(104, 170)} {BENCHMARK_ITEM}"
    docs = create_documents_df(spark, texts).selectExpr(
        "*", "'en' AS lang", "bigint(length(text)) AS n_chars"
    )
    write_corpus(
        spark,
        tmp_path,
        docs,
        [(doc_id, int(doc_id not in low_quality)) for doc_id in range(10, 85)],
    )

    *filtered_dfs, packed_df = run_stages(spark, tmp_path)
    assert all(df.dtypes == docs.dtypes for df in filtered_dfs)
    docs_by_stage = [texts, *map(by_id, filtered_dfs)]
    assert [
        set(before) - set(after)
        for before, after in zip(docs_by_stage, docs_by_stage[1:])
    ] == [set(low_quality), {100, 101}, set(), {104}]
    trimmed_doc = docs_by_stage[-1].pop(102)
    assert (
        passage[:50] not in trimmed_doc["text"]
        and trimmed_doc["n_chars"] == len(trimmed_doc["text"]) > 1000
    )
    assert all(
        row["text"] == texts[doc_id] for doc_id, row in docs_by_stage[-1].items()
    )
    assert set(by_id(packed_df)) == {102, *docs_by_stage[-1]}


@pytest.mark.parametrize("is_empty", [False, True], ids=["odd rows", "no rows"])
def test_pipeline_handles_edge_case_and_empty_corpora(spark, tmp_path, is_empty):
    docs, texts = create_edge_case_documents(spark)
    write_corpus(spark, tmp_path, docs.limit(0) if is_empty else docs, [])
    packed_doc_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()
    }
    assert packed_doc_ids == (set() if is_empty else set(texts) - {4, 2**63 - 1})
