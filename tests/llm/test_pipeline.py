"""Tests for the corpus pipeline and the query plan properties it needs to run at scale."""

import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.readwriter import DataFrameWriter

import corpus_pipeline
from laneledger.llm import queries
from laneledger.operators import joins
from laneledger.session import materialize
from tests.llm.brute_force import encode_text
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.test_plans import get_query_plan
from tests.test_recovery import simulate_executor_loss

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
PASSAGE = generate_text(100, 60, 20)
ITEM = generate_text(101, 30)

CLEAN_DOCS = {doc_id: generate_text(doc_id, 120, 30) for doc_id in range(30)} | {
    30: f"{generate_text(30, 100)}\n{PASSAGE}",
    31: generate_text(31, 200),
    32: f"{generate_text(32, 3000)} {ITEM}",
}

# Documents that each stage is expected to drop or remove lines from.
REJECTED_DOCS_BY_STAGE = {
    "quality_rules": {
        40: None,
        41: "too short",
        42: "again and " * 50,
        43: generate_text(43, 100).replace(" ", "$$$ "),
    },
    "line_dedup": {50: CLEAN_DOCS[0], 51: f"{PASSAGE}\n{generate_text(51, 100)}"},
    "near_dedup": {60: f"{CLEAN_DOCS[31]} and more", 61: CLEAN_DOCS[31]},
    "decontamination": {70: f"{generate_text(70, 100)} {ITEM}"},
}
EXPECTED_OUTPUT_DOCS = CLEAN_DOCS | {51: generate_text(51, 100)}


def write_corpus(data_dir, rows):
    docs = [
        dict(zip(SCHEMA.names, (doc_id, text, "en", "web", text and len(text) or None)))
        for doc_id, text in rows
    ]
    pq.write_table(pa.Table.from_pylist(docs, SCHEMA), data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture
def corpus_dir(tmp_path):
    return write_corpus(
        tmp_path,
        [
            row
            for docs in (CLEAN_DOCS, *REJECTED_DOCS_BY_STAGE.values())
            for row in docs.items()
        ],
    )


def test_each_stage_rejects_expected_documents_and_preserves_schema(spark, corpus_dir):
    docs_df = with_conflicting_columns(
        queries.read_table(spark, corpus_dir, "documents")
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, corpus_dir))
        assert output_df.dtypes == docs_df.dtypes
        assert (
            dict(
                set(collect_sorted_tuples(docs_df, "doc_id", "text"))
                - set(collect_sorted_tuples(output_df, "doc_id", "text"))
            )
            == REJECTED_DOCS_BY_STAGE[name]
        )
        docs_df = output_df
    assert set(collect_sorted_tuples(docs_df, "doc_id", "text", "n_chars")) == {
        (*row, len(row[1])) for row in EXPECTED_OUTPUT_DOCS.items()
    }
    assert_input_columns_preserved(docs_df.toArrow())


def test_pipeline_recovers_from_executor_loss_after_every_write(
    spark, corpus_dir, monkeypatch
):
    original_write = DataFrameWriter.parquet

    def write_then_simulate_executor_loss(*args, **kwargs):
        original_write(*args, **kwargs)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_then_simulate_executor_loss)
    token_counts = Counter()
    for doc_id, length in collect_sorted_tuples(
        corpus_pipeline.run(spark, corpus_dir), "doc_id", "length"
    ):
        token_counts[doc_id] += length
    assert token_counts == {
        doc_id: len(encode_text(text)) for doc_id, text in EXPECTED_OUTPUT_DOCS.items()
    }


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.cut_repeated_lines, corpus_pipeline.drop_contaminated]
)
def test_line_dedup_and_decontamination_preserve_edge_case_rows(spark, tmp_path, stage):
    data_dir = write_corpus(
        tmp_path, [*enumerate(EDGE_CASE_TEXTS), (None, None), (3, "x")]
    )
    docs_df = queries.read_table(spark, data_dir, "documents")
    assert collect_sorted_tuples(
        stage(spark, docs_df, data_dir)
    ) == collect_sorted_tuples(docs_df)


def test_quality_near_dedup_and_packing_handle_edge_cases_and_conflicting_columns(
    spark, tmp_path
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None), (3, "x")]
    data_dir = write_corpus(tmp_path, rows)
    docs_df = with_conflicting_columns(queries.read_table(spark, data_dir, "documents"))
    assert collect_sorted_tuples(
        corpus_pipeline.apply_quality_rules(spark, docs_df, data_dir), "doc_id"
    ) == [(4,), (5,)]
    assert collect_sorted_tuples(
        corpus_pipeline.keep_one_of_near_duplicates(spark, docs_df, data_dir)
    ) == collect_sorted_tuples(docs_df.distinct())
    token_counts = set(
        collect_sorted_tuples(
            corpus_pipeline.pack(spark, docs_df, data_dir), "doc_id", "doc_tokens"
        )
    )
    assert token_counts == {(doc_id, len(encode_text(text))) for doc_id, text in rows}


def test_removes_near_duplicates_with_key_broadcast_disabled(
    spark, corpus_dir, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    docs_df = queries.read_table(spark, corpus_dir, "documents")
    deduplicated_df = corpus_pipeline.keep_one_of_near_duplicates(
        spark, docs_df.union(docs_df.where("doc_id = 5")), corpus_dir
    )
    assert collect_sorted_tuples(deduplicated_df) == collect_sorted_tuples(
        docs_df.where("doc_id NOT IN (50, 60, 61)")
    )


def test_empty_corpus(spark, tmp_path):
    assert (
        collect_sorted_tuples(corpus_pipeline.run(spark, write_corpus(tmp_path, [])))
        == []
    )


@pytest.mark.parametrize(
    "query",
    [queries.url_verdicts, queries.quality_verdicts, queries.deduplicated_lines],
)
def test_native_operators_avoid_python_udfs_and_cross_joins(
    spark, tiny_dir, monkeypatch, query
):
    plans = []
    original_checkpoint = DataFrame.checkpoint
    original_write = DataFrame.write.fget
    monkeypatch.setattr(
        DataFrame,
        "checkpoint",
        lambda df: plans.append(get_query_plan(df)) or original_checkpoint(df),
    )
    monkeypatch.setattr(
        DataFrame,
        "write",
        property(lambda df: plans.append(get_query_plan(df)) or original_write(df)),
    )
    plans.append(get_query_plan(query(spark, tiny_dir)))
    assert len(plans) > 1 and not re.findall(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans)
    )
    assert query is not queries.url_verdicts or "Join" not in "".join(plans)


@pytest.mark.parametrize(
    "query",
    [queries.quality_scores, queries.benchmark_contamination, queries.page_texts],
)
def test_per_document_operators_evaluate_udf_once_without_shuffle(
    spark, tiny_dir, query
):
    result_df = query(spark, tiny_dir)
    plan = get_query_plan(result_df.where(result_df[-1].cast("int") > 0))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
