"""Test each pipeline stage against a brute-force reference applied to the previous stage's output."""

import pytest

import corpus_pipeline
from pinglake.llm.documents import store
from pinglake.llm.queries import read_corpus_table
from tests.llm.corpora import (
    edge_case_rows,
    create_documents_df,
    assert_rows_equal,
    with_conflicting_columns,
)
from tests.llm.test_packing import check_packing
from tests.llm.test_passage_dedup import reference_remove_repeated_passages
from tests.llm.test_simhash import groups


def _run_stages(spark, documents, data_dir):
    results = [documents]
    for _, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == documents.dtypes for result in results[:-1])
    return results


def _collect_documents(documents):
    return [(row.doc_id, row.text) for row in documents.collect()]


def test_each_stage_produces_expected_output(spark, small_tables):
    *stage_dfs, packed_df = _run_stages(
        spark, read_corpus_table(spark, small_tables, "documents"), small_tables
    )
    raw_rows, non_toxic_rows, near_deduped_rows, passage_deduped_rows = map(
        _collect_documents, stage_dfs
    )
    assert set(non_toxic_rows) < set(raw_rows) and len(non_toxic_rows) > 0.8 * len(
        raw_rows
    )
    assert sorted(doc_id for doc_id, _ in near_deduped_rows) == sorted(
        {group for _, _, group in groups(non_toxic_rows)}
    )
    reference_rows = reference_remove_repeated_passages(
        near_deduped_rows, corpus_pipeline.MIN_PASSAGE_BYTES
    )
    assert sorted(passage_deduped_rows) == sorted(
        (doc_id, kept_bytes.decode(errors="ignore"))
        for doc_id, *_, kept_bytes in reference_rows
        if kept_bytes
    )
    assert stage_dfs[-1].filter("n_chars != length(text)").isEmpty()
    check_packing(packed_df, passage_deduped_rows)
    assert_rows_equal(
        corpus_pipeline.run(spark, small_tables), list(map(tuple, packed_df.collect()))
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_and_empty_input(spark, small_tables, rows):
    documents = with_conflicting_columns(
        create_documents_df(spark, rows),
        "rest",
        "kept_text",
        "n_removed",
        "is_toxic",
        "fingerprint",
    )
    *_, deduped_df, packed_df = _run_stages(spark, documents, small_tables)
    assert {
        (row.rest, row.kept_text, row.n_removed) for row in deduped_df.collect()
    } <= {("mine",) * 3}
    assert packed_df.filter("piece = 0").count() == deduped_df.count()
    assert (
        deduped_df.filter("text IS NULL").count()
        == deduped_df.filter("text = 'short'").count()
        == bool(rows)
    )
