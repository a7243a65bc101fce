"""Test the toxicity classifier chain, including its accuracy on held-out rows."""

import numpy as np
import pytest

from pinglake.llm import queries
from pinglake.llm.chains import SparseFeatures, fit_classifier_chain
from pinglake.llm.queries import read_corpus_table
from pinglake.llm.toxicity import (
    drop_toxic,
    fit_from_toxic_labels,
    sample_labelled_documents,
    score_toxicity,
)
from pinglake.session import settings
from tests.llm.corpora import (
    edge_case_rows,
    create_documents_df,
    generate_text,
    assert_rows_equal,
    with_conflicting_columns,
)


def _to_sparse_features(matrix: np.ndarray) -> SparseFeatures:
    return SparseFeatures(*np.nonzero(matrix), matrix[matrix != 0], matrix.shape)


def _labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, toxic INT")


@pytest.fixture(scope="module")
def model(spark):
    # The insults are synthetic test data.
    rows = [
        (i, generate_text(200 + i, 40) + " you IDIOT!" * (i % 4 == 0))
        for i in range(200)
    ]
    return fit_from_toxic_labels(
        create_documents_df(spark, rows),
        _labels(spark, [(i, int(i % 4 == 0)) for i in range(200)]),
    )


def test_held_out_documents_are_classified_accurately(spark, medium_tables):
    documents, labels = (
        read_corpus_table(spark, medium_tables, name)
        for name in ("documents", "labels")
    )
    model = fit_from_toxic_labels(documents, labels.where("doc_id % 3 > 0"))
    predictions = score_toxicity(documents, model).join(
        labels.where("doc_id % 3 = 0"), "doc_id"
    )
    rejection_rates = dict(
        predictions.selectExpr("toxic", "int(is_toxic) AS rejected")
        .groupBy("toxic")
        .avg("rejected")
        .collect()
    )
    assert rejection_rates[1] >= 0.8 and rejection_rates[0] <= 0.02
    assert model.accuracy["toxic"] >= 0.96


def test_query_scores_every_document(spark, small_tables):
    scores = queries.toxicity_scores(spark, small_tables).toPandas()
    assert len(scores) == read_corpus_table(spark, small_tables, "documents").count()
    assert (
        scores.filter(like="_score").stack().between(0, 1).all()
        and 0 < scores.is_toxic.mean() < 0.2
    )


def test_fit_is_independent_of_row_order_and_partitioning(spark):
    # The insults are synthetic test data. Each text appears twice, sometimes with conflicting labels.
    rows = [
        (
            i,
            generate_text(i % 150, 30 + i % 150)
            + " you idiot" * (i % 150 % 4 == 0) * (1 + i % 5),
        )
        for i in range(300)
    ]
    labels = [(i, int(i % 150 % 4 == 0 and i % 7 > 0)) for i in range(300)]
    baseline_model = fit_from_toxic_labels(
        create_documents_df(spark, rows), _labels(spark, labels)
    )
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "5", "spark.sql.adaptive.enabled": "false"},
    ):
        reordered_model = fit_from_toxic_labels(
            create_documents_df(spark, rows[::-1]), _labels(spark, labels[::-1])
        )
    assert len(baseline_model.vocabulary.terms) > 0
    np.testing.assert_equal(
        (*baseline_model.vocabulary, *baseline_model.chain.links),
        (*reordered_model.vocabulary, *reordered_model.chain.links),
    )


def test_chained_classifier_uses_earlier_probabilities():
    bits = np.random.default_rng(0).integers(0, 2, (2000, 2)).astype(float)
    and_labels = bits.prod(axis=1)
    xor_labels = bits.sum(axis=1) % 2
    chain, _ = fit_classifier_chain(
        _to_sparse_features(bits),
        np.column_stack((and_labels, xor_labels)),
        np.arange(2000) % 5,
        0.1,
    )
    # XOR is not linearly separable from the two input bits alone.
    assert ((chain.predict(_to_sparse_features(bits))[:, 1] > 0.5) == xor_labels).all()


def test_out_of_fold_predictions_prevent_label_leakage():
    random_labels = np.random.default_rng(0).integers(0, 2, 400).astype(float)
    chain, out_of_fold = fit_classifier_chain(
        _to_sparse_features(np.eye(400)),
        np.column_stack((random_labels, random_labels)),
        np.arange(400) % 5,
        0.1,
    )
    assert (
        (chain.predict(_to_sparse_features(np.eye(400)))[:, 0] > 0.5) == random_labels
    ).all()
    assert ((out_of_fold[:, 0] > 0.5) == random_labels).mean() < 0.6 and chain.links[1][
        -2
    ] < 0.5


def test_drop_toxic_keeps_edge_case_rows_and_preserves_columns(spark, model):
    toxic_rows = [
        (70, "Idiot, you."),
        (71, generate_text(1, 30_000) + " you idiot" * 1000),
    ]
    documents = with_conflicting_columns(
        create_documents_df(spark, edge_case_rows() + toxic_rows),
        "is_toxic",
        "toxic_score",
        "document",
    )
    non_toxic_df = drop_toxic(documents, model)
    assert non_toxic_df.columns == documents.columns
    assert_rows_equal(
        non_toxic_df.select("doc_id", "text", "is_toxic"),
        [(*row, "mine") for row in edge_case_rows()],
    )
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []


def test_sample_respects_max_rows_and_handles_conflicting_and_null_labels(spark):
    documents = create_documents_df(
        spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (None, "d")]
    )
    labels = _labels(
        spark, [(1, 0), (1, 1), (2, 0), (2, 0), (3, None), (None, 1), (9, 1)]
    )
    assert_rows_equal(
        sample_labelled_documents(documents, labels, ["toxic"]), [(1, "b"), (0, "")]
    )
    assert (
        sample_labelled_documents(documents, labels, ["toxic"], max_rows=1).count() <= 1
    )


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_no_rows_are_dropped_without_toxic_training_examples(spark, labels):
    documents = create_documents_df(spark, [(1, "a"), (2, None)])
    assert (
        drop_toxic(
            documents, fit_from_toxic_labels(documents, _labels(spark, labels))
        ).count()
        == 2
    )
