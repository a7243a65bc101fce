"""Tests for closed syncmer selection and for the similarity and alignment functions built on it."""

import pytest
from pyspark.sql import functions as F

from pinglake.llm.documents import NULL_ID
from pinglake.llm.fingerprints import (
    SyncmerConfig,
    align_anchors,
    anchors,
    jaccard_similarity,
    with_fingerprints,
)
from pinglake.llm.succession import with_next_document
from tests.llm.corpora import (
    edge_case_rows,
    create_documents_df,
    generate_text,
    assert_rows_equal,
    with_conflicting_columns,
)


def _compare_fingerprints(spark, left_text, right_text):
    pair = spark.createDataFrame([(left_text, right_text)], "one STRING, other STRING")
    df = pair.select(*(anchors(F.col(name)).alias(name) for name in pair.columns))
    return df.select(
        jaccard_similarity(df.one, df.other), align_anchors(df.one, df.other)
    ).first()


@pytest.mark.parametrize(("k", "s"), [(5, 2), (8, 1), (3, 2)])
def test_anchors_match_closed_syncmer_definition(spark, k, s):
    words = (generate_text(0, 300) + " a" * 12).split()
    smers = spark.createDataFrame(
        [tuple(words[i : i + s]) for i in range(len(words) - s + 1)]
    )
    smer_hashes = [
        row[0]
        for row in smers.select(F.hash(*map(F.xxhash64, smers.columns))).collect()
    ]
    hashes_per_kmer = [
        smer_hashes[i : i + k - s + 1] for i in range(len(words) - k + 1)
    ]
    expected = [
        i
        for i, hashes in enumerate(hashes_per_kmer)
        if min(hashes) in (hashes[0], hashes[-1])
    ]
    actual = (
        with_fingerprints(
            create_documents_df(spark, [(1, "\n ".join(words))]), SyncmerConfig(k, s)
        )
        .first()
        .anchors
    )
    assert [anchor % 2**32 for anchor in actual] == expected
    assert max(next_pos - pos for pos, next_pos in zip(expected, expected[1:])) <= k - s


def test_alignment_detects_shifted_passage(spark):
    similarity, alignment = _compare_fingerprints(
        spark,
        f"{generate_text(1, 30)} {generate_text(0, 100)}",
        f"{generate_text(2, 7)} {generate_text(0, 100)} the end",
    )
    assert (
        0.5 < similarity < 0.9 and alignment.shift == -23 and alignment.n_anchors > 30
    )
    assert 30 <= alignment["first"] <= 32 and 123 <= alignment["last"] <= 125


@pytest.mark.parametrize(
    ("one", "other", "expected"),
    [
        (generate_text(1, 50), generate_text(2, 50), 0),
        ("a b", "a  b", 1),
        ("a b", "a c", 0),
        (None, " ", 1),
        ("", "a", 0),
    ],
    ids=["unrelated", "short and equal", "short", "blank", "one blank"],
)
def test_similarity_edge_cases(spark, one, other, expected):
    similarity, alignment = _compare_fingerprints(spark, one, other)
    assert similarity == expected and (alignment is None) == (not expected or not one)


def test_fingerprints_handle_edge_cases_and_duplicate_texts(spark):
    actual = with_fingerprints(
        with_conflicting_columns(
            create_documents_df(spark, edge_case_rows()), "anchors", "fingerprint"
        )
    )
    assert "Python" not in actual._jdf.queryExecution().executedPlan().toString()
    pairs = [
        (tuple((row.text or "").encode().split()), row.fingerprint)
        for row in actual.collect()
    ]
    assert len(pairs) == len(edge_case_rows()) and dict(pairs)[()] == ""
    assert (
        len(set(pairs))
        == len(dict(pairs))
        == len({fingerprint for _, fingerprint in pairs})
    )
    assert with_fingerprints(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "ids", [[], [5], [3, 3, None, -1, None], [i**3 for i in range(-500, 500)]], ids=len
)
def test_next_document_follows_id_order_and_wraps_around(spark, ids):
    documents = with_conflicting_columns(
        create_documents_df(spark, [(i, None) for i in ids]), "range", "lent"
    )
    actual = with_next_document(
        documents, lambda df, lead: df.withColumn("next_id", lead("doc_id"))
    )
    sorted_ids = sorted(ids, key=lambda i: NULL_ID if i is None else i)
    assert_rows_equal(
        actual,
        [
            (i, "", next_id)
            for i, next_id in zip(sorted_ids, sorted_ids[1:] + sorted_ids[:1])
        ],
    )
