"""Tests for license template matching against regexes and hand-written notices. Copyright holders are fictional."""

import random
import re

import pytest

from pinglake.llm import queries
from pinglake.llm.license_templates import TEMPLATES
from pinglake.llm.licenses import scan_licenses
from tests.llm.corpora import (
    edge_case_rows,
    create_documents_df,
    generate_text,
    assert_rows_equal,
    read_document_rows,
    with_conflicting_columns,
)

_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def _expected_phrase_matches(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in _PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_query_finds_every_base_phrase(spark, medium_tables):
    actual = queries.license_scan(spark, medium_tables).collect()
    expected = [
        (doc_id, *_expected_phrase_matches(text))
        for doc_id, text in read_document_rows(medium_tables)
    ]
    assert sorted(row[:6] for row in actual) == sorted(expected)
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in actual
    )
    assert all((row.score > 0) == bool(row.labels) and row.score <= 1 for row in actual)
    assert {"gpl-3", "all-rights-reserved"} <= {row.labels for row in actual}


def test_each_template_matches_its_text_and_rejects_a_changed_word(spark):
    full = [
        re.sub(r"<<\w+ (\d+)-\d+>>", lambda m: "Acme " * int(m[1]), template)
        for _, template in TEMPLATES
    ]
    minimal = [re.sub(r"\[\[.*?\]\]", " ", text, flags=re.DOTALL) for text in full]
    changed = [re.sub(r"\w+(\W*)$", r"other\1", text) for text in minimal]
    rows = (
        scan_licenses(
            create_documents_df(spark, list(enumerate(full + minimal + changed))),
            base_phrases=(),
        )
        .sort("doc_id")
        .collect()
    )
    for i, (label, _) in enumerate(TEMPLATES):
        full_row, minimal_row, changed_row = rows[i :: len(TEMPLATES)]
        assert (
            label in full_row.labels
            and full_row.score == 1
            and label in minimal_row.labels
            and label not in changed_row.labels
        )


def test_automata_match_equivalent_regex(spark):
    template = "[[c]] a [[b [[<<x 1-2>> c]]]] a <<y 0-2>> b b"
    pattern = r"a(b(.{1,2}c)?)?a.{0,2}bb"
    rng = random.Random(0)
    texts = ["".join(rng.choices("abcd", k=rng.randint(0, 25))) for _ in range(3000)]
    actual = scan_licenses(
        create_documents_df(
            spark, [(i, " ".join(text)) for i, text in enumerate(texts)]
        ),
        [("t", template)],
    )
    expected = [
        (i, ["t"] * bool(re.search(pattern, text))) for i, text in enumerate(texts)
    ]
    assert_rows_equal(actual.select("doc_id", "labels"), expected)


def test_handles_edge_cases_and_phrases_at_document_boundaries(spark):
    boundary_rows = [
        (70, "under the MIT"),
        (71, "license CC_by/NC cc by nç"),
        (72, generate_text(0, 50_000) + " CC BY-NC"),
    ]
    rows = edge_case_rows() + boundary_rows
    scanned = scan_licenses(
        with_conflicting_columns(
            create_documents_df(spark, rows), "matches", "score", "labels"
        ).coalesce(1)
    )
    actual = scanned.selectExpr(
        "doc_id", "n_words", "size(matches)", "array_min(matches.start)", "start"
    )
    assert_rows_equal(
        actual,
        [
            (doc_id, *_expected_phrase_matches(text)[:3], "mine")
            for doc_id, text in rows
        ],
    )
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "template", ["[[a", "a ]]", "a <<x>>", "<<x 1-2>> a", "[[a]]", ""]
)
def test_rejects_malformed_templates(spark, template):
    with pytest.raises(ValueError):
        scan_licenses(create_documents_df(spark, []), [("t", template)])
