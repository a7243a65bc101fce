"""Test both passage deduplicators against brute-force references that index every window in a dictionary."""

import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import count, groupby

import pyarrow as pa
import pytest

from pinglake.llm import queries
from pinglake.llm.buckets import Windows, scan_buckets
from pinglake.llm.documents import NULL_ID
from pinglake.llm.minimisers import ByteSequences, WordSequences, find_pieces
from pinglake.llm.substring_dedup import remove_seen_windows, repeated_windows
from pinglake.llm.suffix_dedup import maximal_repeats, remove_repeats
from tests.llm.corpora import (
    Rows,
    edge_case_rows,
    create_documents_df,
    generate_text,
    assert_rows_equal,
    read_document_rows,
    with_conflicting_columns,
)


def _sliding_windows(units, length):
    return [
        (start, units[start : start + length])
        for start in range(len(units) - length + 1)
    ]


def _remove_windows(units, starts, length):
    """Remove the given windows and return (unit count, removed unit count, removed span count, kept units)."""
    removed_mask = [False] * len(units)
    for start in starts:
        removed_mask[start : start + length] = [True] * length
    kept_units = [unit for unit, removed in zip(units, removed_mask) if not removed]
    return (
        len(units),
        sum(removed_mask),
        sum(removed for removed, _ in groupby(removed_mask)),
        kept_units,
    )


def reference_remove_repeated_passages(rows: Rows, length: int = 400):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        window for _, data in texts for _, window in _sliding_windows(data, length)
    )
    for doc_id, data in texts:
        repeated_starts = [
            start
            for start, window in _sliding_windows(data, length)
            if window_counts[window] > 1
        ]
        *stats, kept_bytes = _remove_windows(data, repeated_starts, length)
        yield doc_id, *stats, bytes(kept_bytes)


def _index_word_windows(rows: Rows, length: int):
    window_index = defaultdict(list)
    for doc_id, text in rows:
        for start, window in _sliding_windows(
            tuple((text or "").encode().split()), length
        ):
            window_index[window].append((NULL_ID if doc_id is None else doc_id, start))
    return window_index


def reference_remove_seen_passages(rows: Rows, length: int = 20):
    first_occurrence = {
        window: min(occurrences)
        for window, occurrences in _index_word_windows(rows, length).items()
    }
    for doc_id, text in rows:
        words, sort_key = tuple((text or "").encode().split()), (
            NULL_ID if doc_id is None else doc_id
        )
        seen_starts = [
            start
            for start, window in _sliding_windows(words, length)
            if first_occurrence[window] < (sort_key, start)
        ]
        *stats, kept_words = _remove_windows(words, seen_starts, length)
        yield doc_id, *stats, b" ".join(kept_words).decode()


def _random_binary_texts(separator: str) -> Rows:
    """Generate texts over a two-symbol alphabet so that short windows repeat by chance with varied overlaps."""
    rng = random.Random(0)
    return [
        (i, separator.join(rng.choices("ab", k=rng.randint(0, 90)))) for i in range(60)
    ]


def test_suffix_array_query(spark, small_tables):
    expected = [
        (*row, sha256(kept_bytes).hexdigest())
        for *row, kept_bytes in reference_remove_repeated_passages(
            read_document_rows(small_tables)
        )
    ]
    assert any(0 < n_removed < n_bytes for _, n_bytes, n_removed, *_ in expected)
    assert_rows_equal(queries.suffix_array_dedup(spark, small_tables), expected)


def test_substring_query(spark, small_tables):
    rows = reference_remove_seen_passages(read_document_rows(small_tables))
    expected = [
        (*row, sha256(kept_text.encode()).hexdigest()) for *row, _, kept_text in rows
    ]
    assert_rows_equal(queries.substring_dedup(spark, small_tables), expected)


@pytest.mark.parametrize(
    ("rows", "length"),
    [(edge_case_rows(), 400), (_random_binary_texts(""), 13)],
    ids=["odd", "binary"],
)
def test_remove_repeats_is_exact_when_oversized_buckets_are_split(
    spark, no_broadcast, rows, length
):
    result_df = remove_repeats(
        with_conflicting_columns(
            create_documents_df(spark, rows), "removed_spans", "n_bytes"
        ),
        length,
        max_bucket_anchors=6,
    )
    columns = (
        "doc_id",
        "n_bytes",
        "n_removed",
        "size(removed_spans)",
        "kept_bytes",
        "kept_text",
        "row_id",
    )
    expected = [
        (*row, row[-1].decode(errors="ignore"), "mine")
        for row in reference_remove_repeated_passages(rows, length)
    ]
    assert_rows_equal(result_df.selectExpr(*columns), expected)


@pytest.mark.parametrize(
    ("rows", "length"),
    [(edge_case_rows(), 20), (_random_binary_texts(" "), 12)],
    ids=["odd", "binary"],
)
def test_remove_seen_windows_is_exact_when_oversized_buckets_are_split(
    spark, no_broadcast, rows, length
):
    result_df = remove_seen_windows(
        with_conflicting_columns(create_documents_df(spark, rows), "kept_text"),
        length,
        max_bucket_anchors=6,
    )
    columns = (
        "doc_id",
        "n_words",
        "n_removed",
        "size(removed_spans)",
        "kept_text",
        "`odd.name`",
    )
    assert_rows_equal(
        result_df.selectExpr(*columns),
        [(*row, "mine") for row in reference_remove_seen_passages(rows, length)],
    )


def test_remove_repeats_is_exact_for_deep_interval_trees(spark):
    rows = _random_binary_texts("")
    result_df = remove_repeats(create_documents_df(spark, rows), 14)
    columns = "doc_id", "n_bytes", "n_removed", "size(removed_spans)", "kept_bytes"
    assert_rows_equal(
        result_df.selectExpr(*columns),
        list(reference_remove_repeated_passages(rows, 14)),
    )


def test_window_counts_are_exact(spark):
    window_index = _index_word_windows(edge_case_rows(), 20)
    expected = [
        (b" ".join(window).decode(), len(occurrences), *min(occurrences))
        for window, occurrences in window_index.items()
        if len(occurrences) > 1
    ]
    assert_rows_equal(
        repeated_windows(create_documents_df(spark, edge_case_rows())), expected
    )


def test_maximal_repeats_report_full_length_and_every_occurrence(spark):
    long_text = generate_text(1, 400)
    short_text = generate_text(2, 80)
    rows = [
        (1, f"1{long_text}2"),
        (2, f"3{long_text}4{short_text}5{long_text}"),
        (3, short_text),
        (4, generate_text(3, 200)),
    ]
    groups = defaultdict(set)
    for row in maximal_repeats(create_documents_df(spark, rows)).collect():
        groups[row.group_id, row.length, row.n_occurrences].add((row.doc_id, row.start))
    n_long = len(long_text.encode())
    n_short = len(short_text.encode())
    assert sorted((*key[1:], occurrences) for key, occurrences in groups.items()) == [
        (n_short, 2, {(2, n_long + 2), (3, 0)}),
        (n_long, 3, {(1, 1), (2, 1), (2, n_long + n_short + 3)}),
    ]


def _nested_passages() -> Rows:
    inner = generate_text(1, 200)
    outer = f"{generate_text(2, 20)} {generate_text(1, 200)} {generate_text(3, 20)}"
    return [(1, outer), (2, f"x{outer}"), (3, inner), (4, f"{inner}!"), (5, "ab" * 40)]


@pytest.mark.parametrize(
    ("rows", "length"),
    [(_nested_passages(), 60), (_random_binary_texts(""), 14)],
    ids=["nested", "coin"],
)
def test_repeat_groups_are_maximal_and_cover_all_repeated_windows(spark, rows, length):
    texts = {doc_id: text.encode() for doc_id, text in rows}
    groups = defaultdict(set)
    window_index = defaultdict(set)
    for row in maximal_repeats(create_documents_df(spark, rows), length).collect():
        groups[row.group_id, row.length].add((row.doc_id, row.start))
    for doc_id, data in texts.items():
        for start, window in _sliding_windows(data, length):
            window_index[window].add((doc_id, start))

    def extend_repeat(occurrences, end: int):
        def bytes_match(offset: int) -> bool:
            distinct_bytes = {
                texts[i][pos + offset : pos + offset + 1] for i, pos in occurrences
            }
            return len(distinct_bytes) == 1 and distinct_bytes != {b""}

        begin = next(offset for offset in count(0, -1) if not bytes_match(offset - 1))
        end = next(offset for offset in count(end) if not bytes_match(offset))
        return end - begin, frozenset((i, pos + begin) for i, pos in occurrences)

    actual = {
        (size, frozenset(occurrences)) for (_, size), occurrences in groups.items()
    }
    assert len(actual) == len(groups) and actual >= {
        extend_repeat(positions, length)
        for positions in window_index.values()
        if len(positions) > 1
    }
    for size, occurrences in actual:
        [repeat] = {texts[i][pos : pos + size] for i, pos in occurrences}
        all_occurrences = {
            (i, pos)
            for i, pos in window_index[repeat[:length]]
            if texts[i].startswith(repeat, pos)
        }
        assert extend_repeat(all_occurrences, size) == (size, occurrences)


def test_buckets_stay_within_limit_when_all_documents_share_a_passage(spark):
    rows = [
        (
            i,
            f"{generate_text(i, 25)} {generate_text(0, 30)} {generate_text(1000 + i, 25)}",
        )
        for i in range(1, 400)
    ]

    def get_max_bucket_size(pieces):
        sizes = Counter(pieces["bucket"].to_pylist())
        return {"piece": [0], "fullest": [max(sizes.values())]}

    result_df = scan_buckets(
        create_documents_df(spark, rows),
        Windows(WordSequences, 20, 6),
        get_max_bucket_size,
        "fullest INT",
        max_bucket_anchors=30,
    )
    assert result_df.selectExpr("max(fullest)").first()[0] <= 30


@pytest.mark.parametrize(
    ("units", "window", "core"),
    [(ByteSequences, 400, 66), (ByteSequences, 5, 5), (WordSequences, 20, 6)],
)
def test_pieces_cover_each_window_once_and_equal_windows_share_a_bucket(
    units, window, core
):
    sequences = units(pa.array([text or "" for _, text in edge_case_rows()]))
    pieces = find_pieces(sequences, window, core)
    bucket_by_window, positions = {}, []
    for row, start, length, bucket in zip(*pieces[:4]):
        for pos in range(
            sequences.offsets[row] + start,
            sequences.offsets[row] + start + length - window + 1,
        ):
            positions.append(pos)
            assert (
                bucket_by_window.setdefault(
                    sequences.symbols[pos : pos + window].tobytes(), bucket
                )
                == bucket
            )
    bounds = zip(sequences.offsets, sequences.offsets[1:])
    assert positions == [
        pos for begin, end in bounds for pos in range(begin, end - window + 1)
    ]
    assert pieces.length.max() < 3 * window


@pytest.mark.parametrize(
    "operator", [remove_repeats, maximal_repeats, remove_seen_windows, repeated_windows]
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(create_documents_df(spark, [])).collect() == []
