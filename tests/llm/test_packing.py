"""Tests that sequence packing places every token exactly once, respects capacities and picks the best-fit bin."""

import math
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from pinglake.llm import queries
from pinglake.llm.packing import (
    DEFAULT_TOKENIZER_FILE,
    BinPackingConfig,
    pack_documents,
    pack_pieces,
    tokenize_into_pieces,
    build_training_sequences,
    vector_best_fit,
)
from pinglake.llm.tokens import read_tokenizer_file
from tests.llm.corpora import (
    Rows,
    edge_case_rows,
    create_documents_df,
    assert_rows_equal,
    read_document_rows,
    with_conflicting_columns,
)


def check_packing(packed, rows: Rows, max_tokens: int = 1024) -> float:
    """Assert that all pieces are packed contiguously, and return the ratio of the sequence count to its lower bound."""
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(DEFAULT_TOKENIZER_FILE))
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = sorted(range(len(ids), 0, -max_tokens))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    actual = packed.collect()
    sequences = defaultdict(list)
    assert sorted((row[:5] for row in actual), key=repr) == sorted(expected, key=repr)
    for row in actual:
        sequences[row.sequence_id].append((row.offset, row.length))
    for offsets, lengths in (zip(*sorted(pieces)) for pieces in sequences.values()):
        assert offsets == (0, *accumulate(lengths))[:-1] and sum(lengths) <= max_tokens
    return len(sequences) / math.ceil(sum(row.length for row in actual) / max_tokens)


def test_query_packing_is_near_optimal(spark, medium_tables):
    assert (
        check_packing(
            queries.best_fit_packing(spark, medium_tables),
            read_document_rows(medium_tables),
        )
        < 1.01
    )


def test_packs_edge_case_rows_across_shards(spark):
    rows = edge_case_rows() + [(7, "the same row")] * 200
    pieces = tokenize_into_pieces(
        with_conflicting_columns(create_documents_df(spark, rows), "pieces", "shard"),
        100,
    )
    check_packing(
        pack_pieces(pieces, BinPackingConfig(tokens=100), shard_pieces=50), rows, 100
    )


def test_training_sequences_contain_token_ids(spark):
    packed = pack_documents(
        create_documents_df(spark, [(1, "Hello world"), (2, None)]), keep_ids=True
    )
    assert_rows_equal(
        build_training_sequences(packed), [(0, [15496, 995, 2, 2], [0, 3])]
    )


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(create_documents_df(spark, [])).collect() == []


def _reference_best_fit(lengths, config: BinPackingConfig) -> list[int]:
    residuals, assignments = [], {}
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        demand = np.array([lengths[piece], 1, lengths[piece] ** 2])

        def cost(bin_id):
            slack = (residuals[bin_id] - demand) / config.capacity
            return sum(
                config.weights
                * slack
                * (
                    slack
                    if config.measure == "residual_norm"
                    else demand / config.capacity
                )
            )

        feasible_bins = [
            bin_id
            for bin_id, residual in enumerate(residuals)
            if (residual >= demand).all()
        ]
        assignments[piece] = min(feasible_bins, key=cost, default=len(residuals))
        residuals += [config.capacity] * (not feasible_bins)
        residuals[assignments[piece]] -= demand
    return [assignments[piece] for piece in range(len(lengths))]


@pytest.mark.parametrize("measure", ["residual_norm", "dot_product"])
def test_best_fit_matches_reference_and_reaches_every_capacity(measure):
    config = BinPackingConfig(
        tokens=128, documents=8, attention=4096, weights=(1, 0.5, 0.25), measure=measure
    )
    lengths = (
        np.random.default_rng(0).geometric(0.05, 300).clip(max=config.longest_piece)
    )
    sequence_ids, _ = vector_best_fit(lengths, config)
    assert sequence_ids.tolist() == _reference_best_fit(lengths, config)
    assert [
        np.bincount(sequence_ids, lengths**power).max() for power in (1, 0, 2)
    ] == [128, 8, 4096]
