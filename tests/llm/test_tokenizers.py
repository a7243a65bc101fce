"""Test that both tokenizers produce the same token IDs as their reference libraries."""

import random
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pinglake.llm import queries
from pinglake.llm.packing import DEFAULT_TOKENIZER_FILE
from pinglake.llm.sentence_pieces import (
    DEFAULT_MODEL_FILE,
    SentencePieceModel,
    decode,
    encode,
)
from pinglake.llm.tokens import WordwiseTokenizer, read_tokenizer_file
from tests.llm.corpora import (
    edge_case_rows,
    create_documents_df,
    generate_text,
    assert_rows_equal,
    read_document_rows,
    with_conflicting_columns,
)

_EDGE_CASE_STRINGS = [
    *" \n\t.,'▁aeé日\x00\x85\xa0 　1",
    "  ",
    "'s",
    "the",
    "<s>",
    "<|endoftext|>",
    "\U0001f600",
]
_TEXTS = st.lists(
    st.lists(
        st.sampled_from(_EDGE_CASE_STRINGS) | st.text(max_size=4), max_size=30
    ).map("".join),
    max_size=6,
)
_HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_tokenizer_file(DEFAULT_MODEL_FILE))


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel(read_tokenizer_file(DEFAULT_MODEL_FILE))


@pytest.fixture(scope="module")
def byte_level():
    definition = read_tokenizer_file(DEFAULT_TOKENIZER_FILE)
    return WordwiseTokenizer(definition), Tokenizer.from_buffer(definition)


@_HYPOTHESIS_SETTINGS
@given(texts=_TEXTS)
def test_encode_matches_sentencepiece(model, library, texts):
    assert model.encode(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_encode_handles_words_exceeding_merge_round_limit(model, library):
    texts = [
        " " * 5001,
        "a" * 20_001,
        generate_text(0, 3000).replace(" ", ""),
        "x " + "=" * 700 + " y",
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_decode_matches_sentencepiece_for_random_ids(model, library):
    rng = random.Random(0)
    edge_case_ids = library.piece_to_id(
        ["▁", "▁▁", "▁a", "<0x20>", "<0xC3>", "<0xA9>", "<0xE2>", "<0x96>", "<0x81>"]
    )
    id_pools = [range(3), range(259), range(32_000), edge_case_ids]
    id_sequences = [
        [rng.choice(rng.choice(id_pools)) for _ in range(rng.randint(0, 7))]
        for _ in range(5000)
    ]
    assert model.decode(pa.array(id_sequences)) == [
        library.decode(ids) for ids in id_sequences
    ]


def test_decode_handles_null_and_out_of_range_ids(model, library):
    assert model.decode(pa.array([None, [], [None, -1, 10**6]])) == [
        "",
        "",
        library.decode([0, 0, 0]),
    ]


def test_round_trip_query(spark, small_tables, library):
    def summarise_round_trip(text):
        ids = library.encode(text or "")
        return len(ids), *(
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), library.decode(ids))
        )

    expected = [
        (doc_id, *summarise_round_trip(text))
        for doc_id, text in read_document_rows(small_tables)
    ]
    assert_rows_equal(queries.sentence_piece_round_trip(spark, small_tables), expected)


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_case_rows_round_trip(spark, library, rows):
    round_trip_df = decode(
        encode(
            with_conflicting_columns(create_documents_df(spark, rows), "ids", "decoded")
        )
    )
    expected = [
        (doc_id, library.encode(text or ""), text or "", "mine")
        for doc_id, text in rows
    ]
    assert_rows_equal(round_trip_df.select("doc_id", "ids", "decoded", "_0"), expected)


@_HYPOTHESIS_SETTINGS
@given(texts=_TEXTS)
def test_wordwise_encoding_matches_full_text_encoding(byte_level, texts):
    wordwise, reference = byte_level
    ids, offsets = wordwise.encode(pa.array(texts, pa.string()))
    actual = [ids[begin:end].tolist() for begin, end in zip(offsets, offsets[1:])]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_latin_character_tokenization_matches_reference(byte_level):
    wordwise, reference = byte_level
    text = "".join(f"a{c}b {c}{c} 1{c}.{c}\n{c} " for c in map(chr, range(0x240)))
    assert (
        wordwise._by_rank
        and wordwise._ids(text.encode()).tolist() == reference.encode(text).ids
    )


def test_wordwise_tokenizer_rejects_unsupported_definition():
    with pytest.raises(ValueError, match="byte-level"):
        WordwiseTokenizer(read_tokenizer_file("word_bpe_49k.json"))
