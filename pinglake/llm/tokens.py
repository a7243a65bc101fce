"""Tokenizer file loading and batched byte-level BPE encoding."""

import json
import os
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from pinglake.llm.arrays import (
    to_bytes_list,
    lengths_to_offsets,
    pack_bytes,
    unpack_bytes,
)

_WORDS_PER_CALL = 256
# The byte-level BPE pre-tokenization regex, and the bytes that map to themselves in its vocabulary.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = (*range(33, 127), *range(161, 173), *range(174, 256))
# UTF-8 bytes up to this value encode only Latin characters, whose classes are stable across Unicode versions.
_LAST_LATIN_BYTE = 0xC8

_Model = TypeVar("_Model")


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file, resolving relative paths against ``$TOKENIZER_DIR``.

    Jobs read the file once and broadcast it, so executors do not need a local copy.
    """
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


def broadcast_model(spark: SparkSession, model: _Model) -> Callable[[], _Model]:
    """Broadcast ``model`` and return a loader for tasks. Unlike a plain broadcast, this also serializes its class."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    cache = []

    def load_model() -> _Model:
        if not cache:
            cache.append(cloudpickle.loads(broadcast.value))
        return cache[0]

    return load_model


def _build_tiktoken_encoder(tokenizer: Tokenizer) -> tiktoken.Encoding | None:
    """Build a much faster tiktoken encoder with the same ids for ordinary text, or return None if they could differ.

    tiktoken merges the adjacent pair that forms the token with the lowest id. This matches the tokenizer's merge order
    if ids increase along its merge list and every merged token encodes to itself.
    """
    model = json.loads(tokenizer.to_str())["model"]
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    if ids != sorted(set(ids)) or any(
        len(tokenizer.model.tokenize(token)) > 1 for token in merged_tokens
    ):
        return None
    codepoint_to_byte = dict(
        enumerate((byte for byte in range(256) if byte not in _PRINTABLE_BYTES), 256)
    )
    tokens = (*map(chr, (*_PRINTABLE_BYTES, *codepoint_to_byte)), *merged_tokens)
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }
    return tiktoken.Encoding(
        "ranks", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _is_single_word_token(added_token: dict) -> bool:
    content = added_token["content"]
    is_context_sensitive = any(
        added_token[flag] for flag in ("lstrip", "rstrip", "single_word")
    )
    return (
        content.isascii()
        and not is_context_sensitive
        and not set(content) & set(" \n.,")
    )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(data)`` where the UTF-8 ``data`` can be split without changing its tokens.

    The pre-tokenization regex never groups a visible character with the whitespace after it, or a letter with a
    following comma or period.
    """
    previous, current = data[:-1], data[1:]
    after_letter = (previous | 32) - np.uint8(ord("a")) < 26
    after_visible = (previous > 32) & (previous < 127)
    # Two-byte UTF-8 sequences with a lead byte of 0xC3 or higher are never whitespace.
    after_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = after_visible & ((current == ord(" ")) | (current == ord("\n")))
    split_mask[1:-1] |= after_letter & ((current == ord(",")) | (current == ord(".")))
    return split_mask


class WordwiseTokenizer:
    """Byte-level BPE tokenizer that encodes each distinct word once and gives the same ids as ``tokenizers``."""

    def __init__(self, tokenizer_json: bytes):
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_supported = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer["use_regex"]
            and not pre_tokenizer["add_prefix_space"]
        )
        if (
            not is_supported
            or config["normalizer"]
            or not all(map(_is_single_word_token, config["added_tokens"]))
        ):
            raise ValueError(
                "The tokenizer must be a plain byte-level BPE, without a normalizer or a prefix space"
            )
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._by_rank = _build_tiktoken_encoder(self._tokenizer)
        self._added = [token["content"].encode() for token in config["added_tokens"]]

    def _ids(self, text: bytes) -> np.ndarray:
        is_latin = np.frombuffer(text, np.uint8).max() <= _LAST_LATIN_BYTE
        if (
            self._by_rank
            and is_latin
            and not any(token in text for token in self._added)
        ):
            return self._by_rank.encode_to_numpy(text.decode())
        return np.array(
            self._tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )[0].ids,
            np.uint32,
        )

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        """Pack each word's token ids into a binary value. Words that tokenize independently share an encoder call."""
        data, offsets = unpack_bytes(words)
        is_batch_boundary = ~_safe_split_mask(data)[offsets]
        is_batch_boundary[::_WORDS_PER_CALL] = True
        texts = to_bytes_list(pack_bytes(data, offsets[is_batch_boundary]))
        ids = np.concatenate(
            [np.empty(0, np.uint32), *map(self._ids, texts)], dtype="<u4"
        )
        return pack_bytes(
            ids.view(np.uint8),
            4 * np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 ``texts``, returning flat little-endian uint32 token ids and each text's offset."""
        data, offsets = unpack_bytes(texts)
        split_mask = _safe_split_mask(data)
        split_mask[offsets] = True
        word_offsets = np.flatnonzero(split_mask)
        dict_array = pack_bytes(data, word_offsets).dictionary_encode()
        ids, id_offsets = unpack_bytes(
            self._packed_ids(dict_array.dictionary).take(dict_array.indices)
        )
        return ids.view("<u4"), id_offsets[np.searchsorted(word_offsets, offsets)] // 4
