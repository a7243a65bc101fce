"""SentencePiece BPE encoding and decoding using vectorised merge rounds.

The distinct words in a block of texts are stored in one flat symbol array. Each round finds every word's best pair with
a segmented minimum, merges the leftmost such pair in all words at once, and compacts the array, until no merges remain.
The ``sentencepiece`` library is only used to read the model file and apply its normalisation rules.
"""

import heapq
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pinglake.llm.arrays import (
    to_bytes_list,
    lengths_to_offsets,
    pack_bytes,
    pack_lists,
    concat_ranges,
    offsets_to_row_indices,
    run_start_mask,
    unpack_bytes,
    unpack_lists,
)
from pinglake.llm.documents import Columns, text, with_arrow_columns
from pinglake.llm.tokens import read_tokenizer_file, broadcast_model
from pinglake.session import ensure_min_parallelism

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"
_NO_PAIR = 2**31 - 1
# A round merges one pair per word, so rounds alone would take quadratic time on a word of thousands of characters.
_MAX_ROUNDS = 64
_PROBE_TEXT = (
    "  The naïve librarian,\tunquestionably:  12345 ＡＢ 日本語 \U0001f9ec <s>\n"
)


class SentencePieceModel:
    """Lookup tables for a SentencePiece BPE model with byte fallback, whose pieces never cross word boundaries.

    A symbol is a piece id. An out-of-vocabulary character is represented as the vocabulary size plus its code point.
    """

    def __init__(self, model_proto: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model_proto)
        self._size = vocab_size = processor.get_piece_size()
        pieces = processor.id_to_piece(list(range(vocab_size)))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        vocab = {
            piece: i
            for i, piece in enumerate(pieces)
            if not any(check(i) for check in special_checks)
        }
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._characters = {
            ord(piece): i for piece, i in vocab.items() if len(piece) == 1
        }

        splits = (
            (piece[:pos], piece[pos:], i)
            for piece, i in vocab.items()
            for pos in range(1, len(piece))
        )
        merges = sorted(
            (vocab[left] << 32 | vocab[right], i)
            for left, right, i in splits
            if left in vocab and right in vocab
        )
        self._pair_keys, self._pair_pieces = np.array(
            [*merges, (2**63 - 1, vocab_size)]
        ).T.copy()
        # Pieces with equal scores share a rank. The last entry is a sentinel for pairs that cannot be merged.
        scores = np.array([processor.get_score(i) for i in range(vocab_size)])
        self._ranks = np.append(np.unique(-scores, return_inverse=True)[1], _NO_PAIR)

        surfaces = [
            processor.decode([i]).encode() if piece not in vocab else b""
            for i, piece in enumerate(pieces)
        ]
        for piece, i in vocab.items():
            surfaces[i] = piece.replace(_SPACE_MARKER, " ").encode()
        for byte, i in enumerate(self._byte_ids):
            surfaces[i] = bytes([byte])
        # The second half of the table holds each piece's start-of-text surface form, without its leading space.
        initial_surfaces = [
            surface[piece.startswith(_SPACE_MARKER) :]
            for surface, piece in zip(surfaces, pieces)
        ]
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.large_binary())
        self._is_silent = np.array([not surface for surface in surfaces])

        spans_words = any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in vocab
        )
        if spans_words or self.encode(pa.array([_PROBE_TEXT])).to_pylist() != [
            processor.encode(_PROBE_TEXT)
        ]:
            raise ValueError(
                "The model must be a BPE with byte fallback that splits at white space"
            )

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each symbol pair, or the vocabulary size if the pair cannot be merged."""
        keys = left << 32 | right
        indices = np.searchsorted(self._pair_keys, keys)
        return np.where(
            self._pair_keys[indices] == keys, self._pair_pieces[indices], self._size
        )

    def _merge_rounds(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges until none remain, and return the resulting symbols and their word ids."""
        finished = [(symbols[:0], word_ids[:0])]
        merged_ids = np.empty_like(symbols)
        is_stale = np.ones(len(symbols), bool)
        for _ in range(_MAX_ROUNDS):
            if not len(symbols):
                break
            starts = np.flatnonzero(run_start_mask(word_ids))
            lengths = np.diff(starts, append=len(word_ids))
            last_indices = starts + lengths - 1
            merged_ids[last_indices], is_stale[last_indices] = self._size, False
            stale_indices = np.flatnonzero(is_stale)
            merged_ids[stale_indices] = self._joined(
                symbols[stale_indices], symbols[stale_indices + 1]
            )

            best_pairs = np.minimum.reduceat(
                self._ranks[merged_ids] << 32 | np.arange(len(word_ids)), starts
            )
            has_pair = best_pairs >> 32 != _NO_PAIR
            active = np.repeat(has_pair, lengths)
            finished.append((symbols[~active], word_ids[~active]))

            merge_indices = best_pairs[has_pair] & 0xFFFF_FFFF
            symbols[merge_indices], active[merge_indices + 1] = (
                merged_ids[merge_indices],
                False,
            )
            is_stale[:] = False
            is_stale[merge_indices] = is_stale[merge_indices - 1] = True
            symbols = symbols[active]
            word_ids = word_ids[active]
            merged_ids = merged_ids[active]
            is_stale = is_stale[active]

        starts = np.flatnonzero(run_start_mask(word_ids))
        for word_symbols, word_id in zip(
            np.split(symbols, starts[1:]), word_ids[starts]
        ):
            merged = self._merge_by_heap(word_symbols.tolist())
            finished.append((merged, np.full(len(merged), word_id)))
        symbols, word_ids = map(np.concatenate, zip(*finished))
        order = np.argsort(word_ids, kind="stable")
        return symbols[order], word_ids[order]

    def _merge_by_heap(self, symbols: list[int | None]) -> np.ndarray:
        """Finish merging a word that exceeded ``_MAX_ROUNDS``, using a heap and the same merge order."""
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))
        heap = []

        def push_candidate(pos: int) -> None:
            if pos >= 0 and next_pos[pos] < len(symbols):
                pair = symbols[pos], symbols[next_pos[pos]]
                if (piece := int(self._joined(*pair))) < self._size:
                    heapq.heappush(heap, (int(self._ranks[piece]), pos, pair, piece))

        for pos in range(len(symbols)):
            push_candidate(pos)
        while heap:
            _, pos, pair, piece = heapq.heappop(heap)
            right = next_pos[pos]
            if right < len(symbols) and (symbols[pos], symbols[right]) == pair:
                symbols[pos], symbols[right] = piece, None
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return np.array([symbol for symbol in symbols if symbol is not None])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, byte_offsets = unpack_bytes(words)
        characters = pa.array(
            np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        ).dictionary_encode()
        alphabet = [
            self._characters.get(code, self._size + code)
            for code in characters.dictionary.to_pylist()
        ]
        word_ids = offsets_to_row_indices(
            lengths_to_offsets(data & 0xC0 != 0x80)[byte_offsets]
        )
        symbols, word_ids = self._merge_rounds(
            np.array(alphabet, np.int64)[characters.indices.to_numpy()], word_ids
        )

        oov_indices = np.flatnonzero(symbols >= self._size)
        oov_bytes = [
            chr(code).encode() for code in (symbols[oov_indices] - self._size).tolist()
        ]
        token_counts = np.ones(len(symbols), np.int64)
        token_counts[oov_indices] = [len(char_bytes) for char_bytes in oov_bytes]
        ids = np.repeat(symbols, token_counts)
        offsets = lengths_to_offsets(token_counts)
        ids[concat_ranges(offsets[oov_indices], token_counts[oov_indices])] = (
            self._byte_ids[np.frombuffer(b"".join(oov_bytes), np.uint8)]
        )
        return pack_lists(
            ids.astype(np.int32),
            offsets[np.searchsorted(word_ids, np.arange(len(words) + 1))],
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        normalised = [self._library.normalize(raw) for raw in to_bytes_list(texts)]
        data, offsets = unpack_bytes(pa.array(normalised, pa.large_binary()))
        first, second, third = _SPACE_MARKER.encode()
        spaces = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        # A word consists of its leading spaces and everything up to the next space.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[np.diff(spaces, prepend=-4) > 3]] = is_boundary[offsets] = (
            True
        )
        word_offsets = np.flatnonzero(is_boundary)
        words = pack_bytes(data, word_offsets).dictionary_encode()
        ids, id_offsets = unpack_lists(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return pack_lists(ids, id_offsets[np.searchsorted(word_offsets, offsets)])

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of token ids to text. Null and out-of-vocabulary ids decode as the unknown piece."""
        flat_ids, offsets = unpack_lists(id_lists)
        ids = pc.cast(flat_ids, pa.int64()).fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._library.unk_id())
        is_empty = self._is_silent[ids]
        non_empty_indices = np.append(np.flatnonzero(~is_empty), len(ids))
        first_indices = non_empty_indices[
            np.searchsorted(non_empty_indices, offsets[:-1])
        ]
        ids[first_indices[first_indices < offsets[1:]]] += self._size

        # Byte pieces separated by a control piece must not combine into a single character.
        run_offsets = np.union1d(offsets, np.flatnonzero(is_empty))
        data, byte_offsets = unpack_bytes(self._surfaces.take(ids))
        runs = [
            _decode_utf8_lossy(run)
            for run in to_bytes_list(pack_bytes(data, byte_offsets[run_offsets]))
        ]
        bounds = np.searchsorted(run_offsets, offsets).tolist()
        return ["".join(runs[start:end]) for start, end in zip(bounds, bounds[1:])]


def _decode_utf8_lossy(data: bytes) -> str:
    """Decode UTF-8, substituting one replacement character for each invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))


def _apply_model(
    df: DataFrame,
    model_path: str,
    compute: Callable[[SentencePieceModel, pa.Array], Columns],
    ddl: str,
    input_col: Column,
) -> DataFrame:
    get_model = broadcast_model(
        df.sparkSession, SentencePieceModel(read_tokenizer_file(model_path))
    )
    return with_arrow_columns(
        ensure_min_parallelism(df),
        lambda values: compute(get_model(), values),
        ddl,
        input_col,
    )


def encode(documents: DataFrame, model: str = DEFAULT_MODEL_FILE) -> DataFrame:
    """Add token ``ids`` without BOS or EOS. Null or empty text has no ids; see ``documents`` for other edge cases."""
    return _apply_model(
        documents,
        model,
        lambda tokenizer, texts: {"ids": tokenizer.encode(texts)},
        "ids ARRAY<INT>",
        text(),
    )


def decode(encoded: DataFrame, model: str = DEFAULT_MODEL_FILE) -> DataFrame:
    """Decode the ``ids`` column into a new ``decoded`` column. A null or empty list yields an empty string."""
    ids = F.col("ids").cast("array<bigint>")
    return _apply_model(
        encoded,
        model,
        lambda tokenizer, id_lists: {"decoded": tokenizer.decode(id_lists)},
        "decoded STRING",
        ids,
    )


def round_trip(documents: DataFrame, model: str = DEFAULT_MODEL_FILE) -> DataFrame:
    """Compute ``decode(encode(documents))`` in a single pass, to inspect the text a model would receive."""

    def encode_and_decode(tokenizer: SentencePieceModel, texts: pa.Array) -> Columns:
        ids = tokenizer.encode(texts)
        return {"ids": ids, "decoded": tokenizer.decode(ids)}

    return _apply_model(
        documents, model, encode_and_decode, "ids ARRAY<INT>, decoded STRING", text()
    )
