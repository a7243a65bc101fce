"""Pack tokenised documents into training sequences using best-fit vector bin packing.

A sequence has three capacity limits: token count, document piece count, and attention cost (the sum of squared piece
lengths, assuming each piece attends only to itself). Pieces are assigned in descending length order to the best
feasible sequence, scored with a heuristic from Panigrahy et al., "Heuristics for vector bin packing" (2011). As in Ding
et al., "Fewer truncations improve language modeling" (2024), only documents longer than a sequence are split.

Only lengths are shuffled. Pieces are hash-partitioned into shards of bounded size, so each shard has a representative
length distribution and is packed independently. The overhead is about one partially filled sequence per shard.
"""

import math
import zlib
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.llm.arrays import lengths_to_offsets, pack_lists, offsets_to_row_indices
from pinglake.llm.documents import Columns, store, text, with_arrow_columns
from pinglake.llm.tokens import WordwiseTokenizer, read_tokenizer_file, broadcast_model
from pinglake.session import ensure_min_parallelism

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
PIECES_PER_SHARD = 16_384

# Larger blocks have a higher share of duplicate words, which only need to be tokenised once.
_BLOCK_BYTES = 8 << 20
_PIECE_SCHEMA = "piece: INT, start: BIGINT, length: BIGINT, ids_crc32: BIGINT"


@dataclass(frozen=True)
class BinPackingConfig:
    """Per-sequence capacity limits and the heuristic used to select a sequence.

    ``attention`` defaults to the cost of a single full-length piece. ``weights`` apply to tokens, documents and
    attention, each normalised by its capacity. ``residual_norm`` selects the sequence with the smallest residual
    capacity; ``dot_product`` selects the one with the smallest residual capacity weighted by the piece's demand.
    """

    tokens: int = 1024
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    measure: Literal["residual_norm", "dot_product"] = "residual_norm"

    def __post_init__(self):
        if self.capacity.min() < 1 or self.measure not in (
            "residual_norm",
            "dot_product",
        ):
            raise ValueError(
                "Capacities must be positive, and the measure residual_norm or dot_product"
            )

    @property
    def capacity(self) -> np.ndarray:
        """The capacity vector: tokens, documents and attention cost."""
        return np.array(
            [
                self.tokens,
                self.documents,
                self.tokens**2 if self.attention is None else self.attention,
            ]
        )

    @property
    def longest_piece(self) -> int:
        """The maximum piece length, in tokens, that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(self.capacity[2]))


def vector_best_fit(
    lengths: np.ndarray, config: BinPackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence id and offset. Ties go to the earlier piece and the earlier sequence."""
    capacity = config.capacity.astype(float)
    scale = np.array(config.weights) / capacity**2
    demands = np.column_stack((lengths, np.ones(len(lengths)), lengths**2))
    min_demand = demands.min(axis=0, initial=np.inf)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    # Remaining capacity, with one column per open sequence (one that can still fit the smallest piece).
    remaining = np.empty((3, 0))
    open_ids = []
    next_id = 0
    for piece in np.argsort(-lengths, kind="stable"):
        demand = demands[piece]
        feasible = np.flatnonzero(
            (remaining[0] >= demand[0])
            & (remaining[1] >= demand[1])
            & (remaining[2] >= demand[2])
        )
        if len(feasible):
            residual = remaining[:, feasible] - demand[:, None]
            slot = feasible[
                np.argmin(
                    scale @ residual**2
                    if config.measure == "residual_norm"
                    else scale * demand @ residual
                )
            ]
        else:
            remaining = np.column_stack((remaining, capacity))
            slot = len(open_ids)
            open_ids.append(next_id)
            next_id += 1
        sequence_ids[piece], offsets[piece] = (
            open_ids[slot],
            capacity[0] - remaining[0, slot],
        )
        remaining[:, slot] -= demand
        if (remaining[:, slot] < min_demand).any():
            remaining = np.delete(remaining, slot, axis=1)
            del open_ids[slot]
    return sequence_ids, offsets


def _split_into_pieces(
    ids: np.ndarray, offsets: np.ndarray, max_length: int, keep_ids: bool
) -> pa.Array:
    """Split each document into a list of pieces. The partial piece, if any, comes first."""
    piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // max_length))
    row = offsets_to_row_indices(piece_offsets)
    index = np.arange(piece_offsets[-1])
    ends = offsets[row + 1] - (piece_offsets[row + 1] - 1 - index) * max_length
    starts = np.maximum(ends - max_length, offsets[row])
    fields = {
        "piece": index - piece_offsets[row],
        "start": starts - offsets[row],
        "length": ends - starts,
        "ids_crc32": [zlib.crc32(ids[start:end]) for start, end in zip(starts, ends)],
    }
    if keep_ids:
        fields["ids"] = pack_lists(ids, lengths_to_offsets(ends - starts))
    return pack_lists(pa.record_batch(fields).to_struct_array(), piece_offsets)


def tokenize_into_pieces(
    documents: DataFrame,
    max_length: int,
    tokenizer: str = DEFAULT_TOKENIZER_FILE,
    eos_id: int = EOS_TOKEN_ID,
    keep_ids: bool = False,
) -> DataFrame:
    """Tokenise each document, append ``eos_id`` and split into pieces of ``max_length`` (the first may be shorter).

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if ``keep_ids`` is set, ``ids``.
    """
    get_encoder = broadcast_model(
        documents.sparkSession, WordwiseTokenizer(read_tokenizer_file(tokenizer))
    )

    def tokenize_and_split(texts: pa.Array) -> Columns:
        ids, offsets = get_encoder().encode(texts)
        ids_with_eos = np.insert(ids, offsets[1:], eos_id)
        return {
            "pieces": _split_into_pieces(
                ids_with_eos, offsets + np.arange(len(offsets)), max_length, keep_ids
            )
        }

    ddl = f"pieces ARRAY<STRUCT<{_PIECE_SCHEMA}{', ids: ARRAY<INT>' * keep_ids}>>"
    texts = ensure_min_parallelism(documents.select("doc_id", "text"))
    pieces = with_arrow_columns(
        texts,
        tokenize_and_split,
        ddl,
        F.make_valid_utf8(text()),
        block_size=_BLOCK_BYTES,
    )
    return pieces.select("doc_id", F.inline("pieces"))


def pack_pieces(
    pieces: DataFrame,
    config: BinPackingConfig = BinPackingConfig(),
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``tokenize_into_pieces`` output, in shards of about ``shard_pieces`` rows."""
    materialized = store(pieces)
    n_shards = max(1, math.ceil(materialized.count() / shard_pieces))

    def pack_shard(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.drop_columns("shard").sort_by(
            [(name, "ascending") for name in ("doc_id", "piece", "ids_crc32")]
        )
        sequence_ids, offsets = vector_best_fit(table["length"].to_numpy(), config)
        table = table.append_column(
            "sequence_id", [sequence_ids * n_shards + key[0].as_py()]
        )
        return table.append_column("offset", [offsets])

    # Salt with the materialized row index: it distributes even identical rows and is stable across task retries.
    shard = F.expr(f"pmod(xxhash64(doc_id, piece, _metadata.row_index), {n_shards})")
    ddl = f"{materialized.schema.toDDL()}, sequence_id BIGINT, offset BIGINT"
    return (
        materialized.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(pack_shard, ddl)
    )


def pack_documents(
    documents: DataFrame,
    config: BinPackingConfig = BinPackingConfig(),
    tokenizer: str = DEFAULT_TOKENIZER_FILE,
    eos_id: int = EOS_TOKEN_ID,
    keep_ids: bool = False,
) -> DataFrame:
    """Return one row per document piece (see ``tokenize_into_pieces``), with its ``sequence_id`` and ``offset``.

    Null or empty text yields a single piece containing only ``eos_id``. All rows are packed, including those with null
    or duplicate ids. Other columns are ignored, and empty input returns no rows.
    """
    return pack_pieces(
        tokenize_into_pieces(
            documents, config.longest_piece, tokenizer, eos_id, keep_ids
        ),
        config,
    )


def build_training_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate ``pack_documents`` output (with ``keep_ids``) into ``ids`` and piece ``offsets`` per ``sequence_id``."""
    sorted_pieces = packed.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, ids))) AS pieces")
    )
    return sorted_pieces.selectExpr(
        "sequence_id", "flatten(pieces.ids) AS ids", "pieces.offset AS offsets"
    )
