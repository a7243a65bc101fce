"""Co-locate all identical windows of a corpus in buckets of bounded size.

Each piece (see ``minimisers``) is bucketed by its minimiser, so identical windows always share a bucket. Hashes are
only used for partitioning; equality is checked on the text. Three steps reduce cost and skew without missing a match:

* Minimisers are counted first, without text. A piece with a unique minimiser has no duplicates and is never shuffled.
* Identical pieces are deduplicated before the shuffle, so any number of copies adds only one row to a bucket.
* Buckets that are still oversized, for example at the boundaries of a very common passage, are reprocessed with a
  longer core. Once the core spans the whole window, a bucket only contains copies of a single window.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.llm.arrays import iter_block_slices, offsets_to_row_indices, unpack_lists
from pinglake.llm.documents import (
    ROW_KEY,
    Columns,
    arrow_schema,
    row_key,
    store,
    materialize_and_clean_up,
    text,
)
from pinglake.llm.minimisers import ByteSequences, WordSequences, find_pieces
from pinglake.operators.skew import lookup_join
from pinglake.session import ensure_min_parallelism

MAX_BUCKET_ANCHORS = 4096

_PIECE_KEY = ["bucket", "digest"]
_PASSAGE_KEY = ["row_id", "passage"]
# Each split of an oversized bucket reduces the number of candidate cores per window by this factor.
_REFINEMENT_FACTOR = 7


@dataclass(frozen=True)
class Windows:
    """Sliding window settings: windows of ``length`` units (bytes or words), bucketed by cores of ``core`` units."""

    units: type[ByteSequences] | type[WordSequences]
    length: int
    core: int

    def __post_init__(self):
        if not 1 <= self.core <= self.length:
            raise ValueError(
                "A window must hold its core, and a core at least one unit"
            )

    def refined(self) -> "Windows":
        """Return a copy with a longer core, so fewer windows share a bucket."""
        return replace(
            self, core=self.length - (self.length - self.core) // _REFINEMENT_FACTOR
        )


def _compute_minimisers(passages_df: DataFrame, windows: Windows) -> DataFrame:
    """Compute each piece's passage-relative ``start``, ``bucket`` and ``n_anchors``."""
    ddl = "row_id BIGINT, passage BIGINT, start INT, bucket BIGINT, n_anchors INT"
    schema = arrow_schema(ddl)

    def compute_piece_metadata(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[block]
            for batch in batches
            for block in iter_block_slices(batch["text"])
        ):
            pieces = find_pieces(
                windows.units(rows["text"]), windows.length, windows.core
            )
            keys = [rows[name].take(pieces.row) for name in _PASSAGE_KEY]
            yield pa.record_batch(
                [
                    *keys,
                    pieces.start,
                    pieces.bucket,
                    pc.list_value_length(pieces.anchors),
                ],
                schema,
            )

    return passages_df.select(*_PASSAGE_KEY, "text").mapInArrow(
        compute_piece_metadata, ddl
    )


def _extract_pieces(passages_df: DataFrame, windows: Windows) -> DataFrame:
    """Extract the pieces at the offsets in the ``wanted`` column, with a document-relative ``start``."""
    ddl = "row_id BIGINT, row_hash BIGINT, start INT, bucket BIGINT, anchors ARRAY<INT>, text BINARY"
    schema = arrow_schema(ddl)

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[block]
            for batch in batches
            for block in iter_block_slices(batch["text"])
        ):
            units = windows.units(rows["text"])
            pieces = find_pieces(units, windows.length, windows.core)
            candidate_starts, offsets = unpack_lists(rows["wanted"])
            positions = (
                units.offsets[offsets_to_row_indices(offsets)]
                + candidate_starts.to_numpy()
            )
            pieces = pieces.take(
                np.searchsorted(
                    units.offsets[pieces.row] + pieces.start, np.sort(positions)
                )
            )
            keys = [rows[name].take(pieces.row) for name in ROW_KEY]
            starts = rows["start"].to_numpy()[pieces.row] + pieces.start
            texts = units.cut(units.offsets[pieces.row] + pieces.start, pieces.length)
            yield pa.record_batch(
                [*keys, starts, pieces.bucket, pieces.anchors, texts], schema
            )

    return passages_df.mapInArrow(extract_from_batches, ddl).withColumn(
        "digest", F.expr("unhex(left(sha2(text, 256), 32))")
    )


def _find_candidate_starts(passages_df: DataFrame, windows: Windows) -> DataFrame:
    minimisers_df = store(_compute_minimisers(passages_df, windows))
    repeated_buckets_df = store(
        minimisers_df.groupBy("bucket")
        .agg(F.expr("sum(n_anchors) AS n"))
        .filter("n > 1")
        .select("bucket")
    )
    # Both sides are materialized, so adaptive query execution can split partitions skewed by common minimisers.
    candidates_df = minimisers_df.join(repeated_buckets_df, "bucket", "left_semi")
    return candidates_df.groupBy(*_PASSAGE_KEY).agg(
        F.expr("collect_set(start) AS wanted")
    )


def _find_candidate_pieces(passages_df: DataFrame, windows: Windows) -> DataFrame:
    """Return the pieces whose minimiser occurs more than once. Each passage's ``start`` is its document offset."""
    keyed_df = passages_df.select(
        *ROW_KEY, F.xxhash64("row_hash", "start").alias("passage"), "start", "text"
    )
    candidate_starts_df = materialize_and_clean_up(
        passages_df.sparkSession, lambda: _find_candidate_starts(keyed_df, windows)
    )
    return _extract_pieces(keyed_df.join(candidate_starts_df, _PASSAGE_KEY), windows)


def _deduplicate_pieces(pieces_df: DataFrame) -> DataFrame:
    return pieces_df.groupBy(*_PIECE_KEY).agg(
        F.expr("first(text) AS text"),
        F.expr("first(anchors) AS anchors"),
        F.expr("count(*) AS copies"),
        F.expr("min(struct(row_id, start)) AS earliest"),
    )


def scan_buckets(
    documents_df: DataFrame,
    windows: Windows,
    scan_fn: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    max_bucket_anchors: int = MAX_BUCKET_ANCHORS,
) -> DataFrame:
    """Apply ``scan_fn`` to all buckets, and join each piece's results back to every occurrence of that piece.

    ``scan_fn`` receives a batch of complete buckets with one row per distinct piece: its ``bucket``, ``text``,
    ``anchors``, number of ``copies`` and ``earliest`` occurrence (``row_id``, ``start``). It returns zero or more rows
    with the columns in ``ddl``, plus a ``piece`` column holding the input row index. Each output row contains the
    document's ``ROW_KEY``, the piece's ``start`` in that document, and one scan result.
    """
    occurrence_dfs = []
    finalized_dfs = []
    total_anchors = 0
    texts_df = ensure_min_parallelism(documents_df.select("doc_id", "text"))
    passages_df = texts_df.select(
        *row_key(), F.lit(0).alias("start"), text().alias("text")
    )
    while True:
        pieces_df = store(_find_candidate_pieces(passages_df, windows))
        occurrence_dfs.append(pieces_df.select(*ROW_KEY, "start", *_PIECE_KEY))
        distinct_df = store(_deduplicate_pieces(pieces_df))
        total_anchors += distinct_df.selectExpr("nvl(sum(size(anchors)), 0)").first()[0]
        bucket_sizes_df = distinct_df.groupBy("bucket").agg(
            F.expr("sum(size(anchors)) AS load")
        )
        oversized_df = store(
            bucket_sizes_df.filter(F.col("load") > max_bucket_anchors).select("bucket")
        )
        if oversized_df.isEmpty() or windows.core == windows.length:
            finalized_dfs.append(distinct_df)
            break
        finalized_dfs.append(
            lookup_join(distinct_df, oversized_df, ["bucket"], "left_anti")
        )
        passages_df = lookup_join(pieces_df, oversized_df, ["bucket"], "left_semi")
        windows = windows.refined()

    results_ddl = f"bucket BIGINT, digest BINARY, {ddl}"
    schema = arrow_schema(results_ddl)

    def scan_group(table: pa.Table) -> pa.Table:
        rows = pa.concat_batches(table.to_batches())
        results = scan_fn(rows)
        piece_indices = np.asarray(results["piece"], np.int64)
        return pa.table(
            {
                **results,
                **{name: rows[name].take(piece_indices) for name in _PIECE_KEY},
            },
            schema=schema,
        )

    group_id = F.pmod(
        F.xxhash64("bucket"),
        F.lit(max(1, math.ceil(total_anchors / MAX_BUCKET_ANCHORS))),
    )
    groups = (
        reduce(DataFrame.unionByName, finalized_dfs)
        .withColumn("scan_group", group_id)
        .groupBy("scan_group")
    )
    results_df = store(groups.applyInArrow(scan_group, results_ddl))
    return lookup_join(
        reduce(DataFrame.unionByName, occurrence_dfs), results_df, _PIECE_KEY, "inner"
    ).drop(*_PIECE_KEY)
