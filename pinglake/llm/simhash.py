"""Near-duplicate detection with SimHash: 64-bit fingerprints match when their Hamming distance is small.

Only distinct fingerprints are compared, so exact duplicates add no comparisons. Fingerprints are grouped into tiles by
popcount, and two tiles are compared exactly, using XOR and bit counts, unless their popcounts differ by more than the
maximum distance. To avoid quadratic growth with corpus size, tiles are built within the pigeonhole buckets of
Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling" (2007), which introduce no false negatives.
"""

import math
from collections.abc import Iterator
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.llm.arrays import (
    to_bytes_list,
    join_words,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from pinglake.llm.documents import (
    NULL_ID,
    ROW_KEY,
    Columns,
    join_on_row_key,
    row_key,
    temp_column_name,
    store,
    materialize_and_clean_up,
    text,
    with_arrow_columns,
)
from pinglake.operators.graphs import connected_components
from pinglake.operators.skew import lookup_join
from pinglake.session import ensure_min_parallelism

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_SIZE = 512

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 14
# More tables make smaller buckets, but each table is another copy of all fingerprints.
_MAX_TABLES = 128


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return XXH64 shingle hashes and per-text offsets. A short text yields one shingle, or none if it has no words."""
    words, offsets = split_words(pc.ascii_lower(texts))
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    starts = concat_ranges(offsets[:-1], n_shingles)
    lengths = np.repeat(np.minimum(n_words, shingle_words), n_shingles)
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        shingles = join_words(
            words.take(concat_ranges(starts[batch], lengths[batch])),
            lengths_to_offsets(lengths[batch]),
        )
        hashes[batch] = np.fromiter(
            map(xxhash.xxh64_intdigest, to_bytes_list(shingles), repeat(_SEED)),
            np.uint64,
        )
    return hashes, lengths_to_offsets(n_shingles)


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    n_hashes = np.diff(offsets).astype(np.uint64)
    non_empty = n_hashes > 0
    fingerprints = np.zeros(len(n_hashes), np.uint64)
    # Count bits b and b + 32 together, in the low and high halves of one 64-bit sum.
    for bit in range(32):
        packed_counts = np.add.reduceat(
            hashes >> bit & 0x1_0000_0001, offsets[:-1][non_empty]
        )
        for position, count in (
            (bit, packed_counts & 0xFFFF_FFFF),
            (bit + 32, packed_counts >> 32),
        ):
            fingerprints[non_empty] |= (2 * count > n_hashes[non_empty]).astype(
                np.uint64
            ) << position
    return fingerprints.view(np.int64)


def with_simhash(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a SimHash ``fingerprint``, in which a bit is set if it is set in more than half of the shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Text with no words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> Columns:
        return {"fingerprint": _majority_bits(*_hash_shingles(texts, shingle_words))}

    return with_arrow_columns(
        ensure_min_parallelism(documents),
        compute_fingerprints,
        "fingerprint BIGINT",
        text(),
    )


def _build_bucket_masks(
    n_fingerprints: int, max_distance: int, tile_size: int
) -> list[int]:
    """Build bit masks such that any two fingerprints within ``max_distance`` are equal under at least one mask.

    When split into n parts, they differ in at most ``max_distance`` parts. n grows until an average bucket fits a tile.
    """
    n_parts = max_distance + 1
    while (
        n_fingerprints > tile_size * 2 ** (64 * (n_parts - max_distance) / n_parts)
        and math.comb(n_parts + 1, max_distance) <= _MAX_TABLES
    ):
        n_parts += 1
    part_masks = [
        2**end - 2**start
        for start, end in pairwise(64 * i // n_parts for i in range(n_parts + 1))
    ]
    masks = [sum(subset) for subset in combinations(part_masks, n_parts - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_tiles(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Split each bucket's fingerprints into tiles of about ``tile_size``, numbered by ascending popcount.

    No tile after ``last_partner`` has a popcount within ``max_distance`` of this tile's. Positions come from a
    per-bucket popcount histogram of at most 65 rows, so a skewed bucket is never processed by a single task.
    """
    masks = F.array(
        *(
            F.lit(mask).cast("long")
            for mask in _build_bucket_masks(
                fingerprints.count(), max_distance, tile_size
            )
        )
    )
    bucketed = fingerprints.select(
        "fingerprint", F.explode(masks).alias("bits")
    ).selectExpr(
        "xxhash64(bits, fingerprint & bits) AS bucket",
        "bit_count(fingerprint) AS population",
        "fingerprint",
    )
    window_prefix = (
        "PARTITION BY bucket ORDER BY population RANGE BETWEEN UNBOUNDED PRECEDING AND"
    )
    histogram = (
        bucketed.groupBy("bucket", "population")
        .agg(F.expr("count(*) AS size"))
        .withColumn(
            "first_place",
            F.expr(f"sum(size) OVER ({window_prefix} CURRENT ROW) - size"),
        )
        .withColumn(
            "last_in_reach",
            F.expr(f"sum(size) OVER ({window_prefix} {max_distance} FOLLOWING) - 1"),
        )
    )
    tile = F.expr(
        f"(first_place + pmod(xxhash64(fingerprint), size)) DIV {tile_size} AS tile"
    )
    return (
        lookup_join(bucketed, store(histogram), ["bucket", "population"], "inner")
        .groupBy("bucket", tile)
        .agg(
            F.expr("collect_list(fingerprint) AS members"),
            F.expr(f"max(last_in_reach) DIV {tile_size} AS last_partner"),
        )
    )


def _spanning_forest_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce ``edges``, an array of shape (2, n), to at most one edge per fingerprint while preserving connectivity."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    return np.stack((nodes, nodes[root]))[:, root != np.arange(len(nodes))]


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for left_tile, right_tile in zip(batch["members"], batch["partners"]):
            left = left_tile.values.to_numpy()
            right = right_tile.values.to_numpy()
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            rows, columns = np.nonzero((distances <= max_distance) & (distances > 0))
            if len(rows):
                edges.append(
                    _spanning_forest_edges(np.stack((left[rows], right[columns])))
                )
        yield pa.record_batch(
            list(_spanning_forest_edges(np.concatenate(edges, axis=1))), ["src", "dst"]
        )


def _find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Return edges (``src``, ``dst``) connecting all pairs within ``max_distance``, without emitting every pair."""
    tiles = store(_build_tiles(fingerprints, max_distance, tile_size))
    probes = tiles.selectExpr(
        "bucket", "members", "explode(sequence(tile, last_partner)) AS tile"
    )
    tile_pairs = probes.join(
        tiles.selectExpr("bucket", "tile", "members AS partners"), ["bucket", "tile"]
    )
    return tile_pairs.select("members", "partners").mapInArrow(
        lambda batches: _compare_tiles(batches, max_distance), "src BIGINT, dst BIGINT"
    )


def _find_cluster_representatives(
    doc_fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to the smallest ``ROW_KEY`` in its connected component, as ``leader``."""
    fingerprints = store(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct(*ROW_KEY)).alias("leader")
        )
    )
    components = connected_components(
        _find_near_duplicate_edges(
            fingerprints.select("fingerprint"), max_distance, tile_size
        )
    )
    members = fingerprints.join(
        components, F.col("fingerprint") == F.col("node"), "left"
    )
    members = store(
        members.selectExpr(
            "fingerprint", "leader", "nvl(component, fingerprint) AS component"
        )
    )
    representatives = store(
        members.groupBy("component").agg(F.expr("min(leader) AS leader"))
    )
    return lookup_join(
        members.drop("leader"), representatives, ["component"], "inner"
    ).drop("component")


def _cluster_documents(
    documents: DataFrame, shingle_words: int, max_distance: int, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``doc_id`` and ``fingerprint``, and each fingerprint's cluster representative."""
    if shingle_words < 1 or tile_size < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "Shingles and tiles must not be empty, and the distance must be from 0 to 63"
        )
    hashed = with_simhash(documents.select("doc_id", "text"), shingle_words)
    doc_fingerprints = store(hashed.select(*row_key(), "doc_id", "fingerprint"))
    return doc_fingerprints, materialize_and_clean_up(
        documents.sparkSession,
        lambda: _find_cluster_representatives(
            doc_fingerprints, max_distance, tile_size
        ),
    )


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each input row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its cluster).

    Fingerprints are connected when at most ``max_distance`` bits differ. Null and empty texts have fingerprint 0 and
    match like any other. A cluster with only null ids has a null ``component_id``; duplicate ids do not connect rows.
    ``tile_size`` bounds per-task memory and does not affect the result.
    """
    clusters = lookup_join(
        *_cluster_documents(documents, shingle_words, max_distance, tile_size),
        ["fingerprint"],
        "inner",
    )
    return clusters.selectExpr(
        "doc_id", "fingerprint", f"nullif(leader.row_id, {NULL_ID}) AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Keep the row with the smallest id in each ``near_duplicates`` cluster, breaking ties by the smallest hash."""
    _, clusters = _cluster_documents(documents, shingle_words, max_distance, tile_size)
    flag_col = temp_column_name()
    key_cols = {temp_column_name(): key_expr for key_expr in row_key()}
    representatives = store(
        clusters.select("leader.*").distinct().withColumn(flag_col, F.lit(True))
    )
    # All rows with the same id and text as a representative match the join, so deduplicate them afterwards.
    matched = join_on_row_key(documents, representatives, flag_col).filter(
        F.col(flag_col)
    )
    return (
        matched.withColumns(key_cols)
        .dropDuplicates(list(key_cols))
        .drop(flag_col, *key_cols)
    )
