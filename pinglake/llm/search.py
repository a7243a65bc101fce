"""Exact top-k inner product search with norm bucketing, based on Teflioudi, Gemulla and Mykytiuk, "LEMP" (2015).

An inner product is the product of the two norms and the cosine. If a query already has k scores of at least t, a bucket
with maximum norm l can only contribute vectors with a cosine of at least t / (|q| l): the *local threshold*. Above 1,
the bucket is skipped. Near 1, few directions qualify and coordinate-based pruning works best; otherwise norm-based
pruning does. Inner products are computed for the remaining candidates.

Spark groups the vectors by norm into bands of bounded size, and the queries into blocks. The highest-norm band sets
each query's initial threshold, and a block then probes only the bands that could improve the results of one of its
queries. Within a band, a task scans small buckets in descending norm order, raising the thresholds as it goes.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinglake.llm.arrays import offsets_to_row_indices, unpack_lists
from pinglake.llm.documents import arrow_schema, store
from pinglake.session import task_count

BAND_SIZE = 16_384
BLOCK_SIZE = 512

_BUCKET_SIZE = 1024
_LENGTH_STEPS_PER_DOUBLING = 16
# At or above this local threshold, a coordinate's feasible range is narrow enough to be worth testing.
_COORDINATE_THRESHOLD = 0.9
_FOCUS_COORDINATES = 4
# Bounds are computed in floating point, and widened by this much so that rounding never prunes a true result.
_PRUNING_TOLERANCE = 1e-6
_HITS_SCHEMA = "query_id BIGINT, query_hash BIGINT, vec_id BIGINT, score BIGINT"
_NO_SCORE = -(2**63 - 1)


def quantise(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each component of ``embedding`` quantised to floor(scale * x).

    Rows with a null id, a null embedding, or a null or non-finite component are dropped.
    """
    typed = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS ARRAY<DOUBLE>) AS components"
    )
    valid = typed.filter(
        "vec_id IS NOT NULL AND forall(components, x -> abs(x) < double('inf'))"
    )
    return valid.selectExpr(
        "vec_id", f"transform(components, x -> floor({scale} * x)) AS vector"
    )


def _to_matrix(vectors: pa.Array, n_dims: int) -> np.ndarray:
    values, offsets = unpack_lists(vectors)
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    rows = offsets_to_row_indices(offsets)
    matrix[rows, np.arange(len(rows)) - offsets[rows]] = values.to_numpy()
    return matrix


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(float), axis=1)


def _coordinate_bound_mask(
    queries: np.ndarray, local_thresholds: np.ndarray, bucket: np.ndarray
) -> np.ndarray:
    """Return a mask of the vectors that may be within each query's angular bound, using its largest coordinates.

    The angles that two vectors make with any axis differ by at most the angle between the vectors.
    """
    directions = queries / _l2_norms(queries)[:, None]
    axis_angles = np.arccos(
        np.clip(bucket / np.maximum(_l2_norms(bucket), 1)[:, None], -1, 1)
    ).T
    mask = np.ones((len(queries), len(bucket)), bool)
    max_angles = np.arccos(np.minimum(local_thresholds, 1) - _PRUNING_TOLERANCE)[
        :, None
    ]
    for axes in np.argsort(-abs(directions), axis=1).T[:_FOCUS_COORDINATES]:
        query_angles = np.arccos(
            np.clip(directions[np.arange(len(queries)), axes], -1, 1)
        )
        mask &= abs(axis_angles[axes] - query_angles[:, None]) <= max_angles
    return mask


def _prune_candidates(
    queries: np.ndarray, thresholds: np.ndarray, bucket: np.ndarray
) -> np.ndarray:
    """Return a mask of the (query, vector) pairs whose inner product may meet the query's threshold."""
    norms = _l2_norms(bucket)
    min_norms = (
        thresholds / np.maximum(_l2_norms(queries), 1) * (1 - _PRUNING_TOLERANCE)
    )
    local_thresholds = min_norms / max(norms.max(), 1)
    prune_by_coordinate = (local_thresholds >= _COORDINATE_THRESHOLD) & (
        local_thresholds <= 1
    )
    prune_by_norm = local_thresholds < _COORDINATE_THRESHOLD
    mask = np.zeros((len(queries), len(bucket)), bool)
    mask[prune_by_norm] = norms >= min_norms[prune_by_norm, None]
    if prune_by_coordinate.any():
        mask[prune_by_coordinate] = _coordinate_bound_mask(
            queries[prune_by_coordinate], local_thresholds[prune_by_coordinate], bucket
        )
    return mask


def _exact_inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products. Partial sums are exact in doubles if the product of the norms is below 2**52."""
    dtype = (
        float if _l2_norms(queries).max() * _l2_norms(vectors).max() < 2**52 else object
    )
    return (queries.astype(dtype) @ vectors.astype(dtype).T).astype(np.int64)


def _search_band(
    block: pa.StructArray, band: pa.StructArray, k: int
) -> list[np.ndarray]:
    """Return each query's top ``k`` vectors in the band that meet its threshold, as ``_HITS_SCHEMA`` columns."""
    n_dims = max(
        1,
        *(
            np.diff(unpack_lists(side.field("vector"))[1]).max()
            for side in (block, band)
        ),
    )
    queries, vectors = (
        _to_matrix(side.field("vector"), n_dims) for side in (block, band)
    )
    query_ids = block.field("query_id").to_numpy()
    vec_ids = band.field("vec_id").to_numpy()
    initial_thresholds = block.field("threshold").fill_null(_NO_SCORE).to_numpy()
    best_scores, best_ids = np.full((2, len(queries), k), _NO_SCORE)

    by_norm_desc = np.lexsort((vec_ids, -_l2_norms(vectors)))
    for bucket in np.split(
        by_norm_desc, range(_BUCKET_SIZE, len(vectors), _BUCKET_SIZE)
    ):
        thresholds = np.maximum(initial_thresholds, best_scores[:, -1])
        is_candidate = _prune_candidates(queries, thresholds, vectors[bucket]) & (
            query_ids[:, None] != vec_ids[bucket]
        )
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        if not len(rows):
            continue
        scores = _exact_inner_products(queries[rows], vectors[bucket[columns]])
        row, column = np.nonzero(
            is_candidate[np.ix_(rows, columns)] & (scores >= thresholds[rows, None])
        )
        query_indices = np.concatenate((np.repeat(rows, k), rows[row]))
        scores = np.concatenate((best_scores[rows].ravel(), scores[row, column]))
        ids = np.concatenate((best_ids[rows].ravel(), vec_ids[bucket[columns[column]]]))
        order = np.lexsort((ids, -scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], rows)[:, None] + np.arange(k)
        ]
        best_scores[rows], best_ids[rows] = scores[top_k], ids[top_k]

    row, column = np.nonzero(best_scores != _NO_SCORE)
    return [
        query_ids[row],
        block.field("query_hash").to_numpy()[row],
        best_ids[row, column],
        best_scores[row, column],
    ]


def _with_l2_norm(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn(
        "length",
        F.expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"),
    )


def _build_norm_bands(candidates: DataFrame, band_size: int) -> DataFrame:
    """Group vectors by descending norm into bands of about ``band_size`` ``members``, with max norm ``longest``.

    Norms are counted in a log-scale histogram of about 1,000 steps, which bounds the broadcast size. Vectors within a
    step are distributed by hash, so even identical vectors are spread over as many bands as needed.
    """
    step = F.expr(f"floor(log2(greatest(length, 1)) * {_LENGTH_STEPS_PER_DOUBLING})")
    vectors = store(
        _with_l2_norm(candidates.select("vec_id", "vector")).withColumn("step", step)
    )
    counts = vectors.groupBy("step").count().collect()
    offset = 0
    histogram = []
    for step, count in sorted(counts, reverse=True):
        histogram.append((step, offset, count))
        offset += count
    step_offsets = F.broadcast(
        vectors.sparkSession.createDataFrame(
            histogram, "step BIGINT, placed BIGINT, count BIGINT"
        )
    )
    salted = vectors.withColumn(
        "draw", F.expr("xxhash64(vec_id, _metadata.row_index)")
    ).join(step_offsets, "step")
    return salted.groupBy(
        F.expr(f"(placed + pmod(draw, count)) DIV {band_size} AS band")
    ).agg(
        F.expr("collect_list(struct(vec_id, vector)) AS members"),
        F.expr("max(length) AS longest"),
    )


def _probe_bands(
    probes: DataFrame, bands: DataFrame, n_blocks: int, k: int
) -> DataFrame:
    """Search each query ``block`` against its assigned ``band`` and return the hits.

    Probes of the same band are salted with ``lane``, so all tasks stay busy even when there are few bands.
    """
    n_salts = min(
        n_blocks, math.ceil(task_count(bands.sparkSession) / max(1, bands.count()))
    )
    schema = arrow_schema(_HITS_SCHEMA)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_band, vectors = None, None
        for batch in batches:
            for band, block, members in zip(
                batch["band"].to_pylist(), batch["block"], batch["members"]
            ):
                if members.is_valid:
                    current_band, vectors = band, members.values
                elif band == current_band:
                    yield pa.record_batch(
                        _search_band(block.values, vectors, k), schema
                    )

    # Replicate each band once per salt value, and sort it ahead of the query blocks that probe it.
    replicated_bands = bands.selectExpr(
        "band", f"explode(sequence(0L, {n_salts - 1})) AS lane", "members"
    )
    salted_probes = probes.selectExpr(
        "band", f"pmod(number, {n_salts}) AS lane", "block"
    )
    combined = replicated_bands.unionByName(salted_probes, allowMissingColumns=True)
    combined = combined.repartition(task_count(bands.sparkSession), "band", "lane")
    return combined.sortWithinPartitions(
        "band", "lane", F.col("members").isNull()
    ).mapInArrow(search_partition, _HITS_SCHEMA)


def _last_candidate_band(bands: DataFrame) -> Column:
    """Return the last band whose max norm is at least ``least_length``, if any. Collects one row per norm step."""
    step = F.expr(f"ceil(log2(greatest(longest, 1)) * {_LENGTH_STEPS_PER_DOUBLING})")
    step_bounds = bands.groupBy(step).agg(F.max("longest"), F.max("band")).collect()
    candidate_bands = (
        F.when(F.col("least_length") <= max_norm, last_band)
        for _, max_norm, last_band in step_bounds
    )
    return F.array_max(F.array(*candidate_bands).cast("array<bigint>"))


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` hits per query. Spark applies the limit within each task before the shuffle."""
    rank = F.expr(
        "row_number() OVER (PARTITION BY query_id, query_hash ORDER BY score DESC, vec_id)"
    )
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    band_size: int = BAND_SIZE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs come from ``quantise``; other columns are ignored. A query never matches its own id, and ties go to the
    smaller id. Duplicate candidate rows are all ranked; queries are deduplicated by id and vector.
    Vectors with fewer dimensions, including empty ones, are zero-padded. If either input is empty, so is the result.
    ``band_size`` and ``block_size`` bound per-task memory and do not affect the result.
    """
    if min(k, band_size, block_size) < 1:
        raise ValueError("k and the sizes of bands and blocks must be positive")
    bands = store(_build_norm_bands(candidates, band_size))
    distinct_queries = queries.selectExpr(
        "vec_id AS query_id", "xxhash64(vector) AS query_hash", "vector"
    ).distinct()
    distinct_queries = store(_with_l2_norm(distinct_queries))
    n_blocks = max(1, math.ceil(distinct_queries.count() / block_size))
    block_id = F.expr(f"pmod(xxhash64(query_id, query_hash), {n_blocks}) AS number")
    block = F.expr(
        "collect_list(struct(query_id, query_hash, vector, threshold)) AS block"
    )

    first_band = F.lit(bands.selectExpr("nvl(min(band), 0)").first()[0]).cast("long")
    initial_blocks = (
        distinct_queries.withColumn("threshold", F.lit(None).cast("long"))
        .groupBy(block_id)
        .agg(block)
    )
    initial_hits = store(
        _select_top_k(
            _probe_bands(
                initial_blocks.withColumn("band", first_band),
                bands.filter(bands.band == first_band),
                n_blocks,
                k,
            ),
            k,
        )
    )

    thresholds = initial_hits.filter(F.col("rank") == k).selectExpr(
        "query_id", "query_hash", "score AS threshold"
    )
    min_norm = F.expr(
        f"min(nvl(threshold, 0) / greatest(length, 1)) * {1 - _PRUNING_TOLERANCE}D AS least_length"
    )
    bounded_blocks = (
        distinct_queries.join(thresholds, ["query_id", "query_hash"], "left")
        .groupBy(block_id)
        .agg(block, min_norm)
    )
    probes = bounded_blocks.withColumn(
        "band", F.explode(F.sequence(first_band, _last_candidate_band(bands)))
    )
    remaining_hits = _probe_bands(
        probes.filter(probes.band > first_band),
        bands.filter(bands.band > first_band),
        n_blocks,
        k,
    )
    return _select_top_k(
        initial_hits.drop("rank").unionByName(remaining_hits), k
    ).select("query_id", "rank", "vec_id", "score")
