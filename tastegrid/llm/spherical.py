"""Full-batch spherical k-means over a DataFrame of embeddings."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.texts import (
    sizes_to_offsets,
    build_list_array,
    offsets_to_segment_ids,
)

# Maximum size (vectors x centroids) of the similarity matrix computed at one time.
_MAX_PRODUCT_ELEMENTS = 1 << 22


def normalize_embeddings(embeddings: pa.ListArray, width: int) -> np.ndarray:
    """L2-normalize finite, non-zero vectors as float64, then truncate or zero-pad to `width`."""
    values = embeddings.flatten().to_numpy().astype(np.float64)
    offsets = sizes_to_offsets(embeddings.value_lengths().to_numpy())
    row_idx = offsets_to_segment_ids(offsets)
    # Divide by the largest absolute component first so the squares don't overflow or underflow.
    values /= np.maximum.reduceat(np.abs(values), offsets[:-1])[row_idx]
    values /= np.sqrt(np.add.reduceat(values * values, offsets[:-1]))[row_idx]
    col_idx = np.arange(len(values)) - offsets[row_idx]
    matrix = np.zeros((len(embeddings), width))
    in_bounds = col_idx < width
    matrix[row_idx[in_bounds], col_idx[in_bounds]] = values[in_bounds]
    return matrix


def score_against_centroids(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield row chunks with their normalized `embedding` and cosine similarity to each centroid."""
    chunk_size = max(1, _MAX_PRODUCT_ELEMENTS // max(centroids.shape))
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            vectors = normalize_embeddings(chunk["embedding"], centroids.shape[1])
            yield chunk, vectors, vectors @ centroids.T


def fit_centroids(
    df: DataFrame, n_centroids: int, width: int, passes: int, max_cosine: float
) -> np.ndarray:
    """Fit up to `n_centroids` unit-length centroids to the `embedding` column.

    At least one embedding must have dimension `width`. Every pass scans all rows, but tasks
    pre-aggregate their vectors, so only per-centroid sums are shuffled and collected. When the
    similarity of two centroids reaches `max_cosine`, one is dropped, so a tight cluster ends up
    with a single centroid regardless of its size.
    """
    df = df.select("embedding")
    seeds = df.filter(F.size("embedding") == width).sort(F.xxhash64("embedding"))
    seeds = seeds.limit(n_centroids).toArrow()["embedding"].combine_chunks()
    centroids = _deduplicate_centroids(normalize_embeddings(seeds, width), max_cosine)
    for _ in range(passes):
        centroids_bc = df.sparkSession.sparkContext.broadcast(centroids)
        partial_sums = df.mapInArrow(
            partial(_partial_centroid_sums, centroids_bc),
            "centroid BIGINT, total ARRAY<DOUBLE>",
        )
        exploded = partial_sums.selectExpr(
            "centroid", "posexplode(total) AS (axis, value)"
        )
        centroid, axis, value = (
            exploded.groupBy("centroid", "axis").sum("value").toArrow().columns
        )
        totals = np.zeros_like(centroids)
        totals[centroid.to_numpy(), axis.to_numpy()] = value.to_numpy()
        norms = np.linalg.norm(totals, axis=1, keepdims=True)
        new_centroids = np.divide(totals, norms, out=centroids.copy(), where=norms > 0)
        centroids = _deduplicate_centroids(new_centroids, max_cosine)
        centroids_bc.unpersist()
    return centroids


def _deduplicate_centroids(centroids: np.ndarray, max_cosine: float) -> np.ndarray:
    """Drop each centroid whose cosine similarity to an earlier one is at least `max_cosine`."""
    chunk_size = max(1, _MAX_PRODUCT_ELEMENTS // len(centroids))
    duplicate_masks = []
    for start in range(0, len(centroids), chunk_size):
        is_similar = (
            centroids[start : start + chunk_size] @ centroids[: start + chunk_size].T
            >= max_cosine
        )
        duplicate_masks.append(np.tril(is_similar, start - 1).any(axis=1))
    return centroids[~np.concatenate(duplicate_masks)]


def _partial_centroid_sums(
    centroids: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros_like(centroids.value)
    for _, vectors, cosines in score_against_centroids(batches, centroids.value):
        np.add.at(totals, cosines.argmax(axis=1), vectors)
    nonzero_ids = np.flatnonzero(totals.any(axis=1))
    total = build_list_array(
        totals[nonzero_ids].ravel(), np.arange(len(nonzero_ids) + 1) * totals.shape[1]
    )
    yield pa.record_batch({"centroid": nonzero_ids, "total": total})
