"""Find near-duplicate embeddings using k-means cells and blockwise cosine similarity per cell.

Each vector is assigned to the cell of its nearest centroid. Two close vectors in different cells
lie on opposite sides of the hyperplane between the centroids, so one of them is within half their
distance of that boundary. Each vector is therefore also replicated to every cell whose boundary is
that close, so no match is missed regardless of centroid quality.

A large cluster of near duplicates attracts a centroid. Vectors within half the threshold angle of
a centroid all match each other, so they form a separate *core* cell whose links are counted without
pairwise comparison. Only vectors within 1.5 times the threshold angle are replicated to the core.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.graph import union_components, assign_components
from tastegrid.llm.spherical import (
    fit_centroids,
    score_against_centroids,
    normalize_embeddings,
)
from tastegrid.llm.texts import (
    sizes_to_offsets,
    build_list_array,
    offsets_to_segment_ids,
)
from tastegrid.llm.tiles import assign_tiles, map_tiles
from tastegrid.scaling.joins import lookup_join
from tastegrid.scaling.limits import BROADCAST_BYTES, limit
from tastegrid.scaling.scratch import materialize, create_small_dataframe

_COMPARABLE = """
    vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> (abs(x) < double('inf')) IS TRUE)
"""
_FINGERPRINT = (
    "concat_ws(':', xxhash64(label, embedding), xxhash64(0, label, embedding))"
)
_FINDINGS = "fingerprint STRING, n_near BIGINT, vec_id BIGINT, linked_to BIGINT"

# Once this cap is reached, cells grow larger and are split into more tiles.
_MAX_CENTROIDS = 32_768

# Tolerance well above the rounding error of a double-precision cosine.
_ROUNDING = 1e-9


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    reach: float = 1.0,
    passes: int = 3,
    block_rows: int = 1024,
) -> DataFrame:
    """Cluster near duplicates and return `vec_id, n_links, component_id, kept` for each row.

    Two rows are linked if they have the same `label` and their `embedding`s have the same dimension
    and a cosine similarity of at least `threshold`. Each connected component is identified by its
    smallest id, which is the one kept. A row has no links if its id or label is null, or its vector
    is null, empty, all zeros or contains a null or non-finite value. Duplicate rows are linked like
    any identical vectors, and rows that share an id share a component. Other columns are ignored.

    Args:
        reach: Fraction of the exact-search margin within which vectors are replicated to other
            cells. 1 gives full recall. In high dimensions, 0.3 still finds nearly all links with
            far less replication.
        passes: Number of k-means iterations. Affects the cost but not the result.
        block_rows: Number of vectors on each side of a matrix product, regardless of cell size.
    """
    if not -1 <= threshold < 1:
        raise ValueError(f"threshold must be at least -1 and below 1, not {threshold}")
    fingerprint = f"if({_COMPARABLE}, {_FINGERPRINT}, NULL) AS fingerprint"
    fingerprinted = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "label", "embedding", fingerprint
    )
    by_fingerprint = fingerprinted.filter("fingerprint IS NOT NULL").groupBy(
        "fingerprint"
    )
    vectors = by_fingerprint.agg(
        F.expr("min(vec_id) AS vec_id"),
        F.expr("count(*) AS n_copies"),
        F.expr("first(xxhash64(label, size(embedding))) AS kind"),
        F.expr("first(embedding) AS embedding"),
    )
    vectors = materialize(vectors)
    matches = _find_tile_matches(vectors, threshold, reach, passes, block_rows)

    neighbor_counts = matches.groupBy("fingerprint").agg(
        F.expr("sum(n_near) AS n_near")
    )
    totals = vectors.join(neighbor_counts, "fingerprint", "left").selectExpr(
        "fingerprint",
        "vec_id AS original",
        "n_copies - 1 + coalesce(n_near, 0) AS n_links",
    )
    link_counts = lookup_join(
        fingerprinted.select("vec_id", "fingerprint"),
        materialize(totals),
        "fingerprint",
    )
    link_counts = materialize(link_counts.drop("fingerprint").fillna({"n_links": 0}))
    edges = link_counts.select("vec_id", "original").union(
        matches.select("vec_id", "linked_to")
    )
    return assign_components(link_counts.select("vec_id", "n_links"), "vec_id", edges)


def _find_tile_matches(
    vectors: DataFrame, threshold: float, reach: float, passes: int, block_rows: int
) -> DataFrame:
    """Return a vector's link count and one connected id for each tile in which it has links."""
    spark = vectors.sparkSession
    group_stats = vectors.groupBy("kind").agg(
        F.expr("count(*) n"), F.expr("max(size(embedding)) width")
    )
    largest = group_stats.sort(F.desc("n"), "width").first()
    if largest is None:
        return create_small_dataframe(spark, [], _FINDINGS)
    # Using sqrt(n) centroids balances centroid scoring against within-cell comparisons.
    max_broadcast_centroids = limit(spark, BROADCAST_BYTES) // (8 * largest.width)
    n_centroids = max(
        1, min(math.isqrt(largest.n), max_broadcast_centroids, _MAX_CENTROIDS)
    )
    centroids = fit_centroids(vectors, n_centroids, largest.width, passes, threshold)

    assign_cells = partial(
        _assign_cells, spark.sparkContext.broadcast(centroids), threshold, reach
    )
    schema = f"{vectors.schema.toDDL()}, home BIGINT, visits ARRAY<BIGINT>"
    assigned = materialize(vectors.mapInArrow(assign_cells, schema))
    matches = map_tiles(
        _assign_cell_tiles(assigned, block_rows),
        partial(_compare_tile_vectors, threshold),
        _FINDINGS,
    )
    return materialize(matches.union(_link_core_members(assigned)))


def _assign_cell_tiles(assigned: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each vector to its `home` and `visits` cells, then split the cells into tiles."""
    replicas = assigned.selectExpr("*", "explode(array_append(visits, home)) AS cell")
    replicas = replicas.selectExpr(
        "*", "xxhash64(kind, cell) AS group", "cell = home AS at_home"
    )
    cell_sizes = replicas.groupBy("group").agg(
        F.expr("count_if(at_home) AS active_weight"),
        F.expr("count_if(NOT at_home) passive_weight"),
    )
    active_cells = cell_sizes.filter("active_weight > 0")
    tiles = assign_tiles(
        replicas, active_cells, "at_home", "fingerprint", block_rows, "cell >= 0"
    )
    return tiles.drop("kind", "cell", "group", "at_home")


def _link_core_members(assigned: DataFrame) -> DataFrame:
    members = assigned.filter("home < 0").drop("embedding", "visits")
    aggregates = F.expr("sum(n_copies) AS n_members"), F.expr(
        "min(vec_id) AS linked_to"
    )
    cores = materialize(members.groupBy("kind", "home").agg(*aggregates))
    joined = lookup_join(members, cores, ["kind", "home"])
    return joined.selectExpr(
        "fingerprint", "n_members - n_copies", "vec_id", "linked_to"
    )


def _assign_cells(
    centroids: Broadcast,
    threshold: float,
    reach: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add each vector's primary cell (`home`) and the cells it is replicated to (`visits`).

    Centroid `c` has cell id `c` and core cell id `~c`.
    """
    centers = centroids.value
    angle = math.acos(threshold)
    cell_ids = np.concatenate([np.arange(len(centers)), ~np.arange(len(centers))])
    for rows, _, cosines in score_against_centroids(batches, centers):
        nearest = cosines.argmax(axis=1)
        max_cosine = cosines.max(axis=1, keepdims=True)
        in_core = max_cosine >= math.cos(angle / 2) + _ROUNDING
        home = np.where(in_core[:, 0], ~nearest, nearest)
        centroid_distances = np.sqrt(
            np.maximum(2 - 2 * centers[nearest] @ centers.T, 0) + _ROUNDING
        )
        near_boundary = (
            max_cosine - cosines <= reach * math.sin(angle / 2) * centroid_distances
        ) & ~in_core
        near_core = cosines >= math.cos(min(1.5 * angle, math.pi)) - _ROUNDING
        replica_mask = np.hstack([near_boundary, near_core]) & (
            cell_ids != home[:, None]
        )
        replica_cells = build_list_array(
            cell_ids[np.nonzero(replica_mask)[1]],
            sizes_to_offsets(replica_mask.sum(axis=1)),
        )
        yield rows.append_column("home", pa.array(home)).append_column(
            "visits", replica_cells
        )


def _compare_tile_vectors(
    threshold: float, rows: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    sides = rows["side"].to_numpy()
    n_copies = rows["n_copies"].to_numpy()
    n_near = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for start, end in pairwise(bounds.tolist()):
        tile = rows[start:end]
        n_left = np.count_nonzero(sides[start:end] <= 0)
        first_right = np.count_nonzero(sides[start:end] < 0)
        vectors = normalize_embeddings(tile["embedding"], len(tile["embedding"][0]))
        linked = vectors[:n_left] @ vectors[first_right:].T >= threshold
        if sides[start] == 0:
            linked = np.triu(linked, 1)
        if linked.any():
            linked &= ~_is_counted_in_other_cell(tile[:n_left], tile[first_right:])
            n_near[start : start + n_left] += (
                linked @ n_copies[start + first_right : end]
            )
            n_near[start + first_right : end] += (
                n_copies[start : start + n_left] @ linked
            )
            left, right = np.nonzero(linked)
            roots[start:end] = start + union_components(
                np.arange(len(tile)), left, first_right + right
            )
    matches = {
        "fingerprint": rows["fingerprint"],
        "n_near": n_near,
        "vec_id": rows["vec_id"],
        "linked_to": rows["vec_id"].take(roots),
    }
    yield pa.record_batch(matches).filter(n_near > 0)


def _is_counted_in_other_cell(
    home_rows: pa.RecordBatch, candidates: pa.RecordBatch
) -> np.ndarray:
    """Return a mask of the pairs that are counted in another cell.

    Two vectors replicated to each other's cells are counted only in the cell with the lower id.
    """
    candidate_cells, inverse = np.unique(candidates["home"], return_inverse=True)
    replica_cells = home_rows["visits"].flatten().to_numpy()
    row_indices = offsets_to_segment_ids(
        sizes_to_offsets(home_rows["visits"].value_lengths().to_numpy())
    )
    counted_elsewhere = np.isin(replica_cells, candidate_cells) & (
        replica_cells < home_rows["home"][0].as_py()
    )
    mask = np.zeros((len(home_rows), len(candidate_cells)), bool)
    mask[
        row_indices[counted_elsewhere],
        np.searchsorted(candidate_cells, replica_cells[counted_elsewhere]),
    ] = True
    return mask[:, inverse]
