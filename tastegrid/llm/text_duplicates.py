"""Near-duplicate detection: MinHash LSH candidates, filtered by odd sketches, then verified.

The cost stays linear in the size of a duplicate cluster:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Every member of an LSH bucket is compared with the bucket's leader, which connects most of each
   cluster.
3. A bucket that still spans several components is split into tiles, in which all cross-component
   pairs are compared. Step 2 is therefore only an optimization and never loses an edge.

Each comparison starts with the two sketches. Text is joined in only for the rows that pass, and
tasks emit only the edges that merge two components.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.llm import sketches
from tastegrid.llm.graph import (
    connected_components,
    materialize_ids,
    union_components,
    assign_components,
)
from tastegrid.llm.sketches import SimilarityConfig
from tastegrid.llm.texts import (
    chunk_batches,
    select_id_and_text,
    build_list_array,
    offsets_to_segment_ids,
    slices_by_size,
)
from tastegrid.llm.tiles import assign_tiles, map_tiles
from tastegrid.scaling.joins import lookup_join
from tastegrid.scaling.limits import repartition_if_needed
from tastegrid.scaling.scratch import materialize

DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()

_SIGNATURE_SCHEMA = "doc_id BIGINT, n_shingles BIGINT, fingerprint BINARY, keys ARRAY<BIGINT>, sketch ARRAY<BIGINT>"
_TILE_MEMBER_SCHEMA = (
    "tile BIGINT, side INT, band INT, doc_id BIGINT, component BIGINT, "
    "keys ARRAY<BIGINT>, sketch ARRAY<BIGINT>"
)
_TILE_MEMBER_COLUMNS = ["tile", "side", "band", "doc_id", "component", "keys", "sketch"]

# Sized so that a chunk's shingles stay in the CPU cache while all MinHash samples are computed.
_CHUNK_BYTES = 1 << 20

# Fixed weight, in shingles, added per document to bound the number of pairs in a block.
_SHINGLES_PER_ROW = 1_000


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG,
    block_shingles: int = 1_000_000,
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id, n_shingles, component_id, kept` per row.

    Words are split on ASCII whitespace, and only A-Z are lowercased. `component_id` is the
    smallest id in the component, and that document is the one kept. A null, empty or blank text
    matches nothing. Neither does a row with a null id, which is kept and has no component. Rows
    with the same id belong to the same component. Texts are never truncated, and other columns
    are ignored.

    Args:
        block_shingles: Approximate number of shingles per block. A task compares two blocks at a
            time. Does not affect the result.
    """
    texts = select_id_and_text(docs)
    signature_fn = partial(_compute_signatures, similarity)
    signatures = materialize(
        repartition_if_needed(texts, "doc_id").mapInArrow(
            signature_fn, _SIGNATURE_SCHEMA
        )
    )
    eligible = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    first_values = (
        F.first(name).alias(name) for name in ("n_shingles", "keys", "sketch")
    )
    representatives = materialize(
        eligible.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), *first_values
        )
    )

    representative_ids = representatives.selectExpr("fingerprint", "doc_id AS original")
    exact_matches = lookup_join(
        eligible.select("doc_id", "fingerprint"), representative_ids, "fingerprint"
    )
    edges = _find_similarity_edges(representatives, texts, similarity, block_shingles)
    edges = edges.union(exact_matches.select("doc_id", "original"))
    return assign_components(signatures.select("doc_id", "n_shingles"), "doc_id", edges)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Keep one row per cluster found by `find_near_duplicates`, preserving all columns.

    If several rows share the kept id, the one whose text sorts first is retained.
    """
    clusters = find_near_duplicates(docs, similarity).filter("doc_id IS NOT NULL")
    id_counts = clusters.groupBy("doc_id", "kept").count()
    duplicate_ids = materialize_ids(
        id_counts.filter("NOT kept OR count > 1").select("doc_id", "kept")
    )
    unique_docs = docs.join(
        duplicate_ids, docs.doc_id == duplicate_ids.doc_id, "left_anti"
    )
    if duplicate_ids.filter("kept").isEmpty():
        return unique_docs
    same_id_docs = docs.join(
        duplicate_ids,
        (docs.doc_id == duplicate_ids.doc_id) & duplicate_ids.kept,
        "left_semi",
    )
    first_row = F.min_by(F.struct("*"), F.coalesce("text", F.lit(""))).alias("row")
    return unique_docs.union(
        same_id_docs.groupBy("doc_id").agg(first_row).select("row.*")
    )


def _compute_signatures(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, _CHUNK_BYTES):
        shingle_sets = sketches.shingle_sets(chunk["text"], similarity.shingle_words)
        signatures = sketches.minhash_signatures(shingle_sets, similarity.samples)
        band_keys = sketches.lsh_band_keys(
            signatures, similarity.bands, similarity.band_samples
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "fingerprint": [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ],
                "keys": _matrix_to_list_array(band_keys),
                "sketch": _matrix_to_list_array(
                    sketches.odd_sketches(signatures, similarity.sketch_bits)
                ),
            }
        )


def _find_similarity_edges(
    representatives: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Return enough verified edges between representatives to connect every component."""
    members = _multi_member_buckets(representatives)
    candidate_ids = materialize_ids(members.select("doc_id").distinct())
    signatures = representatives.select("doc_id", "keys", "sketch").join(
        candidate_ids, "doc_id", "left_semi"
    )
    texts = materialize(texts.join(candidate_ids, "doc_id", "left_semi").distinct())

    def find_verified_edges(tile_members: DataFrame) -> DataFrame:
        tile_members = tile_members.join(signatures, "doc_id").select(
            *_TILE_MEMBER_COLUMNS
        )
        candidates = materialize(
            map_tiles(
                tile_members,
                partial(_filter_candidates, similarity),
                _TILE_MEMBER_SCHEMA,
            )
        )
        verify_fn = partial(_verify_candidates, similarity)
        return map_tiles(
            candidates.join(texts, "doc_id"), verify_fn, "a BIGINT, b BIGINT"
        )

    components = connected_components(
        find_verified_edges(_build_leader_tiles(members, block_shingles))
    )
    return components.union(
        find_verified_edges(
            _build_cross_component_tiles(components, members, block_shingles)
        )
    )


def _multi_member_buckets(signatures: DataFrame) -> DataFrame:
    """Return the members of each non-singleton LSH bucket, with its `leader` and `bucket_weight`.

    The leader is the member with the smallest id hash, so it most likely belongs to the bucket's
    largest cluster and tends to lead that cluster's other buckets too.
    """
    weight_expr = f"n_shingles + {_SHINGLES_PER_ROW} AS weight"
    members = signatures.selectExpr(
        "doc_id", weight_expr, "posexplode(keys) AS (band, bucket)"
    )
    buckets = members.groupBy("bucket").agg(
        F.expr("min_by(doc_id, xxhash64(doc_id)) AS leader"),
        F.expr("sum(weight) AS bucket_weight"),
        F.expr("count(*) > 1 AS is_shared"),
    )
    shared_buckets = materialize(buckets.filter("is_shared").drop("is_shared"))
    return materialize(lookup_join(members, shared_buckets, "bucket", "inner"))


def _build_leader_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles that pair a leader with a block of members from any of the buckets it leads."""
    n_blocks = f"ceil(bucket_weight / {block_shingles})"
    pairs = members.filter("doc_id != leader").groupBy("leader", "doc_id")
    pairs = pairs.agg(F.expr(f"max({n_blocks}) AS n_blocks"))
    tile_members = pairs.selectExpr(
        "xxhash64(leader, n_blocks, pmod(xxhash64(doc_id), n_blocks)) AS tile",
        "stack(2, -1, leader, 1, doc_id) AS (side, seated)",
    )
    return tile_members.distinct().selectExpr(
        "tile", "side", "0 AS band", "seated AS doc_id", "seated AS component"
    )


def _build_cross_component_tiles(
    components: DataFrame, members: DataFrame, block_shingles: int
) -> DataFrame:
    """Build tiles covering all pairs in each bucket, except those within its largest component."""
    labelled = lookup_join(members, components.toDF("doc_id", "root"), "doc_id")
    component_expr = "coalesce(root, doc_id) AS component"
    labelled = labelled.selectExpr(
        "bucket AS group", "band", "doc_id", "weight", component_expr
    )
    members = materialize(labelled)
    component_weights = members.groupBy("group", "component").agg(
        F.expr("sum(weight) AS weight")
    )
    bucket_weights = component_weights.groupBy("group").agg(
        F.expr("max_by(component, weight) AS largest"),
        F.expr("max(weight) AS passive_weight"),
        F.expr("sum(weight) - max(weight) AS active_weight"),
    )
    multi_component_buckets = bucket_weights.filter("active_weight > 0")
    return assign_tiles(
        members,
        multi_component_buckets,
        "component != largest",
        "doc_id",
        block_shingles,
    )


class _TileBatch:
    """A batch of complete tiles, with the union-find root of each row."""

    def __init__(self, rows: pa.RecordBatch, bounds: np.ndarray) -> None:
        self._tile_end = bounds[1:][offsets_to_segment_ids(bounds)]
        self._side = rows["side"].to_numpy()
        self._band = rows["band"].to_numpy()
        self._keys = _list_array_to_matrix(rows["keys"])
        self._sketch = _list_array_to_matrix(rows["sketch"])
        _, first_indices, inverse = np.unique(
            rows["component"], return_index=True, return_inverse=True
        )
        self.roots = first_indices[inverse]

    def hopeful_pairs(
        self, max_distance: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate pairs: unconnected rows whose sketches are within `max_distance`.

        All tiles are processed at once, in order of increasing gap between row indices. A pair
        that shares several bands is yielded only for the first of them.
        """
        row_indices = np.arange(len(self.roots))
        bands = np.arange(self._keys.shape[1])
        for gap in count(1):
            row_indices = row_indices[row_indices + gap < self._tile_end[row_indices]]
            if not row_indices.size:
                return
            left = row_indices[
                self._side[row_indices] + self._side[row_indices + gap] == 0
            ]
            left = left[self.roots[left] != self.roots[left + gap]]
            distances = sketches.hamming_distances(
                self._sketch[left], self._sketch[left + gap]
            )
            left = left[distances <= max_distance]
            band_matches = self._keys[left] == self._keys[left + gap]
            left = left[~(band_matches & (bands < self._band[left, None])).any(axis=1)]
            if left.size:
                yield left, left + gap


def _filter_candidates(
    similarity: SimilarityConfig, rows: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    is_candidate = np.zeros(len(rows), bool)
    for left, right in _TileBatch(rows, bounds).hopeful_pairs(
        similarity.max_sketch_distance
    ):
        is_candidate[left] = is_candidate[right] = True
    yield rows.filter(is_candidate)


def _verify_candidates(
    similarity: SimilarityConfig, rows: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    texts = rows["text"]
    shingle_sets = [
        shingles
        for span in slices_by_size(texts, _CHUNK_BYTES)
        for shingles in sketches.shingle_sets(texts[span], similarity.shingle_words)
    ]
    tile_batch = _TileBatch(rows, bounds)
    for left, right in tile_batch.hopeful_pairs(similarity.max_sketch_distance):
        is_match = np.array(
            [
                similarity.links(shingle_sets[a], shingle_sets[b])
                for a, b in zip(left, right)
            ]
        )
        tile_batch.roots = union_components(
            tile_batch.roots, left[is_match], right[is_match]
        )
    old_ids = rows["component"].to_numpy()
    new_ids = old_ids[tile_batch.roots]
    yield pa.record_batch(
        {"a": old_ids[old_ids != new_ids], "b": new_ids[old_ids != new_ids]}
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return build_list_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def _list_array_to_matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)
