import math

import numpy as np

from tastegrid.llm import jobs, vector_duplicates
from tastegrid.llm.spherical import fit_centroids
from tastegrid.llm.tiles import map_tiles
from tastegrid.llm.vector_duplicates import find_near_duplicate_vectors
from tests.llm import brute_force
from tests.llm.samples import make_docs_df, stored
from tests.support.compare import assert_rows_equal

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"
UNIT_VECTOR = [0.0, 0.0, 0.0, 1.0]
EDGE_CASE_VECTORS = [
    *(
        (-n, vector, 0)
        for n, vector in enumerate(
            [None, [], [0.0] * 4, [0.0] * 4, [None, *UNIT_VECTOR[1:]]], 1
        )
    ),
    *(
        (-9, [non_finite, *UNIT_VECTOR[1:]], 0)
        for non_finite in (math.nan, math.nan, math.inf, -math.inf)
    ),
    (-20, UNIT_VECTOR, None),
    (-21, UNIT_VECTOR, None),
    (None, UNIT_VECTOR, 0),
    (-30, UNIT_VECTOR, 0),
    (-30, UNIT_VECTOR, 0),
    (-31, [0.0, -0.0, 0.0, 1e150], 0),
    (-40, [0.0] * 5 + [1.0], 0),
    (-41, [0.0] * 4 + [0.01, 1.0], 0),
    (-42, [1.0], 0),
    (-43, [3.0], 0),
]


def test_near_duplicate_vectors_match_brute_force(spark):
    """Use 4-D vectors so many pairs cross cell boundaries. A third of the rows form one dense cluster."""
    rng = np.random.default_rng(0)
    points = np.vstack([rng.normal(size=(400, 4)), 1 + rng.normal(size=(200, 4)) / 12])
    points[500:] = 1 + (points[500:] - 1) / 3
    rows = [(n, point.tolist(), n % 2) for n, point in enumerate(points)]
    rows += [(1000 + n, *rows[450][1:]) for n in range(20)] + EDGE_CASE_VECTORS
    result_df = find_near_duplicate_vectors(
        make_docs_df(spark, rows, EMBEDDINGS_SCHEMA), block_rows=16
    )
    assert_rows_equal(result_df, brute_force.near_duplicate_vectors(rows))


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    rng, captured_dfs = np.random.default_rng(1), []
    points = np.vstack(
        [1 + rng.normal(size=(1500, 64)) / 30, rng.normal(size=(3000, 64))]
    )
    rows = [(n, point, 0) for n, point in enumerate(points.tolist())]

    def spy_map_tiles(tiles_df, *args):
        captured_dfs.append(tiles_df)
        return map_tiles(tiles_df, *args)

    monkeypatch.setattr(vector_duplicates, "map_tiles", spy_map_tiles)
    result_df = find_near_duplicate_vectors(
        make_docs_df(spark, rows, EMBEDDINGS_SCHEMA), block_rows=64
    )
    assert_rows_equal(
        result_df.filter("n_links > 0"), [(n, 1499, 0, n == 0) for n in range(1500)]
    )
    assert captured_dfs[0].filter("vec_id < 1500").isEmpty()


def test_find_duplicate_vectors_job_matches_brute_force(spark, small_dir):
    rows = stored(small_dir, "embeddings", "vec_id", "embedding", "label")
    expected = brute_force.near_duplicate_vectors(rows)
    assert_rows_equal(jobs.find_duplicate_vectors(spark, small_dir), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(
        make_docs_df(spark, [], EMBEDDINGS_SCHEMA)
    ).isEmpty()


def test_centroids_are_mean_directions_regardless_of_magnitude(spark):
    vectors = [[10.0, 1.0], [1.0, -0.1], [-5.0, 0.5], [-100.0, -10.0]]
    embeddings_df = make_docs_df(
        spark, [(0, vector, 0) for vector in vectors], EMBEDDINGS_SCHEMA
    )
    centroids = fit_centroids(
        embeddings_df, n_centroids=2, width=2, passes=4, max_cosine=0.999
    )
    assert np.allclose(np.linalg.norm(centroids, axis=1), 1)
    assert np.allclose(centroids[0], -centroids[1])
