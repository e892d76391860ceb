import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastegrid.llm import jobs, sketches
from tastegrid.llm.graph import connected_components, materialize_ids
from tastegrid.llm.sketches import SimilarityConfig
from tastegrid.llm.text_duplicates import find_near_duplicates
from tastegrid.llm.tiles import assign_tiles, map_tiles
from tastegrid.scaling import limits
from tastegrid.scaling.scratch import create_small_dataframe
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    make_docs_df,
    replace_random_words,
    prose,
    stored,
)
from tests.support.compare import assert_rows_equal
from tests.support.spark import get_final_plan, collect_rows, session_settings


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAb\u00e9\u00c9 \n\x1f"), min_size=1),
    st.integers(1, 5),
)
def test_hashed_shingles_preserve_set_and_intersection_sizes(texts, width):
    hashed = [
        set(hashes.tolist())
        for hashes in sketches.shingle_sets(pa.array(texts, "string"), width)
    ]
    exact = [brute_force.shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in exact for b in exact
    ]


def test_lsh_and_sketch_filters_accept_pairs_at_threshold_and_reject_dissimilar_pairs():
    config = SimilarityConfig()
    rng = np.random.default_rng(0)

    def apply_filters(n_shared: int) -> tuple[np.ndarray, np.ndarray]:
        unions = rng.integers(0, 2**63, (2000, 100)).astype(np.uint64)
        paired_sets = list(unions), list(unions[:, :n_shared])
        paired_signatures = [
            sketches.minhash_signatures(sets, 512) for sets in paired_sets
        ]
        left_keys, right_keys = (
            sketches.lsh_band_keys(sigs, 40, 6) for sigs in paired_signatures
        )
        distances = sketches.hamming_distances(
            *(sketches.odd_sketches(sigs, 1024) for sigs in paired_signatures)
        )
        return (left_keys == right_keys).any(
            axis=1
        ), distances <= config.max_sketch_distance

    assert np.all(apply_filters(80))
    assert not apply_filters(50)[1].any()
    assert apply_filters(20)[0].mean() < 0.01


def test_duplicate_groups_match_brute_force(spark):
    """Use many small blocks, with a third of the texts near the similarity threshold of one original."""
    original = prose(120, seed=5)
    numbered_words = [f"w{n}" for n in range(200)]
    variants = [
        replace_random_words(original, 1 + seed % 10, seed) for seed in range(70)
    ]
    sliding_windows = [
        " ".join(numbered_words[start : start + 101]) for start in range(0, 100, 10)
    ]
    at_threshold = ["a b c d e", "a b c d e f", "p q r s", "p q r s t"]
    exact_duplicates = [prose(60, seed=6)] * 60
    unrelated = map(prose, range(50), range(50))
    texts = [*variants, *sliding_windows, *at_threshold, *exact_duplicates, *unrelated]
    random.Random(0).shuffle(texts)
    docs = [*EDGE_CASE_DOCS, *enumerate(texts, 100)]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 13}):
        groups_df = find_near_duplicates(
            make_docs_df(spark, docs), SimilarityConfig(2), block_shingles=9_000
        )
        assert_rows_equal(groups_df, brute_force.near_duplicates(docs, width=2))


def test_find_duplicate_texts_job_matches_brute_force(spark, small_dir):
    docs = stored(small_dir, "documents", "doc_id", "text")
    expected = brute_force.near_duplicates(docs, width=2)
    assert not all(is_kept for *_, is_kept in expected)
    assert_rows_equal(jobs.find_duplicate_texts(spark, small_dir), expected)


def test_similarity_config_rejects_invalid_band_count():
    with pytest.raises(ValueError, match="bands"):
        SimilarityConfig(bands=100)


def test_connected_components_handles_path_and_star_graphs(spark):
    ids = random.Random(1).sample(range(40), 40)
    edges = [*zip(ids, ids[1:]), *((999, leaf) for leaf in range(100, 200))]
    edges_df = create_small_dataframe(
        spark, [*edges, *edges, (7, 7), (None, 3)], "x BIGINT, y BIGINT"
    )
    expected = [
        pair for pair in brute_force.components(edges).items() if pair[0] != pair[1]
    ]
    assert_rows_equal(connected_components(edges_df), expected)


def test_each_pair_with_an_active_row_is_compared_in_exactly_one_bounded_tile(spark):
    def generate_pairs(rows, bounds):
        ids = rows["id"].to_numpy()
        sides = rows["side"].to_numpy()
        for start, end in zip(bounds, bounds[1:]):
            a, b = start + np.array(np.triu_indices(end - start, 1))
            pair_batch = pa.record_batch(
                {"a": ids[a], "b": ids[b], "size": np.full(len(a), end - start)}
            )
            yield pair_batch.filter(sides[a] + sides[b] == 0)

    weights_df = create_small_dataframe(
        spark, [(0, 30, 70)], "group INT, active_weight INT, passive_weight INT"
    )
    tiles_df = assign_tiles(
        spark.range(100).selectExpr("id", "0 group"), weights_df, "id < 30", "id", 10
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        pairs = collect_rows(
            map_tiles(tiles_df, generate_pairs, "a BIGINT, b BIGINT, size BIGINT")
        )
    assert sorted(sorted(row[:2]) for row in pairs) == [
        [a, b] for a in range(30) for b in range(a + 1, 100)
    ]
    assert max(size for *_, size in pairs) < 35


@pytest.mark.parametrize(("n_ids", "is_broadcast"), [(10, True), (11, False)])
def test_ids_are_broadcast_only_within_size_limit(spark, n_ids, is_broadcast):
    spark_conf = {
        limits.BROADCAST_BYTES: 800,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, spark_conf):
        plan = get_final_plan(
            spark.range(50).join(materialize_ids(spark.range(n_ids)), "id", "left_semi")
        )
    assert ("BroadcastHashJoin" in plan) == is_broadcast
