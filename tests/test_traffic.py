"""Tests for the shuffle and write volume of jobs that process a large model's vectors."""

import numpy as np
import pytest

from tastegrid import schemas
from tastegrid.operators.allocation import allocate_items
from tastegrid.operators.sgd import sgd_epoch
from tastegrid.scaling import limits
from tastegrid.scaling.scratch import create_small_dataframe
from tastegrid.sources.models import FACTORS, save_model, stage_changed_factors
from tastegrid.sources.store import Store
from tests.support import brute_force
from tests.support.compare import assert_rows_equal
from tests.support.spark import (
    create_model,
    collect_rows,
    session_settings,
    measure_shuffle_bytes,
)

N_USERS = 2000
MODEL_BYTES = N_USERS * 800


@pytest.fixture
def vectors():
    rng = np.random.default_rng(0)
    keys = [("u", key) for key in range(N_USERS)] + [("v", key) for key in range(40)]
    return {key: rng.random(100) / 5 for key in keys}


def test_sharded_sgd_does_not_shuffle_user_vectors_per_stratum(spark, vectors):
    model = create_model(spark, vectors, num_blocks=4, shard_ratings=1000)
    rows = [(user, item, 3.0) for user in range(N_USERS) for item in (1, 11, 21, 31)]
    ratings_df = create_small_dataframe(spark, rows, schemas.EVAL_RATINGS_SCHEMA)
    assert (
        measure_shuffle_bytes(spark, lambda: collect_rows(sgd_epoch(ratings_df, model)))
        < 3 * MODEL_BYTES
    )


def test_later_allocation_rounds_shuffle_only_rejected_users(spark, vectors):
    """Item 0 is over capacity by one user, so its lowest-scoring user is assigned item 1."""
    user_vectors = {key: vector for key, vector in vectors.items() if key[0] == "u"}
    for (_, user_id), vector in user_vectors.items():
        vector[:2] = (9 - user_id / N_USERS, 1) if user_id <= N_USERS // 2 else (1, 2)
    model = create_model(
        spark, user_vectors | {("v", key): np.eye(100)[key] for key in (0, 1)}
    )
    ratings_df = create_small_dataframe(spark, [], schemas.EVAL_RATINGS_SCHEMA)
    allocations = []
    large_input_conf = {
        limits.SKEW_SAFE_BYTES: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, large_input_conf):
        shuffle_bytes = measure_shuffle_bytes(
            spark,
            lambda: allocations.extend(
                collect_rows(allocate_items(model, ratings_df, headroom=1))
            ),
        )
    assert sorted(row[:2] for row in allocations) == [
        (u, 2 * u // N_USERS) for u in range(N_USERS)
    ]
    assert shuffle_bytes < 1.7 * MODEL_BYTES


def test_small_update_does_not_shuffle_stored_vectors(spark, tmp_path, vectors):
    store = Store(spark, str(tmp_path))
    save_model(store, create_model(spark, vectors))
    updates = {key: np.ones(100) for key in [("u", 3), ("u", N_USERS), ("v", 3)]}
    draft = store.begin()
    changed_model = create_model(spark, updates)
    with session_settings(spark, {limits.SMALL_INPUT_BYTES: 0}):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: stage_changed_factors(draft, changed_model)
        )
    assert_rows_equal(
        draft.commit().read(FACTORS), brute_force.to_vector_rows(vectors | updates)
    )
    assert shuffle_bytes < MODEL_BYTES / 10
