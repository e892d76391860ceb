import math
from collections import defaultdict

import numpy as np
import pytest

from tastegrid import Settings
from tastegrid.operators.ratings import (
    current_ratings,
    invalid_ratings,
    latest_ratings,
    observed_ratings,
    build_rating_history,
    ratings_as_of,
    upsert_ratings,
)
from tastegrid.operators.tiles import assign_strata, assign_tiles, compute_block_load
from tastegrid.scaling.scratch import create_small_dataframe
from tastegrid.sources.tables import TableReader
from tests.support.brute_force import to_triples
from tests.support.compare import assert_rows_equal
from tests.support.jobs import load
from tests.support.spark import (
    get_final_plan,
    create_rating_log,
    collect_rows,
    session_settings,
    measure_shuffle_bytes,
)


def test_observed_ratings_excludes_near_zero_and_non_finite_values(spark):
    values = [0.0, 0.5, -0.5, math.nan, math.inf, 1.0, -2.0]
    ratings_df = create_small_dataframe(
        spark, [(value,) for value in values], "rating DOUBLE"
    )
    assert_rows_equal(observed_ratings(ratings_df), [(1.0,), (-2.0,)])
    assert_rows_equal(
        observed_ratings(ratings_df, min_abs=0.5), [(0.5,), (-0.5,), (1.0,), (-2.0,)]
    )


def test_latest_ratings_orders_by_batch_then_seq_then_rating(spark):
    by_batch = (0, 0, 1, 1, 2.0), (0, 0, 0, 9, 5.0)
    by_seq = (0, 1, 0, 2, 1.0), (0, 1, 0, 1, 5.0)
    by_rating = (0, 2, 0, 1, math.nan), (0, 2, 0, 1, math.inf)
    log_df = create_rating_log(spark, *by_batch, *by_seq, *by_rating)
    assert_rows_equal(latest_ratings(log_df), [by_batch[0], by_seq[0], by_rating[0]])


def test_retraction_is_stored_and_does_not_restore_older_rating(spark):
    log_df = create_rating_log(spark, (0, 0, 0, 0, 5.0), (0, 0, 1, 1, 0.0))
    assert_rows_equal(latest_ratings(log_df), [(0, 0, 1, 1, 0.0)])
    assert current_ratings(log_df).isEmpty()


def test_upsert_is_idempotent(spark, awkward_dir):
    log_df = TableReader(spark, awkward_dir)["rating_log"]
    upserted_df = upsert_ratings(
        latest_ratings(log_df.filter("batch_no < 6")), log_df.filter("batch_no = 6")
    )
    assert_rows_equal(
        upsert_ratings(upserted_df, log_df.filter("batch_no = 6")),
        collect_rows(latest_ratings(log_df)),
    )


def test_invalid_rows_include_rejection_reason(spark):
    log_df = create_rating_log(
        spark, (None, 0, 0, 0, 1.0), (0, -1, 0, 1, 1.0), (0, 0, 0, 2, None), (0,) * 5
    )
    reasons = [(0, "null_id"), (1, "negative_id"), (2, "null_rating")]
    assert_rows_equal(invalid_ratings(log_df).select("seq", "reason"), reasons)


def test_history_reconstructs_ratings_as_of_each_batch(spark, awkward_dir):
    history_df = build_rating_history(TableReader(spark, awkward_dir)["rating_log"])
    for batch_no in (0, 1, 3, 6):
        expected = to_triples(load(awkward_dir).observed(last=batch_no))
        assert_rows_equal(ratings_as_of(history_df, batch_no), expected)


def test_assigns_expected_tiles_and_strata(spark):
    pairs_df = create_small_dataframe(
        spark, [(11, 34), (34, 21)], "user_id BIGINT, item_id BIGINT"
    )
    assigned_df = assign_strata(assign_tiles(pairs_df), Settings(num_blocks=4))
    assert_rows_equal(
        assigned_df, [(11, 34, 1, 3, 1, 4, 1, 2), (34, 21, 3, 2, 4, 1, 3, 3)]
    )


def test_log_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    long_metadata_conf = {"spark.sql.maxMetadataStringLength": 1000}
    with session_settings(spark, long_metadata_conf):
        plan = get_final_plan(TableReader(spark, small_dir).observed_ratings())
    assert "GreaterThanOrEqual(user_id,0)" in plan
    assert "partial_max" in plan
    assert "rated_at" not in plan


@pytest.mark.parametrize(
    "wrong",
    [{"rank": 0}, {"step_size": math.nan}, {"reg_user": -1.0}, {"shard_ratings": 0}],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Settings(**wrong)


def test_block_load_avoids_shuffling_a_row_per_vector_and_stratum(spark):
    pairs = {
        *map(
            tuple,
            np.random.default_rng(0).integers(0, [300, 1500], (60_000, 2)).tolist(),
        )
    }
    block_counts = range(70, 128, 8)
    expected = []
    actual = []
    for n in block_counts:
        strata = defaultdict(lambda: defaultdict(list))
        for user, item in pairs:
            strata[(item // 10 - user // 10) % n][user // 10 % n].append((user, item))
        for stratum, blocks in strata.items():
            sizes = [len(block) for block in blocks.values()]
            vector_counts = [
                sum(len(set(ids)) for ids in zip(*block)) for block in blocks.values()
            ]
            expected.append(
                (n, stratum, sum(sizes), len(sizes), max(sizes), max(vector_counts))
            )
    loads_df = compute_block_load(
        create_small_dataframe(spark, pairs, "user_id BIGINT, item_id BIGINT"),
        block_counts,
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: actual.extend(collect_rows(loads_df))
    )
    assert sorted(actual) == sorted(expected)
    assert shuffle_bytes < 12 * len(block_counts) * len(pairs)
