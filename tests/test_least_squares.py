"""Tests for fitting popular items from partial sums aggregated within user partitions."""

import numpy as np

from tastegrid import schemas
from tastegrid.operators import least_squares
from tastegrid.operators.biased import BiasedSettings, fit_biased_model
from tastegrid.operators.least_squares import alternating_refit
from tastegrid.scaling import limits
from tastegrid.scaling.scratch import create_small_dataframe
from tests.support.compare import assert_rows_equal
from tests.support.spark import (
    create_model,
    collect_rows,
    session_settings,
    measure_shuffle_bytes,
)


def create_ratings_df(spark, matrix):
    rows = [(*pair, float(rating)) for pair, rating in np.ndenumerate(matrix) if rating]
    return create_small_dataframe(spark, rows, schemas.EVAL_RATINGS_SCHEMA)


def solve_ridge_with_numpy(matrix, fixed_factors):
    systems = ((fixed_factors[row > 0], row[row > 0]) for row in matrix)
    eye = np.eye(fixed_factors.shape[1])
    return np.array(
        [np.linalg.solve(w.T @ w + 0.1 * len(y) * eye, w.T @ y) for w, y in systems]
    )


def check_als_sweep(spark, matrix, rank, cell_rows) -> int:
    """Check one ALS sweep over a rating matrix against NumPy and return the bytes shuffled."""
    initial_factors = np.random.default_rng(1).random((matrix.shape[1], rank))
    items_df = create_model(
        spark, {("v", key): v for key, v in enumerate(initial_factors)}
    ).items
    rows = []
    ratings_df = create_ratings_df(spark, matrix)
    with session_settings(spark, {limits.CELL_ROWS: cell_rows}):
        shuffle_bytes = measure_shuffle_bytes(
            spark,
            lambda: rows.extend(
                collect_rows(alternating_refit(items_df, ratings_df, sweeps=1))
            ),
        )
    user_factors = solve_ridge_with_numpy(matrix, initial_factors)
    _, _, counts, features = zip(*sorted(rows))
    assert list(counts) == [*(matrix > 0).sum(axis=1), *(matrix > 0).sum(axis=0)]
    assert np.allclose(
        features,
        [*user_factors, *solve_ridge_with_numpy(matrix.T, user_factors)],
        rtol=0,
        atol=1e-9,
    )
    return shuffle_bytes


def test_sweep_does_not_replicate_user_factors_to_item_cells(spark):
    matrix = np.random.default_rng(0).integers(1, 6, (4000, 20))
    assert (
        check_als_sweep(spark, matrix, rank=50, cell_rows=4000)
        < 6 * len(matrix) * 50 * 8
    )


def test_user_split_across_cells_contributes_to_all_rated_items(spark):
    matrix = np.random.default_rng(0).integers(1, 6, (300, 60))
    matrix[1:, 5:] = 0
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        check_als_sweep(spark, matrix, rank=3, cell_rows=80)


def test_partial_sums_produce_same_biased_model_with_less_shuffle(spark, monkeypatch):
    ratings_df = create_ratings_df(
        spark, np.random.default_rng(0).integers(1, 6, (2000, 20))
    )
    models = []

    def fit():
        models.append(fit_biased_model(ratings_df, BiasedSettings(sweeps=2)))

    with session_settings(spark, {limits.CELL_ROWS: 4000}):
        partial_sum_bytes = measure_shuffle_bytes(spark, fit)
        monkeypatch.setattr(least_squares, "_across", lambda *_: None)
        replication_bytes = measure_shuffle_bytes(spark, fit)
    assert_rows_equal(models[0].factors, collect_rows(models[1].factors))
    assert partial_sum_bytes < 0.6 * replication_bytes


def test_additional_sweep_shuffles_few_bytes_per_rating(spark):
    matrix = np.random.default_rng(0).integers(1, 6, (500, 200))
    ratings_df = create_ratings_df(spark, matrix)

    def measure_fit_shuffle(sweeps: int) -> int:
        settings = BiasedSettings(sweeps=sweeps)
        return measure_shuffle_bytes(
            spark, lambda: fit_biased_model(ratings_df, settings)
        )

    assert measure_fit_shuffle(2) - measure_fit_shuffle(1) < 8 * matrix.size
