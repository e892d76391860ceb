import math
import re

import numpy as np
import pytest

from tastegrid import schemas
from tastegrid.functions.ratings import clamp, round_to_star
from tastegrid.functions.vectors import (
    dot,
    is_valid_vector,
    seeded_random_vector,
    l2_normalize,
)
from tastegrid.operators.evaluation import pairwise_ranking_accuracy, rmse
from tastegrid.operators.scoring import predict
from tastegrid.plans.catalog import JOBS
from tastegrid.scaling.scratch import create_small_dataframe
from tests.support.compare import assert_rows_equal
from tests.support.spark import create_model, collect_rows, session_settings

NAN, INF = math.nan, math.inf
PAIRS_SCHEMA = "user_id BIGINT, item_id BIGINT"

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_METHOD_LIMIT = 8000


def apply(spark, column_expr, data_type, values):
    df = create_small_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in collect_rows(df.select(column_expr))]


def test_only_complete_finite_vectors_are_valid(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 3,
        *([1.0, x] for x in (None, NAN, INF, -INF)),
        [None] * 2,
    ]
    assert apply(spark, is_valid_vector("x", 2), "ARRAY<DOUBLE>", invalid_vectors) == [
        False
    ] * len(invalid_vectors)
    assert apply(spark, is_valid_vector("x", 2), "ARRAY<DOUBLE>", [[0.0, -1e308]]) == [
        True
    ]


@pytest.mark.parametrize("rank", [1, 20, 21, 100])
def test_dot_product(spark, rank):
    vector = np.random.default_rng(rank).normal(size=rank)
    products = apply(
        spark, dot("x", "x", rank), "ARRAY<DOUBLE>", [vector.tolist(), None]
    )
    assert products == [pytest.approx(vector @ vector), None]


def test_l2_normalize_is_scale_invariant(spark):
    scaled_vectors = [[3 * scale, -4 * scale] for scale in (1e-200, 1.0, 1e200)]
    assert (
        apply(spark, l2_normalize("x"), "ARRAY<DOUBLE>", scaled_vectors)
        == [pytest.approx([0.6, -0.8])] * 3
    )


def test_initial_vector_of_first_user_is_deterministic(spark):
    initial_vectors = apply(
        spark, seeded_random_vector("'u'", "x", 2, 42), "BIGINT", [0]
    )
    assert initial_vectors == [[0.4567353934980929, 0.18184740841388702]]


def test_clamp_preserves_null_and_nan(spark):
    *clamped, nan_result = apply(
        spark, clamp("x"), "DOUBLE", [0.2, 3.3, 7.0, None, NAN]
    )
    assert clamped == [1.0, 3.3, 5.0, None]
    assert math.isnan(nan_result)


def test_round_to_star_rounds_half_up(spark):
    assert apply(
        spark, round_to_star("x"), "DOUBLE", [-3.0, 1.49, 2.5, 3.5, 1e300]
    ) == [1, 1, 3, 4, 5]


def test_predict_returns_one_row_per_request(spark):
    model = create_model(spark, {("u", 0): [0.5, 0.25], ("v", 0): [1.0, 0.5]})
    requests_df = create_small_dataframe(
        spark, [(0, 0)] * 21 + [(0, 9), (None, 0)], PAIRS_SCHEMA
    )
    assert_rows_equal(
        predict(requests_df, model),
        [(0, 0, 0.625)] * 21 + [(0, 9, None), (None, 0, None)],
    )


def test_unknown_cold_start_policy_is_rejected(spark):
    with pytest.raises(ValueError, match="cold_start"):
        predict(
            create_small_dataframe(spark, [], PAIRS_SCHEMA),
            create_model(spark, {("u", 0): [1]}),
            "drop",
        )


def test_static_model_scores_streaming_dataframe(spark, tmp_path):
    create_small_dataframe(spark, [(0, 0), (1, 0)], PAIRS_SCHEMA).write.parquet(
        str(tmp_path / "in")
    )
    requests_df = spark.readStream.schema(PAIRS_SCHEMA).parquet(str(tmp_path / "in"))
    predictions_df = predict(
        requests_df, create_model(spark, {("u", 0): [2], ("v", 0): [3]})
    )
    writer = predictions_df.writeStream.option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    writer.trigger(availableNow=True).start(str(tmp_path / "out")).awaitTermination()
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")), [(0, 0, 6.0), (1, 0, None)]
    )


def test_rmse_matches_manual_calculation(spark):
    model = create_model(
        spark, {("u", 0): [1], ("v", 0): [3.5], ("v", 1): [3], ("v", 2): [4]}
    )
    rows = [
        (0, 0, 4.0),
        (0, 1, 3.0),
        (0, 2, 5.0),
        (0, 2, NAN),
        (0, 3, 1.0),
        (None, 0, None),
    ]
    assert_rows_equal(
        rmse(create_small_dataframe(spark, rows, schemas.EVAL_RATINGS_SCHEMA), model),
        [(6, 3, 0.6454972244)],
    )


def test_pairwise_ranking_accuracy_with_many_distinct_ratings(spark):
    rng = np.random.default_rng(0)
    scores = rng.integers(0, 30, 300)
    ratings = rng.integers(0, 200, 300) / 7
    model = create_model(
        spark, {("u", 0): [1], **{("v", i): [s] for i, s in enumerate(scores)}}
    )
    ratings_df = create_small_dataframe(
        spark, [(0, *pair) for pair in enumerate(ratings)], schemas.EVAL_RATINGS_SCHEMA
    )
    signs = np.sign(np.subtract.outer(scores, scores))[
        np.greater.outer(ratings, ratings)
    ]
    counts = [int((signs == sign).sum()) for sign in (1, -1, 0)]
    assert_rows_equal(
        pairwise_ranking_accuracy(ratings_df, model),
        [(0, *counts, float(signs.mean() + 1) / 2)],
    )


@pytest.mark.parametrize(
    "job",
    [
        "model_rmse",
        "residuals",
        "training_loss",
        "predict_clamped",
        "predict_with_fallback",
        "prediction_calibration",
        "baseline_comparison",
        "rank_requested_items",
    ],
)
def test_scoring_codegen_stays_below_jit_method_limit(spark, small_dir, capsys, job):
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        JOBS[job](spark, small_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JIT_METHOD_LIMIT
