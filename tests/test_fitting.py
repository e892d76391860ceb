import numpy as np
import pytest

from tastegrid import schemas
from tastegrid.operators.biased import BiasedSettings, cross_validate
from tastegrid.operators.co_rating import co_rated_items
from tastegrid.operators.compression import compress
from tastegrid.operators.explain import explain_requests
from tastegrid.operators.least_squares import RidgePenalty
from tastegrid.plans.catalog import get_job_sql
from tastegrid.scaling.scratch import create_small_dataframe
from tastegrid.sources.tables import TableReader
from tests.support import brute_force
from tests.support.compare import assert_matches_sql
from tests.support.jobs import load
from tests.support.spark import collect_rows


def test_ridge_penalty_is_required():
    with pytest.raises(ValueError, match="penalty"):
        RidgePenalty()


def test_cross_validation_does_not_leak_held_out_ratings(spark, awkward_dir):
    def predict_fold_zero(transform):
        rows = brute_force.to_triples(load(awkward_dir).observed())
        rows = [(u, i, transform(r) if (u + i) % 3 == 0 else r) for u, i, r in rows]
        ratings_df = create_small_dataframe(spark, rows, schemas.EVAL_RATINGS_SCHEMA)
        predictions_df = cross_validate(ratings_df, settings=BiasedSettings(sweeps=1))
        return sorted(collect_rows(predictions_df.filter("fold = 0").drop("rating")))

    assert predict_fold_zero(lambda r: r) == predict_fold_zero(lambda r: 6 - r)


def test_item_with_constant_co_ratings_has_no_neighbors(spark):
    rows = [
        row for user in range(9) for row in [(user, 1, 3.7), (user, 2, 1.1 + user / 3)]
    ]
    assert co_rated_items(
        create_small_dataframe(spark, rows, schemas.EVAL_RATINGS_SCHEMA)
    ).isEmpty()


def test_explanations_are_independent_of_bundle_size(spark, awkward_dir):
    tables = TableReader(spark, awkward_dir)
    explanations_df = explain_requests(
        tables["query_log"],
        tables.saved_items(),
        tables.observed_ratings(),
        bundle_size=2,
    )
    explanations_df = explanations_df.select(
        "query_id", "because_item_id", "similarity"
    )
    assert_matches_sql(explanations_df, get_job_sql("explain_predictions"), awkward_dir)
