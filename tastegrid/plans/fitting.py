"""Batch jobs that fit models by least squares, independent of rating order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.operators import biased, least_squares
from tastegrid.operators.factors import VECTOR_KEY
from tastegrid.operators.ratings import (
    current_ratings,
    latest_ratings,
    observed_ratings,
)
from tastegrid.operators.recommend import with_hits
from tastegrid.operators.shifts import find_taste_shifts
from tastegrid.scaling.aggregates import union_by_name
from tastegrid.schemas import PAIR_KEY
from tastegrid.sources.models import (
    RATINGS,
    extend_factors_table,
    load_biased_model,
    save_biased_model,
    stage_factors,
)
from tastegrid.sources.output import Output
from tastegrid.sources.tables import TableReader

_FITTED_FACTORS = extend_factors_table("n_ratings BIGINT")
_FITTED_COLUMNS = *VECTOR_KEY, "n_ratings", "features"


def fold_in_new_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit vectors for rated ids missing from the saved model, and commit the extended model."""
    tables = TableReader(spark, data_dir)
    saved_model = tables.saved_model()
    transaction = Output(spark, output_dir, "fold_in_new_ids").store("model").begin()
    stored_ratings = transaction.replace(RATINGS, latest_ratings(tables["rating_log"]))
    fitted_factors = least_squares.fold_in(
        saved_model, observed_ratings(stored_ratings)
    )
    extended_model = saved_model.with_factors(
        union_by_name(saved_model.factors, fitted_factors)
    )
    extended_model = stage_factors(transaction, extended_model, _FITTED_FACTORS)
    transaction.commit()
    return extended_model.factors.filter("n_ratings IS NOT NULL").selectExpr(
        *_FITTED_COLUMNS
    )


def alternating_refit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit all factors with ALS, and commit a version that online training can resume from."""
    tables = TableReader(spark, data_dir)
    saved_model = tables.saved_items()
    transaction = Output(spark, output_dir, "alternating_refit").store("model").begin()
    stored_ratings = transaction.replace(RATINGS, latest_ratings(tables["rating_log"]))
    fitted_factors = least_squares.alternating_refit(
        saved_model.items, observed_ratings(stored_ratings)
    )
    refitted_model = stage_factors(
        transaction, saved_model.with_factors(fitted_factors), _FITTED_FACTORS
    )
    transaction.commit()
    return refitted_model.factors.selectExpr(*_FITTED_COLUMNS)


def fit_bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline of the global mean plus user and item biases."""
    return biased.fit_biases(TableReader(spark, data_dir).observed_ratings())


def fit_and_predict_heldout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a model with bias terms, then reload it and score the evaluation pairs."""
    tables = TableReader(spark, data_dir)
    store = Output(spark, output_dir, "fit_and_predict_heldout").store("model")
    save_biased_model(store, biased.fit_biased_model(tables.observed_ratings()))
    pairs = (
        tables["eval_ratings"]
        .filter("user_id >= 0 AND item_id >= 0")
        .selectExpr(*PAIR_KEY)
    )
    return load_biased_model(store.current()).predict(pairs.distinct())


def cross_validate_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write out-of-fold predictions for all stored ratings, along with the RMSE of each fold."""
    output = Output(spark, output_dir, "cross_validate_model")
    predictions = biased.cross_validate(TableReader(spark, data_dir).observed_ratings())
    predictions = output.publish("predictions", predictions)
    fold_errors = predictions.groupBy("fold").agg(
        F.expr("count(*) AS n_scored"),
        F.expr("sqrt(avg(pow(rating - prediction, 2))) AS rmse"),
    )
    output.publish("fold_errors", fold_errors)
    return predictions


def learn_item_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 items each user is likely to rate highly, and flag held-out hits."""
    tables = TableReader(spark, data_dir)
    return with_hits(
        biased.recommend_likely_favorites(tables.observed_ratings()),
        tables["eval_ratings"],
    )


def detect_taste_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the time and magnitude of each user's preference drift to identify stale ratings."""
    tables = TableReader(spark, data_dir)
    return find_taste_shifts(
        current_ratings(tables["drift_log"]), tables.saved_items().items
    )
