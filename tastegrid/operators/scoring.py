"""Predict ratings for rows of `user_id, item_id`. Other columns pass through unchanged."""

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.functions.ratings import clamp
from tastegrid.functions.vectors import dot
from tastegrid.model import Model
from tastegrid.operators.factors import init_factors
from tastegrid.operators.ratings import compute_mean_ratings
from tastegrid.scaling.aggregates import union_by_name
from tastegrid.scaling.joins import lookup_join, lookup_join_two
from tastegrid.scaling.ordering import add_group_row_number
from tastegrid.schemas import PAIR_KEY
from tastegrid.settings import MAX_RATING, MIN_RATING

ColdStart = Literal["null", "init"]


def join_factors(df: DataFrame, model: Model, how: str = "left") -> DataFrame:
    """Add `user_features`, `item_features` and any other factor columns, prefixed the same way."""
    lookups = {
        "user_id": _prefix_columns(model.users, "user"),
        "item_id": _prefix_columns(model.items, "item"),
    }
    return lookup_join_two(df, lookups, how, row_bytes=8 * model.settings.rank)


def _prefix_columns(vectors: DataFrame, prefix: str) -> DataFrame:
    return vectors.toDF(*(f"{prefix}_{name}" for name in vectors.columns))


def _score_pairs(df: DataFrame, model: Model, how: str) -> DataFrame:
    feature_cols = "user_features", "item_features"
    prediction = dot(*feature_cols, model.settings.rank)
    return (
        join_factors(df, model, how)
        .withColumn("prediction", prediction)
        .drop(*feature_cols)
    )


def predict(df: DataFrame, model: Model, cold_start: ColdStart = "null") -> DataFrame:
    """Add `prediction`, the dot product of the user and item vectors, to every row.

    Args:
        df: The pairs to score. May be a streaming DataFrame with the default `cold_start`.
        cold_start: How to handle ids missing from the model. "null" predicts null. "init" uses
            the id's initial vector and adds `user_is_new` and `item_is_new`; only rows with a
            null or negative id then get a null prediction.
    """
    if cold_start == "init":
        known_factors = model.factors.filter("id >= 0").selectExpr(
            "*", "false AS is_new"
        )
        new_factors = init_factors(df, model).selectExpr("*", "true AS is_new")
        model = model.with_factors(union_by_name(known_factors, new_factors))
    elif cold_start != "null":
        raise ValueError(f"cold_start must be 'null' or 'init', not {cold_start!r}")
    return _score_pairs(df, model, "left")


def predict_known(df: DataFrame, model: Model) -> DataFrame:
    """Like `predict`, but return only the rows whose user and item both have a vector."""
    return _score_pairs(df, model, "inner")


def predict_clamped(
    df: DataFrame, model: Model, low: float = MIN_RATING, high: float = MAX_RATING
) -> DataFrame:
    """Predict and clamp to a range. `clamped` is 'low', 'high', 'none', or null if unscored."""
    clamp_status = F.expr(
        f"CASE WHEN prediction < {float(low)}D THEN 'low' WHEN prediction > {float(high)}D"
        " THEN 'high' WHEN prediction IS NOT NULL THEN 'none' END"
    )
    clamped_value = clamp("prediction", low, high)
    return predict(df, model).withColumns(
        {"prediction": clamped_value, "clamped": clamp_status}
    )


def with_mean_ratings(df: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add `item_mean`, `user_mean` and `global_mean`, each null if it has no ratings to average."""
    df = lookup_join(
        df, compute_mean_ratings(ratings, "item_id", "item_mean"), "item_id"
    )
    df = lookup_join(
        df, compute_mean_ratings(ratings, "user_id", "user_mean"), "user_id"
    )
    return df.withColumn("global_mean", ratings.selectExpr("avg(rating)").scalar())


def predict_with_fallback(df: DataFrame, model: Model, ratings: DataFrame) -> DataFrame:
    """Predict, falling back to the item, user, then global mean. `basis` records the source."""
    basis_sql = """CASE
        WHEN prediction IS NOT NULL THEN 'model'
        WHEN item_mean IS NOT NULL THEN 'item_mean'
        WHEN user_mean IS NOT NULL THEN 'user_mean'
        ELSE 'global_mean' END"""
    mean_cols = "item_mean", "user_mean", "global_mean"
    output_cols = {
        "basis": F.expr(basis_sql),
        "prediction": F.coalesce("prediction", *mean_cols),
    }
    return (
        predict(with_mean_ratings(df, ratings), model)
        .withColumns(output_cols)
        .drop(*mean_cols)
    )


def rank_requests(requests: DataFrame, model: Model) -> DataFrame:
    """Rank the distinct items requested per batch and user by descending score, nulls last."""
    grouped = requests.dropna(subset=PAIR_KEY).groupBy("batch_no", *PAIR_KEY)
    scored = predict(grouped.agg(F.expr("count(*) AS n_requests")), model)
    sort_order = [F.desc_nulls_last("prediction"), "item_id"]
    return add_group_row_number(scored, ["batch_no", "user_id"], sort_order).selectExpr(
        "batch_no",
        *PAIR_KEY,
        "n_requests",
        "prediction AS score",
        "int(place) AS place",
    )


def compute_request_coverage(requests: DataFrame, model: Model) -> DataFrame:
    """Count each batch's requests by whether the model can score them and, if not, why."""
    status_sql = """CASE
        WHEN (user_id >= 0 AND item_id >= 0) IS NOT TRUE THEN 'invalid'
        WHEN user_known AND item_known THEN 'known'
        WHEN user_known THEN 'cold_item'
        WHEN item_known THEN 'cold_user'
        ELSE 'cold_both' END AS status"""
    known_ids = model.with_factors(
        model.factors.selectExpr("side", "id", "true AS known")
    )
    labelled = join_factors(
        requests.selectExpr("batch_no", *PAIR_KEY), known_ids
    ).selectExpr("*", status_sql)
    counts = labelled.groupBy("batch_no", "status").agg(
        F.expr("count(*) AS n_queries"),
        F.expr("count(DISTINCT user_id) AS n_users"),
        F.expr("count(DISTINCT item_id) AS n_items"),
    )
    batch_total = F.sum("n_queries").over(Window.partitionBy("batch_no"))
    return counts.withColumn("share", F.col("n_queries") / batch_total)
