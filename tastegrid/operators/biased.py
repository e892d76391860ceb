"""Matrix factorization models that add a global mean and user and item biases to the dot product."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.ratings import clamp
from tastegrid.functions.vectors import norm, seeded_random_vector
from tastegrid.model import Model, union_sides
from tastegrid.operators.least_squares import (
    CrossLayout,
    Layout,
    RidgePenalty,
    run_als,
    solve,
)
from tastegrid.operators.recommend import top_items
from tastegrid.operators.scoring import predict
from tastegrid.scaling.aggregates import union_by_name
from tastegrid.scaling.joins import lookup_join
from tastegrid.scaling.scratch import materialize, materialize_if_large
from tastegrid.scaling.threads import run_concurrently
from tastegrid.schemas import PAIR_KEY
from tastegrid.settings import LIKED_RATING, MAX_RATING, MIN_RATING, Settings

_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class BiasedSettings:
    """Settings for alternating least squares (ALS) with biases.

    Attributes:
        penalty: L2 regularization weight for each id's bias and vector. It is not scaled by the
            id's rating count, so ids with few ratings stay close to the average.
    """

    rank: int = 8
    penalty: float = 4.5
    sweeps: int = 5
    seed: int = 42


DEFAULT_BIASED_SETTINGS = BiasedSettings()


@dataclass(frozen=True)
class BiasedModel:
    """Predicts `global_mean + user bias + item bias + dot product`.

    Attributes:
        factors: `side, id, features, bias`.
    """

    factors: DataFrame
    global_mean: float
    settings: BiasedSettings

    @property
    def vectors(self) -> Model:
        """The underlying dot-product model, with the biases as an extra column."""
        return Model(
            self.factors, Settings(rank=self.settings.rank, seed=self.settings.seed)
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` clamped to the rating scale. Unknown ids are treated as average."""
        terms = " + ".join(
            f"coalesce({term}, 0)" for term in ("prediction", "user_bias", "item_bias")
        )
        prediction_expr = f"{self.global_mean}D + {terms} AS prediction"
        predictions = predict(df, self.vectors).selectExpr(*df.columns, prediction_expr)
        return predictions.withColumn("prediction", clamp("prediction"))


def fit_biases(ratings: DataFrame, sweeps: int = 10, damping: float = 5.0) -> DataFrame:
    """Fit a bias-only baseline, updating item biases and then user biases for `sweeps` iterations.

    Returns:
        `side, id, n_ratings, bias, global_mean`. Each bias is the sum of the id's n residuals
        (rating minus the global mean and the other side's bias), divided by `n + damping`.
    """
    if sweeps < 1:
        raise ValueError(f"sweeps must be positive, not {sweeps}")
    ratings = materialize(ratings.selectExpr(*PAIR_KEY, "rating"))
    mean = _mean_rating(ratings)

    def update_biases(key: str, fixed_biases: DataFrame, join_key: str) -> DataFrame:
        joined = lookup_join(
            ratings, fixed_biases.selectExpr(f"id AS {join_key}", "bias"), join_key
        )
        residual_sum = f"sum(rating - {mean}D - coalesce(bias, 0))"
        biases = joined.groupBy(F.expr(f"{key} AS id")).agg(
            F.expr("count(*) AS n_ratings"),
            F.expr(f"{residual_sum} / (count(*) + {float(damping)}D) AS bias"),
        )
        return materialize_if_large(biases)

    users = ratings.limit(0).selectExpr("user_id AS id", "0D AS bias")
    for _ in range(sweeps):
        items = materialize(update_biases("item_id", users, "user_id"))
        users = update_biases("user_id", items, "item_id")
    return union_sides(users, items).selectExpr("*", f"{mean}D AS global_mean")


def _mean_rating(ratings: DataFrame) -> float:
    mean = ratings.selectExpr("avg(rating)").first()[0]
    return (MIN_RATING + MAX_RATING) / 2 if mean is None else mean


def fit_biased_model(
    ratings: DataFrame, settings: BiasedSettings = DEFAULT_BIASED_SETTINGS
) -> BiasedModel:
    """Jointly fit biases and factors. Out-of-range ratings are clamped to the rating scale."""
    ratings = materialize(ratings.select(*PAIR_KEY, clamp("rating").alias("rating")))
    mean = _mean_rating(ratings)
    penalty = RidgePenalty(fixed=settings.penalty)

    def update_factors(
        layout: Layout | CrossLayout, fixed_factors: DataFrame
    ) -> DataFrame:
        # Fit the bias as an intercept by prepending a constant feature of 1.
        design_exprs = (
            "id",
            "concat(array(1D), features) AS features",
            f"{mean}D + bias AS offset",
        )
        fitted = solve(layout, fixed_factors.selectExpr(*design_exprs), penalty)
        return fitted.selectExpr(
            "id",
            f"slice(features, 2, {settings.rank}) AS features",
            "features[0] AS bias",
        )

    initial_vector = seeded_random_vector(
        "'v'", "item_id", settings.rank, settings.seed
    )
    items = (
        ratings.select("item_id")
        .distinct()
        .withColumn("start", initial_vector)
        .selectExpr(
            "item_id AS id", "transform(start, x -> x - 0.5) AS features", "0D AS bias"
        )
    )
    factors = materialize(run_als(ratings, items, update_factors, settings.sweeps))
    return BiasedModel(factors, mean, settings)


def cross_validate(
    ratings: DataFrame,
    n_folds: int = 3,
    settings: BiasedSettings = DEFAULT_BIASED_SETTINGS,
) -> DataFrame:
    """Return out-of-fold predictions. A rating's fold is `(user_id + item_id) % n_folds`."""
    fold_expr = f"int((user_id % {n_folds} + item_id % {n_folds}) % {n_folds}) AS fold"
    ratings_with_fold = materialize(ratings.selectExpr(*PAIR_KEY, fold_expr, "rating"))

    def predict_fold(fold: int) -> DataFrame:
        model = fit_biased_model(ratings_with_fold.filter(f"fold != {fold}"), settings)
        return model.predict(ratings_with_fold.filter(f"fold = {fold}"))

    fold_jobs = (partial(predict_fold, fold) for fold in range(n_folds))
    return union_by_name(*run_concurrently(ratings.sparkSession, *fold_jobs))


def recommend_likely_favorites(
    ratings: DataFrame, k: int = 10, settings: BiasedSettings = DEFAULT_BIASED_SETTINGS
) -> DataFrame:
    """Recommend the top `k` items that each user is likely to both choose and like.

    Ranking by predicted rating favors obscure items that few users would choose. Instead, the score
    is the log of the item's like count plus this user's predicted preference for it relative to
    the average user.
    """
    ratings = materialize(ratings.selectExpr(*PAIR_KEY, "rating"))
    factor_model = fit_biased_model(ratings, settings).vectors
    popularity = ratings.groupBy(F.expr("item_id AS id")).agg(
        F.expr(f"log1p(count_if(rating >= {LIKED_RATING})) AS fame")
    )
    factors = union_sides(
        factor_model.users.selectExpr("id", "concat(array(1D), features) AS features"),
        factor_model.items.join(popularity, "id").selectExpr(
            "id", "concat(array(fame), features) AS features"
        ),
    )
    return top_items_by_popularity(
        Model(factors, Settings(rank=settings.rank + 1)), ratings, k
    )


def top_items_by_popularity(
    model: Model, rated_pairs: DataFrame, k: int = 10, n_popular: int = 2048
) -> DataFrame:
    """Compute the exact `top_items`, using item popularity to prune the search.

    The first feature must be 1 for users and the popularity score for items. All users are scored
    against the `n_popular` most popular items. Any other item's score is bounded by its popularity
    plus the product of the norms of the remaining user and item features. Only users whose top `k`
    scores do not all exceed that upper bound are scored against the full catalog.
    """
    latent_norm = norm(f"slice(features, 2, {model.settings.rank - 1})")
    items = model.items.selectExpr("id", "features")
    if items.count() <= n_popular:
        return top_items(model, rated_pairs, k)
    items = materialize(items)
    users = model.users.selectExpr("id", "features")
    popular_items = materialize(
        items.orderBy(F.expr("features[0]").desc(), "id").limit(n_popular)
    )
    tail_items = items.join(popular_items, "id", "left_anti")
    max_popularity, max_latent_norm = tail_items.agg(
        F.expr("max(features[0])"), F.max(latent_norm)
    ).first()

    popular_top_k = materialize(
        top_items(model.with_factors(union_sides(users, popular_items)), rated_pairs, k)
    )
    upper_bound = latent_norm * max_latent_norm + max_popularity + _ROUNDING_MARGIN
    user_bounds = users.select(
        F.col("id").alias("user_id"), upper_bound.alias("ceiling")
    )
    kth_items = popular_top_k.filter(f"place = {k}").join(user_bounds, "user_id")
    resolved_users = materialize(kth_items.filter("score > ceiling").select("user_id"))
    unresolved_users = materialize(
        users.join(resolved_users.toDF("id"), "id", "left_anti")
    )
    full_top_k = top_items(
        model.with_factors(union_sides(unresolved_users, items)), rated_pairs, k
    )
    return popular_top_k.join(
        unresolved_users.selectExpr("id AS user_id"), "user_id", "left_anti"
    ).union(full_top_k)
