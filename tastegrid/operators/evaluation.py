"""Metrics for evaluating a model against ratings.

A rating is *scored* if it is finite and the model has both its user and item vectors. Ratings are
not deduplicated: every occurrence of a row counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.functions.ratings import (
    clamp,
    is_finite,
    root_mean_square,
    round_to_star,
)
from tastegrid.functions.vectors import dot
from tastegrid.model import Model
from tastegrid.operators.scoring import predict, predict_known, with_mean_ratings
from tastegrid.scaling.aggregates import union_by_name
from tastegrid.scaling.joins import lookup_join
from tastegrid.scaling.ordering import add_global_row_number, add_running_total
from tastegrid.scaling.scratch import materialize
from tastegrid.schemas import PAIR_KEY

# Accuracy for `percentile_approx`. The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def residuals(ratings: DataFrame, model: Model) -> DataFrame:
    """Return the scored ratings with `prediction` and `err` (rating minus prediction)."""
    scored = predict_known(ratings.filter(is_finite("rating")), model)
    return scored.selectExpr("*", "rating - prediction AS err")


def with_errors(ratings: DataFrame, model: Model) -> DataFrame:
    """Add the same columns as `residuals`, but keep unscored ratings with a null `err`."""
    finite_rating = F.when(is_finite("rating"), F.col("rating"))
    return predict(ratings, model).withColumn(
        "err", finite_rating - F.col("prediction")
    )


def rmse(ratings: DataFrame, model: Model) -> DataFrame:
    """Return one row with `n_rows`, `n_scored` and `rmse` (null if no rating is scored)."""
    return with_errors(ratings, model).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count(err) AS n_scored"),
        root_mean_square("err").alias("rmse"),
    )


def training_loss(ratings: DataFrame, model: Model) -> DataFrame:
    """Return one row with the training loss: squared error plus an L2 penalty per scored rating."""
    settings = model.settings
    squared_norms = model.factors.withColumn(
        "square", dot("features", "features", settings.rank)
    )
    penalty = f"{settings.reg_user}D * user_square + {settings.reg_item}D * item_square"
    return (
        with_errors(ratings, model.with_factors(squared_norms))
        .selectExpr(
            "count(err) AS n_scored",
            "count(*) - count(err) AS n_unscored",
            "coalesce(sum(err * err), 0D) AS squared_error",
            f"coalesce(sum({penalty}) FILTER (WHERE err IS NOT NULL), 0D) AS penalty",
        )
        .selectExpr(
            "*",
            "squared_error + penalty AS loss",
            "sqrt(try_divide(squared_error, n_scored)) rmse",
        )
    )


def error_by_item(ratings: DataFrame, model: Model) -> DataFrame:
    """Compute each item's mean error, MAE, RMSE and share of the total squared error."""
    item_errors = (
        residuals(ratings, model)
        .groupBy("item_id")
        .agg(
            F.expr("count(*) AS n_scored"),
            F.expr("avg(err) AS mean_err"),
            F.expr("avg(abs(err)) AS mae"),
            root_mean_square("err").alias("rmse"),
            F.expr("sum(err * err) AS squared"),
        )
    )
    return with_share(materialize(item_errors), "squared", "error_share").drop(
        "squared"
    )


def with_share(df: DataFrame, value_column: str, output_column: str) -> DataFrame:
    """Add each row's share of a column's total, or null if the total is 0."""
    total = df.selectExpr(f"sum({value_column})").scalar()
    return df.withColumn(output_column, F.try_divide(value_column, total))


def error_by_activity(
    ratings: DataFrame, model: Model, train_ratings: DataFrame
) -> DataFrame:
    """Compute error metrics by user activity bucket.

    The bucket, `min_ratings`, is the user's training rating count rounded down to a power of two,
    or 0 for users with no training ratings.
    """
    user_errors = (
        residuals(ratings, model)
        .groupBy("user_id")
        .agg(
            F.expr("count(*) AS n_scored"),
            F.expr("sum(err) AS total"),
            F.expr("sum(err * err) AS squared"),
        )
    )
    bucket_expr = "coalesce(shiftleft(1L, length(bin(count)) - 1), 0) AS min_ratings"
    user_stats = user_errors.join(
        train_ratings.groupBy("user_id").count(), "user_id", "left"
    )
    return user_stats.groupBy(F.expr(bucket_expr)).agg(
        F.expr("count(*) AS n_users"),
        F.expr("sum(n_scored) AS n_scored"),
        F.expr("sum(total) / sum(n_scored) AS mean_err"),
        F.expr("sqrt(sum(squared) / sum(n_scored)) AS rmse"),
    )


def error_quantiles(
    ratings: DataFrame,
    model: Model,
    key: str,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate quantiles of the absolute error for each key, from sketches merged across tasks."""
    probabilities = [percentile / 100 for percentile in percentiles]
    sketch = F.percentile_approx(F.abs("err"), probabilities, _QUANTILE_ACCURACY).alias(
        "estimates"
    )
    groups = (
        residuals(ratings, model)
        .groupBy(key)
        .agg(F.expr("count(err) AS n_scored"), sketch)
    )
    estimates = (
        f"estimates[{index}] AS p{percentile}"
        for index, percentile in enumerate(percentiles)
    )
    return groups.selectExpr(key, "n_scored", *estimates)


def calibration(ratings: DataFrame, model: Model) -> DataFrame:
    """Cross-tabulate predicted and actual stars. Shares sum to 1 for each predicted star."""
    stars = round_to_star("prediction").alias("predicted_star"), round_to_star(
        "rating"
    ).alias("actual_star")
    crosstab = (
        residuals(ratings, model)
        .groupBy(*stars)
        .agg(
            F.expr("count(*) AS n_scored"), F.expr("avg(prediction) AS mean_prediction")
        )
    )
    share = F.col("n_scored") / F.sum("n_scored").over(
        Window.partitionBy("predicted_star")
    )
    return crosstab.select(
        "predicted_star",
        "actual_star",
        "n_scored",
        share.alias("share"),
        "mean_prediction",
    )


def compare_with_baselines(
    ratings: DataFrame, model: Model, train_ratings: DataFrame
) -> DataFrame:
    """Compare the model's RMSE and MAE with training-mean baselines on the same rows."""
    predictors = {
        "model": "prediction",
        "model_clamped": "clamped",
        "global_mean": "global_mean",
        "user_mean": "coalesce(user_mean, global_mean)",
        "item_mean": "coalesce(item_mean, global_mean)",
    }
    scored = residuals(with_mean_ratings(ratings, train_ratings), model)
    summaries = ", ".join(
        f"('{name}', count(*), sqrt(avg(pow(rating - {expr}, 2))), avg(abs(rating - {expr})))"
        for name, expr in predictors.items()
    )
    return (
        scored.withColumn("clamped", clamp("prediction"))
        .selectExpr(f"array({summaries}) AS summaries")
        .selectExpr("inline(summaries) AS (predictor, n_scored, rmse, mae)")
    )


def compare_models(ratings: DataFrame, models: dict[str, Model]) -> DataFrame:
    """Compute each model's RMSE on the rows scored by all models.

    `n_common` counts those rows, and `n_scored` counts the rows scored by the individual model.
    """
    df = ratings.selectExpr(*PAIR_KEY, "rating")
    for index, model in enumerate(models.values()):
        df = with_errors(df, model).selectExpr(*df.columns, f"err AS err_{index}")
    scored_by_all = " AND ".join(
        f"err_{index} IS NOT NULL" for index in range(len(models))
    )
    summaries = (
        F.struct(
            F.lit(name).alias("model_name"),
            F.expr(f"count(err_{index}) AS n_scored"),
            F.expr(f"count_if({scored_by_all}) AS n_common"),
            F.expr(
                f"sqrt(avg(pow(err_{index}, 2)) FILTER (WHERE {scored_by_all})) AS rmse"
            ),
        )
        for index, name in enumerate(models)
    )
    return df.agg(F.array(*summaries).alias("summaries")).selectExpr(
        "inline(summaries)"
    )


def pairwise_ranking_accuracy(ratings: DataFrame, model: Model) -> DataFrame:
    """Compute per-user accuracy from concordant, discordant and tied pairs of unequal ratings.

    Pairs are never enumerated. Total and tied counts are derived from group sizes, and concordant
    counts from running totals.
    """
    grouped = residuals(ratings, model).groupBy("user_id", "rating", "prediction")
    group_counts = materialize(grouped.agg(F.expr("count(*) AS n")))

    def count_pairs(
        sizes: DataFrame, output_column: str, *extra_keys: str
    ) -> DataFrame:
        pair_count = F.expr(f"(sum(n) * sum(n) - sum(n * n)) DIV 2 AS {output_column}")
        return sizes.groupBy("user_id", *extra_keys).agg(pair_count).drop(*extra_keys)

    rating_counts = group_counts.groupBy("user_id", "rating").agg(F.expr("sum(n) AS n"))
    partial_counts = union_by_name(
        count_pairs(rating_counts, "n_all"),
        count_pairs(group_counts, "n_tied", "prediction"),
        _count_concordant_pairs(group_counts),
    )
    totals = (
        F.expr(f"coalesce(sum({c}), 0) AS {c}")
        for c in ("n_all", "n_tied", "n_concordant")
    )
    return (
        partial_counts.groupBy("user_id")
        .agg(*totals)
        .filter("n_all > 0")
        .selectExpr(
            "user_id",
            "n_concordant",
            "n_all - n_concordant - n_tied AS n_discordant",
            "n_tied",
            "(n_concordant + n_tied / 2) / n_all AS accuracy",
        )
    )


def _count_concordant_pairs(group_counts: DataFrame) -> DataFrame:
    """Return partial per-user counts of pairs where the higher rating has the higher prediction.

    Distinct ratings are numbered in ascending order. In binary, any two numbers share a prefix up
    to the first differing bit, where the higher has a 1. So for each bit and prefix, a row with a 1
    is concordant with every row that has a 0 and a lower prediction.
    """
    levels = add_global_row_number(
        group_counts.select("rating").distinct(), ["rating"], "level"
    )
    highest_bit = max((levels.count() - 1).bit_length() - 1, 0)
    bit_rows = (
        lookup_join(group_counts, levels, "rating", "inner")
        .selectExpr("*", f"explode(sequence(0, {highest_bit})) AS bit")
        .selectExpr(
            "*", "shiftright(level, bit + 1) AS prefix", "getbit(level, bit) AS is_high"
        )
    )
    partition_by = ["user_id", "bit", "prefix"]
    order_by = ["prediction", F.desc("is_high")]
    running_totals = add_running_total(
        bit_rows, partition_by, order_by, "n * (1 - is_high)", "n_beaten"
    )
    return running_totals.selectExpr(
        "user_id", "n * is_high * n_beaten AS n_concordant"
    )
